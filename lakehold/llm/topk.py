"""Exact top-k search by inner product with Fagin's threshold algorithm.

Each dimension has its list of candidates sorted by that component. A query reads the lists
side by side, from the top where its own component is positive and from the bottom where it
is negative, and scores every candidate it meets. No candidate it has not met can exceed the
score of an imaginary vector made of the components just read; once that bound is below the
k-th best score, the search ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import table
from lakehold.llm.vectors import finite, search


def threshold_search(
    queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, step: int = 256
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and scores of candidates, the best ``k`` among them. Lists are
    read ``step`` places at a time."""
    n, width = vectors.shape
    down = np.argsort(vectors, axis=0, kind="stable").T
    values = np.take_along_axis(vectors.T, down, axis=1)
    # Both directions of a list, from its best place on.
    lists = np.stack([down[:, ::-1], down]).copy()
    values = np.stack([values[:, ::-1], values]).copy()
    found = []
    for query, own in zip(queries, query_ids):
        use = np.flatnonzero(query)
        side = (query[use] < 0).astype(int)
        met = ids == own
        at, scores = np.flatnonzero(~met)[:0], np.empty(0)
        for start in range(0, n, step):
            stop = min(n, start + step)
            read = np.zeros(n, bool)
            read[lists[side, use, start:stop]] = True
            new = np.flatnonzero(read & ~met)
            met[new] = True
            at, scores = np.concatenate([at, new]), np.concatenate([scores, vectors[new] @ query])
            if len(at) > k:
                top = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                at, scores = at[top], scores[top]
            if len(at) >= k and values[side, use, stop - 1] @ query[use] < scores.min():
                break
        else:
            # The lists have ended; what none of them holds scores 0 with a query of zeros.
            rest = np.flatnonzero(~met)
            at, scores = np.concatenate([at, rest]), np.concatenate([scores, np.zeros(len(rest))])
        found.append((at, scores))
    return found


def top_inner_products(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query with the other rows: query_id, rank,
    vec_id, score, ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding, with whole numbers as components, so that sums are
    exact. Null vectors and those with null or non-finite components take no part; a query
    with fewer than ``k`` candidates returns them all."""
    return search(vectors.where(finite(F.col("embedding"))), is_query, k, threshold_search, "long")


def scaled_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding, scaled by 64."""
    embeddings = table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    return top_inner_products(embeddings.select("vec_id", whole.alias("embedding")), F.col("vec_id") % 20 == 0, 20)
