"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are brought to unit length, where the nearest by cosine is also the nearest by
distance. A table hashes a vector by projecting it on a few random Gaussian directions and
cutting each projection into cells of equal width. A query visits a table's buckets in the
order of their estimated success: by the squared distance from its own projections to the
bucket's cells, its own bucket first, then perturbed ones. The candidates of all tables are
merged and ranked by their exact cosine.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import table
from lakehold.llm.vectors import finite, search


def hash_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    ids: np.ndarray,
    k: int,
    tables: int,
    directions: int,
    cell: float,
    share: float,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and cosines of the candidates that the tables give."""
    n, width = vectors.shape
    norms, query_norms = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    unit, asked = vectors / norms[:, None], queries / query_norms[:, None]
    rng = np.random.default_rng(width)
    visited = np.zeros((len(queries), n), bool)
    for _ in range(tables):
        lines, shift = rng.standard_normal((width, directions)), rng.uniform(0, cell, directions)
        cells = np.floor((unit @ lines + shift) / cell).astype(np.int64)
        low = cells.min(axis=0)
        buckets, member = np.unique(cells - low, axis=0, return_inverse=True)
        member = member.reshape(-1)
        place = (asked @ lines + shift) / cell - low
        success = np.zeros((len(queries), len(buckets)), np.float32)
        for c in range(buckets.max() + 1):
            away = np.maximum(0, np.maximum(c - place, place - c - 1)) ** 2
            success += away.astype(np.float32) @ (buckets == c).T.astype(np.float32)
        probes = min(len(buckets), max(30 * k, int(share * len(buckets))))
        for i in range(0, len(queries), 128):
            first = np.argpartition(success[i : i + 128], probes - 1, axis=1)[:, :probes]
            hit = np.zeros((len(first), len(buckets)), bool)
            np.put_along_axis(hit, first, True, axis=1)
            visited[i : i + 128] |= hit[:, member]
    found = []
    for i, query in enumerate(asked):
        at = np.flatnonzero(visited[i] & (ids != query_ids[i]))
        cosine = unit[at] @ query
        if len(at) > k:
            at = at[cosine >= np.partition(cosine, len(at) - k)[len(at) - k] - 1e-9]
        # Summed row by row, equal vectors get equal cosines.
        found.append((at, (vectors[at] * queries[i]).sum(axis=1) / (norms[at] * query_norms[i])))
    return found


def nearest_by_cosine(
    vectors: DataFrame, is_query, k: int, tables: int = 6, directions: int = 16, cell: float = 1.0, share: float = 0.1
) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, vec_id, score (cosine).

    Each of ``tables`` tables has ``directions`` projections cut into cells of width
    ``cell``; a query visits ``share`` of the buckets of each, and 30 times ``k`` at least. Null and zero vectors and those
    with null or non-finite components take no part."""
    usable = vectors.where(finite(F.col("embedding"))).where(F.exists("embedding", lambda x: x != 0))
    how = partial(hash_search, tables=tables, directions=directions, cell=cell, share=share)
    return search(usable, is_query, k, how)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_by_cosine(embeddings, F.col("vec_id") % 50 == 0, 5)
