"""Search vectors block by block.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is
one group that a task searches on its own; it reports the best few of each query, which a
ranked window then merges.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehold.llm.common import apart

#: (queries, candidates, ids of queries, ids of candidates, k) -> for each query, positions
#: and scores of candidates other than its own id
Searcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]

#: Size of a block of vectors, as numbers of eight bytes, and the fewest rows worth a task.
BLOCK_BYTES, LEAST_ROWS = 8_000_000, 4096
#: Queries of a block that a searcher gets at once.
QUERIES = 1024
BLOCKS = ["width", "q", "c"]


def finite(vector: Column) -> Column:
    """True for a vector without null, infinite or undefined components."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & ok, F.lit(False))


def matrix(column: pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.astype(kind).reshape(len(column), len(flat) // max(len(column), 1))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def block_pairs(vectors: DataFrame, is_query: Column) -> tuple[DataFrame, DataFrame]:
    """The queries and the candidates of each pair of blocks, keyed by ``BLOCKS``.

    ``vectors`` has vec_id and embedding; its other columns stay. Rows of one vec_id share a
    block; those without a vec_id take no part. Both kinds of blocks are as large as a task
    can hold well, so that a vector is copied as few times as possible."""
    vectors = vectors.where(F.col("vec_id").isNotNull())
    n_queries, n, width = vectors.agg(F.count_if(is_query), F.count("*"), F.max(F.size("embedding"))).first()
    most = max(1, BLOCK_BYTES // (8 * max(width or 0, 1)))
    # A small table is still dealt to every core.
    blocks = max(-(-n // most), min(-(-n // LEAST_ROWS), vectors.sparkSession.sparkContext.defaultParallelism), 1)
    query_blocks = -(-n_queries // most) or 1
    rows = vectors.withColumns({"width": F.size("embedding"), "asks": is_query})
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    asked = rows.where("asks").drop("asks").withColumn("q", own(query_blocks)).withColumn("c", each(blocks))
    held = apart(rows.drop("asks").withColumn("q", each(query_blocks)).withColumn("c", own(blocks)))
    return asked, held


def one_per_id(rows: pa.Table, kind: type = np.float64) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows in order of vec_id, their ids and vectors. Of rows that repeat a vec_id, the
    one whose vector sorts first stays."""
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["embedding"], kind)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return rows.take(order), ids[order], vectors[order]


def search(vectors: DataFrame, is_query: Column, k: int, searcher: Searcher, score: str = "double") -> DataFrame:
    """The ``k`` best candidates of each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding, with finite vectors only. Candidates are all rows
    but those of the query's own vec_id. Vectors of different lengths are never compared.
    Rows without a vec_id take no part; of those that repeat one, the vector that sorts
    first counts."""
    asked, held = block_pairs(vectors.select("vec_id", "embedding"), is_query)

    def find(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            (_, asked_ids, asked), (_, ids, held) = one_per_id(queries), one_per_id(candidates)
            for i in range(0, len(asked), QUERIES):
                found = searcher(asked[i : i + QUERIES], held, asked_ids[i : i + QUERIES], ids, k)
                for query_id, (at, scores) in zip(asked_ids[i : i + QUERIES].tolist(), found):
                    top = best(ids[at], scores, k)
                    out["query_id"] += [query_id] * len(top)
                    out["vec_id"] += ids[at[top]].tolist()
                    out["score"] += scores[top].tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    found = asked.groupBy(*BLOCKS).cogroup(held.groupBy(*BLOCKS)).applyInArrow(find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", F.col("score").cast(score).alias("score"))
