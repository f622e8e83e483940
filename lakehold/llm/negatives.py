"""Mine hard negatives: rows of another label that score a little below an anchor's positives.

Anchors and candidates are whole-number vectors, dealt into pairs of blocks. Within a pair,
tiles of scores are multiplied by Strassen's recursion on 64-bit integers: seven products of
half the size instead of eight, with a row or column of zeros where a side is odd. Each
anchor has heaps that hold the best few scores met so far; heaps of different tiles are
merged in the task, those of different tasks by a ranked window. A first pass over the
rows of the anchor's own label finds its positives. They set the windows of scores whose
best other rows a second pass finds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.llm.common import stored, table
from lakehold.llm.vectors import BLOCKS, best, block_pairs, finite, one_per_id

#: Tiles of anchors and candidates that are multiplied at once; sides too short to halve.
TILE_ANCHORS, TILE_CANDIDATES, LEAF = 256, 4096, 16


def product(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """``a @ b`` for 64-bit integers. Sums wrap around alike on the way up and down, so the
    result is exact whenever it fits."""
    (m, d), n = a.shape, b.shape[1]
    if min(m, d, n) <= leaf:
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, d % 2))), np.pad(b, ((0, d % 2), (0, n % 2)))
    (a1, a2), (a3, a4) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b1, b2), (b3, b4) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    both, low, right = product(a1 + a4, b1 + b4, leaf), product(a3 + a4, b1, leaf), product(a1, b2 - b4, leaf)
    left, high = product(a4, b3 - b1, leaf), product(a1 + a2, b4, leaf)
    down, up = product(a3 - a1, b1 + b2, leaf), product(a2 - a4, b3 + b4, leaf)
    return np.block([[both + left - high + up, right + high], [low + left, both - low + right + down]])[:m, :n]


class Heap:
    """The ``k`` highest scores offered, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def merge(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
            top = best(ids, scores, self.k)
            self.ids, self.scores = ids[top], scores[top]


def _exact(anchors: np.ndarray, candidates: np.ndarray) -> None:
    """Refuse vectors whose products could leave 64 bits."""
    largest = [float(max(x.max(initial=0), -x.min(initial=0))) for x in (anchors, candidates)]
    if largest[0] * largest[1] * anchors.shape[1] >= 2.0**63:
        raise ValueError("components are too large for exact 64-bit products")


def _rows(heaps: list[tuple[tuple, Heap]], *names: str) -> pa.Table:
    """One row per entry of each heap: what the heap belongs to, id and score."""
    sizes = [len(h.ids) for _, h in heaps]
    owners = np.repeat(np.array([o for o, _ in heaps], np.int64).reshape(len(heaps), len(names) - 2), sizes, axis=0)
    ends = [np.concatenate([np.empty(0, np.int64), *x]) for x in ([h.ids for _, h in heaps], [h.scores for _, h in heaps])]
    return pa.table([pa.array(x) for x in (*owners.T.copy(), *ends)], list(names))


def _top(found: DataFrame, keys: list[str], score: str, item: str, k: int, rank: str) -> DataFrame:
    """Merge the heaps of different tasks."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), item))
    return found.withColumn(rank, place).where(F.col(rank) <= k)


def positives_of(asked: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-scoring other rows of each anchor's label: anchor_id, positive_id,
    positive_score."""

    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        heaps = []
        if anchors.num_rows and candidates.num_rows:
            (anchors, anchor_ids, asked), (candidates, ids, held) = one_per_id(anchors, np.int64), one_per_id(candidates, np.int64)
            _exact(asked, held)
            asked_labels, labels = anchors["label"].to_numpy(), candidates["label"].to_numpy()
            for label in np.unique(asked_labels):
                mine, others = np.flatnonzero(asked_labels == label), np.flatnonzero(labels == label)
                for i in range(0, len(mine), TILE_ANCHORS):
                    tile = mine[i : i + TILE_ANCHORS]
                    own = [Heap(k) for _ in tile]
                    for j in range(0, len(others), TILE_CANDIDATES):
                        at = others[j : j + TILE_CANDIDATES]
                        for heap, anchor, scores in zip(own, anchor_ids[tile], product(asked[tile], held[at].T)):
                            near = ids[at] != anchor
                            heap.merge(ids[at][near], scores[near])
                    heaps += zip(((x,) for x in anchor_ids[tile].tolist()), own)
        return _rows(heaps, "anchor_id", "positive_id", "positive_score")

    found = asked.groupBy(*BLOCKS).cogroup(held.groupBy(*BLOCKS)).applyInArrow(find, "anchor_id long, positive_id long, positive_score long")
    return _top(found, ["anchor_id"], "positive_score", "positive_id", k, "place").drop("place")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label (a whole number) and embedding (whole numbers); scores are
    inner products with the anchor. An anchor's ``positives`` are the best other rows of its
    label. Their negatives are the best ``negatives`` rows of other labels that reach
    ``least`` percent of the positive's score and at most ``most`` percent. Ties go to the
    smaller vec_id; where there are fewer rows, all are returned. Rows without a vec_id,
    label or vector, or with a null component, take no part. Of rows that repeat a vec_id,
    the vector that sorts first counts. Vectors of different lengths are never compared."""
    whole = F.coalesce(F.forall("embedding", lambda x: x.isNotNull()), F.lit(False))
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").where(whole & F.col("label").isNotNull())
    asked, held = block_pairs(usable, is_anchor)
    found = stored(positives_of(asked, held, positives), "positives")
    windows = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("windows"))

    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        heaps = []
        if anchors.num_rows and candidates.num_rows:
            (anchors, _, asked), (candidates, ids, held) = one_per_id(anchors, np.int64), one_per_id(candidates, np.int64)
            labels = candidates["label"].to_numpy()
            for i in range(0, len(asked), TILE_ANCHORS):
                tile = anchors.slice(i, TILE_ANCHORS)
                own = [
                    (label, [((anchor, w["positive_id"], w["positive_score"]), Heap(negatives)) for w in windows])
                    for anchor, label, windows in zip(*(tile[c].to_pylist() for c in ("vec_id", "label", "windows")))
                ]
                for j in range(0, len(held), TILE_CANDIDATES):
                    at = slice(j, j + TILE_CANDIDATES)
                    for (label, mine), scores in zip(own, product(asked[i : i + TILE_ANCHORS], held[at].T)):
                        other = labels[at] != label
                        for (_, _, score), heap in mine:
                            # Whole-number bounds of the window, so that nothing is multiplied out.
                            near = other & (scores >= -(-least * score // 100)) & (scores <= most * score // 100)
                            heap.merge(ids[at][near], scores[near])
                heaps += [pair for _, mine in own for pair in mine]
        return _rows(heaps, "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    asked = asked.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    mined = asked.groupBy(*BLOCKS).cogroup(held.groupBy(*BLOCKS)).applyInArrow(find, schema)
    mined = _top(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives, "rank")
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, scaled by 256 to whole numbers. Every seventh
    row carries the next label instead of its own, as a share of wrong labels."""
    embeddings = table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(embeddings.select("vec_id", label.alias("label"), whole.alias("embedding")), F.col("vec_id") % 50 == 0)
