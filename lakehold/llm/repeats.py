"""Remove passages that repeat word for word across or within documents.

A passage of ``window`` words counts as repeated if the same words also start earlier: in a
document of smaller doc_id, or earlier in the same one. Repeats are found from anchors. Each
text is cut into non-overlapping blocks of half a window, which are indexed; every run of
that length, at every word, probes the index. Whatever two texts share over a whole window
holds a full block of either text, so each such repeat is hit on both sides. Around the hits
all windows are then compared as a whole, which extends a hit to the longest exact repeat
and drops hits that are too short.

Work units hold a few megabytes of text each. A unit sends every distinct run once, however
often it has it, so a passage that stands in a third of all documents stays a small group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import WordCodes, chunked, table, text_bytes

ODD = np.uint64(0x9E3779B97F4A7C15)
#: Low bits of an index tag: the run is an indexed block; the unit has the run twice.
BLOCK, TWICE = 1, 2


class Texts:
    """The words of a work unit's documents, end to end, in order of doc_id, then text."""

    def __init__(self, rows: pa.Table):
        ids = rows["doc_id"].to_pylist()
        texts = [t or b"" for t in rows["text"].cast(pa.binary()).to_pylist()]
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, texts[i]))
        self.ids = [ids[i] for i in self.order]
        self.words = [texts[i].split() for i in self.order]
        codes = WordCodes()
        self.codes = np.concatenate([codes.of(w) for w in self.words]) if ids else np.empty(0, np.uint64)
        sizes = np.array([len(w) for w in self.words], np.int64)
        self.stops = np.cumsum(sizes)
        self.document = np.repeat(np.arange(len(ids)), sizes)
        self.place = np.arange(len(self.codes)) - np.repeat(self.stops - sizes, sizes)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``length`` words start, and a hash of each."""
        n = max(0, len(self.codes) - length + 1)
        hashes = np.zeros(n, np.uint64)
        for i in range(length):
            hashes = (hashes ^ (hashes >> np.uint64(29))) * ODD + self.codes[i : i + n]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * ODD
        hashes ^= hashes >> np.uint64(29)
        at = np.flatnonzero(self.stops[self.document[:n]] - np.arange(n) >= length)
        return at, hashes[at]


def _tags(hashes: np.ndarray) -> np.ndarray:
    """What of a run's hash is sent to its bucket: 30 bits, and room for the two marks."""
    return hashes.astype(np.uint32) & np.uint32(0xFFFFFFFC)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(buckets)


def _dealt(bucket: np.ndarray, buckets: int, **arrays: np.ndarray) -> Iterator[tuple[int, dict[str, bytes]]]:
    """Arrays cut by bucket, in their own order."""
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    arrays = {k: v[order] for k, v in arrays.items()}
    for b, (i, j) in enumerate(zip(ends, ends[1:])):
        if i < j:
            yield b, {k: v[i:j].tobytes() for k, v in arrays.items()}


def _table(rows: list[dict], **kinds: pa.DataType) -> pa.Table:
    return pa.table({name: pa.array([r[name] for r in rows], kind) for name, kind in kinds.items()})


def drop_repeats(docs: DataFrame, window: int = 20, chunk_bytes: int = 5_000_000) -> DataFrame:
    """Each document without the words of repeated windows: doc_id, text (the words kept,
    joined by single spaces), n_words and n_removed.

    Windows are judged on the input. A null text has no words. Rows that repeat a doc_id
    stand in order of their texts, so the later of two equal rows loses what the first has."""
    half = window // 2
    texts = chunked(docs, ["doc_id", "text"], chunk_bytes)
    buckets = -(-text_bytes(docs) // (2 * chunk_bytes)) or 1

    def probe(rows: pa.Table) -> pa.Table:
        unit = Texts(rows)
        at, hashes = unit.runs(half)
        runs, first, times = np.unique(hashes, return_index=True, return_counts=True)
        indexed = np.unique(hashes[unit.place[at] % half == 0])
        tags = _tags(runs) | np.where(times > 1, TWICE, 0).astype(np.uint32)
        tags[np.searchsorted(runs, indexed)] |= np.uint32(BLOCK)
        chunk = rows["chunk"][0].as_py()
        out = [{"chunk": chunk, "bucket": b, **x} for b, x in _dealt(_bucket(runs, buckets), buckets, tags=tags)]
        return _table(out, chunk=pa.int64(), bucket=pa.int64(), tags=pa.binary())

    def hit(packs: pa.Table) -> pa.Table:
        arrays = [np.frombuffer(x, np.uint32) for x in packs["tags"].to_pylist()]
        tags = np.concatenate(arrays)
        runs, place = np.unique(tags & np.uint32(0xFFFFFFFC), return_inverse=True)
        times = np.bincount(place) + np.bincount(place, tags & TWICE > 0)
        indexed = np.bincount(place, tags & BLOCK) > 0
        hits = ((times > 1) & indexed)[place]
        ends = np.cumsum([len(x) for x in arrays])
        out = [
            {"chunk": chunk, "bucket": bucket, "tags": (x[hits[end - len(x) : end]] & np.uint32(0xFFFFFFFC)).tobytes()}
            for chunk, bucket, x, end in zip(packs["chunk"].to_pylist(), packs["bucket"].to_pylist(), arrays, ends)
        ]
        return _table(out, chunk=pa.int64(), bucket=pa.int64(), tags=pa.binary())

    def extend(rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Windows around hits, each with the first of the unit's documents that has it."""
        out: list[dict] = []
        if rows.num_rows and hits.num_rows:
            unit = Texts(rows)
            at, hashes = unit.runs(half)
            found = np.sort(np.concatenate([
                np.uint64(b << 32) | np.frombuffer(x, np.uint32).astype(np.uint64)
                for b, x in zip(hits["bucket"].to_pylist(), hits["tags"].to_pylist())
            ]))
            near = np.zeros(len(unit.codes) + 1, np.int64)
            near[at + 1] = _among(_bucket(hashes, buckets) << np.uint64(32) | _tags(hashes), found)
            near = np.cumsum(near)
            at, hashes = unit.runs(window)
            at, hashes = (x[near[at + window - half + 1] > near[at]] for x in (at, hashes))
            runs, first = np.unique(hashes, return_index=True)
            ids = np.array([i if i is not None else np.iinfo(np.int64).min for i in unit.ids], np.int64)
            owner = unit.document[at[first]]
            chunk = rows["chunk"][0].as_py()
            for b, x in _dealt(_bucket(runs, buckets), buckets, runs=runs, owners=owner.astype(np.uint32)):
                owners, place = np.unique(np.frombuffer(x["owners"], np.uint32), return_inverse=True)
                small = np.uint16 if len(owners) < 1 << 16 else np.uint32
                out.append({"chunk": chunk, "bucket": b, "runs": x["runs"], "owners": place.astype(small).tobytes(), "ids": ids[owners].tobytes()})
        return _table(out, chunk=pa.int64(), bucket=pa.int64(), runs=pa.binary(), owners=pa.binary(), ids=pa.binary())

    def settle(packs: pa.Table) -> pa.Table:
        """Of each unit's windows, those that an earlier document of another unit has."""
        arrays, owners = [], []
        for runs, place, ids in zip(*(packs[c].to_pylist() for c in ("runs", "owners", "ids"))):
            arrays.append(np.frombuffer(runs, np.uint64))
            kind = np.uint16 if len(place) == 2 * len(arrays[-1]) else np.uint32
            owners.append(np.frombuffer(ids, np.int64)[np.frombuffer(place, kind)])
        runs, owner = np.concatenate(arrays), np.concatenate(owners)
        order = np.lexsort((owner, runs))
        later = np.zeros(len(runs), bool)
        later[order[1:]] = runs[order[1:]] == runs[order[:-1]]
        ends = np.cumsum([len(x) for x in arrays])
        out = [{"chunk": c, "runs": x[later[end - len(x) : end]].tobytes()} for c, x, end in zip(packs["chunk"].to_pylist(), arrays, ends)]
        return _table(out, chunk=pa.int64(), runs=pa.binary())

    def remove(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return _table([], doc_id=pa.int64(), text=pa.string(), n_words=pa.int64(), n_removed=pa.int64())
        unit = Texts(rows)
        at, hashes = unit.runs(window)
        elsewhere = np.sort(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in repeats["runs"].to_pylist())]))
        again = np.ones(len(at), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        again |= _among(hashes, elsewhere)
        edge = np.zeros(len(unit.codes) + 1, np.int64)
        np.add.at(edge, at[again], 1)
        np.add.at(edge, at[again] + window, -1)
        gone = np.cumsum(edge[:-1]) > 0
        out, end = [], 0
        for doc_id, words in zip(unit.ids, unit.words):
            lost = gone[end : end + len(words)]
            end += len(words)
            kept = [words[i] for i in np.flatnonzero(~lost)] if lost.any() else words
            out.append({"doc_id": doc_id, "text": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept)})
        return _table(out, doc_id=pa.int64(), text=pa.string(), n_words=pa.int64(), n_removed=pa.int64())

    units = texts.groupBy("chunk")
    probes = units.applyInArrow(probe, "chunk long, bucket long, tags binary")
    hits = probes.groupBy("bucket").applyInArrow(hit, "chunk long, bucket long, tags binary")
    windows = units.cogroup(hits.groupBy("chunk")).applyInArrow(extend, "chunk long, bucket long, runs binary, owners binary, ids binary")
    repeats = windows.groupBy("bucket").applyInArrow(settle, "chunk long, runs binary")
    return units.cogroup(repeats.groupBy("chunk")).applyInArrow(remove, "doc_id long, text string, n_words long, n_removed long")


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values the sorted array holds."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without windows of 20 words that also start earlier in the corpus."""
    kept = drop_repeats(table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
