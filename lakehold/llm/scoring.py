"""Score texts with a language model that learns from the corpus.

The model is a mixture, word by word, of two parts. A causal self-attention model over
subword ids (``attention``) predicts any word from the words before it. It learns from every
training document: units of texts are learned from side by side, and their weights averaged.
Smoothed word frequencies, counted over all training documents, know the corpus's own words. Word counts grow with the corpus, so they stay in a table dealt by a hash
of the word; each work unit asks it for its own distinct words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.attention import COMMON, AttentionModel, follow_counts, learn, most_common, untrained
from lakehold.llm.common import chunked, stored, table, text_bytes

#: How the rank files' vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for the end of a text among its words; no word holds white space.
END = b"\n"
LOG10 = float(np.log(10))


class Subwords:
    """Subword ids of words under a vocabulary of ranks."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end_id = len(ranks)
        self.sizes = np.fromiter(map(len, sorted(ranks, key=ranks.get)), np.int64, len(ranks))

    def split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts whose words each end with the end mark, and the word that each
        id begins in."""
        ids, owners, start = [], [], 0
        for end in [i for i, w in enumerate(words) if w == END]:
            if end > start:
                part = words[start:end]
                found = self.encoding.encode_to_numpy((b" " + b" ".join(part)).decode(), disallowed_special=())
                stops = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
                sizes = self.sizes[found]
                ids.append(found)
                owners.append(start + np.searchsorted(stops, np.cumsum(sizes) - sizes, side="right"))
            ids.append(np.array([self.end_id]))
            owners.append(np.array([end]))
            start = end + 1
        empty = np.empty(0, np.int64)
        return np.concatenate([empty, *ids]).astype(np.int64), np.concatenate([empty, *owners]).astype(np.int64)


@lru_cache(1)
def subwords(path: str) -> Subwords:
    """One vocabulary per worker process."""
    return Subwords(path)


def tokens(text: bytes | None) -> list[bytes]:
    """Words with A-Z lower-cased, then the end."""
    return [*(text or b"").lower().split(), END]


def word_codes(words: list[bytes]) -> np.ndarray:
    """64-bit codes of words. Finding a code is as fast as looking it up, so none is kept."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _dealt(codes: np.ndarray, buckets: int, *more: np.ndarray) -> list[tuple]:
    """(bucket, codes, ...) as bytes for each bucket that has any."""
    bucket = codes % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return [(b, *(x[order[i:j]].tobytes() for x in (codes, *more))) for b, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]


def _columns(rows: list[tuple], **kinds: pa.DataType) -> dict[str, pa.Array]:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return {name: pa.array(x, kind) for x, (name, kind) in zip(columns, kinds.items())}


def word_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """How often each token stands in the texts, one row per bucket of tokens: bucket, codes
    (sorted) and counts as packed arrays, total and distinct."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_codes(tokens(t.as_py())) for t in batch.column(0).cast(pa.binary())]
            if found:
                rows = _dealt(*_swap(np.unique(np.concatenate(found), return_counts=True), buckets))
                yield pa.RecordBatch.from_pydict(_columns(rows, bucket=pa.int64(), codes=pa.binary(), counts=pa.binary()))

    def add(packs: pa.Table) -> pa.Table:
        codes, place = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in packs["codes"].to_pylist()]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([np.frombuffer(x, np.int64) for x in packs["counts"].to_pylist()])).astype(np.int64)
        row = (packs["bucket"][0].as_py(), codes.tobytes(), counts.tobytes(), int(counts.sum()), len(codes))
        return pa.table(_columns([row], bucket=pa.int64(), codes=pa.binary(), counts=pa.binary(), total=pa.int64(), distinct=pa.int64()))

    packs = docs.select("text").mapInArrow(count, "bucket long, codes binary, counts binary")
    return packs.groupBy("bucket").applyInArrow(add, "bucket long, codes binary, counts binary, total long, distinct long")


def _swap(counted: tuple[np.ndarray, np.ndarray], buckets: int) -> tuple[np.ndarray, int, np.ndarray]:
    return counted[0], buckets, counted[1].astype(np.int64)


def encoded(docs: DataFrame, vocabulary: str, unit_bytes: int) -> DataFrame:
    """The subword ids of all texts, one row per work unit: unit, n and ids as a packed array."""

    def encode(rows: pa.Table) -> pa.Table:
        split, ids = subwords(vocabulary), []
        kind = np.min_scalar_type(split.end_id)
        for part in rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).to_batches(max_chunksize=1000):
            words = [w for t in part["text"].cast(pa.binary()) for w in tokens(t.as_py())]
            ids.append(split.split(words)[0].astype(kind))
        return pa.table(_columns([(rows["chunk"][0].as_py(), sum(map(len, ids)), b"".join(ids))], unit=pa.int64(), n=pa.int64(), ids=pa.binary()))

    return chunked(docs, ["doc_id", "text"], unit_bytes).groupBy("chunk").applyInArrow(encode, "unit long, n long, ids binary")


def fit_on_all(docs: DataFrame, vocabulary: str, passes: int = 1, unit_bytes: int = 5_000_000) -> AttentionModel:
    """Fit the attention model on every text of ``docs``.

    Counts of ids come first. Then each unit of texts is learned from, ``passes`` times over, in rounds that
    grow fourfold: a round's units start from the same weights, and their results are
    averaged, an id's row by how often each unit has the id. The driver holds only arrays of
    the vocabulary's size."""
    spark = docs.sparkSession
    end_id = Subwords(vocabulary).end_id
    kind = np.min_scalar_type(end_id)
    units = stored(encoded(docs, vocabulary, unit_bytes), "subword-ids")

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.frombuffer(x.as_buffer(), kind) for batch in batches for x in batch.column("ids"))

    def summed(count) -> pa.Table:
        """Sums over all units of the (key, n) that ``count`` finds in one."""

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids in packs(batches):
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in count(ids)], ["key", "n"])

        return units.select("ids").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").toArrow()

    found = summed(lambda ids: np.unique(ids, return_counts=True))
    known, times = found["key"].to_numpy(), found["n"].to_numpy()
    if not len(known):
        known, times = np.array([end_id]), np.array([1])
    end, column = int(np.searchsorted(known, end_id)), most_common(times)
    found = summed(lambda ids: follow_counts(np.searchsorted(known, ids), column))
    follows = np.zeros((len(known) + 1, COMMON), np.float32)
    follows.reshape(-1)[found["key"].to_numpy()] = found["n"].to_numpy()
    model = untrained(known, times, follows, end_id + 1)
    last = units.agg(F.max("unit")).first()[0]
    start, stop = 0, 1
    while last is not None and start <= last:
        model.weights = _learned(units.where(F.col("unit").between(start, stop - 1)).select("ids"), packs, model, end, passes)
        start, stop = stop, 4 * stop
    return model


def _learned(units: DataFrame, packs, model: AttentionModel, end: int, passes: int) -> dict[str, np.ndarray]:
    """The average of the weights that each of ``units`` learns, starting from the model's."""
    shared = units.sparkSession.sparkContext.broadcast(model)
    n, width = model.weights["rows"].shape
    others = [k for k in model.weights if k != "rows"]
    columns = [f"w{i}" for i in range(width)]

    def learn_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for ids in packs(batches):
            places = np.searchsorted(shared.value.ids, ids)
            weights = learn(shared.value, places, end, passes)
            # Weights that belong to no id follow the rows, in rows of the same width.
            flat = np.concatenate([weights[k].reshape(-1) for k in others])
            rows = np.concatenate([weights["rows"], np.resize(flat, (-(-len(flat) // width), width))]).astype(np.float64)
            times = np.concatenate([np.bincount(places, minlength=n), np.full(len(rows) - n, len(places))]).astype(np.float64)
            total = total + np.column_stack([times, rows * times[:, None]])
        if np.ndim(total):
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *total[used].T.copy())], ["place", "times", *columns])

    kinds = ", ".join(["place long", "times double", *(f"{c} double" for c in columns)])
    sums = units.mapInArrow(learn_units, kinds).groupBy("place").agg(*[F.sum(c).alias(c) for c in ["times", *columns]]).toArrow()
    shared.unpersist()
    if not sums.num_rows:
        return model.weights
    place = sums["place"].to_numpy()
    means = (np.stack([sums[c].to_numpy() for c in columns], axis=1) / sums["times"].to_numpy()[:, None]).astype(np.float32)
    weights = {"rows": model.weights["rows"].copy()}
    weights["rows"][place[place < n]] = means[place < n]
    flat = means[place >= n][np.argsort(place[place >= n])].reshape(-1)
    for k in others:
        size = model.weights[k].size
        weights[k], flat = flat[:size].reshape(model.weights[k].shape), flat[size:]
    return weights


def score_texts(docs: DataFrame, learns: Column, vocabulary: str, share: float = 0.5, passes: int = 1) -> DataFrame:
    """Log10 probabilities of every text of ``docs``, by what the rows with ``learns`` teach.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (by
    smoothed word frequencies alone) and score (by the mixture, which gives the attention
    model ``share``). ``vocabulary`` is a rank file of byte-level subwords; the attention model
    goes over the training texts ``passes`` times. A null text is
    empty: its end is its only token. Rows that repeat a doc_id are scored each."""
    spark = docs.sparkSession
    buckets = -(-text_bytes(docs) // 16_000_000) or 1
    taught = docs.where(learns)
    counts = stored(word_counts(taught, buckets), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    shared = spark.sparkContext.broadcast(fit_on_all(taught, vocabulary, passes))

    def ask(rows: pa.Table) -> pa.Table:
        words = np.unique(np.concatenate([word_codes(tokens(t.as_py())) for t in rows["text"].cast(pa.binary())]))
        chunk = rows["chunk"][0].as_py()
        return pa.table(_columns([(chunk, *x) for x in _dealt(words, buckets)], chunk=pa.int64(), bucket=pa.int64(), codes=pa.binary()))

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        codes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        if known.num_rows:
            codes, counts = np.frombuffer(known["codes"][0].as_py(), np.uint64), np.frombuffer(known["counts"][0].as_py(), np.int64)
        rows = []
        for chunk, wanted in zip(asked["chunk"].to_pylist(), asked["codes"].to_pylist()):
            found = np.intersect1d(np.frombuffer(wanted, np.uint64), codes, assume_unique=True, return_indices=True)
            rows.append((chunk, found[0].tobytes(), counts[found[2]].tobytes()))
        return pa.table(_columns(rows, chunk=pa.int64(), codes=pa.binary(), counts=pa.binary()))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        kinds = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
        if not rows.num_rows:
            return pa.table(_columns([], **kinds))
        model, split = shared.value, subwords(vocabulary)
        # Words take many times the room of their texts, so only some texts are words at a time.
        sizes, parts, start = [], [], 0
        for part in rows.select(["text"]).to_batches(max_chunksize=200):
            texts = [tokens(t.as_py()) for t in part["text"].cast(pa.binary())]
            words = [w for t in texts for w in t]
            ids, word = split.split(words)
            parts.append((word_codes(words), model.places(ids).astype(np.int32), (word + start).astype(np.int32)))
            sizes += map(len, texts)
            start += len(words)
        del texts, words, ids
        codes, places, word = map(np.concatenate, zip(*parts))
        del parts
        sizes = np.array(sizes)
        document = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        seen = [np.concatenate([np.empty(0, kind), *(np.frombuffer(x, kind) for x in answers[c].to_pylist())]) for c, kind in (("codes", np.uint64), ("counts", np.int64))]
        order = np.argsort(seen[0])
        known, times = np.append(seen[0][order], np.uint64(0)), np.append(seen[1][order], 0)
        at = np.searchsorted(known[:-1], codes)
        count = np.where(known[at] == codes, times[at], 0)
        base = np.log((count + 1) / (total + distinct + 1))
        by_id = model.log_probabilities(places, document[word], int(model.places(np.array([split.end_id]))[0]))
        attended = np.bincount(word, by_id, len(codes))
        mixed = np.logaddexp(attended + np.log(share), base + np.log1p(-share))
        sums = [np.bincount(document, x, len(sizes)) for x in (count > 0, base / LOG10, mixed / LOG10)]
        return pa.table({name: pa.array(x, kind) for x, (name, kind) in zip((rows["doc_id"].combine_chunks(), sizes, sums[0].astype(np.int64), *sums[1:]), kinds.items())})

    units = chunked(docs, ["doc_id", "text"]).groupBy("chunk")
    asked = units.applyInArrow(ask, "chunk long, bucket long, codes binary")
    answers = asked.groupBy("bucket").cogroup(counts.groupBy("bucket")).applyInArrow(answer, "chunk long, codes binary, counts binary")
    scored = units.cogroup(answers.groupBy("chunk")).applyInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that has learned from six sevenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    scored = score_texts(docs, ~held_out, vocabulary)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
