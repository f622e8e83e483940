"""Pack tokenized documents into sequences of a fixed length, best fit first.

Pieces are placed longest first, each into the open sequence with the least room that still
holds it; a segment tree over the remaining capacities finds that sequence in logarithmic
time. Pieces of one length are alike, so the plan is made from the number of pieces of each
length, at most one count per token of capacity, and places a whole run of equal pieces at
once. The result is that of placing every piece of the corpus one by one, while the pieces
themselves never leave the executors: each finds its place in the plan by its length and its
number among the pieces of that length.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import byte_letters, ranked, stored, table

PIECE = "doc_id long, piece int, start long, length long, ids binary"
#: How such vocabularies split a text before merging bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAN = "length long, from_rank long, to_rank long, each long, first_sequence long, first_offset long"


class TextEncoder:
    """Token ids of whole texts under a byte-level vocabulary of the tokenizers library.

    The rank encoder of tiktoken makes the same merges several times as fast, and remembers
    no words. Texts that hold a special token are left to the library itself."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.no_padding()
        self.whole.no_truncation()
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in self.whole.get_vocab(with_added_tokens=False).items() if t not in special}
        self.ranks = tiktoken.Encoding("ranks", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self.special.search(text):
            ids = self.whole.encode(text, add_special_tokens=False).ids
        else:
            ids = self.ranks.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every text, with ``end_id`` last, in pieces of at most ``capacity``:
    doc_id, piece (from 0), start, length and ids (little-endian unsigned 32-bit).

    Only longer documents are cut; their first piece takes the odd rest and all others are
    full. A null or empty text is the end token alone. Rows that repeat a doc_id are
    documents of their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = TextEncoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n, held = len(ids) // 4, held + len(ids)
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
                if held > 16_000_000:
                    yield _pieces(rows)
                    rows, held = [], 0
            yield _pieces(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], [n for n, _ in kinds])


class OpenRoom:
    """A segment tree over remaining capacities: which of them any open sequence has."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.width)

    def mark(self, room: int, is_open: bool) -> None:
        at = room + self.width
        self.any[at] = is_open
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def tightest(self, need: int) -> int | None:
        """The least remaining capacity of at least ``need``."""
        at = need + self.width
        if self.any[at]:
            return need
        while at > 1:
            if at % 2 == 0 and self.any[at + 1]:
                at += 1
                while at < self.width:
                    at = 2 * at if self.any[2 * at] else 2 * at + 1
                return at - self.width
            at //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first, each where it fits best.

    Rows: pieces ``from_rank`` up to ``to_rank`` of ``length`` stand ``each`` to a sequence,
    from ``first_sequence`` on, and start at ``first_offset`` there."""
    room, runs = OpenRoom(capacity), defaultdict(list)
    plan, used = [], 0

    def leave(left: int, first: int, n: int) -> None:
        if left and n:
            runs[left].append((first, n))
            room.mark(left, True)

    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            left = room.tightest(length)
            if left is None:
                left = capacity
                first, n = used, -(-(count - rank) // (capacity // length))
                used += n
            else:
                first, n = runs[left].pop()
                room.mark(left, bool(runs[left]))
            each = left // length
            placed = min(count - rank, n * each)
            full, odd = divmod(placed, each)
            plan.append((length, rank, rank + placed, each, first, capacity - left))
            leave(left - each * length, first, full)
            leave(left - odd * length, first + full, bool(odd))
            leave(left, first + full + bool(odd), n - full - bool(odd))
            rank += placed
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, a stored table with doc_id, piece and
    length (1 to ``capacity``). Sequences hold no gaps. Only counts by length reach the driver."""
    counts = dict(pieces.groupBy("length").count().collect())
    plan = pieces.sparkSession.createDataFrame(best_fit_plan(counts, capacity), PLAN).withColumnRenamed("length", "planned")
    placed = ranked(pieces, ["length"], ["doc_id", "piece"], "rank").join(
        F.broadcast(plan), (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    )
    nth = F.col("rank") - F.col("from_rank")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, a checksum of its
    ids, sequence_id and offset. ``tokenized_pieces`` gives the ids themselves again."""
    pieces = tokenized_pieces(docs, tokenizer, capacity, end_id)
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens of the byte-level vocabulary that
    the folder in TOKENIZER_DIR holds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(table(spark, data_dir, "documents"), tokenizer)
