"""Encode texts with a byte-pair vocabulary that marks word ends, and decode them again.

A vocabulary merges the bytes of a word step by step, so a word's tokens depend on all of it.
Most words are short and are encoded as they come. Text without a break can be as long as a
document, though. Such a run is cut into leaves that tasks encode side by side. Its tokens
are then put together as a tree: at each join, a window of tokens around it is encoded again
and grows until its first token is one the left half has there and its last token one the
right half has there. A sequence of tokens is the encoding of its text exactly if each two
neighbours are the encoding of theirs, so the result is that of encoding the run at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import Remembered, byte_letters, fresh_name, stored, table

#: Ids of a batch that encoding hands on at once.
BATCH_IDS = 4_000_000
#: Marks the end of a run for the rank encoder.
END = "\0"
LAST_LETTER = "\u04ff"
#: How a part of a long text begins and ends: at breaks, or inside a run.
STARTS_INSIDE, STOPS_INSIDE = 1, 2


class WordEncoder:
    """Token ids of texts without long runs, remembering the ids of words between spaces.

    The rank encoder of tiktoken makes the merges. It knows no word ends, so each run of a
    word gets a mark behind it, and merging a byte with the mark comes first. Words that hold
    the mark, a special token or letters that libraries may class differently, those after
    the Cyrillic ones, are left to the tokenizers library."""

    def __init__(self, path: str):
        import regex
        import tiktoken

        runs = run_encoder(path)
        self.runs, self.whole = runs, runs.whole
        self.breaks = regex.compile(runs.rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        byte_of = {letter: bytes([byte]) for byte, letter in enumerate(byte_letters())}
        size = len(runs.suffix)

        def ranked(token: str) -> bytes:
            ends = token.endswith(runs.suffix) and token != runs.suffix
            return b"".join(map(byte_of.__getitem__, token[:-size] if ends else token)) + END.encode() * ends

        merges = [ranked("".join(pair if isinstance(pair, list) else pair.split(" "))) for pair in runs.rules["model"]["merges"]]
        order = [*(b + END.encode() for b in byte_of.values()), *merges, *byte_of.values()]
        ids = {ranked(t): i for t, i in runs.rules["model"]["vocab"].items() if t not in runs.special}
        self.ids = np.array([ids[t] for t in order], np.int32)
        ranks = {t: i for i, t in enumerate(order)}
        self.ranks = tiktoken.Encoding("ranks", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})
        self.known = Remembered(self.encode_word, most_bytes=128_000_000)

    def encode_word(self, word: str) -> bytes:
        if not word.isascii() and max(word) > LAST_LETTER or END in word or self.runs.special_text.search(word):
            return np.array(self.whole.encode(word, add_special_tokens=False).ids, np.int32).tobytes()
        word = word.lower() if word.isascii() else self.runs.normalizer.normalize_str(word)
        marked = "".join(run + END for run in self.breaks.findall(word))
        return self.ids[self.ranks.encode_ordinary(marked)].tobytes() if marked else b""

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit numbers. Text is never merged across a space, so words between
        spaces are encoded apart; other white space stays inside a word."""
        return b"".join(map(self.known.__getitem__, text.split(" ")))


class RunEncoder:
    """Token ids of runs: text in the vocabulary's own byte letters that holds no break."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self.rules = rules = json.load(file)
        self.whole = Tokenizer.from_file(path)
        self.whole.no_padding()
        self.whole.no_truncation()
        self.normalizer, self.breaks = self.whole.normalizer, self.whole.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special_text = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or r"(?!)")
        self.suffix = rules["model"]["end_of_word_suffix"] or ""
        plain = rules | {"added_tokens": [], "normalizer": None, "pre_tokenizer": None, "truncation": None, "padding": None}
        self.ending = Tokenizer.from_str(json.dumps(plain))
        plain["model"] = plain["model"] | {"end_of_word_suffix": None}
        self.inside = Tokenizer.from_str(json.dumps(plain))
        self.tokens = {i: t for t, i in rules["model"]["vocab"].items()}

    def encode(self, run: str, ends: bool) -> list[int]:
        """Ids of a run, or of a part of one that goes on behind it (``ends`` is false)."""
        return (self.ending if ends else self.inside).encode(run, add_special_tokens=False).ids

    def join(self, left: list[int], right: list[int], ends: bool) -> list[int]:
        """The ids of a run from those of its two parts."""
        width = 1
        while True:
            a, b = left[-width:], right[:width]
            to_end = ends and width >= len(right)
            text = "".join(map(self.tokens.__getitem__, a + b))
            found = self.encode(text[: len(text) - len(self.suffix)] if to_end else text, to_end)
            if (width >= len(left) or found[0] == a[0]) and (width >= len(right) or found[-1] == b[-1]):
                return left[:-width] + found + right[width:]
            width *= 2

    def join_all(self, parts: list[list[int]], ends: bool = True) -> list[int]:
        """The ids of a run from those of its consecutive parts, half by half."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self.join(self.join_all(parts[:middle], False), self.join_all(parts[middle:], ends), ends)

    def cut(self, text: str, leaf: int) -> Iterator[tuple[int, list[str] | None, int | None]]:
        """The text in parts of about ``leaf`` letters: how each begins and ends, and its runs
        or its special token."""
        for piece in filter(None, self.special_text.split(text)):
            if piece in self.special:
                yield 0, None, self.special[piece]
                continue
            waiting, held = [], 0
            for run, _ in self.breaks.pre_tokenize_str(self.normalizer.normalize_str(piece)):
                if held + len(run) > leaf and waiting:
                    yield 0, waiting, None
                    waiting, held = [], 0
                if len(run) <= leaf:
                    waiting.append(run)
                    held += len(run)
                    continue
                for at in range(0, len(run), leaf):
                    inside = (at > 0) * STARTS_INSIDE + (at + leaf < len(run)) * STOPS_INSIDE
                    yield inside, [run[at : at + leaf]], None
            if waiting:
                yield 0, waiting, None


@lru_cache(1)
def run_encoder(path: str) -> RunEncoder:
    """One encoder per worker process; it remembers no text."""
    return RunEncoder(path)


def _lists(ids: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_texts(docs: DataFrame, tokenizer: str, column: str = "text", ids: str = "ids", leaf: int = 4096) -> DataFrame:
    """``docs`` with ``column`` replaced by ``ids``, the token ids of each text as an array.

    ``tokenizer`` is a file of the tokenizers library with a byte-pair model. The ids are
    those the library gives for the whole text, without special tokens around it; such
    tokens within a text count. A null, empty or blank text has no ids. Texts in which more
    than ``leaf`` letters stand without a space are cut, and their parts encoded side by side."""
    others = [c for c in docs.columns if c != column]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in others), f"`{ids}` array<int>"])
    is_long = F.coalesce(F.col(column).rlike(rf"[^ ]{{{leaf + 1}}}"), F.lit(False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            found, start, held = [], 0, 0
            for i, text in enumerate(batch.column(len(others)), 1):
                found.append(encoder.encode(text.as_py() or ""))
                held += len(found[-1]) // 4
                if held > BATCH_IDS or i == batch.num_rows:
                    rows = batch.slice(start, i - start)
                    yield pa.RecordBatch.from_arrays([*rows.columns[: len(others)], _lists(found)], [*others, ids])
                    found, start, held = [], i, 0

    short = docs.where(~is_long).select(*others, column).mapInArrow(encode, schema)
    return short.unionByName(_encode_long(docs.where(is_long), tokenizer, column, ids, leaf))


def _encode_long(docs: DataFrame, tokenizer: str, column: str, ids: str, leaf: int) -> DataFrame:
    """``encode_texts`` for texts with long runs."""
    row = fresh_name(docs, "row_key")
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "unsplit-texts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = run_encoder(tokenizer)
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                inside, runs, special = zip(*encoder.cut(text.as_py(), leaf))
                columns = [pa.array([key] * len(runs), pa.int64()), pa.array(range(len(runs)), pa.int32()), pa.array(inside, pa.int32())]
                columns += [pa.array(runs, pa.list_(pa.string())), pa.array(special, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "part", "inside", "runs", "special"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = run_encoder(tokenizer)
        for batch in batches:
            found = []
            for inside, runs, special in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                ends = not inside & STOPS_INSIDE
                found.append([special] if runs is None else [i for run in runs for i in encoder.encode(run, ends)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(pa.int32()))], ["row", "part", "inside", "ids"])

    def join(parts: pa.Table) -> pa.Table:
        encoder, out, waiting = run_encoder(tokenizer), [], []
        parts = parts.sort_by("part")
        for inside, found in zip(parts["inside"].to_pylist(), parts["ids"].to_pylist()):
            waiting.append(found)
            if not inside & STOPS_INSIDE:
                out += encoder.join_all(waiting)
                waiting = []
        return pa.table({"row": parts["row"][:1], "ids": pa.array([out], pa.list_(pa.int32()))})

    parts = keyed.select(row, column).mapInArrow(cut, "row long, part int, inside int, runs array<string>, special int")
    # Dealt by part, the leaves of one long run are encoded by different tasks.
    encoded = parts.repartition("row", "part").mapInArrow(encode, "row long, part int, inside int, ids array<int>")
    joined = encoded.groupBy("row").applyInArrow(join, "row long, ids array<int>")
    joined = joined.select(F.col("row").alias(row), F.col("ids").alias(ids))
    return keyed.drop(column).join(joined, row).drop(row)


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text of an array of token ids: the tokens with spaces between, as the library gives
    it for a vocabulary file without a decoder. Special tokens are written out."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(tokenizer)
        tokens = pa.array([whole.id_to_token(i) for i in range(whole.get_vocab_size())])
        for found in batches:
            parts, start = [], 0
            ends = np.asarray(found.offsets).astype(np.int64)
            while start < len(found):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BATCH_IDS, side="right")) - 1)
                some = found.slice(start, stop - start)
                offsets = pa.array((ends[start : stop + 1] - ends[start]).astype(np.int32))
                parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(some.flatten())), " "))
                start = stop
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(ids)


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text they decode to, under the
    lower-case word vocabulary that the folder in TOKENIZER_DIR holds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )
