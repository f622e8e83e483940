"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from sys import getsizeof

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.session import new_run_location

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor never
    forces the texts to be read and parsed again."""
    spark = df.sparkSession
    path = new_run_location(spark, f"llm-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def apart(df: DataFrame) -> DataFrame:
    """``df`` with columns that are told from those of other frames made from it."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def byte_letters() -> str:
    """The letter by which byte-level vocabularies write each byte: itself where it is printable in
    Latin-1, and the letters from U+0100 on for the others in turn."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Total size of the texts, which the number of work units follows."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def ranked(df: DataFrame, keys: list[str], order: list[str], name: str, buckets: int = 1024) -> DataFrame:
    """Number the rows of each key from 0, without gathering a key in one task.

    Rows of a key are dealt to ``buckets`` by a hash of ``order``; the buckets' counts give
    each bucket its first number, and only a bucket's rows are sorted together. ``keys``
    must not be null. ``df`` is read twice, so it should be a stored table."""
    bucket, first = fresh_name(df, "bucket"), fresh_name(df, "first")
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys, bucket)
        .agg(F.count("*").alias(first))
        .withColumn(first, F.coalesce(F.sum(first).over(before), F.lit(0)))
    )
    inside = Window.partitionBy(*keys, bucket).orderBy(*order)
    return (
        dealt.join(starts, [*keys, bucket])
        .withColumn(name, F.col(first) + F.row_number().over(inside) - 1)
        .drop(bucket, first)
    )


def chunked(docs: DataFrame, columns: list[str], chunk_bytes: int = 5_000_000) -> DataFrame:
    """``columns`` of ``docs`` with ``chunk``, the number of the work unit of about
    ``chunk_bytes`` of text that a document belongs to. Rows of one doc_id share a chunk."""
    chunks = -(-text_bytes(docs) // chunk_bytes) or 1
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), *columns)


class Remembered(dict):
    """Results of ``find`` by key, kept up to about ``most_bytes`` and then started anew.

    Keys and results are strings or bytes; those of keys longer than ``longest`` are found
    each time. Make one for each task, so that it ends with the task."""

    def __init__(self, find: Callable, most_bytes: int = 64_000_000, longest: int = 64):
        super().__init__()
        self.find, self.most_bytes, self.longest, self.used = find, most_bytes, longest, 0

    def __missing__(self, key):
        value = self.find(key)
        if len(key) <= self.longest:
            # A place in the dictionary takes about 100 bytes besides the two objects.
            self.used += getsizeof(key) + getsizeof(value) + 100
            if self.used > self.most_bytes:
                self.clear()
                self.used = 0
            self[key] = value
        return value


class WordCodes(Remembered):
    """64-bit codes of words."""

    def __init__(self):
        super().__init__(xxhash.xxh3_64_intdigest)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
