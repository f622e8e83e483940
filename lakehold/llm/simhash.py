"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into short segments, and each segment is replaced by its number of set
bits. The Manhattan distance of two such count vectors never exceeds the number of differing
bits, so it is a lower bound that can be searched on a grid: of ``most_bits + 2`` blocks of
segments, fingerprints within ``most_bits`` agree in the counts of two blocks at least. Each
pair of blocks is therefore one grid cell key. Within a cell, fingerprints stand in order of
their total count, only those within range are compared, and the differing bits are counted
exactly. A cell reports a forest that connects its near fingerprints, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import fresh_name, stored, table
from lakehold.llm.components import components
from lakehold.operators.keys import sized_keys

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
TO_LOWER = bytes.maketrans(UPPER, LOWER)
SEED = 42
#: A cell with more fingerprints is compared in parts of this size, spread over tasks.
CELL_PART = 4096


def fingerprint_text(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or b"").translate(TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    last = stops[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[i:j], SEED) for i, j in zip(starts[:n].tolist(), last.tolist())), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, n, 1 << 16)):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column as a signed long."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint_text(t.as_py(), shingle) for t in texts.cast(pa.binary())], np.uint64)
            yield pa.array(found.view(np.int64))

    return simhash(text)


def segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, as a two-bit number in the segment's own place."""
    low, next_bit = F.lit(0x5555555555555555), F.shiftrightunsigned(bits, 1)
    both, one = bits.bitwiseAND(next_bit).bitwiseAND(low), bits.bitwiseXOR(next_bit).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(one)


def cell_keys(bits: Column, most_bits: int) -> Column:
    """The grid cells of a fingerprint: a hash of the segment counts of each two blocks."""
    counts, blocks = segment_counts(bits), most_bits + 2
    edges = [round(i * 32 / blocks) * 2 for i in range(blocks + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(
        *[F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(signed(a | b)))) for k, (a, b) in enumerate(combinations(masks, 2))]
    )


def near_in_cell(bits: np.ndarray, half: np.ndarray | None, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a cell within ``most_bits`` of each other.

    ``half`` marks two parts of a divided cell, of which only pairs across are compared."""
    order = np.argsort(np.bitwise_count(bits), kind="stable")
    bits, half = bits[order], None if half is None else half[order]
    total = np.bitwise_count(bits).astype(np.int16)
    until = np.searchsorted(total, total + most_bits, side="right")
    root = list(range(len(bits)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i, stop in enumerate(until.tolist()):
        near = np.bitwise_count(bits[i + 1 : stop] ^ bits[i]) <= most_bits
        if half is not None:
            near &= half[i + 1 : stop] != half[i]
        for j in np.flatnonzero(near).tolist():
            a, b = find(i), find(i + 1 + j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + 1 + j))
    return [(int(bits[i]), int(bits[j])) for i, j in links]


def near_fingerprints(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (distinct longs ``bits``) that differ in at
    most ``most_bits`` bits. A cell with more than ``CELL_PART`` fingerprints is divided, and
    each two of its parts are compared by a task of their own."""
    celled = prints.select("bits", F.explode(cell_keys(F.col("bits"), most_bits)).alias("cell"))
    sizes = celled.groupBy("cell").count().where("count > 1")
    parts = F.ceil(F.col("count") / CELL_PART)
    mine = F.pmod(F.xxhash64("bits"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(F.least(x, "mine").alias("p"), F.greatest(x, "mine").alias("q")))
    dealt = (
        celled.join(sizes, "cell")
        .withColumn("parts", parts)
        .withColumn("mine", mine)
        .select("bits", "cell", "mine", F.explode(pairs).alias("pair"))
        .select("bits", "cell", "mine", "pair.p", "pair.q")
    )

    def compare(group: pa.Table) -> pa.Table:
        bits = group["bits"].to_numpy().view(np.uint64)
        across = group["p"][0].as_py() != group["q"][0].as_py()
        links = near_in_cell(bits, group["mine"].to_numpy() if across else None, most_bits)
        a, b = (np.array(x, np.uint64).view(np.int64) for x in (zip(*links) if links else ((), ())))
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("cell", "p", "q").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, most_bits: int = 3) -> DataFrame:
    """doc_id, bits (the fingerprint as a signed long) and component_id, the smallest doc_id
    reachable over links of at most ``most_bits`` differing bits.

    Null and blank texts have fingerprint 0 and are linked like any other; texts shorter than
    a shingle count as one. Equal fingerprints are compared once, whatever their number."""
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("bits")), "fingerprints")
    return with_components(prints, "doc_id", most_bits)


def with_components(prints: DataFrame, key: str, most_bits: int) -> DataFrame:
    """``prints``, a stored table with ``bits``, and component_id, the smallest ``key`` of each group."""
    classes = prints.groupBy("bits").agg(F.min(key).alias("first"))
    links = near_fingerprints(classes, most_bits)
    for side in ("a", "b"):
        named = classes.select(F.col("bits").alias(side), F.col("first").alias(f"first_{side}"))
        links = links.join(named, side)
    found = components(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    classes = classes.join(found, F.col("first") == F.col("node"), "left")
    classes = classes.select("bits", F.coalesce("component", "first").alias("component_id"))
    return prints.join(classes, "bits").select(*prints.columns, "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, most_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest doc_id.

    Rows are told apart by a key of their own, so doc_id may repeat or be null: of rows that
    repeat the smallest doc_id of a group, one stays, and a null doc_id comes last. The rows to
    drop are sought among the documents, whose texts need no shuffle while these rows are few."""
    row = fresh_name(docs, "row_key")
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    prints = keyed.select(F.col(row).alias("row"), "doc_id", fingerprint(F.col("text"), shingle).alias("bits"))
    groups = stored(with_components(stored(prints, "fingerprints"), "row", most_bits), "near-duplicates")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    others = groups.join(first, "component_id").where("row <> first.row").select(F.col("row").alias(row))
    return keyed.join(sized_keys(stored(others, "dropped-rows")), row, "left_anti").drop(row)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of four words, linked
    at four differing bits."""
    found = near_duplicates(table(spark, data_dir, "documents"), shingle=4, most_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
