"""Audit how the sources of a language differ in the words they use.

A source and its language as a whole each give every kept term a smoothed share, a whole
number of billionths. How far one share departs from another is the square of their
difference, measured in units of the other share.

The terms that set a source apart most are found without scoring them all. A term can only
rank below another that the source has more often, that the language has less often and that
sorts earlier. So each partition keeps its skyband, the terms that fewer than ``k`` others
dominate in this way. The skyband of merged skybands is that of all terms; it holds the top
``k``, whatever the totals are, and is ranked exactly at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.llm.common import apart, stored, table

#: Letters stay, with A-Z lower-cased, and so do all bytes of other alphabets; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Bytes of terms that a task counts before it hands them on.
COUNTED_BYTES = 48_000_000
WHOLE = 1_000_000_000
#: Sources whose shares a task compares at once, and about how many terms it compares them on.
SOURCES, TERMS = 128, 20_000
#: Skybands of so many partitions are merged at once.
MERGED = 64


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each (lang, source) has each term, and in how many documents: lang, source,
    term, count, documents. A null text, lang or source is read as ''."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[Counter, Counter]] = {}
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, documents) in groups.items():
                columns = [pa.array([x] * len(counts), pa.string()) for x in (lang, source)]
                columns.append(pa.array(counts, pa.binary()).cast(pa.string()))
                columns += [pa.array(values, pa.int64()) for values in (counts.values(), map(documents.__getitem__, counts))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
                counts, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                terms = text.as_py().translate(TERM_BYTES).split()
                distinct = set(terms)
                new = [t for t in distinct if t not in documents]
                held += 250 * len(new) + sum(map(len, new))
                counts.update(terms)
                documents.update(distinct)
                if held > COUNTED_BYTES:
                    yield from counted()
                    groups.clear()
                    held = 0
        yield from counted()

    read = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = read.mapInArrow(count, "lang string, source string, term string, count long, documents long")
    # Dealt by language and term, these rows need no other shuffle to be summed up by term.
    sums = [F.sum(c).alias(c) for c in ("count", "documents")]
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(*sums)


def kept_terms(counts: DataFrame, least: int = 3) -> DataFrame:
    """The counts of terms that stand in at least ``least`` documents of their language, with
    the language's own: lang, source, term, count, lang_count. ``first`` marks one row per term."""
    term = Window.partitionBy("lang", "term")
    return (
        counts.withColumn("lang_count", F.sum("count").over(term))
        .withColumn("lang_documents", F.sum("documents").over(term))
        .withColumn("first", F.min("source").over(term) == F.col("source"))
        .where(F.col("lang_documents") >= least)
        .drop("documents", "lang_documents")
    )


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 1) / (total + terms)), exact for any counts."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", wide(F.lit(WHOLE)) * wide(count + 1), wide(total + terms)) + 1


def source_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per (lang, source) of ``docs``: its number within the language, its total over
    the kept ``terms``, the language's (lang_total), how many terms are kept (n_terms), and
    the share of a term that the source doesn't have (absent; null if no term is kept)."""
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    by_source = terms.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    by_lang = terms.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_if("first").alias("n_terms"))
    found = groups.join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
    found = found.fillna(0, ["total", "lang_total", "n_terms"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    absent = F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms")))
    return found.withColumn("number", number).withColumn("absent", absent)


def departure(p: Column, q: Column) -> Column:
    """How far share ``p`` departs from share ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_pairs(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """How far each source departs from each other one of its language, summed over all kept
    terms: lang, number, other, value. Both inputs are stored tables.

    Shares are compared in tiles of sources and terms. Terms that no source of a tile has
    add the same amount each, so they are only counted."""
    most_terms, most_sources = totals.agg(F.max("n_terms"), F.max("number")).first()
    buckets, blocks = -(-(most_terms or 0) // TERMS) or 1, (most_sources or 0) // SOURCES + 1
    block = F.floor(F.col("number") / SOURCES).cast("int")
    tiles = F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda x: F.least(x, block) * blocks + F.greatest(x, block)))
    named = totals.select("lang", "source", "number", "total", "n_terms")
    shares = terms.join(named, ["lang", "source"]).select(
        "lang", "term", "number", share(F.col("count"), F.col("total"), F.col("n_terms")).alias("share"),
        F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int").alias("bucket"), tiles.alias("tile"),
    )
    sources = apart(totals).select("lang", "number", "absent", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"), tiles.alias("tile"))

    def compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
        numbers, absent = sources["number"].to_numpy(), sources["absent"].fill_null(1).to_numpy()
        order = np.argsort(numbers)
        numbers, absent = numbers[order], absent[order]
        found = terms["term"].combine_chunks().dictionary_encode() if terms.num_rows else None
        seen = len(found.dictionary) if terms.num_rows else 0
        shares = np.repeat(absent[:, None], seen, axis=1)
        if seen:
            shares[np.searchsorted(numbers, terms["number"].to_numpy()), found.indices.to_numpy()] = terms["share"].to_numpy()
        block, both = numbers // SOURCES, sum(divmod(sources["tile"][0].as_py(), blocks))
        rows = []
        for i, own in enumerate(shares):
            # Of two blocks, each source meets those of the other one.
            met = np.flatnonzero((block == both - block[i]) & (numbers != numbers[i]))
            away = own - shares[met]
            away *= away
            away //= shares[met]
            rows.append((np.full(len(met), numbers[i]), numbers[met], away.sum(axis=1), np.full(len(met), seen)))
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*rows)]
        return pa.table([pa.array([sources["lang"][0].as_py()] * len(columns[0]), pa.string()), *map(pa.array, columns)], ["lang", "number", "other", "value", "seen"])

    key = ["lang", "bucket", "tile"]
    found = shares.groupBy(*key).cogroup(sources.groupBy(*key)).applyInArrow(compare, "lang string, number long, other long, value long, seen long")
    found = found.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    own = totals.select("lang", "number", "n_terms", F.col("absent").alias("p"))
    other = totals.select("lang", F.col("number").alias("other"), F.col("absent").alias("q"))
    unseen = F.coalesce((F.col("n_terms") - F.col("seen")) * departure(F.col("p"), F.col("q")), F.lit(0))
    joined = found.join(own, ["lang", "number"]).join(other, ["lang", "other"])
    return joined.select("lang", "number", "other", (F.col("value") + unseen).alias("value"))


def skyband(count: np.ndarray, lang_count: np.ndarray, k: int, block: int = 512) -> np.ndarray:
    """Positions of the terms, given in order, that fewer than ``k`` earlier ones dominate by
    a count at least as high and a language count at most as high."""
    # Of terms with equal counts, the first ones dominate the rest.
    order = np.lexsort((lang_count, count))
    starts = np.flatnonzero(np.diff(count[order], prepend=-1) | np.diff(lang_count[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    left = np.sort(order[place < k])
    kept = left[:0]
    for i in range(0, len(left), block):
        new = left[i : i + block]
        # Whoever ``k`` others dominate, ``k`` members of the skyband dominate, too.
        ahead = np.concatenate([kept, new])
        above = (count[ahead] >= count[new, None]) & (lang_count[ahead] <= lang_count[new, None]) & (ahead < new[:, None])
        kept = np.concatenate([kept, new[above.sum(axis=1) < k]])
    return kept


def skybands(rows: pa.Table, k: int) -> pa.Table:
    """The rows of each source's skyband."""
    rows = rows.combine_chunks().sort_by([(c, "ascending") for c in ("lang", "source", "term")])
    if not rows.num_rows:
        return rows
    codes = [rows[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
    starts = np.flatnonzero(np.diff(codes[0], prepend=-1) | np.diff(codes[1], prepend=-1))
    count, lang_count = rows["count"].to_numpy(), rows["lang_count"].to_numpy()
    return rows.take(np.concatenate([i + skyband(count[i:j], lang_count[i:j], k) for i, j in zip(starts, np.append(starts[1:], len(codes[0])))]))


def distinctive_terms(terms: DataFrame, totals: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` terms by which each source departs most from its language, of those it has
    more often: lang, source, item, value, rank."""
    columns = ["lang", "source", "term", "count", "lang_count"]
    schema = "lang string, source string, term string, count long, lang_count long"

    def retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, most = [], 0, 500_000
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n > most:
                held = skybands(pa.Table.from_batches(held), k).to_batches()
                n = sum(x.num_rows for x in held)
                most = max(most, 2 * n)
        if held:
            yield from skybands(pa.Table.from_batches(held), k).to_batches()

    found = terms.select(*columns).mapInArrow(retain, schema).withColumn("part", F.spark_partition_id())
    parts = terms.rdd.getNumPartitions()
    while True:
        parts = -(-parts // MERGED)
        found = found.withColumn("part", F.floor(F.col("part") / MERGED).cast("int"))
        found = found.groupBy("lang", "source", "part").applyInArrow(lambda rows: skybands(rows, k), f"{schema}, part int")
        if parts <= 1:
            break
    found = found.drop("part").join(totals, ["lang", "source"])
    p, q = (share(F.col(c), F.col(t), F.col("n_terms")) for c, t in (("count", "total"), ("lang_count", "lang_total")))
    scored = found.withColumns({"p": p, "q": q}).where("p > q").select("lang", "source", F.col("term").alias("item"), departure(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k)


def divergence(docs: DataFrame, k: int = 200, least: int = 3) -> DataFrame:
    """How the sources of each language differ: lang, source, part, item, value, rank.

    In part ``pair``, item is another source of the language and value how far the source
    departs from it; in part ``term``, item is one of the ``k`` terms that set the source
    apart from its language. ``docs`` has text, lang and source; nulls are read as ''. Rows
    count as documents of their own, whatever their other columns hold. A source without
    terms still has its pairs, and a language with a single source has none."""
    terms = stored(kept_terms(term_counts(docs), least), "kept-terms")
    totals = stored(source_totals(docs, terms), "source-totals")
    name = lambda number, as_name: totals.select("lang", F.col("number").alias(number), F.col("source").alias(as_name))
    pairs = source_pairs(terms, totals).join(name("number", "source"), ["lang", "number"]).join(name("other", "item"), ["lang", "other"])
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", rank)
    return pairs.unionByName(distinctive_terms(terms, totals, k).withColumn("part", F.lit("term")))


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return divergence(table(spark, data_dir, "documents"))
