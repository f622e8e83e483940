"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size`` times. Those
expected copies are summed up along the source, one random offset is added, and a document
is emitted once for every integer that the running sum passes on its way over the document.
A source thus gets its share exactly, up to a rounding of one document, and no document is
repeated more than the expected copies rounded up. Documents stand in order of size,
longest first, so that short and long ones are taken alike and the words taken stay near
the target.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.llm.common import fresh_name, ranked, stored, table, word_count

#: Expected copies are held in units of 2**-24, so that running sums are exact.
UNIT_BITS = 24


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row per source of ``sizes`` (source, size): its number, its size and its target.

    Sources in order of code points, null last, take ``weights`` in turn. They share
    ``share`` times the corpus by weight; a target stops at ``most`` times its source's
    size, and what exceeds that is shared again among the others."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("ceiling") / F.col("weight"), "source_no")
    # With sources in order of room per weight, the fill level is the largest of what the
    # budget leaves for the sources from here on once all before are filled to their ceiling.
    return (
        totals.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
        .withColumn("budget", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
        .withColumn("filled", F.coalesce(F.sum("ceiling").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.col("budget") - F.col("filled")) / F.col("open")).over(Window.partitionBy()))
        .withColumn("target", F.least("ceiling", F.col("weight") * F.col("level")))
        .select("source", "source_no", "source_size", "target")
    )


def mix_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
    size: Column | None = None,
) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies.

    ``docs`` needs doc_id, text and source; ``size`` measures a document (default: words).
    Null and empty texts have size 0 and a null source is a source of its own. Documents of
    a source without any words are not taken. Rows that repeat a doc_id count as documents
    of their own. The same rows and seed always give the same copies."""
    size = word_count(F.col("text")) if size is None else size
    sizes = stored(docs.select("doc_id", "source", size.cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    found = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    found = found.select("doc_id", "size", "source_no", "source_size", "target")
    before = Window.partitionBy("source_no").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    longer = (
        found.groupBy("source_no", "size")
        .agg(F.count("*").alias("longer"))
        .withColumn("longer", F.coalesce(F.sum("longer").over(before), F.lit(0)))
    )
    offset = random.Random(seed).randrange(1 << UNIT_BITS)
    expected = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size")) * F.lit(float(1 << UNIT_BITS))), F.lit(0))
    reached = lambda place: F.shiftright(place * F.col("expected") + F.lit(offset), UNIT_BITS)
    return (
        ranked(found, ["source_no", "size"], ["doc_id"], "place")
        .join(longer, ["source_no", "size"])
        .withColumn("place", F.col("place") + F.col("longer"))
        .withColumn("expected", expected.cast("long"))
        .withColumn("copies", reached(F.col("place") + 1) - reached(F.col("place")))
        .select("doc_id", "size", "source_size", "target", "copies")
    )


def mix_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_plan`` takes it.

    Rows that share a doc_id are taken together, as often as the first of them."""
    copies = fresh_name(docs, "copies")
    plan = mix_plan(docs, **how).groupBy("doc_id").agg(F.max("copies").alias(copies))
    plan = plan.withColumnRenamed("doc_id", "mixed_id").where(F.col(copies) > 0)
    repeats = F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))
    joined = docs.join(plan, docs["doc_id"].eqNullSafe(plan["mixed_id"]))
    return joined.select(*[docs[c] for c in docs.columns], repeats.alias(fresh_name(docs, "copy"))).select(*docs.columns)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes of each one, repeats counted."""
    plan = mix_plan(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
