"""Remove boilerplate lines: lines that many sites share.

A line's spread is the number of distinct sites that show it. HyperLogLog sketches of the
sites, one per line hash, are merged by an ordinary aggregation, so a line that stands in a
third of all documents costs one small sketch per task. Sketches only estimate: lines near
the threshold get an exact distinct count before the decision. The first document (smallest
doc_id) with a boilerplate line keeps it, so no content leaves the corpus altogether.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import fresh_name, stored, table


def line_key(line: Column) -> Column:
    """A line without surrounding white space, as a hash; null for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(shown: DataFrame, min_sites: int, margin: float = 0.25, sketch_bits: int = 10) -> DataFrame:
    """Lines on at least ``min_sites`` sites, from ``shown`` (line, site, doc_id):
    the line hash and ``keeper``, the smallest doc_id that shows it.

    Lines whose estimate lies within ``margin`` of the threshold, several times the error of
    a sketch with ``2**sketch_bits`` registers, are counted exactly."""
    spread = shown.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites"), F.min("doc_id").alias("keeper")
    )
    spread = stored(spread.where(F.col("sites") >= min_sites * (1 - margin)), "spread")
    clear = F.col("sites") > min_sites * (1 + margin)
    near = shown.join(spread.where(~clear).select("line"), "line", "left_semi")
    near = near.groupBy("line").agg(F.count_distinct("site").alias("exact")).where(F.col("exact") >= min_sites)
    return spread.where(clear).select("line", "keeper").unionByName(
        spread.where(~clear).join(near, "line").select("line", "keeper")
    )


def drop_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source", removed: str | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share.

    All columns stay; ``text`` loses the lines, and ``n_chars``, if present, is brought up to
    date. ``removed`` names a further column with the number of lines that went. A null text
    stays null; blank lines stay; a null site is a site of its own; rows that repeat a
    doc_id lose the same lines. A document of boilerplate alone ends as an empty text."""
    lines = F.split(F.col("text"), "\n")
    shown = stored(
        docs.select(
            F.col("doc_id"),
            F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")).alias("site"),
            F.explode(F.array_distinct(F.transform(lines, line_key))).alias("line"),
        ).where("line is not null"),
        "lines",
    )
    common = boilerplate_lines(shown, min_sites)
    gone, owner, left = (fresh_name(docs, n) for n in ("gone", "owner", "lines_left"))
    losses = (
        shown.join(common, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias(owner))
        .agg(F.collect_set("line").alias(gone))
    )
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(F.col(gone), line_key(x)), F.lit(False)))
    out = docs.join(losses, docs["doc_id"].eqNullSafe(losses[owner]), "left")
    out = out.withColumn(left, F.when(F.col(gone).isNotNull(), kept))
    count = F.coalesce(F.size(lines) - F.when(F.col(left).isNotNull(), F.size(left)), F.lit(0)).cast("long")
    text = F.when(F.col(left).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    changed = {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col(left).isNull(), F.col("n_chars")).otherwise(F.length(text).cast("long")).alias("n_chars")
    extra = [count.alias(removed)] if removed else []
    return out.select(*[changed.get(c, docs[c]) for c in docs.columns if c != removed], *extra)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return drop_boilerplate(docs, min_sites=10, removed="n_removed")
