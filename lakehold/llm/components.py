"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has long columns ``a`` and ``b``. Each round links every node and its larger
    neighbours to the smallest node around it, first from the large side, then from the
    small one, until nothing changes; the number of rounds grows with the logarithm of the
    component's size. Links live in written tables, and a hot node is one group only to
    partial aggregates."""
    edges = stored(_distinct(links.where("a <> b")), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _distinct(large.where("a <> b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = stored(_distinct(small.select("a", F.col("low").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b"))).where("a <> b")), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, larger node first."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
