"""A star schema of sales: dimensions with one clean name each, and facts that refer to them.

A dimension's key is a hash of the value it stands for. Facts therefore get their keys while
they are read, without a join with the dimensions, and a value keeps its key in every rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.functions.parsing import line_total
from lakehold.operators.transactions import canonical_country, known_customer

#: The key of the row that stands for a missing value.
NO_VALUE = "none"
DIMENSIONS = ("item", "country", "customer")


class BrokenReference(ValueError):
    """Facts don't have exactly one row in a dimension."""


def dimension_key(value: Column) -> Column:
    return F.coalesce(F.md5(value), F.lit(NO_VALUE))


def item_dimension(silver: DataFrame) -> DataFrame:
    """Each ItemCode with the description on most of its lines; of equals, the least. The
    missing code has no name."""
    texts = silver.groupBy("ItemCode", F.when(F.col("ItemCode").isNotNull(), F.col("ItemDescription")).alias("text"))
    order = F.struct(F.col("text").isNull(), -F.col("lines"), F.col("text"))
    names = texts.agg(F.count(F.lit(1)).alias("lines")).groupBy("ItemCode").agg(F.min_by("text", order).alias("item_name"))
    return with_missing(names, "ItemCode", "item_key")


def country_dimension(silver: DataFrame) -> DataFrame:
    """Each country once, however it is spelled."""
    return with_missing(silver.select(canonical_country().alias("country")).distinct(), "country", "country_key")


def customer_dimension(silver: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each customer with the segment of the latest profile (``user_id``, ``segment``), if any."""
    customers = silver.select(known_customer().alias("customer")).distinct()
    segments = profiles.select(F.col("user_id").alias("customer"), "segment")
    return with_missing(customers.join(segments, "customer", "left"), "customer", "customer_key")


def with_missing(values: DataFrame, column: str, key: str) -> DataFrame:
    """Give each value its key, and add one row for the missing value."""
    present = values.filter(F.col(column).isNotNull()).select(dimension_key(F.col(column)).alias(key), "*")
    missing = values.sparkSession.range(1).select(F.lit(NO_VALUE).alias(key))
    return present.unionByName(missing, allowMissingColumns=True)


def sales_facts(silver: DataFrame) -> DataFrame:
    """One fact per line, with the keys of its dimensions instead of names."""
    return silver.select(
        "TransactionId",
        "TransactionTime",
        dimension_key(F.col("ItemCode")).alias("item_key"),
        dimension_key(canonical_country()).alias("country_key"),
        dimension_key(known_customer()).alias("customer_key"),
        F.col("NumberOfItemsPurchased").alias("quantity"),
        line_total("NumberOfItemsPurchased", "CostPerItem").alias("line_total"),
    )


def check_reference(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raise :class:`BrokenReference` unless each fact has exactly one row in the dimension."""
    rows = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    broken = facts.select(key).distinct().join(rows, key, "left").filter(F.coalesce("rows", F.lit(0)) != 1)
    first = broken.take(1)
    if first:
        raise BrokenReference(f"{key} {first[0][key]} has {first[0]['rows'] or 0} rows in its dimension")
