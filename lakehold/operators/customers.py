"""Customer behaviour: who comes back, and which purchase a returned line belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.functions.parsing import exact_double_sum, line_total
from lakehold.operators.transactions import known_customer

DAY_MICROS = 86_400_000_000


def cohort_retention(silver: DataFrame) -> DataFrame:
    """How many customers of each first month bought again in each later month, and for how much.

    Lines are first added up per customer and month, so the window that finds a customer's first
    month reads at most one row a month."""
    months = (
        silver.filter(F.col("TransactionTime").isNotNull() & (F.col("NumberOfItemsPurchased") > 0))
        .select(
            known_customer().alias("customer"),
            F.trunc("TransactionTime", "month").alias("month"),
            line_total("NumberOfItemsPurchased", "CostPerItem").alias("total"),
        )
        .filter(F.col("customer").isNotNull())
        .groupBy("customer", "month")
        .agg(exact_double_sum("total").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
    )
    cohorts = months.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), exact_double_sum("revenue").alias("revenue")
    )
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))  # all are active in the first month
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def match_returns(silver: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest purchase of the item up to then.

    Purchases and returns of a customer and item are read once, in order of time, and each return
    takes the purchase last seen. Purchases are first reduced to one for each time. Returns that
    lack a customer, item or time are ``unclear`` and skip the shuffle."""
    columns = ["UserId", "TransactionId", "TransactionTime", "ItemCode", "NumberOfItemsPurchased", "CostPerItem"]
    lines = silver.select(*columns, known_customer().alias("customer"))
    clear = F.col("customer").isNotNull() & F.col("ItemCode").isNotNull() & F.col("TransactionTime").isNotNull()
    keys = ["customer", "ItemCode", "TransactionTime"]
    purchases = (
        lines.filter(clear & (F.col("NumberOfItemsPurchased") > 0))
        .groupBy(*keys)
        .agg(F.max(F.struct("TransactionId", "CostPerItem")).alias("purchase"))
        .select(*keys, F.struct("purchase.*", "TransactionTime").alias("purchase"))
    )
    returns = lines.filter(F.col("NumberOfItemsPurchased") < 0)
    events = purchases.unionByName(
        returns.filter(clear).select(*keys, F.struct(*columns).alias("returned")), allowMissingColumns=True
    )
    so_far = (
        Window.partitionBy("customer", "ItemCode")
        .orderBy("TransactionTime", F.col("returned").isNotNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = events.withColumn("purchase", F.last("purchase", ignorenulls=True).over(so_far)).filter(F.col("returned").isNotNull())
    found = F.col("purchase.TransactionTime")
    days = F.floor((F.unix_micros("returned.TransactionTime") - F.unix_micros(found)) / DAY_MICROS)
    return matched.select(
        "returned.*",
        F.when(F.col("purchase").isNull(), "no_purchase").otherwise("matched").alias("outcome"),
        F.col("purchase.TransactionId").alias("purchase_id"),
        found.alias("purchase_time"),
        F.col("purchase.CostPerItem").alias("purchase_cost"),
        days.cast("int").alias("days_kept"),
    ).unionByName(returns.filter(~clear).select(*columns, F.lit("unclear").alias("outcome")), allowMissingColumns=True)
