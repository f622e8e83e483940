"""Weekly demand of items, forecast from their own sales history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS_AHEAD = 4
# The past weeks whose mean units the forecast is made of. The first is the naive forecast.
SPANS = (4, 13, 26, 52)


def weekly_units(silver: DataFrame) -> DataFrame:
    """Units sold per item and week (from Monday, UTC); returns don't count."""
    sold = silver.filter(F.col("ItemCode").isNotNull() & F.col("TransactionTime").isNotNull() & (F.col("NumberOfItemsPurchased") > 0))
    week = F.to_date(F.date_trunc("week", "TransactionTime")).alias("week")
    return sold.groupBy("ItemCode", week).agg(F.sum(F.col("NumberOfItemsPurchased").cast("bigint")).alias("units"))


def history_at(weekly: DataFrame, starts: list[date]) -> DataFrame:
    """For each of the Mondays ``starts`` and each item sold before it: the item's mean units over
    the spans before, and one row for each week ahead with its ``actual`` units."""
    back = F.floor(F.datediff("start", "week") / 7)  # 1 for the week before, 0 for the first one ahead
    means = [
        (F.coalesce(F.sum(F.when(back.between(1, n), F.col("units"))), F.lit(0)) / n).alias(f"mean_{n}") for n in SPANS
    ]
    ahead = [F.coalesce(F.sum(F.when(back == -w, F.col("units"))), F.lit(0)) for w in range(WEEKS_AHEAD)]
    return (
        weekly.withColumn("start", F.explode(F.array(*map(F.lit, starts))))
        .filter(back > -WEEKS_AHEAD)
        .groupBy("ItemCode", "start")
        .agg(*means, F.array(*ahead).alias("ahead"), F.bool_or(back > 0).alias("sold_before"))
        .filter("sold_before")
        .select("ItemCode", "start", *[f"mean_{n}" for n in SPANS], F.posexplode("ahead").alias("weeks_on", "actual"))
    )


def forecast_demand(weekly: DataFrame, start: date, lessons: int = 12) -> DataFrame:
    """Expected units of each item in each of the four weeks from the Monday ``start`` on, beside
    what did sell and the mean of the four weeks before (``naive``).

    A linear model learns from the same view of ``lessons`` earlier four-week stretches how much
    each span of the past tells. All of those end before ``start``; without sales in them the
    naive forecast stands."""
    past = [start - timedelta(weeks=WEEKS_AHEAD * n) for n in range(1, lessons + 1)]
    columns = VectorAssembler(inputCols=[f"mean_{n}" for n in SPANS], outputCol="past")
    known = columns.transform(history_at(weekly.filter(F.col("week") < F.lit(start)), past)).persist()
    wanted = columns.transform(history_at(weekly, [start]))
    if known.isEmpty():
        expected = wanted.withColumn("expected", F.col(f"mean_{SPANS[0]}"))
    else:
        model = LinearRegression(featuresCol="past", labelCol="actual", predictionCol="expected", regParam=0.01).fit(known)
        expected = model.transform(wanted)
    known.unpersist()
    return expected.select(
        "ItemCode",
        F.date_add("start", F.col("weeks_on") * 7).alias("week_start"),
        F.greatest("expected", F.lit(0.0)).alias("forecast"),
        "actual",
        F.col(f"mean_{SPANS[0]}").alias("naive"),
    )
