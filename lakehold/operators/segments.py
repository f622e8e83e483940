"""Customers in groups of similar buying behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.functions.parsing import exact_double_sum, line_total
from lakehold.operators.transactions import known_customer

MEASURES = ["recency_days", "transactions", "total_spend"]


def buying_behaviour(silver: DataFrame) -> DataFrame:
    """Per customer: days since the latest purchase (up to the latest of all customers),
    transactions and spend."""
    customers = (
        silver.filter(F.col("TransactionTime").isNotNull() & F.col("TransactionId").isNotNull())
        .select(
            known_customer().alias("customer"),
            "TransactionTime",
            "TransactionId",
            line_total("NumberOfItemsPurchased", "CostPerItem").alias("total"),
        )
        .filter(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(
            F.max("TransactionTime").alias("latest"),
            F.count_distinct("TransactionId").alias("transactions"),
            F.coalesce(exact_double_sum("total"), F.lit(0.0)).alias("total_spend"),
        )
    )
    end = customers.agg(F.max("latest")).collect()[0][0]
    days = (F.unix_micros(F.lit(end).cast("timestamp")) - F.unix_micros("latest")) / 86_400_000_000
    return customers.select("customer", days.alias("recency_days"), "transactions", "total_spend")


def scaled_measures(customers: DataFrame) -> DataFrame:
    """Add ``point``: the measures as logarithms, each with mean 0 and deviation 1 over all
    customers, or 0 where all are equal."""
    logs = [F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in MEASURES]
    spread = customers.agg(*[f(x) for x in logs for f in (F.mean, F.stddev_pop, F.min, F.max)]).collect()[0]
    scaled = []
    for i, x in enumerate(logs):
        mean, deviation, least, most = spread[4 * i : 4 * i + 4]
        scaled.append((x - F.lit(mean)) / F.lit(deviation) if deviation and least != most else F.lit(0.0))
    return customers.withColumn("point", F.array(*scaled))


def behaviour_groups(customers: DataFrame, groups: int = 5, starts: int = 6) -> DataFrame:
    """Number each customer's group from 1, the group with the greatest mean spend first.

    The best of several k-means runs from different starts counts. Where there are no more
    distinct points than groups, each point is a group of its own."""
    points = scaled_measures(customers)
    if points.select("point").distinct().limit(groups + 1).count() <= groups:
        grouped = points.withColumn("label", F.col("point").cast("string"))
    else:
        vectors = points.withColumn("vector", array_to_vector("point")).persist()
        means = KMeans(featuresCol="vector", predictionCol="label", k=groups, maxIter=200, tol=1e-6)
        models = [means.setSeed(seed).fit(vectors) for seed in range(starts)]
        grouped = min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
        vectors.unpersist()
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("spend"), "label")  # one row a group
    numbers = grouped.groupBy("label").agg(F.mean("total_spend").alias("spend")).withColumn("group_no", F.row_number().over(order))
    return grouped.join(F.broadcast(numbers), "label").select("customer", *MEASURES, "group_no")
