"""The full-refresh medallion pipeline: landed rows → bronze → silver → gold.

Each layer is a stored Parquet table and the only boundary between stages: a stage reads
the table the previous stage wrote, so a failed stage stops the run and a rerun from the
start rebuilds the same tables. Row counts for the audit are taken with
``DataFrame.observe`` during the writes, not by extra passes over the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.operators.transactions import (
    CSV_COLUMNS,
    clean_transactions,
    customer_metrics,
)
from lakehold.session import new_run_location, spread, use_utc
from lakehold.sources.files import read_landed_csv, write_table

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("input_location", T.StringType(), True),
        T.StructField("output_location", T.StringType(), True),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
    ]
)


@dataclass
class StageResult:
    stage: str
    input_location: str
    output_location: str
    rows_read: int
    rows_written: int


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed transaction rows as a table (``transaction_lines``) in ``data_dir``,
    spread over the session's cores when the table is a single small file."""
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/transaction_lines.parquet"))


def load_bronze(landed: DataFrame, bronze_path: str) -> StageResult:
    """Bronze: the landed rows unchanged, replacing the table's previous contents."""
    obs = Observation("bronze")
    write_table(landed.observe(obs, F.count(F.lit(1)).alias("n")), bronze_path)
    stored = landed.sparkSession.read.schema(landed.schema).parquet(bronze_path).count()
    return StageResult("bronze", "", bronze_path, int(obs.get.get("n") or 0), stored)


def load_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> StageResult:
    """Silver: every bronze row cleaned and typed (see ``clean_transactions``)."""
    use_utc(spark)
    obs = Observation("silver")
    silver = clean_transactions(spark.read.parquet(bronze_path).observe(obs, F.count(F.lit(1)).alias("n")))
    write_table(silver, silver_path)
    stored = spark.read.schema(silver.schema).parquet(silver_path).count()
    return StageResult("silver", bronze_path, silver_path, int(obs.get.get("n") or 0), stored)


def load_gold(spark: SparkSession, silver_path: str, gold_path: str) -> StageResult:
    """Gold: customer metrics rebuilt in full from silver."""
    read_obs, write_obs = Observation("gold_in"), Observation("gold_out")
    silver = spark.read.parquet(silver_path).observe(read_obs, F.count(F.lit(1)).alias("n"))
    gold = customer_metrics(silver).observe(write_obs, F.count(F.lit(1)).alias("n"))
    write_table(gold, gold_path)
    return StageResult(
        "gold", silver_path, gold_path, int(read_obs.get.get("n", 0)), int(write_obs.get.get("n", 0))
    )


def run_medallion(spark: SparkSession, landed: DataFrame, source_location: str, root: str, run_id: str) -> DataFrame:
    """Bronze, silver and gold in order under ``root``; appends one audit row per stage to
    ``root/audit`` as it ends and returns this run's audit rows. An exception in a stage
    stops the run before later stages start; the finished ones keep their audit rows."""
    use_utc(spark)
    bronze, silver, gold = f"{root}/bronze/transactions", f"{root}/silver/transactions", f"{root}/gold/customers"
    stages = (
        (lambda: load_bronze(landed, bronze), source_location),
        (lambda: load_silver(spark, bronze, silver), bronze),
        (lambda: load_gold(spark, silver, gold), silver),
    )
    for load, location in stages:
        r = load()
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        row = (run_id, r.stage, location, r.output_location, r.rows_read, r.rows_written, now)
        spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/audit")
    return (
        spark.read.parquet(f"{root}/audit")
        .filter(F.col("run_id") == run_id)
        .select("stage", "input_location", "output_location", "rows_read", "rows_written")
    )


def medallion_from_landing(spark: SparkSession, landing_root: str, root: str | None = None) -> DataFrame:
    """Run the pipeline over the headered CSV files landed under ``landing_root``
    (read as text with a declared schema) and return its audit rows."""
    root = root or new_run_location(spark, "medallion")
    landed = read_landed_csv(spark, landing_root, CSV_COLUMNS)
    return run_medallion(spark, landed, landing_root, root, "run-1")


def bronze_from_landing(spark: SparkSession, landing_root: str, root: str | None = None) -> DataFrame:
    """Load the landed CSV files into bronze and return it."""
    root = root or new_run_location(spark, "bronze_load")
    bronze = f"{root}/bronze/transactions"
    landed = read_landed_csv(spark, landing_root, CSV_COLUMNS)
    load_bronze(landed, bronze)
    return spark.read.parquet(bronze)


def silver_clean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over every landed row: bronze is loaded from the landed table, then cleaned."""
    root = new_run_location(spark, "silver_clean_full")
    load_bronze(landed_rows(spark, data_dir), f"{root}/bronze")
    load_silver(spark, f"{root}/bronze", f"{root}/silver")
    return spark.read.parquet(f"{root}/silver")


def gold_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold customer metrics over every landed row, via stored bronze and silver."""
    root = new_run_location(spark, "gold_customer_metrics")
    load_bronze(landed_rows(spark, data_dir), f"{root}/bronze")
    load_silver(spark, f"{root}/bronze", f"{root}/silver")
    load_gold(spark, f"{root}/silver", f"{root}/gold")
    return spark.read.parquet(f"{root}/gold")


def silver_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of every landed row, as a plan (nothing stored), for reports."""
    use_utc(spark)
    return clean_transactions(landed_rows(spark, data_dir))


def gold_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer metrics of every landed row, as a plan (nothing stored), for reports."""
    return customer_metrics(silver_frame(spark, data_dir))
