"""Jobs over the commit logs of versioned tables (``commit_log`` in a data folder)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakehold.operators import commit_log
from lakehold.session import use_utc

# The moment time travel is asked about, and how long versions are kept.
AS_OF = datetime(2024, 6, 30, 23, 59, 59)
RETENTION = timedelta(days=7)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return commit_log.clean_history(spark.read.parquet(f"{data_dir.rstrip('/')}/commit_log.parquet"))


def commit_history_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).drop("operation_parameters")


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_log.current_versions(_history(spark, data_dir))


def version_as_of_timestamp(spark: SparkSession, data_dir: str, moment: datetime = AS_OF) -> DataFrame:
    return commit_log.version_as_of(_history(spark, data_dir), moment)


def restore_content_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_log.resolve_restores(_history(spark, data_dir))


def expired_versions(spark: SparkSession, data_dir: str, retention: timedelta = RETENTION) -> DataFrame:
    h = _history(spark, data_dir)
    return commit_log.expired_versions(h, commit_log.resolve_restores(h), retention)


def commit_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_log.monthly_activity(_history(spark, data_dir))
