"""Inputs that once stopped a job or changed its result. All values are made up."""

import pytest
from pyspark.sql import functions as F

from lakehold.functions import parsing
from lakehold.operators import quality, snapshots
from lakehold.plans import incremental
from lakehold.operators.transactions import LANDED_COLUMNS
from lakehold.sources.files import read_raw_csv, write_csv


def test_junk_text_is_null(spark):
    row = spark.range(1).select(
        parsing.parse_timestamp_lenient(F.lit("1000000-1-1 1:1:1")).alias("far_year"),
        parsing.lenient_int(F.lit("12\n")).alias("int"),
        parsing.lenient_double(F.lit("12\n")).alias("double"),
        parsing.parse_timestamp_strict(F.lit("2024-01-01 10:00:00\n")).alias("time"),
    ).first()
    assert list(row) == [None] * 4


def test_small_amounts_stay_in_sums(spark):
    amounts = spark.createDataFrame([(3e-7,), (4e-7,)], "x double")
    assert amounts.select(parsing.exact_double_sum("x")).first()[0] == pytest.approx(7e-7)


def test_line_breaks_survive_csv(spark, tmp_path):
    rows = spark.createDataFrame([("a\nb", "1"), ("c", "2")], "text string, n string")
    write_csv(rows, str(tmp_path / "out"))
    assert sorted(map(tuple, read_raw_csv(spark, str(tmp_path / "out")).collect())) == [("a\nb", "1"), ("c", "2")]


def test_versioned_table_recovers(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "x"), (2, None)], "n int, part string")
    snapshots.save_version(spark, rows, path, partition_by=["part"])
    rows.write.parquet(f"{path}/data/snapshot=1")  # what a failed write leaves behind
    assert snapshots.delete_where(spark, path, "n > 0") == 1
    empty = snapshots.read_version(spark, path)
    assert empty.columns == ["n", "part"] and empty.count() == 0
    assert snapshots.save_version(spark, rows, path) == 2
    assert snapshots.read_version(spark, path).count() == 2


def test_unsuitable_expectations_do_not_stop_a_suite(spark):
    batch = spark.createDataFrame([("a",), ("2",), (None,)], "c string")
    suite = [
        {"expectation_id": 1, "expectation_type": "expect_column_min_to_be_between", "kwargs": '{"column": "c", "min_value": 1}'},
        {"expectation_id": 2, "expectation_type": "expect_column_distinct_values_to_be_in_set", "kwargs": '{"column": "c", "value_set": [2, null]}'},
    ]
    first, second = quality.run_suite(batch, suite).orderBy("expectation_id").collect()
    assert first.success and first.observed_value == 2
    assert not second.success and second.failing_rows == 1


def test_repeating_an_incremental_run_adds_nothing(spark, tmp_path):
    schema = ", ".join(f"{c} {'timestamp' if c == 'arrival_ts' else 'string'}" for c in LANDED_COLUMNS)
    values = {"TransactionId": "T1", "UserId": "7", "TransactionTime": "2024-01-01 10:00:00", "source_file": "f"}
    import datetime as dt

    row = tuple(dt.datetime(2024, 1, 2) if c == "arrival_ts" else values.get(c, "1") for c in LANDED_COLUMNS)
    landed = spark.createDataFrame([row], schema)
    bronze, silver = str(tmp_path / "b"), str(tmp_path / "s")
    batch = incremental.arrival_batches(landed, 1)[0]
    assert incremental.run_batch(spark, batch, bronze, silver).bronze_rows == 1
    again = incremental.run_batch(spark, batch, bronze, silver)
    assert (again.bronze_rows, again.silver_rows) == (0, 0)
