"""Cleaning, customer metrics, reconciliation, saved suites and versioned tables, on small
rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakehold.operators import catalog, quality, snapshots
from lakehold.operators.prices import SchemaChanged, monthly_summary, normalize_names, type_prices, write_partitioned
from lakehold.operators.transactions import (
    LANDED_COLUMNS,
    clean_transactions,
    clean_transactions_incremental,
    country_variants,
    customer_metrics,
)
from lakehold.plans.incremental import totals_differ

SCHEMA = ", ".join(f"{c} string" for c in LANDED_COLUMNS[:-1]) + ", arrival_ts timestamp"
T0 = dt.datetime(2024, 1, 2, 2, 0, 0)


def landed(spark, rows):
    """Landed rows, made up for the tests, from (UserId, TransactionId, time, item, qty,
    cost, country) tuples."""
    full = [(u, t, tt, i, "ITEM " + str(i), q, c, co, "landing/transactions/2024-01-02/batch-000.csv", T0)
            for (u, t, tt, i, q, c, co) in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_clean_marks_unknown_only_for_whole_value(spark):
    df = landed(spark, [("-1", "1", "2024-01-01 10:00:00", "1", "1", "1.00", "UK"),
                        ("-10", "1", "2024-01-01 10:00:00", "1", "1", "1.00", "UK"),
                        (None, "1", "2024-01-01 10:00:00", "1", "1", "1.00", "UK"),
                        (" 364791 ", "2", "2024-01-01 10:00:00", "1", "1", "1.00", "UK"),
                        ("364791", "3", "2024-01-01 10:00:00", "1", "1", "1.00", "UK")])
    full = [r.UserId for r in clean_transactions(df).collect()]
    assert full == ["Unknown", "-10", None, " 364791 ", "364791"]
    inc = [r.UserId for r in clean_transactions_incremental(df).collect()]
    assert inc == ["Unknown", "-10", " 364791 "]
    assert clean_transactions_incremental(df).columns == LANDED_COLUMNS[:8]


def test_mean_is_per_line_not_per_transaction(spark):
    df = landed(spark, [("7", "T1", "2024-01-01 10:00:00", "1", "1", "10.00", "UK"),
                        ("7", "T1", "2024-01-01 10:00:00", "2", "3", "10.00", "UK"),
                        ("7", "T2", "2024-01-01 10:00:00", "2", "abc", "10.00", "UK"),
                        ("8", "T3", "2024-01-01 10:00:00", None, "oops", "x", "UK")])
    gold = {r.UserId: r for r in customer_metrics(clean_transactions(df)).collect()}
    assert gold["7"].total_spend == 40.0
    assert gold["7"].avg_spend_per_transaction == 20.0
    assert gold["7"].total_items_purchased == 4
    assert gold["7"].distinct_items_purchased == 2
    assert gold["8"].total_spend is None and gold["8"].total_items_purchased is None
    assert gold["8"].distinct_items_purchased == 0


def test_reconciliation_catches_a_changed_price(spark):
    df = landed(spark, [("7", "T1", "t", "1", "2", "10.00", "UK"), ("7", "T1", "t", "2", "1", "0.50", "UK")])
    assert totals_differ(df, df).collect()[0]["success"] is True
    changed = df.withColumn("CostPerItem", F.when(F.col("ItemCode") == "2", "0.51").otherwise(F.col("CostPerItem")))
    assert totals_differ(df, changed).collect()[0]["success"] is False
    empty = df.filter(F.lit(False))
    assert totals_differ(empty, empty).collect()[0]["success"] is True
    assert totals_differ(df, empty).collect()[0]["success"] is False


def test_country_variants_ignore_case_and_edges(spark):
    # Made-up spellings, one with a leading non-breaking space.
    values = ["France", "france ", " FRANCE", "Germany", "Germany", "\u00a0Spain", "spain", None]
    df = spark.createDataFrame([(v,) for v in values], "Country string")
    got = {r.canonical: (tuple(r.variants), r.rows) for r in country_variants(df).collect()}
    assert got == {"france": ((" FRANCE", "France", "france "), 3), "spain": (("spain", "\u00a0Spain"), 2)}
    upper = {r.canonical: r.rows for r in country_variants(df.withColumn("Country", F.upper("Country"))).collect()}
    assert upper == {k: v[1] for k, v in got.items()}


# Made-up expectations for the test; one kwargs text is deliberately cut short.
SPECS = [
    {"expectation_id": 1, "suite_name": "s", "expectation_type": "expect_column_to_exist", "column_name": "close", "kwargs": '{"column": "close"}'},
    {"expectation_id": 2, "suite_name": "s", "expectation_type": "expect_column_min_to_be_between", "column_name": "close", "kwargs": '{"column": "close", "min_value": 0}'},
    {"expectation_id": 3, "suite_name": "s", "expectation_type": "expect_column_distinct_values_to_be_in_set", "column_name": "Month", "kwargs": '{"column": "Month", "value_set": [1, 2]}'},
    {"expectation_id": 4, "suite_name": "s", "expectation_type": "not_null", "column_name": "Month", "kwargs": '{"column_name": "Month"}'},
    {"expectation_id": 5, "suite_name": "s", "expectation_type": "unique", "column_name": "id", "kwargs": '{"column_name": "id"}'},
    {"expectation_id": 6, "suite_name": "s", "expectation_type": "relationships", "column_name": "id", "kwargs": '{"column_name": "id", "to": "parent", "field": "pid"}'},
    {"expectation_id": 7, "suite_name": "s", "expectation_type": "expect_column_mean_to_be_between", "column_name": "Close", "kwargs": '{"column": "Close", "min_value": 0'},
    {"expectation_id": 8, "suite_name": "s", "expectation_type": "expect_column_median_to_be_between", "column_name": "Close", "kwargs": '{"column": "Close"}'},
    {"expectation_id": 9, "suite_name": "s", "expectation_type": "expect_column_min_to_be_between", "column_name": "nope", "kwargs": '{"column": "nope", "min_value": 0}'},
]


def test_suite_outcomes(spark):
    batch = spark.createDataFrame(
        [(1, -2.0, 1), (1, 3.0, 3), (2, None, None), (None, 5.0, 2)], "id int, Close double, Month int"
    )
    parent = spark.createDataFrame([(1,), (None,)], "pid int")
    res = {r.expectation_id: r for r in quality.run_suite(batch, SPECS, {"parent": parent}).collect()}
    assert res[1].success is True
    assert (res[2].success, res[2].observed_value) == (False, -2.0)
    assert (res[3].success, res[3].failing_rows) == (False, 1)
    assert (res[4].success, res[4].failing_rows) == (False, 1)
    assert (res[5].success, res[5].failing_rows) == (False, 1)
    assert (res[6].success, res[6].failing_rows) == (False, 1)
    assert (res[7].success, res[7].error) == (None, "bad_kwargs")
    assert (res[8].success, res[8].error) == (None, "unknown_type")
    assert (res[9].success, res[9].error) == (False, "missing_column")


def test_null_minimum_fails(spark):
    batch = spark.createDataFrame([(None,)], "close double")
    assert quality.min_between(batch, "close", 0).collect()[0]["success"] is False


def test_profile_is_typed_and_covers_dates(spark):
    df = spark.createDataFrame([("2024-01-02", 1.0, dt.date(2024, 1, 2)), ("2023-05-06", 3.0, None)], "d string, x double, day date")
    p = {r.column_name: r for r in quality.profile(df).collect()}
    assert (p["x"].mean, p["x"].min_num, p["x"].max_num, p["x"].min_text) == (2.0, 1.0, 3.0, None)
    assert (p["d"].min_text, p["d"].max_text, p["d"].mean) == ("2023-05-06", "2024-01-02", None)
    assert p["day"].min_text == "2024-01-02" and p["day"].non_null == 1


def _price_rows(spark):
    # Made-up price rows: a missing date, a slash-separated date, NA and empty volumes.
    rows = [("2010-01-29", "1.0", "2.0", "0.5", "1.5", "1.5", "100", "XAAAA"),
            ("2010-02-01", "1.5", "2.5", "1.0", "2.0", "2.0", "NA", "XAAAA"),
            (None, "1.0", "1.0", "1.0", "1.0", "1.0", "5", "XAAAA"),
            ("2010/02/03", "1", "1", "1", "-1", "-1", "", "XBBBB")]
    cols = ["Date", "Open", "High", "Low", "Close", "AdjClose", "Volume", "Symbol"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_version_sequence(spark, tmp_path):
    typed = type_prices(_price_rows(spark))
    table = str(tmp_path / "prices")
    times = [dt.datetime(2024, 1, 1, 0, 0, s) for s in (1, 2, 4, 5)]
    assert snapshots.save_version(spark, typed, table, partition_by=["Year", "Month"], timestamp=times[0]) == 0
    assert snapshots.delete_where(spark, table, "Date < '2010-02-01'", timestamp=times[1]) == 1
    v1 = snapshots.read_version(spark, table, 1)
    assert sorted(r.Date or "" for r in v1.collect()) == ["", "2010-02-01", "2010/02/03"]
    assert snapshots.read_version(spark, table, 0).count() == 4
    assert snapshots.read_version(spark, table, 0).columns == typed.columns
    snapshots.restore(spark, table, version=0, commit_time=times[2])
    summary = snapshots.restore(spark, table, timestamp=dt.datetime(2024, 1, 1, 0, 0, 3), commit_time=times[3])
    assert summary["restored_from"] == 1 and summary["files_rewritten"] == 0
    h = {r.version: r for r in snapshots.history(spark, table).collect()}
    assert [h[v].operation for v in range(4)] == ["WRITE", "DELETE", "RESTORE", "RESTORE"]
    assert [h[v].num_rows for v in range(4)] == [4, 3, 4, 3]
    assert h[2].snapshot == h[0].snapshot and h[3].snapshot == h[1].snapshot
    assert snapshots.read_version(spark, table, 3).exceptAll(v1).count() == 0
    with pytest.raises(snapshots.VersionNotFound):
        snapshots.read_version(spark, table, 4)
    assert snapshots.current_version(spark, table) == 3
    assert {r.version for r in snapshots.expired_snapshots(spark, table, keep_versions=1).collect()} == {0}


def test_schema_guard_and_names(spark, tmp_path):
    typed = type_prices(_price_rows(spark))
    path = str(tmp_path / "guarded")
    write_partitioned(typed, path)
    with pytest.raises(SchemaChanged):
        write_partitioned(typed.withColumn("Source", F.lit("x")), path)
    assert "Source" not in spark.read.parquet(path).columns
    write_partitioned(typed.withColumn("Source", F.lit("x")), path, overwrite_schema=True)
    assert "Source" in spark.read.parquet(path).columns
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1, 2)], "`Adj Close` int, Adj_Close int"))


def test_monthly_open_and_close(spark):
    cols = "Date string, Open double, High double, Low double, Close double, AdjClose double, Volume int, Symbol string, Year int, Month int"
    rows = [("2024-01-02", 1.0, 5.0, 0.5, None, None, 10, "X", 2024, 1),
            ("2024-01-02", 2.0, 5.0, 0.5, 3.0, None, None, "X", 2024, 1),
            ("2024-01-02", 2.0, 5.0, 0.5, 3.0, None, None, "X", 2024, 1),
            ("2024-01-31", None, 6.0, 0.4, 7.0, None, 5, "X", 2024, 1),
            ("2024-01-31", None, 6.0, 0.4, 8.0, None, 5, "X", 2024, 1)]
    r = monthly_summary(spark.createDataFrame(rows, cols)).collect()[0]
    assert (r.trading_days, r.open, r.high, r.low, r.close, r.volume) == (2, 2.0, 6.0, 0.4, 8.0, 20)


def test_catalog_registration_and_drops(spark, tmp_path):
    typed = type_prices(_price_rows(spark))
    files = str(tmp_path / "files" / "price_daily")
    write_partitioned(typed, files)
    catalog.create_schema(spark, "unit_stock", str(tmp_path / "catalog" / "unit_stock.db"))
    catalog.create_schema(spark, "unit_stock", str(tmp_path / "catalog" / "unit_stock.db"))
    t = catalog.register_table(spark, "unit_stock.price_daily", files, partitioned=True)
    assert t.count() == 4
    sample = catalog.create_sample_table(t, "unit_stock.sample", 2)
    assert sample.count() == 2
    assert catalog.create_sample_table(t, "unit_stock.sample", 3).count() == 2
    with pytest.raises(catalog.SchemaNotEmpty):
        catalog.drop_schema(spark, "unit_stock")
    catalog.drop_table(spark, "unit_stock.price_daily")
    catalog.drop_table(spark, "unit_stock.sample")
    catalog.drop_schema(spark, "unit_stock")
    assert not catalog.schema_exists(spark, "unit_stock")
    assert spark.read.parquet(files).count() == 4
    catalog.create_schema(spark, "unit_over_data", str(tmp_path / "files"))
    with pytest.raises(catalog.SchemaNotEmpty):
        catalog.drop_schema(spark, "unit_over_data")
    assert spark.read.parquet(files).count() == 4
    catalog.create_schema(spark, "unit_empty", str(tmp_path / "catalog" / "unit_empty.db"))
    catalog.drop_schema(spark, "unit_empty")
    catalog.drop_schema(spark, "unit_empty")
    assert not catalog.schema_exists(spark, "unit_empty")


def test_history_rows_are_json(spark, tmp_path):
    table = str(tmp_path / "t")
    snapshots.save_version(spark, spark.range(3), table, parameters={"mode": "Overwrite"})
    row = snapshots.history(spark, table).collect()[0]
    assert json.loads(row.parameters) == {"mode": "Overwrite"} and row.num_rows == 3


def test_materialize_modes(spark, tmp_path):
    catalog.create_schema(spark, "unit_models", str(tmp_path / "catalog" / "unit_models.db"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert catalog.materialize(spark, first, "unit_models.m", "incremental", key="id").count() == 2
    more = spark.createDataFrame([(2, "b2"), (3, "c"), (None, "n")], "id int, v string")
    got = catalog.materialize(spark, more, "unit_models.m", "incremental", key="id")
    assert sorted((r.id or 0, r.v) for r in got.collect()) == [(0, "n"), (1, "a"), (2, "b"), (3, "c")]
    assert catalog.materialize(spark, more.filter("id is not null"), "unit_models.m", "incremental", key="id").count() == 4
    assert catalog.materialize(spark, more, "unit_models.m", "incremental", key="id", full_refresh=True).count() == 3
    assert catalog.materialize(spark, first, "unit_models.t").count() == 2
    view = catalog.materialize(spark, "SELECT id * 10 AS id10 FROM unit_models.t", "unit_models.v", "view")
    assert sorted(r.id10 for r in view.collect()) == [10, 20]


def test_no_rows_checks_and_sql_over_files(spark, tmp_path):
    from lakehold.sources.files import file_view, read_table, write_csv

    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    checks = quality.check_counts({"v_not_null": df.filter(F.col("v").isNull()), "ids_positive": df.filter(F.col("id") <= 0)})
    assert {(r.test, r.failures, r.status) for r in checks.collect()} == {("v_not_null", 1, "fail"), ("ids_positive", 0, "pass")}
    assert quality.column_exists(df, "ID") and not quality.column_exists(df, "w")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    view = file_view(spark, "unit_file_view", path)
    assert sorted((r.id, r.v) for r in view.collect()) == [("1", "a"), ("2", None)]
    df.write.parquet(str(tmp_path / "pq"))
    assert read_table(spark, str(tmp_path / "pq")).count() == 2


def test_csv_round_trip_keeps_text(spark, tmp_path):
    from lakehold.sources.files import read_raw_csv, write_csv

    # Made-up values: spaces, an empty string, a NULL, quotes, commas and non-ASCII text.
    rows = [(" 1000123 ", 1.0e7, 3), ("", 0.1 + 0.2, None), (None, None, -5), ('say "hi", ok', 2.5e-8, 0), ("NAÏVE", -0.0, 1)]
    df = spark.createDataFrame(rows, "UserId string, total_spend double, n bigint")
    path = str(tmp_path / "export")
    write_csv(df, path)
    write_csv(df, path)
    back = read_raw_csv(spark, path).collect()
    assert len(back) == len(rows)
    by_user = {r.UserId: r for r in back}
    for user, spend, n in rows:
        r = by_user[user]
        assert (None if r.total_spend is None else float(r.total_spend)) == spend
        assert (None if r.n is None else int(r.n)) == n


def test_temporary_views_are_not_schema_tables(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("unit_temp_view")
    catalog.create_schema(spark, "unit_with_view", str(tmp_path / "catalog" / "unit_with_view.db"))
    assert catalog.schema_tables(spark, "unit_with_view") == []
    assert catalog.inventory(spark, "unit_with_view").count() == 0
    catalog.drop_schema(spark, "unit_with_view")
    assert not catalog.schema_exists(spark, "unit_with_view")


def test_medallion_stops_at_a_failed_stage(spark, tmp_path, monkeypatch):
    from lakehold.plans import medallion
    from lakehold.session import path_exists

    df = landed(spark, [("7", "T1", "2024-01-01 10:00:00", "1", "2", "1.50", "UK")])
    root = str(tmp_path / "lake")
    audit = {r.stage: r for r in medallion.run_medallion(spark, df, "landing", root, "ok").collect()}
    assert [audit[s].rows_written for s in ("bronze", "silver", "gold")] == [1, 1, 1]

    def broken(*args, **kwargs):
        raise RuntimeError("silver failed")

    monkeypatch.setattr(medallion, "load_silver", broken)
    failed_root = str(tmp_path / "failed")
    with pytest.raises(RuntimeError):
        medallion.run_medallion(spark, df, "landing", failed_root, "broken")
    assert path_exists(spark, f"{failed_root}/bronze/transactions")
    assert not path_exists(spark, f"{failed_root}/gold/customers")
    assert [r.stage for r in spark.read.parquet(f"{failed_root}/audit").collect()] == ["bronze"]


def test_inventory_under_a_folder(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "lake" / "numbers"))
    spark.createDataFrame([("a", True)], "name string, flag boolean").write.parquet(str(tmp_path / "lake" / "flags.parquet"))
    got = {(r.table_name, r.column_name): (r.position, r.data_type, r.row_count)
           for r in catalog.inventory_at(spark, str(tmp_path / "lake")).collect()}
    assert got == {("numbers", "id"): (1, "bigint", 5), ("flags", "name"): (1, "string", 1), ("flags", "flag"): (2, "boolean", 1)}
