"""Laws for the jobs whose result is not fixed row by row: samples, approximations,
inventories, exports, file listings and suites, checked on the regular data set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakehold.operators.prices import type_prices
from lakehold.plans import governance, medallion, prices, reports
from lakehold.plans.reference_sql import GOLD_CUSTOMER_METRICS_SQL, SILVER_CLEAN_FULL_SQL, STOCK_INGEST_PARTITIONED_SQL
from tests.support import data_dir, duck


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.01")


def test_sample_is_bounded_and_contained(spark, sf):
    sample = prices.create_sample_table(spark, sf, n=1000)
    source = type_prices(prices.raw_prices(spark, sf))
    assert sample.count() == min(1000, source.count())
    assert sample.schema == source.schema
    assert sample.exceptAll(source).count() == 0


def test_undone_delete_leaves_one_expired_snapshot(spark, sf):
    assert [(r.version, r.snapshot) for r in prices.expired_price_snapshots(spark, sf).collect()] == [(1, 1)]


def test_approx_distinct_within_five_percent(spark, sf):
    approx = {r.Country: r.distinct_items for r in reports.approx_distinct_items_by_country(spark, sf).collect()}
    exact = {
        r.Country: r.n
        for r in medallion.silver_frame(spark, sf).groupBy("Country").agg(F.count_distinct("ItemCode").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for country, n in exact.items():
        assert (approx[country] == 0) == (n == 0)
        assert abs(approx[country] - n) <= 0.05 * n


def test_percentiles_are_acceptable_values(spark, sf):
    got = {r.Country: (r.p50, r.p90, r.p99) for r in reports.approx_line_total_percentiles(spark, sf).collect()}
    con = duck(sf)
    totals = con.sql(
        f"SELECT Country, CAST(NumberOfItemsPurchased AS DOUBLE) * CostPerItem AS t FROM ({SILVER_CLEAN_FULL_SQL}) s "
        "WHERE NumberOfItemsPurchased IS NOT NULL AND CostPerItem IS NOT NULL"
    ).fetchall()
    groups: dict = {}
    for country, t in totals:
        groups.setdefault(country, []).append(t)
    assert set(got) == set(groups)
    for country, values in groups.items():
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[country]):
            assert v in values
            assert sum(x <= v for x in values) / n >= q - 0.01
            assert sum(x < v for x in values) / n <= q + 0.01


def test_inventory_counts_match_tables(spark, sf):
    inv = governance.table_inventory(spark, sf).collect()
    by_table = {}
    for r in inv:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == set(governance.DATASET_TABLES)
    for name, rows in by_table.items():
        table = spark.read.parquet(f"{sf}/{name}.parquet")
        assert {r.row_count for r in rows} == {table.count()}
        assert [r.column_name for r in sorted(rows, key=lambda r: r.position)] == table.columns
    types = {(r.table_name, r.column_name): r.data_type for r in inv}
    assert types[("transaction_lines", "arrival_ts")] == "timestamp"
    assert types[("commit_log", "version")] == "bigint"
    assert types[("commit_log", "is_blind_append")] == "boolean"
    assert types[("price_quotes", "AdjClose")] == "string"


def test_csv_export_reads_back_to_gold(spark, sf):
    exported = reports.csv_export_gold(spark, sf).collect()
    gold = duck(sf).sql(GOLD_CUSTOMER_METRICS_SQL).fetchall()
    assert len(exported) == len(gold)
    back = {}
    for r in exported:
        assert r.UserId not in back
        back[r.UserId] = r

    def same_double(text, value):
        if value is None:
            return text is None
        return float(text) == pytest.approx(value, rel=1e-12)

    for user, spend, avg, items, distinct in gold:
        r = back[user]
        assert same_double(r.total_spend, spend)
        assert same_double(r.avg_spend_per_transaction, avg)
        assert (None if r.total_items_purchased is None else int(r.total_items_purchased)) == items
        assert int(r.distinct_items_purchased) == distinct
    assert "" in back and None in back


def test_table_files_cover_the_current_version(spark, sf):
    files = prices.table_files(spark, sf).collect()
    after_delete = duck(sf).sql(
        f"SELECT count(*) FROM ({STOCK_INGEST_PARTITIONED_SQL}) t WHERE NOT coalesce(Date < '2010-02-01', false)"
    ).fetchall()[0][0]
    assert sum(r.num_rows for r in files) == after_delete
    assert len({r.file_path for r in files}) == len(files)


def test_price_suite_outcomes(spark, sf):
    res = {r.expectation_id: r for r in prices.price_suite_validation(spark, sf).collect()}
    con = duck(sf)
    typed = f"({STOCK_INGEST_PARTITIONED_SQL}) t"
    min_close, min_volume, min_low, null_dates, bad_months = con.sql(
        f"SELECT min(Close), min(Volume), min(Low), count(*) FILTER (WHERE Date IS NULL), "
        f"count(*) FILTER (WHERE Month IS NOT NULL AND Month NOT BETWEEN 1 AND 12) FROM {typed}"
    ).fetchall()[0]
    assert res[10].success is True and res[70].success is True and res[80].success is True
    assert res[20].observed_value == min_close and res[20].success is (min_close is not None and min_close >= 0)
    assert res[50].observed_value == min_volume
    assert res[60].success is (min_low is not None and 0 <= min_low <= 1_000_000)
    assert (res[30].failing_rows, res[40].failing_rows) == (bad_months, null_dates)
    assert res[260].error == "bad_kwargs" and res[260].success is None


def test_transaction_suites_outcomes(spark, sf):
    res = {r.expectation_id: r for r in governance.transaction_suites_validation(spark, sf).collect()}
    assert res[120].success is False and res[120].failing_rows > 0
    assert res[170].success is True
    assert res[190].failing_rows == 1
    assert all(r.error is None for r in res.values())


def test_pass_rates_cover_every_run(spark, sf):
    rates = {r.expectation_id: r for r in governance.validation_pass_rates(spark, sf).collect()}
    specs = spark.read.parquet(f"{sf}/expectation_specs.parquet")
    suites = {r.expectation_id: r.suite_name for r in specs.collect()}
    for eid, r in rates.items():
        assert r.runs == (2 if suites[eid] == "price_suite" else 1)
        assert 0.0 <= r.pass_rate <= 1.0 and r.passes + r.failures <= r.runs
        assert r.first_run <= r.last_run
    assert set(rates) == {e for e, s in suites.items() if s != "starter_suite"}


def test_adhoc_sql_takes_named_arguments(spark, sf):
    got = governance.adhoc_sql(
        spark, sf, "SELECT count(*) AS quotes FROM price_quotes WHERE Symbol = :symbol", symbol="no such symbol"
    ).collect()
    assert got[0].quotes == 0
    months = {r.month for r in governance.adhoc_sql(spark, sf).collect()}
    dated = {"transaction_lines": "arrival_ts", "price_quotes": "try_to_date(Date)", "commit_log": "commit_ts"}
    want = set()
    for table, day in dated.items():
        found = spark.read.parquet(f"{sf}/{table}.parquet").selectExpr(f"CAST(trunc({day}, 'MM') AS DATE) AS month")
        want |= {r.month for r in found.distinct().collect()}
    assert months == want
