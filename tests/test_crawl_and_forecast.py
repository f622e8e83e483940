"""Data sets found in a landing folder, and the forecast of demand."""

from __future__ import annotations

import random
from datetime import date, timedelta

from lakehold.operators.demand import forecast_demand
from lakehold.session import new_run_location
from lakehold.sources.crawl import crawl
from lakehold.sources.files import write_csv

# Made-up rows. Each column is named for the type that fits it.
TEXTS = {
    "bigint": [" 7 ", "-12", None, "9223372036854775807"],
    "double": ["1", "2.5", "1e3", ""],
    "date": ["2024-02-29", None, " 2024-01-01", None],
    "timestamp": ["2024-02-29 10:00:00", None, None, None],
    "string": ["2023-02-29", "2024-01-01", None, None],
    "huge": ["9223372036854775808", "1", None, None],
    "mixed": ["2024-01-01", "2024-01-01 10:00:00", None, None],
    "lines": ["one\ntwo", 'a "b", c', None, None],
    "empty": ["", None, "  ", None],
}
TYPES = {c: {"huge": "double", "mixed": "string", "lines": "string", "empty": "string"}.get(c, c) for c in TEXTS}


def test_crawl_finds_data_sets_and_makes_them_tables(spark):
    root = new_run_location(spark, "crawl_test")
    rows = spark.createDataFrame(list(zip(*TEXTS.values())), ", ".join(f"{c} string" for c in TEXTS))
    for day in ("2024-01-01", "2024-01-02"):
        write_csv(rows.coalesce(1), f"{root}/landing/sales/{day}")
    spark.range(5).selectExpr("id", "cast(id as decimal(9,2)) price").write.parquet(f"{root}/landing/items/part")
    (spark.range(1).selectExpr("'x' value")).write.text(f"{root}/landing/notes")
    for _ in range(2):
        got = crawl(spark, f"{root}/landing", "crawl_test", f"{root}/catalog").collect()
        want = [("items", "parquet", 1, "id", "bigint", 5), ("items", "parquet", 2, "price", "decimal(9,2)", 5)]
        assert sorted(map(tuple, got)) == want + [("sales", "csv", i, c, t, 8) for i, (c, t) in enumerate(TYPES.items(), 1)]
    sales = spark.table("crawl_test.sales")
    assert dict(sales.dtypes) == TYPES
    assert sorted(r[0] for r in sales.select("bigint").dropna().collect()) == [-12, -12, 7, 7, 2**63 - 1, 2**63 - 1]
    assert sales.where("lines = 'one\ntwo'").count() == 2
    assert spark.table("crawl_test.items").count() == 5


def test_forecast_learns_from_the_past_only_and_beats_the_naive_one(spark):
    start = date(2024, 12, 2)
    rng = random.Random(5)
    weeks = [(f"i{i}", start + timedelta(weeks=w), rng.randint(0, 20 * i)) for i in range(1, 30) for w in range(-60, 4)]
    weeks += [("old", start - timedelta(weeks=90), 5), ("new", start, 50)]
    schema = "ItemCode string, week date, units long"
    rows = forecast_demand(spark.createDataFrame(weeks, schema), start).collect()
    assert len(rows) == 30 * 4 and {r.week_start for r in rows} == {start + timedelta(weeks=w) for w in range(4)}
    sold = {(i, w): n for i, w, n in weeks}
    assert all(r.actual == sold.get((r.ItemCode, r.week_start), 0) and r.forecast >= 0 for r in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) < sum((r.naive - r.actual) ** 2 for r in rows)
    before = [w for w in weeks if w[1] < start]
    again = {(r.ItemCode, r.week_start): r.forecast for r in forecast_demand(spark.createDataFrame(before, schema), start).collect()}
    assert all(abs(again[r.ItemCode, r.week_start] - r.forecast) < 1e-6 for r in rows)


def test_forecast_without_a_past_to_learn_from_is_the_naive_one(spark):
    start = date(2024, 12, 2)
    weekly = spark.createDataFrame([("a", start - timedelta(weeks=1), 8)], "ItemCode string, week date, units long")
    assert [(r.forecast, r.naive) for r in forecast_demand(weekly, start).collect()] == [(2.0, 2.0)] * 4
    assert forecast_demand(weekly.limit(0), start).count() == 0
