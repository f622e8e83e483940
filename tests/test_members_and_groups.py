"""Member types of documents, groups of customers, and sums and changes read in parts."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakehold.functions.parsing import exact_double_sum, exact_sum_parts, merged_double_sum
from lakehold.operators.customers import match_returns
from lakehold.operators.segments import behaviour_groups, scaled_measures
from lakehold.operators.star import BrokenReference, check_reference
from lakehold.plans import prices
from lakehold.session import new_run_location
from tests.support import data_dir


def brute_members(value, path=""):
    """Paths and types below a JSON value; numbers are kept as text to tell how they are written."""
    items = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value]
    for where, v in items:
        if isinstance(v, (dict, list)):
            yield where, "object" if isinstance(v, dict) else "array"
            yield from brute_members(v, where)
        elif isinstance(v, tuple):
            yield where, v[0]
        else:
            yield where, "null" if v is None else "boolean" if isinstance(v, bool) else "string"


def brute_report(docs, known):
    found = defaultdict(set)
    for doc_id, body in docs:
        try:
            value = json.loads(body or "", parse_int=lambda t: ("integer", t), parse_float=lambda t: ("number", t))
        except ValueError:
            continue
        if isinstance(value, dict):
            for member in brute_members(value):
                found[member].add(doc_id)
    return sorted((p, t, len(ids), len(ids) / len(docs), min(ids), p in known) for (p, t), ids in found.items())


# Made-up documents: every type, deep nesting, long numbers, and numbers and quotes within texts.
MADE_UP = [
    ("d1", '{"a": 1, "b": 1.0, "c": 1e2, "d": ' + "9" * 60 + ', "e": "5 \\" 12345678901234567890", "f": null, "A": -0}'),
    ("d2", '{"a": [1, 2, 2.5, "x", {"z": true}, [[]]], "h": {"i": {"j": {"k": {"l": false}}}}, "é": {}}'),
    ("d3", '{"a": "' + "\\n" * 50_000 + '"}'),
    ("d4", "[1]"),
    ("d5", None),
    ("d6", "{broken"),
    ("d7", "{}"),
]


def customers_frame(spark, rows):
    return spark.createDataFrame(rows, "customer string, recency_days double, transactions long, total_spend double")


def test_behaviour_groups_are_tight_and_numbered_by_spend(spark):
    centres = [(1, 200, 9e4), (300, 1, 10), (2, 2, 30), (200, 90, 5e3), (30, 10, -5)]
    rows = [(f"c{g}-{i}", d * (1 + i / 99), n + i % 2, s * (1 + i / 99)) for g, (d, n, s) in enumerate(centres) for i in range(30)]
    customers = customers_frame(spark, rows)
    got = behaviour_groups(customers).collect()
    groups = defaultdict(set)
    for r in got:
        groups[r.customer.split("-")[0]].add(r.group_no)
    assert groups == {"c0": {1}, "c3": {2}, "c2": {3}, "c1": {4}, "c4": {5}}
    assert len(got) == len(rows)


def test_few_distinct_customers_form_their_own_groups(spark):
    rows = [("a", 1.0, 3, 5.0), ("b", 1.0, 3, 5.0), ("c", 1.0, 3, 50.0)]
    assert {r.customer: r.group_no for r in behaviour_groups(customers_frame(spark, rows)).collect()} == {"a": 2, "b": 2, "c": 1}
    assert [r.point[:2] for r in scaled_measures(customers_frame(spark, rows)).collect()] == [[0.0, 0.0]] * 3
    assert behaviour_groups(customers_frame(spark, [])).count() == 0


def test_returns_take_the_latest_purchase(spark):
    day = datetime(2024, 5, 1)
    rows = [
        (" 7", "t1", day, "i", 2, 1.0), ("7", "t2", day, "i", 2, 9.0), ("7", "t2", day, "i", 2, None), ("7", "t3", day + timedelta(9), "i", 1, 1.0),
        ("7", "r1", day + timedelta(2.5), "i", -9, 1.0), ("7", "r1", day + timedelta(2.5), "i", -9, 1.0), ("7", "r2", day, "i", -1, 1.0),
        ("7", "r3", day - timedelta(1), "i", -1, 1.0), ("7", "r4", None, "i", -1, 1.0), ("Unknown", "r5", day, "i", -1, 1.0), ("7", "r6", day, "I", -1, 1.0),
    ]
    schema = "UserId string, TransactionId string, TransactionTime timestamp, ItemCode string, NumberOfItemsPurchased int, CostPerItem double"
    got = [(r.TransactionId, r.outcome, r.purchase_id, r.purchase_cost, r.days_kept) for r in match_returns(spark.createDataFrame(rows, schema)).collect()]
    none = (None, None, None)
    assert sorted(got) == [
        ("r1", "matched", "t2", 9.0, 2), ("r1", "matched", "t2", 9.0, 2), ("r2", "matched", "t2", 9.0, 0),
        ("r3", "no_purchase", *none), ("r4", "unclear", *none), ("r5", "unclear", *none), ("r6", "no_purchase", *none),
    ]


@pytest.mark.parametrize("values", [[0.1, 0.2, 0.3, 1e15, -1e15], [1e300, 1.0, 2.0], [9e27] * 20, [None, None], [1e-12, 5.0]])
def test_merged_sums_equal_direct_ones(spark, values):
    rows = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)], "g int, x double")
    merged = rows.groupBy("g").agg(exact_sum_parts("x").alias("p")).agg(merged_double_sum("p")).collect()[0][0]
    assert merged == pytest.approx(rows.agg(exact_double_sum("x")).collect()[0][0])


def test_changes_after_a_load_are_read_on_their_own(spark):
    path = f"{new_run_location(spark, 'changes_test')}/changes"
    prices.store_quote_changes(prices.landed_quotes(spark, data_dir("odd")), path)
    every = prices.quote_changes_after(spark, path)
    load = every.agg(F.percentile_approx("loaded_at", 0.5)).collect()[0][0]
    later = prices.quote_changes_after(spark, path, load)
    assert sorted(map(str, later.collect())) == sorted(map(str, every.filter(F.col("loaded_at") > F.lit(load)).collect()))
    assert 0 < later.count() < every.count()


def test_facts_without_exactly_one_dimension_row_are_refused(spark):
    facts = spark.createDataFrame([("a",), ("b",)], "k string")
    check_reference(facts, spark.createDataFrame([("a",), ("b",), ("c",)], "k string"), "k")
    for keys in (["a"], ["a", "b", "b"]):
        with pytest.raises(BrokenReference):
            check_reference(facts, spark.createDataFrame([(k,) for k in keys], "k string"), "k")
