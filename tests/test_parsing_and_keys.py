"""Text readers, key selection and the incremental load rule, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakehold.functions import parsing as P
from lakehold.functions.parsing import (
    exact_double_sum,
    lenient_double,
    lenient_int,
    parse_iso_date,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    year_month_by_position,
)
from lakehold.operators.keys import first_arrival_rows, new_rows, orphans, upsert


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_lenient_int(spark):
    cases = {" 3 ": 3, "3.7": 3, "-3.7": -3, ".5": 0, "abc": None, "": None, "1e2": None, "3000000000": None,
             "2,000": None, "NaN": None, "+4": 4, "-.5": 0, None: None, "2147483647": 2147483647}
    got = dict(one_col(spark, list(cases)).select("s", lenient_int("s")).collect())
    assert got == cases


def test_lenient_double(spark):
    cases = {" 2.50 ": 2.5, "1e3": 1000.0, "-0.01": -0.01, "£2.50": None, "1,25": None, "2.5.1": None,
             "NaN": None, "Infinity": None, "1e400": None, "": None, None: None, ".5": 0.5}
    got = dict(one_col(spark, list(cases)).select("s", lenient_double("s")).collect())
    assert got == cases


def test_plain_texts_read_like_all_others(spark):
    # Made-up texts at the edge of what a plain cast reads.
    texts = ["7", "-0", "+3", "007", "\t3", "3\n", "2147483647", "2147483648", " 12 ", "1e2", "0000-01-01 00:00:00", "2024-2-3 1:5:0",
             "2024-02-30 10:00:00", "24-1-1 1:1:1", "2024-01-01 24:00:00", "2024-01-01 10:00:60", "2024-003-01 10:00:00", "2024-01-01 10:00:00\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    whole = {"7": 7, "-0": 0, "+3": 3, "007": 7, "2147483647": 2147483647, " 12 ": 12}
    prefix = F.regexp_extract("t", P.LENIENT_TIME, 1)
    slow = F.try_to_timestamp(prefix, F.lit("y-M-d H:m:s"))
    strict = F.when(F.col("t").rlike(P.STRICT_TIME), F.try_to_timestamp("t", F.lit("yyyy-MM-dd HH:mm:ss")))
    same = [P.parse_timestamp_lenient("t").eqNullSafe(slow), P.parse_timestamp_strict("t").eqNullSafe(strict)]
    for r in df.select("t", P.lenient_int("t").alias("n"), *[x.alias(f"same{i}") for i, x in enumerate(same)]).collect():
        assert (r.n, r.same0, r.same1) == (whole.get(r.t), True, True), r.t


def test_timestamps(spark):
    lenient = {
        "2019-2-2 1:5:0": dt.datetime(2019, 2, 2, 1, 5, 0),
        "2019-02-02 12:50:00 IST": dt.datetime(2019, 2, 2, 12, 50, 0),
        "2023-04-02 13:44:50.123": dt.datetime(2023, 4, 2, 13, 44, 50),
        "2019-02-30 00:00:00": None,
        "2019-02-02": None,
        "yesterday": None,
        "2023-01-01 24:00:00": None,
        None: None,
    }
    got = dict(one_col(spark, list(lenient)).select("s", parse_timestamp_lenient("s")).collect())
    assert got == lenient
    strict = {"2019-02-02 12:50:00": dt.datetime(2019, 2, 2, 12, 50), "2019-2-2 1:5:0": None,
              "2019-02-02 12:50:00 IST": None, "2019-02-30 00:00:00": None}
    got = dict(one_col(spark, list(strict)).select("s", parse_timestamp_strict("s")).collect())
    assert got == strict


def test_dates_and_slicing(spark):
    df = one_col(spark, ["2005-03-04", "2005/03/04", "2005-02-30", "20", None], "Date")
    year, month = year_month_by_position("Date")
    got = {r[0]: tuple(r[1:]) for r in df.select("Date", parse_iso_date("Date"), year, month).collect()}
    assert got["2005-03-04"] == (dt.date(2005, 3, 4), 2005, 3)
    assert got["2005/03/04"] == (None, 2005, 3)
    assert got["2005-02-30"] == (None, 2005, 2)
    assert got["20"] == (None, None, None)
    assert got[None] == (None, None, None)


def test_exact_sum_is_order_free(spark):
    values = [0.1] * 10 + [0.2, 1e-7, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    a = df.agg(exact_double_sum("x")).collect()[0][0]
    b = df.repartition(5).orderBy(F.rand(1)).agg(exact_double_sum("x")).collect()[0][0]
    assert a == b == 1.2000001
    assert spark.createDataFrame([(None,)], "x double").agg(exact_double_sum("x")).collect()[0][0] is None
    huge = spark.createDataFrame([(1e300,), (1.0,)], "x double").agg(exact_double_sum("x")).collect()[0][0]
    assert huge == 1e300


@pytest.mark.parametrize(
    "target, expected_sql",
    [(["1"], ["2"]), (["1", None], []), ([], ["1", "2", None])],
)
def test_not_in_semantics(spark, target, expected_sql):
    source = one_col(spark, ["1", "2", None], "k")
    tgt = spark.createDataFrame([(v,) for v in target], "k string")
    sql = sorted(r[0] or "" for r in new_rows(source, tgt, "k", nulls="sql").collect())
    assert sql == sorted(v or "" for v in expected_sql)
    anti = sorted(r[0] or "" for r in new_rows(source, tgt, "k", nulls="anti").collect())
    expected_anti = [v for v in ["1", "2", None] if v is None or v not in target]
    assert anti == sorted(v or "" for v in expected_anti)


def test_orphans(spark):
    child = one_col(spark, ["a", "b", None, "b"], "k")
    parent = one_col(spark, ["a", None], "p")
    assert sorted(r[0] for r in orphans(child, "k", parent, "p").collect()) == ["b", "b"]


def _per_run_brute_force(rows):
    """The load rule run by run, as the plain definition: rows are (key, arrival, tag)."""
    loaded, known, first = [], set(), True
    for arrival in sorted({r[1] for r in rows}):
        run = [r for r in rows if r[1] == arrival]
        if first:
            new = run
        else:
            new = [r for r in run if r[0] is not None and r[0] not in known]
        loaded += new
        known |= {r[0] for r in new if r[0] is not None}
        first = False
    return sorted(loaded, key=repr)


def test_first_arrival_rule_matches_runs(spark):
    # Made-up rows: keys spread over several arrivals, NULL keys, and exact repeats.
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        key = None if rnd.random() < 0.08 else f"T{rnd.randint(1, 60)}"
        arrival = base + dt.timedelta(days=rnd.randint(0, 9))
        rows.append((key, arrival, f"line{i % 37}"))
    rows += rows[:20]
    expected = _per_run_brute_force(rows)
    df = spark.createDataFrame(rows, "k string, arrival timestamp, tag string")
    # Whole history as one batch.
    got = first_arrival_rows(df, "k", "arrival").collect()
    assert sorted(map(tuple, got), key=repr) == expected
    # Two batches: the second sees the keys the first loaded.
    cut = base + dt.timedelta(days=4)
    first = first_arrival_rows(df.filter(F.col("arrival") <= cut), "k", "arrival")
    first_rows = first.collect()
    second = first_arrival_rows(df.filter(F.col("arrival") > cut), "k", "arrival", known_keys=spark.createDataFrame(first_rows, df.schema))
    assert sorted(map(tuple, first_rows + second.collect()), key=repr) == expected


def test_upsert_replaces_whole_transactions(spark):
    t0, t1, t2 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    target = spark.createDataFrame(
        [("A", "x", t0), ("A", "y", t0), ("B", "z", t0), (None, "n", t0)], "k string, v string, ts timestamp"
    )
    source = spark.createDataFrame(
        [("A", "x2", t1), ("A", "x3", t2), ("A", "x3", t2), ("C", "c", t1), (None, "m", t1)], "k string, v string, ts timestamp"
    )
    once = upsert(target, source, "k", "ts")
    got = sorted((r.k or "", r.v) for r in once.collect())
    assert got == [("", "m"), ("", "n"), ("A", "x3"), ("A", "x3"), ("B", "z"), ("C", "c")]
    twice = upsert(spark.createDataFrame(once.collect(), once.schema).filter(F.col("v") != "m"), source, "k", "ts")
    assert sorted((r.k or "", r.v) for r in twice.collect()) == got


def test_both_anti_join_paths_agree(spark):
    from lakehold.operators.keys import anti_join_keys

    left = spark.createDataFrame([(f"k{i % 50}", i) for i in range(200)], "k string, v int")
    right = spark.createDataFrame([(f"k{i}",) for i in range(0, 100, 3)], "_tk string")
    small = sorted(map(tuple, anti_join_keys(left, "k", right, limit=10_000).collect()))
    large = sorted(map(tuple, anti_join_keys(left, "k", right, limit=1).collect()))
    want = sorted((k, v) for k, v in ((f"k{i % 50}", i) for i in range(200)) if int(k[1:]) % 3 != 0)
    assert small == large == want


def test_spread_only_widens_narrow_inputs(spark):
    from lakehold.session import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores * 2)
    assert spread(wide) is wide
    nearly = spark.range(100).repartition(cores // 2 + 1)
    assert spread(nearly) is nearly
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))
