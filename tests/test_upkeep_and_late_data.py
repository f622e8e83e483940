"""Repeated runs, late lines, erasure and compaction, on small made-up tables."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakehold.operators import upkeep
from lakehold.operators.keys import first_contents
from lakehold.operators.prices import latest_quotes, returns_and_volatility
from lakehold.operators.transactions import LANDED_SCHEMA, spend_changes
from lakehold.operators.upkeep import compact, current_files, erase_rows, older_files, same_rows
from lakehold.plans.incremental import Batch, append_new_transactions, fold_in, late_lines, read_bronze, read_silver
from lakehold.session import make_folder, new_run_location

DAY1, DAY2, DAY3 = datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)


def landed(spark, rows):
    """Made-up landed lines from (user, transaction, item, arrival)."""
    full = [(u, t, "2024-01-01 10:00:00", i, "thing", "2", "1.5", "France", f"f{a.day}", a) for u, t, i, a in rows]
    return spark.createDataFrame(full, LANDED_SCHEMA)


LINES = [
    ("7", "t1", "a", DAY1),
    ("7", "t1", "a", DAY1),  # repeated in one landing: counts
    ("7", "t1", "a", DAY2),  # sent again: a copy
    ("7", "t1", "b", DAY2),  # late line
    ("8", None, "c", DAY2),
    ("8", None, "c", DAY3),  # sent again
    ("364791", "t2", "a", DAY3),
    (None, "t3", "a", DAY3),
]


@pytest.mark.parametrize("cuts", [[], [DAY1], [DAY1, DAY2]])
def test_late_lines_are_kept_whatever_the_batches(spark, cuts):
    root = new_run_location(spark, "late_lines_test")
    rows = landed(spark, LINES)
    batches = [Batch(rows, a, b) for a, b in zip([None, *cuts], [*cuts, None])]
    for b in batches + batches[-1:]:
        fold_in(spark, Batch(b.rows.filter(b.condition()), b.after, b.until), f"{root}/bronze", f"{root}/silver")
    got = sorted((r.UserId, r.ItemCode) for r in read_silver(spark, f"{root}/silver").collect())
    assert got == [("7", "a"), ("7", "a"), ("7", "b"), ("8", "c")]


@pytest.fixture
def no_small_tables(spark):
    """Plans as for tables too large to be broadcast unless their size was measured."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_only_repeated_contents_are_compared(spark, no_small_tables, capsys):
    # Hashes leave out NULLs, so the first two rows have the same one.
    rows = [("a", None, DAY1), (None, "a", DAY2), ("a", None, DAY2), ("b", "b", DAY2), ("b", "b", DAY2), ("c", "c", DAY3)]
    batch = spark.createDataFrame(rows, "x string, y string, arrival timestamp")
    found = first_contents(batch, ["x", "y"], "arrival")
    assert Counter(map(tuple, found.collect())) == Counter([*rows[:2], *rows[3:]])
    later = first_contents(batch, ["x", "y"], "arrival", batch.filter("x = 'b' or y = 'a'"))
    assert Counter(map(tuple, later.collect())) == Counter([rows[0], rows[5]])
    capsys.readouterr()
    found.explain()
    assert re.search("BroadcastHashJoin .*LeftAnti", capsys.readouterr().out)


def test_only_ids_with_late_lines_meet_the_landed_rows(spark, no_small_tables, capsys):
    rows = landed(spark, LINES)
    bronze = rows.filter((F.col("arrival_ts") == DAY1) | F.col("TransactionId").isin("t2", "t3"))
    found = late_lines(spark, rows, bronze)
    got = Counter((r.TransactionId, r.ItemCode, r.reason, r.first_loaded_arrival) for r in found.collect())
    assert got == Counter([("t1", "a", "resent", DAY1), ("t1", "b", "late_line", DAY1), (None, "c", "null_id", None), (None, "c", "null_id", None)])
    capsys.readouterr()
    found.explain()
    assert re.search("BroadcastHashJoin .*TransactionId.*Inner", capsys.readouterr().out)


def test_tables_are_compared_by_a_digest_of_their_texts(spark, capsys, monkeypatch):
    table = lambda *rows: spark.createDataFrame(rows, "x string, y string, n int")
    rows = [("a", None, 1), ("a", None, 1), (None, "a", None), ("", "1:a", 2)]
    assert same_rows(table(*rows), table(*reversed(rows)))
    for other in [("a", None, 1), (None, "a", 1), ("a", "", None), ("1:", "a", 2), (None, "a ", None)]:
        assert not same_rows(table(*rows), table(*rows[:2], other, rows[3]))
    assert not same_rows(table(*rows), table(*rows[1:]))
    monkeypatch.setattr(type(table(*rows)), "isEmpty", lambda compared: compared.explain())
    capsys.readouterr()
    same_rows(table(*rows), table(*rows))
    assert re.search(r"Exchange hashpartitioning\(n#\d+, _groupingexpression#\d+, \d+\)", capsys.readouterr().out)


def test_runs_go_on_from_a_compacted_table(spark):
    table = f"{new_run_location(spark, 'compaction_test')}/bronze"
    rows = landed(spark, LINES).repartition(4)
    first, later = rows.filter(F.col("arrival_ts") < DAY3), rows.filter(F.col("arrival_ts") == DAY3)
    append_new_transactions(spark, first, current_files(spark, table))
    before = current_files(spark, table)
    report = compact(spark, table).collect()[0]
    assert current_files(spark, table) != before
    assert (report.rows_before, report.rows_after, report.same_rows, report.files_after) == (2, 2, True, 1)
    assert append_new_transactions(spark, first, current_files(spark, table)) == 0
    assert append_new_transactions(spark, later, current_files(spark, table)) == 2
    assert read_bronze(spark, current_files(spark, table)).count() == 4


def stored_customers(spark, job):
    """A made-up table of this run's own, with two rows of customer 7."""
    table = f"{new_run_location(spark, job)}/t"
    rows = [(" 7 ", "t1", "a", DAY1), ("7", "t2", "a", DAY1), ("77", "t3", "a", DAY1), (None, "t4", "a", DAY1)]
    landed(spark, rows).write.mode("append").parquet(make_folder(spark, f"{table}/files"))
    return table


def test_a_second_erasure_erases_nothing(spark):
    table = stored_customers(spark, "erasure_test")
    theirs = F.trim("UserId") == "7"
    assert erase_rows(spark, table, theirs) == (4, 2, 2, 0)
    assert erase_rows(spark, table, theirs) == (2, 0, 2, 0)
    assert erase_rows(spark, table, F.lit(True)) == (2, 2, 0, 0)
    assert spark.read.parquet(current_files(spark, table)).columns == LANDED_SCHEMA.names
    assert older_files(spark, table) == []


@pytest.mark.parametrize("step", ["_switch", "remove_made"])
def test_an_interrupted_erasure_can_be_repeated(spark, monkeypatch, step):
    table = stored_customers(spark, "interrupted_erasure")
    theirs = F.trim("UserId") == "7"

    def stop(*_):
        raise OSError("the disk is gone")

    with monkeypatch.context() as patched:
        patched.setattr(upkeep, step, stop)
        with pytest.raises(OSError):
            erase_rows(spark, table, theirs)
    assert spark.read.parquet(current_files(spark, table)).count() == (4 if step == "_switch" else 2)
    assert erase_rows(spark, table, theirs)[2] == 2
    assert older_files(spark, table) == []


def test_files_of_earlier_runs_are_named_not_removed(spark):
    table = f"{new_run_location(spark, 'older_erasure')}/t"
    landed(spark, [("7", "t1", "a", DAY1), ("8", "t1", "a", DAY1)]).write.parquet(f"{table}/files")
    with pytest.raises(upkeep.OlderFilesRemain, match="/t/files'"):
        erase_rows(spark, table, F.col("UserId") == "7")
    assert [r.UserId for r in spark.read.parquet(current_files(spark, table)).collect()] == ["8"]
    assert spark.read.parquet(f"{table}/files").count() == 2


def test_latest_quotes_take_the_last_landed_row_whole(spark):
    names = ["landing_id", "Date", "Open", "High", "Low", "Close", "AdjClose", "Volume", "Symbol", "arrival_ts"]
    rows = [
        (1, "2024-01-02", "1", "1", "1", "10", "10", "5", "A", DAY1),
        (2, "2024/01/02", "1", "1", "1", "junk", "11", "5", "A", DAY2),
        (3, "2024-01/02", "1", "1", "1", "9", "9", "5", "A", DAY3),
        (4, "2024-02-30", "1", "1", "1", "9", "9", "5", "A", DAY3),
        (5, None, "1", "1", "1", "9", "9", "5", "A", DAY3),
    ]
    [q] = latest_quotes(spark.createDataFrame(rows, names)).collect()
    assert (q.trading_day, q.landing_id, q.Close, q.AdjClose, q.quotes, q.restated) == (date(2024, 1, 2), 2, None, 11.0, 2, True)


def test_returns_do_not_depend_on_the_price_level(spark):
    days = spark.range(30).select(F.lit("A").alias("Symbol"), F.date_add(F.lit(date(2024, 1, 1)), F.col("id").cast("int")).alias("trading_day"),
                                  (10 + F.col("id") % 7).cast("double").alias("AdjClose"))
    a = returns_and_volatility(days).orderBy("trading_day").collect()
    b = returns_and_volatility(days.withColumn("AdjClose", F.col("AdjClose") * 8)).orderBy("trading_day").collect()
    for c in ("daily_return", "volatility_20", "drawdown"):
        assert [r[c] for r in a] == [r[c] for r in b]
    assert [r.avg_20 is None for r in a] == [i < 19 for i in range(30)]
    assert [r.volatility_20 is None for r in a] == [i < 20 for i in range(30)]


def test_customers_before_and_after_a_correction(spark):
    schema = "UserId string, total_spend double, items long"
    before = spark.createDataFrame([("a", 1.0, 1), ("b", None, 1), (None, 3.0, 1)], schema)
    after = spark.createDataFrame([("a", 2.0, 1), ("c", 5.0, 1), (None, 3.0, 1)], schema)
    got = {(r.UserId, r.status, r.total_spend, r.previous_spend) for r in spend_changes(before, after).collect()}
    assert got == {("a", "kept", 2.0, 1.0), ("b", "gone", None, None), ("c", "new", 5.0, None), (None, "kept", 3.0, 3.0)}
