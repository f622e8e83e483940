"""Items bought together, snapshot cleanup, inferred price files and the tested build of gold."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from itertools import combinations
import random

import pytest

from lakehold.functions.parsing import parse_timestamp_lenient
from lakehold.operators import snapshots
from lakehold.operators.baskets import bought_together
from lakehold.operators.transactions import LANDED_SCHEMA
from lakehold.plans import incremental, prices
from lakehold.session import make_folder, new_run_location


@pytest.mark.parametrize("part_items", [3, 256])
def test_items_bought_together_equal_brute_force(spark, part_items):
    rng = random.Random(4)
    rows = [(f"t{rng.randint(0, 40)}", f"i{rng.choice('abcdefghijkémnop')}") for _ in range(300)]
    rows += [("large", f"i{c}") for c in "abcdefghijkémnop"] + [(None, "ia"), ("t1", None), ("alone", "only")]
    baskets = {}
    for t, i in rows:
        if t and i:
            baskets.setdefault(t, set()).add(i)
    held = Counter(i for items in baskets.values() for i in items)
    together = Counter(p for items in baskets.values() for a, b in combinations(items, 2) for p in ((a, b), (b, a)))
    want = []
    for item in held:
        others = sorted((-n, b) for (a, b), n in together.items() if a == item)[:5]
        for rank, (n, other) in enumerate(others, 1):
            share = -n / held[item]
            want.append((item, rank, other, -n, held[item], share, share / (held[other] / len(baskets))))
    lines = spark.createDataFrame(rows, "TransactionId string, ItemCode string")
    got = sorted(map(tuple, bought_together(lines, part_items=part_items).collect()))
    assert [r[:5] for r in got] == [r[:5] for r in sorted(want)]
    assert [r[5:] for r in got] == [pytest.approx(r[5:]) for r in sorted(want)]


def test_cleanup_removes_only_what_no_kept_version_needs(spark):
    table = f"{new_run_location(spark, 'cleanup_test')}/t"
    for n in (5, 3, 2):
        snapshots.save_version(spark, spark.range(n), table)
    snapshots.restore(spark, table, version=0)
    make_folder(spark, f"{table}/data/snapshot=9")  # what a failed write leaves
    assert snapshots.unneeded_snapshots(spark, table, 2) == [1, 9]
    assert snapshots.remove_snapshots(spark, table, 2) == []
    assert {r.version: r.readable for r in snapshots.readable_versions(spark, table, 2).collect()} == {0: True, 1: False, 2: True, 3: True}
    with pytest.raises(snapshots.VersionNotFound):
        snapshots.read_version(spark, table, 1)
    assert snapshots.save_version(spark, spark.range(1), table) == 4
    spark.range(1).write.parquet(f"{table}/data/snapshot=20")  # written by someone else
    assert snapshots.remove_snapshots(spark, table, 9) == [20]
    with pytest.raises(ValueError):
        snapshots.remove_snapshots(spark, table, 0)


def price_file(spark, name):
    """A small headered price file, made up."""
    path = f"{new_run_location(spark, name)}/prices.csv"
    rows = [("2024-01-02", "1.5", "10", "XAAAA"), ("2024-01-03", "2.5", None, "XAAAA"), ("2024-01-04", "3", "30", "XBBBB")]
    spark.createDataFrame(rows, "Date string, Close string, Volume string, Symbol string").coalesce(1).write.option("header", True).csv(path)
    return path


def test_inferred_scan_reads_types_from_values(spark):
    scan = prices.inferred_scan(spark, price_file(spark, "inferred_test"))
    assert dict(scan.dtypes) == {"Date": "date", "Close": "double", "Volume": "int", "Symbol": "string"}
    assert sorted((r.Close, r.Volume) for r in scan.where("Volume is not null").collect()) == [(1.5, 10), (3.0, 30)]


def test_load_register_copy_can_be_repeated(spark):
    path, root = price_file(spark, "copy_test"), new_run_location(spark, "copy_test_lake")
    for _ in range(2):
        prices.load_register_copy(spark, path, root)
        for name in ("stock.price_inferred", "stock.price_inferred_version_2"):
            assert sorted(r.Close for r in spark.table(name).collect()) == [1.5, 2.5, 3.0]


@pytest.mark.parametrize("second, written", [("t2", True), (None, False)])
def test_gold_is_written_only_if_all_tests_pass(spark, monkeypatch, second, written):
    day = datetime(2024, 1, 1)
    rows = [(u, t, "2024-01-01 10:00:00", "a", "thing", "2", "1.5", "France", "f1", day) for u, t in (("7", "t1"), ("8", second))]
    folder = new_run_location(spark, "gate_test")
    spark.createDataFrame(rows, LANDED_SCHEMA).write.parquet(f"{folder}/transaction_lines.parquet")
    gold = []
    write = incremental.write_gold
    monkeypatch.setattr(incremental, "write_gold", lambda spark, silver, path: gold.append(path) or write(spark, silver, path))
    report = incremental.build_and_test_incremental(spark, folder)
    assert report.where("failures > 0").isEmpty() == written == bool(gold)
    if written:
        assert {(r.UserId, r.total_spend) for r in spark.read.parquet(gold[0]).collect()} == {("7", 3.0), ("8", 3.0)}


def test_lenient_times_take_zeros_before_the_year(spark):
    texts = ["02024-1-1 10:00:00", "0002024-01-01 10:0:0 IST", "12024-1-1 10:00:00"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp_lenient("t").alias("x")).collect()
    assert [r.x for r in times] == [datetime(2024, 1, 1, 10)] * 2 + [None]
