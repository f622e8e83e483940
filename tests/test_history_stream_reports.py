"""Commit-log analyses against a plain step-by-step version, the landing-file stream
against a batch load, and the approximate and comparison reports, on rows built here."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import random

import pytest

from lakehold.operators import commit_log
from lakehold.operators.catalog import drop_table, register_files
from lakehold.operators.transactions import CSV_COLUMNS
from lakehold.session import LISTING_TASKS_SETTING
from lakehold.sources.files import CSV_READ_OPTIONS

LOG_SCHEMA = "table_path string, version bigint, commit_ts timestamp, operation string, operation_parameters string, num_output_rows bigint"


def _made_up_log(seed=3, tables=6):
    """Made-up commit logs with clock skew, duplicated rows, chains of restores and
    deliberately broken restore parameters."""
    rnd = random.Random(seed)
    rows = []
    for t in range(tables):
        path = f"lake/{rnd.choice(['bronze', 'silver', 'gold'])}/t_{t}"
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 100))
        for v in range(rnd.randint(3, 14)):
            ts += rnd.choice([dt.timedelta(minutes=m) for m in (-30, 0, 5, 60, 600)] + [dt.timedelta(microseconds=400)] * 2)
            op = "WRITE" if v == 0 else rnd.choice(["WRITE", "DELETE", "RESTORE", "RESTORE", "MERGE"])
            params = json.dumps({"mode": "Overwrite"})
            if op == "RESTORE":
                kind = rnd.random()
                if kind < 0.5:
                    params = json.dumps({"version": rnd.randint(0, v + 1), "timestamp": None})
                elif kind < 0.8:
                    at = ts - dt.timedelta(minutes=rnd.randint(0, 900))
                    params = json.dumps({"version": None, "timestamp": at.strftime("%Y-%m-%d %H:%M:%S")})
                else:
                    params = rnd.choice([None, '{"version": ', "{}"])
            rows.append((path, v, ts, op, params, None if op == "RESTORE" else rnd.randint(1, 99)))
    return rows + rows[:5]


def _brute_force(rows):
    """Effective times, restore targets and content versions, step by step per table."""
    commits = {(r[0], r[1]): r for r in rows}
    out = {}
    for path in {r[0] for r in rows}:
        versions = sorted(v for (p, v) in commits if p == path)
        eff = {}
        for v in versions:
            c = commits[(path, v)][2]
            eff[v] = c if v == 0 or c > eff[v - 1] else eff[v - 1] + dt.timedelta(milliseconds=1)
        content, target = {}, {}
        for v in versions:
            op, params = commits[(path, v)][3], commits[(path, v)][4]
            if op != "RESTORE":
                target[v], content[v] = None, (v, 0)
                continue
            try:
                p = json.loads(params) if params else None
            except ValueError:
                p = None
            t = None
            if isinstance(p, dict) and p.get("version") is not None:
                t = p["version"]
            elif isinstance(p, dict) and p.get("timestamp") is not None:
                at = dt.datetime.strptime(p["timestamp"], "%Y-%m-%d %H:%M:%S")
                lower = [u for u in versions if u < v and eff[u] <= at]
                t = max(lower) if lower else None
            target[v] = t
            if t is None or t >= v or t < 0 or content.get(t) is None:
                content[v] = None
            else:
                content[v] = (content[t][0], content[t][1] + 1)
        for v in versions:
            out[(path, v)] = (eff[v], target[v], content[v])
    return out


def test_commit_history_matches_step_by_step(spark):
    rows = _made_up_log()
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    history = commit_log.clean_history(log)
    expected = _brute_force(rows)
    got = {(r.table_path, r.version): r for r in history.collect()}
    assert set(got) == set(expected)
    for k, r in got.items():
        assert r.effective_ts == expected[k][0], k
    resolved = {(r.table_path, r.version): r for r in commit_log.resolve_restores(history).collect()}
    for k, r in resolved.items():
        eff, target, content = expected[k]
        assert r.restore_target == target, k
        assert (None if r.content_version is None else (r.content_version, r.hops)) == content, k


def test_version_as_of_and_expiry(spark):
    rows = _made_up_log(seed=11)
    history = commit_log.clean_history(spark.createDataFrame(rows, LOG_SCHEMA))
    moment = dt.datetime(2024, 1, 3)
    expected = _brute_force(rows)
    want = {}
    for (p, v), (eff, _, _) in expected.items():
        if eff <= moment and (p not in want or v > want[p]):
            want[p] = v
    assert {r.table_path: r.version for r in commit_log.version_as_of(history, moment).collect()} == want
    expired = commit_log.expired_versions(history, commit_log.resolve_restores(history), dt.timedelta(days=7))
    for r in expired.collect():
        assert expected[(r.table_path, r.version)][2] is not None


def _write_landing_file(root, name, rows, arrival):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_NOTNULL)
        w.writerow(CSV_COLUMNS)
        w.writerows(rows)
    stamp = arrival.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def _most_listing_tasks(spark, list_files):
    """The most tasks of a stage that runs while ``list_files`` does."""
    group = f"listing-{random.random()}"
    spark.sparkContext.setJobGroup(group, "list files")
    try:
        list_files()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max(tracker.getStageInfo(s).numTasks for s in stages)


def test_files_of_a_data_set_are_listed_in_few_tasks(spark, tmp_path):
    spark.conf.unset(LISTING_TASKS_SETTING)
    most = 4 * spark.sparkContext.defaultParallelism
    for i in range(max(most, 32) + 8):
        # Made-up landing files, each in a folder of its own.
        _write_landing_file(str(tmp_path), f"landing/{i}/a.csv", [("1", "T1", None, "5", "MUG", "2", "1.50", "UK")], dt.datetime(2024, 1, 2))
    register = lambda: register_files(spark, "many_files", str(tmp_path / "landing"), "csv", CSV_READ_OPTIONS)
    try:
        assert _most_listing_tasks(spark, register) <= most
    finally:
        drop_table(spark, "many_files")


def test_stream_batch_rows_are_not_shuffled(spark):
    from lakehold.operators.keys import stream_arrival_rows

    day = [dt.datetime(2024, 3, d) for d in (1, 2, 3)]
    schema = "TransactionId string, arrival_ts timestamp, ItemDescription string"
    # Made-up lines: T1 was loaded before, T2 has a late line, T4 was loaded with this very time.
    rows = [("T1", day[1], "a"), ("T2", day[1], "b"), ("T2", day[1], "b"), ("T2", day[2], "c"), ("T3", day[2], "d"), ("T4", day[1], "e"),
            (None, day[0], "f"), (None, day[1], "g")]
    batch = spark.createDataFrame(rows, schema)
    loaded = spark.createDataFrame([("T1", day[0]), ("T4", day[1])], "TransactionId string, arrival_ts timestamp")
    added = stream_arrival_rows(batch, "TransactionId", "arrival_ts", day[0], loaded)
    assert sorted(r.ItemDescription for r in added.collect()) == ["b", "b", "d", "e", "f"]
    joins = [x for x in added._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join [TransactionId" in x and "[_key" in x]
    assert joins and all("BroadcastHashJoin" in x for x in joins)


def test_file_quality_reads_each_time_once(spark):
    from lakehold.operators.transactions import LANDED_SCHEMA, file_quality

    plan = file_quality(spark.createDataFrame([], LANDED_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("y-M-d H:m:s") == 1
