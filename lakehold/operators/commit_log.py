"""Analyses of versioned tables' commit logs: clean history, current versions, time
travel by timestamp, restore resolution, expiry and activity reports.

A commit log has one row per table version. The running corrections here are windows
partitioned by table: the log of one table is metadata-sized (one row per commit), so a
per-table sort is cheap even for the busiest table. Restore chains are resolved by
pointer doubling, a join per round with the lineage cut by ``checkpoint`` each round,
so a chain of length n takes about log2(n) rounds and no per-table loop.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.session import ensure_checkpoint_dir


def _effective_times(commits):
    """Effective times in microseconds of ``commits``, an array of commits in version order:
    a commit later than the time before it keeps its own, any other follows one millisecond
    after that time."""

    def follow(times, commit):
        own, before = F.unix_micros(commit["commit_ts"]), F.try_element_at(times, F.lit(-1))
        return F.concat(times, F.array(F.when(before.isNull() | (own > before), own).otherwise(before + 1000)))

    return F.aggregate(commits, F.array().cast("array<bigint>"), follow)


def clean_history(log: DataFrame) -> DataFrame:
    """One row per (table_path, version) with commit times made strictly increasing.

    A version is out of order when its commit time is not later than the previous
    version's effective time; it then takes that time plus one millisecond. That rule goes
    step by step, but only within short stretches: no effective time before version ``v``
    exceeds ``max over u < v of (commit(u) + (v - 1 - u) ms)``, so a commit later than that
    starts afresh, whatever came before it. The log is shuffled once, by table. Of rows
    logged twice, which are identical copies, one is kept."""
    w = Window.partitionBy("table_path").orderBy("version")
    before, so_far = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own, steps = F.unix_micros("commit_ts"), F.col("version") * 1000
    previous = F.col("_previous")
    once = log.withColumn("_previous", F.lag("version").over(w)).filter(previous.isNull() | (previous != F.col("version")))
    bound = F.max(own - steps).over(before) + steps - 1000
    afresh = once.withColumn("_afresh", F.coalesce(own > bound, F.lit(False)).cast("int"))
    stretches = afresh.withColumn("_stretch", F.sum("_afresh").over(so_far)).groupBy("table_path", "_stretch")
    commit = F.struct("version", "commit_ts", "operation", "operation_parameters", "num_output_rows")
    commits = stretches.agg(F.array_sort(F.collect_list(commit)).alias("commit"))
    timed = commits.withColumn("micros", _effective_times(F.col("commit"))).select(
        "table_path", F.inline(F.arrays_zip("commit", "micros"))
    )
    effective = F.timestamp_micros("micros")
    return timed.select(
        "table_path", "commit.*", (effective > F.col("commit.commit_ts")).alias("out_of_order"), effective.alias("effective_ts")
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Per table: latest version, its operation and time, version count, creation time
    and number of restores."""
    return history.groupBy("table_path").agg(
        F.max("version").alias("current_version"),
        F.max_by("operation", "version").alias("operation"),
        F.max_by("effective_ts", "version").alias("effective_ts"),
        F.count_distinct("version").alias("num_versions"),
        F.min(F.when(F.col("version") == 0, F.col("effective_ts"))).alias("first_ts"),
        F.count_if(F.col("operation") == "RESTORE").alias("restores"),
    )


def version_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Per table created by ``moment``: the version time travel to ``moment`` reads."""
    before = history.filter(F.col("effective_ts") <= F.lit(moment))
    return (
        before.groupBy("table_path")
        .agg(
            F.max("version").alias("version"),
            F.max_by("effective_ts", "version").alias("effective_ts"),
            F.max_by("operation", "version").alias("operation"),
            F.count_if(F.col("version") == 0).alias("_has_v0"),
        )
        .filter(F.col("_has_v0") > 0)
        .drop("_has_v0")
    )


def _restore_targets(history: DataFrame) -> DataFrame:
    """The version each RESTORE names: ``version`` from its parameters, else the greatest
    lower version at or before its ``timestamp`` (an as-of lookup done as one ordered
    window over the table's versions and the restore times together)."""
    params = F.col("operation_parameters")
    by_version = F.get_json_object(params, "$.version").try_cast("bigint")
    by_time = F.try_to_timestamp(F.get_json_object(params, "$.timestamp"), F.lit("yyyy-MM-dd HH:mm:ss"))
    restores = history.filter(F.col("operation") == "RESTORE").select(
        "table_path", "version", by_version.alias("named_version"), by_time.alias("named_time")
    )
    lookups = restores.filter(F.col("named_version").isNull() & F.col("named_time").isNotNull())
    # Versions sort before lookups at the same time, so "at or before" includes ties.
    events = history.select(
        "table_path", F.col("effective_ts").alias("t"), F.lit(0).alias("kind"),
        F.col("version").alias("v"), F.lit(None).cast("bigint").alias("asker"),
    ).unionByName(
        lookups.select("table_path", F.col("named_time").alias("t"), F.lit(1).alias("kind"),
                       F.lit(None).cast("bigint").alias("v"), F.col("version").alias("asker"))
    )
    w = Window.partitionBy("table_path").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("as_of", F.max("v").over(w)).filter(F.col("kind") == 1).select(
        "table_path", F.col("asker").alias("version"), "as_of"
    )
    resolved = restores.join(found, ["table_path", "version"], "left")
    # Versions strictly increase in time, so the greatest version at or before the time,
    # capped below the restore itself, is the greatest lower version at or before it.
    by_time_target = F.when(F.col("as_of").isNotNull(), F.least(F.col("as_of"), F.col("version") - 1))
    target = F.coalesce(F.col("named_version"), by_time_target)
    return resolved.select("table_path", "version", target.alias("restore_target"))


def resolve_restores(history: DataFrame, max_rounds: int = 64) -> DataFrame:
    """For every version, the non-restore version whose data it holds (``content_version``)
    and the number of restores followed (``hops``). A restore whose target is missing,
    unreadable or not lower than itself resolves to NULL, and NULL propagates."""
    ensure_checkpoint_dir(history.sparkSession)
    # Several joins read the history; it is worked out once.
    history = history.checkpoint()
    targets = _restore_targets(history)
    base = history.select("table_path", "version", "operation").join(targets, ["table_path", "version"], "left")
    is_restore = F.col("operation") == "RESTORE"
    valid = F.col("restore_target").isNotNull() & (F.col("restore_target") < F.col("version")) & (F.col("restore_target") >= 0)
    state = base.select(
        "table_path",
        "version",
        "operation",
        "restore_target",
        # ptr: the version still to follow; NULL once resolved.
        F.when(is_restore & valid, F.col("restore_target")).alias("ptr"),
        F.when(~is_restore, F.col("version")).alias("content_version"),
        F.when(~is_restore, F.lit(0)).when(valid, F.lit(1)).alias("hops"),
        # dead: a restore that can never resolve.
        (is_restore & ~valid).alias("dead"),
    ).checkpoint()
    for _ in range(max_rounds):
        pending = state.filter(F.col("ptr").isNotNull())
        if pending.limit(1).count() == 0:
            break
        t = state.select(
            F.col("table_path").alias("_tt"),
            F.col("version").alias("_tv"),
            F.col("ptr").alias("_tptr"),
            F.col("content_version").alias("_tc"),
            F.col("hops").alias("_th"),
            F.col("dead").alias("_td"),
        )
        j = state.join(t, (F.col("table_path") == F.col("_tt")) & (F.col("ptr") == F.col("_tv")), "left")
        target_missing = F.col("ptr").isNotNull() & F.col("_tv").isNull()
        follow = F.col("ptr").isNotNull() & ~target_missing
        state = j.select(
            "table_path",
            "version",
            "operation",
            "restore_target",
            F.when(follow & ~F.col("_td") & F.col("_tptr").isNotNull(), F.col("_tptr")).alias("ptr"),
            F.when(follow & ~F.col("_td") & F.col("_tptr").isNull(), F.col("_tc")).otherwise(F.col("content_version")).alias("content_version"),
            F.when(follow & ~F.col("_td"), F.col("hops") + F.col("_th")).when(follow | target_missing, F.lit(None)).otherwise(F.col("hops")).alias("hops"),
            (F.col("dead") | target_missing | (follow & F.col("_td"))).alias("dead"),
        ).checkpoint()
    return state.select(
        "table_path",
        "version",
        "operation",
        "restore_target",
        F.when(~F.col("dead") & F.col("ptr").isNull(), F.col("content_version")).alias("content_version"),
        F.when(~F.col("dead") & F.col("ptr").isNull(), F.col("hops")).cast("int").alias("hops"),
    )


def expired_versions(history: DataFrame, resolved: DataFrame, retention: timedelta = timedelta(days=7)) -> DataFrame:
    """Non-restore versions that no retained version needs. Retained: the current version
    and every version within ``retention`` of the table's latest time; needed: the data
    versions those hold. Reports only."""
    w = Window.partitionBy("table_path")
    latest = history.withColumn("_max_v", F.max("version").over(w)).withColumn("_max_t", F.max("effective_ts").over(w))
    retained = latest.filter(
        (F.col("version") == F.col("_max_v"))
        | (F.col("effective_ts") >= F.col("_max_t") - F.lit(retention))
    ).select("table_path", "version")
    needed = (
        retained.join(resolved, ["table_path", "version"])
        .filter(F.col("content_version").isNotNull())
        .select("table_path", F.col("content_version").alias("version"))
    )
    keep = retained.unionByName(needed).distinct()
    return (
        history.filter(F.col("operation") != "RESTORE")
        .join(keep, ["table_path", "version"], "left_anti")
        .select("table_path", "version", "effective_ts")
    )


def monthly_activity(history: DataFrame) -> DataFrame:
    """Commits, tables and rows written per storage layer, UTC month and operation."""
    layer = F.regexp_extract("table_path", r"^[^/]*/([^/]*)", 1)
    return history.groupBy(layer.alias("layer"), F.trunc("effective_ts", "month").alias("month"), "operation").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("table_path").alias("tables"),
        F.sum("num_output_rows").alias("rows_written"),
    )
