"""Versioned tables built from Parquet snapshots and a history table.

Layout of a table at ``path``::

    path/data/snapshot=<n>/   one full Parquet copy per written version
    path/history/             one row per version (a small Parquet table)

A write, delete or merge puts its rows in a new snapshot folder and then appends its
history row; the history row is written last, so a failed write is never visible, and
snapshot numbers are never reused. A restore only appends a history row that points at
an older snapshot, so no data is rewritten. Reads resolve a version through the history
and read that one snapshot folder, which keeps schemas of different versions apart.

This assumes one writer at a time per table; concurrent writers need a table format with
a transaction log.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.session import list_children, make_folder, path_exists, remove_made
from lakehold.sources.files import balanced

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("parameters", T.StringType(), True),
        T.StructField("snapshot", T.LongType(), False),
        T.StructField("num_rows", T.LongType(), True),
        T.StructField("columns", T.StringType(), False),
        T.StructField("partition_by", T.StringType(), False),
        T.StructField("restored_from", T.LongType(), True),
        T.StructField("schema", T.StringType(), True),
    ]
)


class VersionNotFound(LookupError):
    """The requested version or time has no version in the table's history."""


def _history_path(path: str) -> str:
    return f"{path.rstrip('/')}/history"


def _snapshot_path(path: str, snapshot: int) -> str:
    return f"{path.rstrip('/')}/data/snapshot={snapshot}"


def _snapshot_folders(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all snapshot folders, those of failed writes included."""
    names = [name for name, is_dir in list_children(spark, f"{path.rstrip('/')}/data") if is_dir]
    return [int(n.split("=", 1)[1]) for n in names if n.startswith("snapshot=")]


def history(spark: SparkSession, path: str) -> DataFrame:
    """One row per version, newest first."""
    hp = _history_path(path)
    if not path_exists(spark, hp):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(hp).orderBy(F.desc("version"))


def _entry(spark: SparkSession, path: str, version: int | None = None, timestamp: datetime | None = None):
    h = history(spark, path)
    if version is not None:
        h = h.filter(F.col("version") == version)
    if timestamp is not None:
        h = h.filter(F.col("timestamp") <= F.lit(timestamp))
    row = h.orderBy(F.desc("version")).limit(1).collect()
    if not row:
        what = f"version {version}" if version is not None else f"time {timestamp}" if timestamp else "any version"
        raise VersionNotFound(f"{path} has no {what}")
    return row[0]


def current_version(spark: SparkSession, path: str) -> int | None:
    """The latest version number, or None for a table never written."""
    row = history(spark, path).agg(F.max("version")).collect()[0][0]
    return None if row is None else int(row)


def _append_history(spark: SparkSession, path: str, row: dict) -> None:
    spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(_history_path(path))


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def save_version(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    operation: str = "WRITE",
    parameters: dict | None = None,
    timestamp: datetime | None = None,
) -> int:
    """Write ``df`` as the next version (0 for a new table) and return its number.

    The rows go to a fresh snapshot folder, partitioned by ``partition_by`` if given
    (rows with NULL partition values get their own folder), and the row count comes from
    the footers of the written files. Numbers of failed writes' folders are not reused."""
    h = history(spark, path).agg(F.max("version"), F.max("snapshot")).collect()[0]
    version = 0 if h[0] is None else int(h[0]) + 1
    snapshot = max([-1 if h[1] is None else int(h[1]), *_snapshot_folders(spark, path)]) + 1
    target = make_folder(spark, _snapshot_path(path, snapshot))
    if partition_by:
        balanced(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(target)
    else:
        df.write.mode("append").parquet(target)
    rows = spark.read.schema(df.schema).parquet(target).count()
    _append_history(
        spark,
        path,
        {
            "version": version,
            "timestamp": timestamp or _now(),
            "operation": operation,
            "parameters": json.dumps(parameters or {}, sort_keys=True),
            "snapshot": snapshot,
            "num_rows": int(rows),
            "columns": json.dumps(df.columns),
            "partition_by": json.dumps(list(partition_by or [])),
            "restored_from": None,
            "schema": df.schema.json(),
        },
    )
    return version


def read_version(spark: SparkSession, path: str, version: int | None = None, timestamp: datetime | None = None) -> DataFrame:
    """The rows of a version: the latest by default, a numbered one, or the last one
    committed at or before ``timestamp``. Raises :class:`VersionNotFound` if there is none or
    a cleanup has removed its data. Columns come back in the order they were written,
    partition columns included."""
    e = _entry(spark, path, version, timestamp)
    if not path_exists(spark, _snapshot_path(path, e["snapshot"])):
        raise VersionNotFound(f"the data of version {e['version']} of {path} has been removed")
    columns = json.loads(e["columns"])
    reader = spark.read
    if e["schema"]:
        reader = reader.schema(T.StructType.fromJson(json.loads(e["schema"])))
    data = reader.parquet(_snapshot_path(path, e["snapshot"]))
    return data.select(*columns)


def delete_where(spark: SparkSession, path: str, condition: str, timestamp: datetime | None = None) -> int:
    """New version without the rows where ``condition`` is TRUE; rows where it is NULL
    are kept. The current snapshot is read and a new one is written, never the same."""
    e = _entry(spark, path)
    current = read_version(spark, path, int(e["version"]))
    kept = current.filter(~F.coalesce(F.expr(condition), F.lit(False)))
    return save_version(
        spark,
        kept,
        path,
        partition_by=json.loads(e["partition_by"]),
        operation="DELETE",
        parameters={"predicate": condition},
        timestamp=timestamp,
    )


def restore(
    spark: SparkSession,
    path: str,
    version: int | None = None,
    timestamp: datetime | None = None,
    commit_time: datetime | None = None,
) -> dict:
    """New version equal to an older one, chosen by number or as the last version at or
    before ``timestamp``. Only a history row is written. Returns a summary."""
    if (version is None) == (timestamp is None):
        raise ValueError("give exactly one of version and timestamp")
    target = _entry(spark, path, version, timestamp)
    new_version = int(_entry(spark, path)["version"]) + 1
    params = {"version": int(target["version"])} if version is not None else {"timestamp": timestamp.strftime("%Y-%m-%d %H:%M:%S")}
    _append_history(
        spark,
        path,
        {
            "version": new_version,
            "timestamp": commit_time or _now(),
            "operation": "RESTORE",
            "parameters": json.dumps(params, sort_keys=True),
            "snapshot": int(target["snapshot"]),
            "num_rows": target["num_rows"],
            "columns": target["columns"],
            "partition_by": target["partition_by"],
            "restored_from": int(target["version"]),
            "schema": target["schema"],
        },
    )
    return {
        "version": new_version,
        "restored_from": int(target["version"]),
        "num_rows": target["num_rows"],
        "files_rewritten": 0,
    }


def table_files(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The data files of a version, with rows per file."""
    data = read_version(spark, path, version)
    return (
        data.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"))
        .groupBy("file_path", "file_size")
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )


def expired_snapshots(spark: SparkSession, path: str, keep_versions: int = 1) -> DataFrame:
    """Snapshots that none of the newest ``keep_versions`` versions points at: what a
    cleanup could remove. Reports only; nothing is deleted."""
    h = history(spark, path)
    retained = h.orderBy(F.desc("version")).limit(keep_versions).select("snapshot").distinct()
    return (
        h.filter(F.col("operation") != "RESTORE")
        .join(retained, "snapshot", "left_anti")
        .select("version", "snapshot", "timestamp")
    )


def unneeded_snapshots(spark: SparkSession, path: str, keep_versions: int = 1) -> list[int]:
    """Snapshot folders of a table that none of the newest ``keep_versions`` versions needs:
    those of expired versions, and those that no version refers to, such as a failed write's."""
    newest = history(spark, path).orderBy(F.desc("version")).limit(keep_versions)
    needed = {r.snapshot for r in newest.select("snapshot").distinct().collect()}
    return sorted(set(_snapshot_folders(spark, path)) - needed)


def remove_snapshots(spark: SparkSession, path: str, keep_versions: int = 1) -> list[int]:
    """Remove the snapshots that :func:`unneeded_snapshots` lists and return those that stay.

    Only folders that this run has written are removed; older ones stay for whoever looks
    after the storage. The history keeps all versions, and reading one whose data is gone
    raises :class:`VersionNotFound`. A cleanup that stops halfway can be repeated."""
    if keep_versions < 1:
        raise ValueError("at least the newest version has to stay")
    return [n for n in unneeded_snapshots(spark, path, keep_versions) if not remove_made(spark, _snapshot_path(path, n))]


def readable_versions(spark: SparkSession, path: str, keep_versions: int) -> DataFrame:
    """One row per version: whether it is among the newest ``keep_versions`` (retained), whether
    it reads back with all its rows (readable), and its row count from the history."""
    rows = []
    versions = history(spark, path).select("version", "num_rows").collect()
    for place, (version, num_rows) in enumerate(versions):
        try:
            readable = read_version(spark, path, version).count() == num_rows
        except VersionNotFound:
            readable = False
        rows.append((version, place < keep_versions, readable, num_rows))
    return spark.createDataFrame(rows, "version long, retained boolean, readable boolean, num_rows long")
