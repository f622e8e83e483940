"""Session-level helpers: time zone, storage locations and file-system checks.

Every job writes its tables under one shared root. The root is, in order of preference,
the ``spark.lakehold.root`` setting, the cluster's ``spark.checkpoint.dir``, or the
session's ``spark.sql.warehouse.dir``; all three name storage every executor can reach.
Each job run takes a fresh folder under that root, so a run never overwrites or deletes
data it did not make itself.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

ROOT_SETTING = "spark.lakehold.root"
#: Spark's own setting for the most tasks that list files.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

#: Folders that this process has made, and may therefore remove again.
_made: set[str] = set()


def use_utc(spark: SparkSession) -> None:
    """All jobs read and bucket times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_in_few_tasks(spark: SparkSession) -> None:
    """List many files or folders in a few tasks per core. Spark's default is a task for each of
    them, and starting it takes longer than the listing. A setting of the session's own stays."""
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(LISTING_TASKS_SETTING, str(4 * spark.sparkContext.defaultParallelism))


def storage_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables under."""
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
        root = f"{checkpoint.rstrip('/')}/lakehold" if checkpoint else None
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/lakehold"
    return root.rstrip("/")


def new_run_location(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's checkpoint folder, or,
    when none is configured, use one under the storage root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{storage_root(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def spread(df):
    """Give a narrow input as many partitions as the session has cores.

    A table stored as one small file is read by one or two tasks, and every stage after it
    stays that narrow. When ``df`` would keep at most half of the cores busy it is repartitioned
    round-robin. Any other input is returned unchanged: to shuffle all of it, each time it is
    read, would cost more than the idle cores, and its tasks would grow with it."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores)
    return df


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Names of the files at any depth below ``path`` that are not hidden (``_`` or ``.``)."""
    fs, p = _fs_path(spark, path)
    it = fs.listFiles(p, True) if fs.exists(p) else None
    while it is not None and it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one file that is not hidden."""
    return next(file_names(spark, path), None) is not None


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (``file:/...``, ``hdfs://...``)."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString())


def make_folder(spark: SparkSession, path: str) -> str:
    """Make a new folder, which must not exist, and note that this run may remove it."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        raise FileExistsError(f"{path} exists")
    fs.mkdirs(p)
    _made.add(qualified(spark, path))
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove a folder if :func:`make_folder` made it in this run; any other stays. Returns
    whether the folder is gone."""
    for folder in _made & {qualified(spark, path)}:
        fs, p = _fs_path(spark, folder)
        fs.delete(p, True)
        _made.discard(folder)
    return not path_exists(spark, path)


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names and directory flags of the entries directly under ``path``, hidden ones left out."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append((name, bool(status.isDirectory())))
    return sorted(out)
