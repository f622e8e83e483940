"""Upkeep of stored tables: erasing a person's rows, and merging many small files.

Both write complete new files before anything refers to them, so a job that stops halfway
leaves the table readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.session import list_children, make_folder, path_exists, remove_made

# Files of this size read well: one scan task each.
FILE_BYTES = 128 * 1024 * 1024
#: A table's own log: which folder has held its files since when.
LOG, LOG_SCHEMA = "compactions", "folder string, finished_at timestamp"


class OlderFilesRemain(RuntimeError):
    """A table's older files may still hold erased rows."""


def current_files(spark: SparkSession, table: str) -> str:
    """The folder with the files of a table that is rewritten from time to time."""
    log = f"{table}/{LOG}"
    # A write of the log that failed leaves a folder without rows.
    last = spark.read.schema(LOG_SCHEMA).parquet(log).agg(F.max_by("folder", "finished_at")).first()[0] if path_exists(spark, log) else None
    return last or f"{table}/files"


def _new_files(spark: SparkSession, table: str) -> tuple[str, datetime]:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return make_folder(spark, f"{table}/files-{now:%Y%m%dT%H%M%S%f}"), now


def _switch(spark: SparkSession, table: str, folder: str, now: datetime) -> None:
    """From now on ``folder`` holds the table's rows."""
    spark.createDataFrame([(folder, now)], LOG_SCHEMA).write.mode("append").parquet(f"{table}/{LOG}")


def older_files(spark: SparkSession, table: str) -> list[str]:
    """Folders of a table's files that are not the current ones, those of failed writes included."""
    current = current_files(spark, table).rsplit("/", 1)[1]
    return [f"{table}/{name}" for name, _ in list_children(spark, table) if name.startswith("files") and name != current]


def erase_rows(spark: SparkSession, table: str, theirs: Column, unreadable: Column | None = None) -> tuple[int, int, int, int]:
    """Erase the rows of a stored table where ``theirs`` is TRUE; all others stay as they are.

    The rows that stay are written to new files, one row in the table's log switches
    :func:`current_files` to them, and then all older files are removed. Whenever this stops,
    the table reads as before or after, and a repeated call finishes the work. Files that an
    earlier run has written are not this run's to remove: :class:`OlderFilesRemain` names them.

    Returns the rows before, the rows erased, the rows after, and the rows where
    ``unreadable`` is TRUE, whose owner nobody can tell."""
    rows = spark.read.parquet(current_files(spark, table))
    gone = F.coalesce(theirs, F.lit(False))
    before, erased, unknown = rows.agg(
        F.count(F.lit(1)), F.count_if(gone), F.count_if(F.lit(False) if unreadable is None else unreadable)
    ).first()
    if erased:
        folder, now = _new_files(spark, table)
        rows.filter(~gone).write.mode("append").parquet(folder)
        _switch(spark, table, folder, now)
    after = spark.read.schema(rows.schema).parquet(current_files(spark, table)).count()
    remain = [folder for folder in older_files(spark, table) if not remove_made(spark, folder)]
    if remain:
        raise OlderFilesRemain(f"remove these files, which may hold erased rows: {remain}")
    return before, erased, after, unknown


def file_sizes(data: DataFrame) -> tuple[int, int]:
    """How many data files with rows a stored table has, and their bytes."""
    files = data.select("_metadata.file_path", "_metadata.file_size").distinct()
    count, size = files.agg(F.count(F.lit(1)), F.sum("file_size")).collect()[0]
    return count, size or 0


def text_digest(columns: Sequence[str]) -> Column:
    """The SHA-256 digest of several texts. Each text follows its length, and NULL is a mark of its
    own, so that different texts never run together into the same one."""
    marked = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*marked).cast("binary"), 256))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, NULL equal to NULL.

    Texts are compared by one digest a row, which is all of them that is shuffled."""
    texts = [f"`{c}`" for c, kind in a.dtypes if kind == "string"]
    others = [f"`{c}`" for c, kind in a.dtypes if kind != "string"]
    keys = [F.col(c) for c in others] + ([text_digest(texts).alias("_texts")] if texts else [])
    both = a.withColumn("_n", F.lit(1)).unionByName(b.withColumn("_n", F.lit(-1)))
    return both.groupBy(*keys).agg(F.sum("_n").alias("_n")).filter("_n <> 0").isEmpty()


def compact(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite a table's files into few large ones, compare the rows, and only then switch
    :func:`current_files` to them by adding one row to the table's log. The old files stay."""
    old = spark.read.parquet(current_files(spark, table))
    files, size = file_sizes(old)
    folder, now = _new_files(spark, table)
    old.coalesce(max(1, size // FILE_BYTES)).write.mode("append").parquet(folder)
    new = spark.read.schema(old.schema).parquet(folder)
    same = same_rows(old, new)
    if same:
        _switch(spark, table, folder, now)
    report = [(old.count(), new.count(), same, files, file_sizes(new)[0])]
    return spark.createDataFrame(report, "rows_before long, rows_after long, same_rows boolean, files_before long, files_after long")
