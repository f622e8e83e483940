"""Reading and writing files: landed CSV, stored tables and external formats.

CSV is written and read so that text survives a round trip: spaces are kept, an empty
string is written quoted (and reads back as ``''``) while NULL is written as an empty
field (and reads back as NULL), and quotes inside values are doubled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.session import list_in_few_tasks, qualified

# Reader options that keep raw text exactly as it was written.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # Quoted values may hold line breaks. Such files are read whole, one task each.
    "multiLine": "true",
    "encoding": "UTF-8",
    # An unquoted empty field is NULL; a quoted empty field stays the empty string.
    # Spark turns a field into NULL when it equals ``nullValue``, so that is set to a
    # character that never occurs in text, which leaves only truly empty fields NULL.
    "nullValue": "\u0000",
}
# Writer options that keep raw text exactly as it is.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def text_schema(columns: Sequence[str]) -> T.StructType:
    """A schema of nullable string columns, for reading CSV without inference."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None, sep: str = ",") -> DataFrame:
    """Headered CSV with every column read as text. With ``columns`` the schema is
    declared (no inference pass over the files); without it names come from the header."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("sep", sep)
    if columns is not None:
        reader = reader.schema(text_schema(columns))
    return reader.csv(path)


def read_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Headered CSV with column types inferred from the values."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", str(infer).lower()).csv(path)


def landing_columns(df: DataFrame, landing_root: str) -> DataFrame:
    """Add ``source_file`` (the file's path below ``landing_root``) and ``arrival_ts``
    (the time the file landed, i.e. its modification time) from the file metadata."""
    prefix = qualified(df.sparkSession, landing_root).rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    relative = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return df.withColumns(
        {"source_file": relative, "arrival_ts": F.col("_metadata.file_modification_time")}
    )


def read_landed_csv(spark: SparkSession, landing_root: str, columns: Sequence[str], pattern: str = "**/*.csv") -> DataFrame:
    """All landed CSV files under ``landing_root`` as text rows, with the landing file
    and landing time of each row."""
    list_in_few_tasks(spark)
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .schema(text_schema(columns))
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern.rsplit("/", 1)[-1])
        .csv(landing_root)
    )
    return landing_columns(df, landing_root)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as UTF-8 CSV text; values of every type are written as text."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", str(header).lower()).option("sep", sep).csv(path)


def import_delimited(spark: SparkSession, path: str, sep: str = "\t", na_values: Iterable[str] = ("",)) -> DataFrame:
    """Import headered delimited text as text columns, turning values that equal one of
    ``na_values`` exactly (case and spaces matter) into NULL."""
    df = read_raw_csv(spark, path, sep=sep)
    tokens = list(na_values)
    return df.select([null_tokens(F.col(c), tokens).alias(c) for c in df.columns])


def null_tokens(c: Column, tokens: Sequence[str]) -> Column:
    """NULL where ``c`` equals one of ``tokens``, else ``c``."""
    return F.when(~c.isin(list(tokens)), c) if tokens else c


def read_table(spark: SparkSession, path_or_name: str) -> DataFrame:
    """A stored Parquet table by location, or a catalog table by name."""
    if "/" in path_or_name or ":" in path_or_name:
        return spark.read.parquet(path_or_name)
    return spark.table(path_or_name)


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write, so each partition
    folder gets few files. The ``rebalance`` hint lets adaptive execution split a very
    large partition value over several tasks and merge small ones, where a plain
    ``repartition`` by the columns would send a hot value to a single task."""
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as a Parquet table. Never point this at a table ``df`` reads from:
    an overwrite removes the input before it has been read."""
    if partition_by:
        balanced(df, partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def write_files(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> None:
    """Write ``df`` in a file format Spark supports (``json``, ``orc``, ``parquet``, ``csv``)."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS).option("header", "true")
    writer.save(path)


def read_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read files of one format by location; with ``schema`` nothing is inferred."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def file_view(spark: SparkSession, name: str, path: str, fmt: str = "csv") -> DataFrame:
    """Register files as a temporary view so that SQL can query them by name."""
    options = ", ".join(f"{k} '{v}'" for k, v in {**(CSV_READ_OPTIONS if fmt == "csv" else {}), "path": path}.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING {fmt} OPTIONS ({options})")
    return spark.table(name)


def read_documents(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Documents exported from a document store as JSON lines, one row per document.
    With ``schema`` fields are read as declared and nothing is inferred; documents that
    are not valid JSON keep their text in ``_corrupt_record``."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
