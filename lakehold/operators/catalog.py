"""Catalog operations on Spark's session catalog: schemas, external tables and views.

Tables are registered over files by location (``CREATE TABLE ... USING parquet LOCATION``),
so dropping a name never deletes data. Spark's ``DROP SCHEMA`` deletes the schema's
directory with everything beneath it, so :func:`drop_schema` refuses when that directory
holds data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.operators.keys import new_rows
from lakehold.session import has_data_files, list_children, list_in_few_tasks

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


class SchemaNotEmpty(RuntimeError):
    """The schema's directory holds data, so dropping the schema would delete it."""


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a valid table or schema name: {name!r}")
    return name


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a schema if it does not exist, with its own directory when given."""
    loc = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_checked(name)}{loc}")


def schema_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.databaseExists(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def schema_tables(spark: SparkSession, schema: str) -> list[str]:
    """Names of the tables and views stored in ``schema``; session-local temporary views,
    which the catalog lists alongside, are left out."""
    return sorted(t.name for t in spark.catalog.listTables(schema) if not t.isTemporary)


def schema_location(spark: SparkSession, name: str) -> str | None:
    if not schema_exists(spark, name):
        return None
    return spark.catalog.getDatabase(name).locationUri


def drop_schema(spark: SparkSession, name: str) -> None:
    """Drop a schema name; no error when it does not exist. Refused when the schema
    still has tables or its directory holds data, since Spark would delete that data."""
    if not schema_exists(spark, _checked(name)):
        return
    if schema_tables(spark, name):
        raise SchemaNotEmpty(f"schema {name} still has tables")
    location = schema_location(spark, name)
    if location and has_data_files(spark, location):
        raise SchemaNotEmpty(f"schema {name} has data under {location}; refusing to drop it")
    spark.sql(f"DROP SCHEMA IF EXISTS {name}")


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", partitioned: bool | None = None) -> DataFrame:
    """Bind ``name`` to existing files, with the schema read from the files and the
    partitions discovered. Registering again rebinds the name to the files as they are now."""
    spark.sql(f"DROP TABLE IF EXISTS {_checked(name)}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION {_quote(path)}")
    has_partitions = partitioned if partitioned is not None else bool(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "# Partition Information").count()
    )
    if has_partitions:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_files(spark: SparkSession, name: str, folder: str, fmt: str, options: dict[str, str] | None = None) -> DataFrame:
    """Bind ``name`` to all files below ``folder``, however its subfolders are named, with the
    columns found in the files."""
    list_in_few_tasks(spark)
    spark.sql(f"DROP TABLE IF EXISTS {_checked(name)}")
    return spark.catalog.createTable(name, path=folder, source=fmt, **{**(options or {}), "recursiveFileLookup": "true"})


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table name if it exists; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_checked(name)}")


def _table_writer(df: DataFrame, path: str | None):
    return df.write.option("path", path) if path else df.write


def create_table_as(df: DataFrame, name: str, if_not_exists: bool = True, path: str | None = None) -> DataFrame:
    """Store a query's rows as a table: a managed one, or one over files at ``path``, which
    stay when the name is dropped. When ``if_not_exists`` an existing table is left as it
    is, otherwise an existing table is an error."""
    _table_writer(df, path).mode("ignore" if if_not_exists else "error").saveAsTable(_checked(name))
    return df.sparkSession.table(name)


def create_sample_table(df: DataFrame, name: str, n: int = 1000, path: str | None = None) -> DataFrame:
    """A table holding ``n`` rows of ``df`` (all if fewer), created only if absent."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        create_table_as(df.limit(n), name, path=path)
    return spark.table(name)


def create_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace a named view."""
    spark.sql(f"CREATE OR REPLACE VIEW {_checked(name)} AS {sql}")
    return spark.table(name)


def run_sql(spark: SparkSession, text: str, **args) -> DataFrame:
    """Run SQL text (a query, or a statement such as an insert) with named parameters;
    the result keeps its column names."""
    return spark.sql(text, args or None)


INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


def inventory(spark: SparkSession, schema: str) -> DataFrame:
    """Every table of ``schema`` with its columns, positions, SQL types and row count.
    Column lists are catalog metadata; all row counts come from one Spark job."""
    return inventory_of(spark, {t: spark.table(f"{schema}.{t}") for t in schema_tables(spark, schema)})


def inventory_at(spark: SparkSession, folder: str) -> DataFrame:
    """The same inventory for the Parquet tables stored directly under ``folder``: each
    subfolder, or ``<name>.parquet`` file, is a table named after it."""
    tables = {}
    for name, is_dir in list_children(spark, folder):
        if is_dir or name.endswith(".parquet"):
            tables[name.removesuffix(".parquet")] = spark.read.parquet(f"{folder.rstrip('/')}/{name}")
    return inventory_of(spark, tables)


def inventory_of(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns, positions, SQL types and row counts of named tables. The per-table counts
    are unioned into one job; the column lists come from the schemas, without a scan."""
    meta = []
    for t in sorted(tables):
        for pos, f in enumerate(tables[t].schema.fields, start=1):
            meta.append((t, f.name, pos, f.dataType.simpleString().lower()))
    columns = spark.createDataFrame(meta, INVENTORY_SCHEMA)
    if not tables:
        return columns.withColumn("row_count", F.lit(None).cast("bigint"))
    counts = None
    for t in sorted(tables):
        c = tables[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    # One row per table: the broadcast is bounded by the number of tables.
    return columns.join(F.broadcast(counts), "table_name")


def materialize(
    spark: SparkSession,
    model: str | DataFrame,
    name: str,
    mode: str = "table",
    key: str | None = None,
    full_refresh: bool = False,
    path: str | None = None,
) -> DataFrame:
    """Store a model under ``name``, its files at ``path`` if given. ``mode="table"`` replaces a table with the
    model's rows on every run; ``mode="view"`` makes a named view of the model's SQL text;
    ``mode="incremental"`` creates the table on the first run (or on ``full_refresh``) and
    later appends only rows whose ``key`` the table does not hold, so a rerun adds nothing."""
    if mode == "view":
        if not isinstance(model, str):
            raise ValueError("a view is made from SQL text")
        return create_view(spark, name, model)
    df = spark.sql(model) if isinstance(model, str) else model
    if mode == "table" or (mode == "incremental" and (full_refresh or not table_exists(spark, name))):
        _table_writer(df, path).mode("overwrite").saveAsTable(_checked(name))
    elif mode == "incremental":
        if key is None:
            raise ValueError("an incremental model needs a key")
        new_rows(df, spark.table(name), key, nulls="anti").write.mode("append").saveAsTable(name)
    else:
        raise ValueError(f"unknown materialization {mode!r}")
    return spark.table(name)
