"""Find the data sets in a landing folder, work out their columns and make them queryable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.parsing import lenient_double, parse_iso_date, parse_timestamp_strict
from lakehold.operators.catalog import create_schema, create_view, register_files
from lakehold.session import file_names, list_children
from lakehold.sources.files import CSV_READ_OPTIONS

FORMATS = ("csv", "parquet")
CRAWL_SCHEMA = "table_name string, format string, position int, column_name string, data_type string, row_count bigint"


def typed_texts(text: Column) -> dict[str, Column]:
    """A text read as each type that a column of texts may have, the first that fits all counts;
    NULL where it doesn't fit."""
    return {
        "bigint": F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint")),
        "double": lenient_double(text),
        "date": parse_iso_date(text),
        "timestamp": parse_timestamp_strict(text),
    }


def text_column_types(rows: DataFrame) -> tuple[dict[str, str], int]:
    """The type that fits every value of each text column, and the number of rows, in one pass.
    Spaces around values don't count, and empty values fit any type."""
    checks = [F.count(F.lit(1))]
    for c in rows.columns:
        text = F.nullif(F.trim(F.col(f"`{c}`")), F.lit(""))
        checks += [F.count(text), *[F.count(value) for value in typed_texts(text).values()]]
    row_count, *counts = rows.agg(*[check.alias(str(i)) for i, check in enumerate(checks)]).collect()[0]
    names = list(typed_texts(F.lit("")))
    step = len(names) + 1
    types = {}
    for i, c in enumerate(rows.columns):
        filled, *fits = counts[step * i : step * (i + 1)]
        types[c] = next((name for name, n in zip(names, fits) if n == filled and filled), "string")
    return types, row_count


def data_format(spark: SparkSession, folder: str) -> str | None:
    """The format of the files below ``folder``; None without any that can be read."""
    for name in file_names(spark, folder):
        for fmt in FORMATS:
            if name.endswith(f".{fmt}"):
                return fmt
    return None


def typed_view_sql(table: str, types: dict[str, str]) -> str:
    columns = [f"`{c}`" if t == "string" else f"TRY_CAST(TRIM(`{c}`) AS {t}) AS `{c}`" for c, t in types.items()]
    return f"SELECT {', '.join(columns)} FROM {table}"


def crawl(spark: SparkSession, landing_root: str, schema: str, location: str) -> DataFrame:
    """Make every folder directly under ``landing_root`` a table of ``schema``, under its own
    name, and report the columns found.

    Parquet files are registered as they are. CSV files are registered as text, in
    ``<name>_text``, and read through a view that gives each column its type. A folder without
    readable files is left out. Crawling again finds new data sets and columns."""
    create_schema(spark, schema, location)
    report = []
    for name, is_folder in list_children(spark, landing_root):
        folder = f"{landing_root.rstrip('/')}/{name}"
        fmt = data_format(spark, folder) if is_folder else None
        if fmt == "csv":
            texts = register_files(spark, f"{schema}.{name}_text", folder, fmt, CSV_READ_OPTIONS)
            types, row_count = text_column_types(texts)
            create_view(spark, f"{schema}.{name}", typed_view_sql(f"{schema}.{name}_text", types))
        elif fmt:
            table = register_files(spark, f"{schema}.{name}", folder, fmt)
            types, row_count = dict(table.dtypes), table.count()
        else:
            continue
        report += [(name, fmt, i, c, t, row_count) for i, (c, t) in enumerate(types.items(), 1)]
    return spark.createDataFrame(report, CRAWL_SCHEMA)
