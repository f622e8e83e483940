"""Jobs over the daily price rows: typed partitioned ingest, versions, checks, formats
and catalog registration.

The raw rows are text, either a headered price file (:func:`ingest_price_file`) or the
landed price table in a data folder (``price_quotes``)."""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.operators import catalog, quality, snapshots
from lakehold.operators.prices import (
    PARTITION_COLUMNS,
    TYPED_COLUMNS,
    SchemaChanged,
    latest_quotes,
    missing_trading_days,
    monthly_summary,
    quote_changes,
    read_partitioned,
    restated_quotes,
    returns_and_volatility,
    trading_day,
    type_prices,
    write_partitioned,
    year_month_from_text,
)
from lakehold.session import new_run_location, use_utc
from lakehold.sources.files import balanced, import_delimited, read_csv, read_files, read_raw_csv, write_csv, write_files, write_table

def raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed price rows (``price_quotes``) of a data folder, all text."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/price_quotes.parquet")


def ingest_prices(raw: DataFrame, table_path: str, overwrite_schema: bool = False) -> DataFrame:
    """Type the raw rows, write them partitioned by Year then Month, and read them back."""
    write_partitioned(type_prices(raw), table_path, PARTITION_COLUMNS, overwrite_schema)
    return read_partitioned(raw.sparkSession.read, table_path)


def ingest_price_file(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Read a headered price file as text and ingest it (see :func:`ingest_prices`)."""
    return ingest_prices(read_raw_csv(spark, csv_path), table_path)


def price_table(spark: SparkSession, data_dir: str, root: str) -> tuple[str, DataFrame]:
    table = f"{root}/stock/price_daily"
    return table, ingest_prices(raw_prices(spark, data_dir), table)


def stock_ingest_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, partitioned price table from the landed price rows."""
    use_utc(spark)
    return price_table(spark, data_dir, new_run_location(spark, "stock_ingest"))[1]


def version_sequence(spark: SparkSession, typed: DataFrame, table: str) -> DataFrame:
    """Write, delete old rows, restore by version, then restore
    by a time taken after the delete; one history row per version, oldest first."""
    snapshots.save_version(spark, typed, table, partition_by=PARTITION_COLUMNS)
    delete_version = snapshots.delete_where(spark, table, "Date < '2010-02-01'")
    deleted_at = snapshots.history(spark, table).filter(F.col("version") == delete_version).collect()[0]["timestamp"]
    # Wait into the next whole second so that the cut-down time is not before the delete.
    time.sleep(max(0.0, 1.0 - deleted_at.microsecond / 1e6) + 0.01)
    moment = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    snapshots.restore(spark, table, version=0)
    snapshots.restore(spark, table, timestamp=moment)
    return snapshots.history(spark, table).select("version", "operation", "restored_from", "num_rows").orderBy("version")


def stock_version_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = new_run_location(spark, "stock_versions")
    return version_sequence(spark, type_prices(raw_prices(spark, data_dir)), f"{root}/stock/price_versions")


def price_profile_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profile of every column of the price table after the old-row delete."""
    use_utc(spark)
    table = f"{new_run_location(spark, 'price_profile')}/stock/price_versions"
    snapshots.save_version(spark, type_prices(raw_prices(spark, data_dir)), table, partition_by=PARTITION_COLUMNS)
    snapshots.delete_where(spark, table, "Date < '2010-02-01'")
    return quality.profile(snapshots.read_version(spark, table, 1))


def table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files of the current version of the versioned price table, rows per file."""
    use_utc(spark)
    table = f"{new_run_location(spark, 'table_files')}/stock/price_versions"
    snapshots.save_version(spark, type_prices(raw_prices(spark, data_dir)), table, partition_by=PARTITION_COLUMNS)
    snapshots.delete_where(spark, table, "Date < '2010-02-01'")
    return snapshots.table_files(spark, table)


def expired_price_snapshots(spark: SparkSession, data_dir: str, keep_versions: int = 1) -> DataFrame:
    """Snapshots of the versioned price table that none of its newest ``keep_versions``
    versions needs, after its old rows were deleted and the delete was undone."""
    use_utc(spark)
    table = f"{new_run_location(spark, 'expired_snapshots')}/stock/price_versions"
    snapshots.save_version(spark, type_prices(raw_prices(spark, data_dir)), table, partition_by=PARTITION_COLUMNS)
    snapshots.delete_where(spark, table, "Date < '2010-02-01'")
    snapshots.restore(spark, table, version=0)
    return snapshots.expired_snapshots(spark, table, keep_versions)


def price_table_cleanup(spark: SparkSession, data_dir: str, keeps: tuple[int, ...] = (2, 1)) -> DataFrame:
    """Remove the data that the newest versions of the price table don't need, once for each
    number of versions to keep, and report after each cleanup which versions still read."""
    use_utc(spark)
    table = f"{new_run_location(spark, 'price_cleanup')}/stock/price_versions"
    version_sequence(spark, type_prices(raw_prices(spark, data_dir)), table)
    reports = []
    for keep in keeps:
        snapshots.remove_snapshots(spark, table, keep)
        reports.append(snapshots.readable_versions(spark, table, keep).select(F.lit(keep).alias("keep"), "*"))
    return reduce(DataFrame.unionByName, reports)


def year_month_by_slicing(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_month_from_text(raw_prices(spark, data_dir))


def restated_quotes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_quotes(raw_prices(spark, data_dir))


def monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return monthly_summary(type_prices(raw_prices(spark, data_dir)))


def landed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row as it landed (``price_landings``), restated quotes included."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/price_landings.parquet")


def price_quotes_latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest quote of each symbol and trading day. Rows without a readable trading day
    go to a side table, ``undated_quotes``."""
    landings = landed_quotes(spark, data_dir)
    root = new_run_location(spark, "latest_quotes")
    write_table(landings.filter(trading_day().isNull()), f"{root}/stock/undated_quotes")
    return latest_quotes(landings)


def store_quote_changes(landings: DataFrame, path: str) -> None:
    """Write what each load changed, in one folder a month and in order of the loads, so that
    the latest changes can be read without the rest."""
    changes = quote_changes(landings).withColumn("load_month", F.date_format("loaded_at", "yyyyMM").cast("int"))
    ordered = balanced(changes, ["load_month"]).sortWithinPartitions("load_month", "loaded_at")
    ordered.write.mode("overwrite").partitionBy("load_month").parquet(path)


def quote_changes_after(spark: SparkSession, path: str, load: datetime | None = None) -> DataFrame:
    """The stored changes of the loads after ``load``, or all of them."""
    changes = spark.read.parquet(path)
    if load is not None:
        changes = changes.filter((F.col("load_month") >= load.year * 100 + load.month) & (F.col("loaded_at") > F.lit(load)))
    return changes.drop("load_month")


def price_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote that a load added to the price table or changed in it."""
    path = f"{new_run_location(spark, 'price_changes')}/stock/price_changes"
    store_quote_changes(landed_quotes(spark, data_dir), path)
    return quote_changes_after(spark, path)


def price_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, 20-day average and volatility, and drawdown from the latest quotes."""
    return returns_and_volatility(latest_quotes(landed_quotes(spark, data_dir)))


def missing_trading_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays with no quote inside each symbol's quoted stretch of days."""
    return missing_trading_days(type_prices(raw_prices(spark, data_dir)))


def inferred_scan(spark: SparkSession, csv_path: str) -> DataFrame:
    """The price file with column types inferred from its values."""
    return read_csv(spark, csv_path, infer=True)


NA_TOKENS = ("", "NA", "null", "N/A")


def delimited_import_na(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price rows as headered tab-separated text, then import it with the
    missing-value tokens ``''``, ``NA``, ``null`` and ``N/A``."""
    path = f"{new_run_location(spark, 'delimited_import')}/prices.tsv"
    write_csv(raw_prices(spark, data_dir), path, header=True, sep="\t")
    return import_delimited(spark, path, sep="\t", na_values=NA_TOKENS)


def external_format_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price rows as JSON lines, ORC and Parquet, read each back by location
    and format with a declared text schema, and return all three, tagged."""
    raw = raw_prices(spark, data_dir)
    root = new_run_location(spark, "external_formats")
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in raw.columns])
    out = None
    for fmt in ("json", "orc", "parquet"):
        write_files(raw, f"{root}/{fmt}", fmt)
        back = read_files(spark, f"{root}/{fmt}", fmt, schema).select(F.lit(fmt).alias("format"), *raw.columns)
        out = back if out is None else out.unionByName(back)
    return out


def _suite_results(spark: SparkSession, specs: DataFrame, suites, batches: dict, tables: dict, results_path: str) -> DataFrame:
    run_id = uuid.uuid4().hex
    outs = []
    for suite in suites:
        expectations = quality.load_suites(specs, [suite])
        outs.append(quality.run_suite(batches[suite], expectations, tables))
    res = outs[0]
    for o in outs[1:]:
        res = res.unionByName(o)
    quality.store_results(res, results_path, run_id)
    return spark.read.parquet(results_path).filter(F.col("run_id") == run_id).drop("run_id", "run_time")


def price_suite_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved price suite on the typed price table; results are stored with a
    run id and time."""
    use_utc(spark)
    root = new_run_location(spark, "price_suite")
    _, typed = price_table(spark, data_dir, root)
    specs = spark.read.parquet(f"{data_dir.rstrip('/')}/expectation_specs.parquet")
    res = _suite_results(spark, specs, ["price_suite"], {"price_suite": typed}, {}, f"{root}/validation_results")
    return res.drop("suite_name")


def schema_guarded_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the partitioned price table three times: same schema (accepted), an
    added column (refused, table unchanged) and the added column with replacement
    requested (accepted)."""
    use_utc(spark)
    table, _ = price_table(spark, data_dir, new_run_location(spark, "schema_guard"))
    typed = type_prices(raw_prices(spark, data_dir))
    with_source = typed.withColumn("Source", F.lit("price_file"))
    attempts = [("same_schema", typed, False), ("added_column", with_source, False), ("added_column_replace", with_source, True)]
    rows = []
    for name, df, replace in attempts:
        try:
            write_partitioned(df, table, PARTITION_COLUMNS, overwrite_schema=replace)
            accepted = True
        except SchemaChanged:
            accepted = False
        after = spark.read.parquet(table)
        rows.append((name, accepted, sorted(after.columns), after.count()))
    schema = "attempt string, accepted boolean, columns array<string>, num_rows bigint"
    return spark.createDataFrame(rows, schema)


def register_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed partitioned price table, create schema ``stock`` with its own
    location if absent, and register the files as ``stock.price_daily``."""
    use_utc(spark)
    root = new_run_location(spark, "register_price")
    table, _ = price_table(spark, data_dir, root)
    catalog.create_schema(spark, "stock", f"{root}/catalog/stock.db")
    catalog.create_schema(spark, "stock", f"{root}/catalog/stock.db")
    catalog.register_table(spark, "stock.price_daily", table, partitioned=True)
    return spark.table("stock.price_daily").select(*TYPED_COLUMNS)


def load_register_copy(spark: SparkSession, csv_path: str, root: str | None = None) -> DataFrame:
    """Drop, reload the price file with inferred types, create the schema, register the
    table, then replace its copy ``..._version_2``; safe to repeat."""
    root = root or new_run_location(spark, "load_register_copy")
    catalog.drop_table(spark, "stock.price_inferred_version_2")
    catalog.drop_table(spark, "stock.price_inferred")
    inferred = read_csv(spark, csv_path, infer=True)
    inferred.write.mode("overwrite").parquet(f"{root}/stock/price_inferred")
    catalog.create_schema(spark, "stock", f"{root}/catalog/stock.db")
    catalog.register_table(spark, "stock.price_inferred", f"{root}/stock/price_inferred", partitioned=False)
    copy = spark.table("stock.price_inferred")
    copy.write.mode("overwrite").parquet(f"{root}/stock/price_inferred_version_2")
    return catalog.register_table(spark, "stock.price_inferred_version_2", f"{root}/stock/price_inferred_version_2", partitioned=False)


def create_sample_table(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Store ``n`` rows of the typed price table as a sample table, if absent, and read the
    sample's files; the run's own schema is dropped again."""
    use_utc(spark)
    root = new_run_location(spark, "price_sample")
    _, typed = price_table(spark, data_dir, root)
    schema = f"browse_{uuid.uuid4().hex[:12]}"
    catalog.create_schema(spark, schema, f"{root}/catalog/{schema}.db")
    catalog.create_sample_table(typed, f"{schema}.price_sample", n, path=f"{root}/price_sample")
    catalog.drop_table(spark, f"{schema}.price_sample")
    catalog.drop_schema(spark, schema)
    return spark.read.parquet(f"{root}/price_sample").select(*TYPED_COLUMNS)
