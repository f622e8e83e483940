"""Daily price rows: typing, safe names, partitioned and schema-guarded writes, and
price reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.functions.parsing import lenient_double, lenient_int, parse_iso_date, year_month_by_position
from lakehold.session import has_data_files
from lakehold.sources.files import balanced

PRICE_COLUMNS = ["Open", "High", "Low", "Close", "AdjClose"]
QUOTE_COLUMNS = [*PRICE_COLUMNS, "Volume"]
TYPED_COLUMNS = ["Date", *QUOTE_COLUMNS, "Symbol", "Year", "Month"]
PARTITION_COLUMNS = ["Year", "Month"]


class SchemaChanged(ValueError):
    """An overwrite would change a table's schema and replacing it was not requested."""


def normalize_names(df: DataFrame) -> DataFrame:
    """Replace every space in column names with ``_``; raise if two names then collide."""
    names = [c.replace(" ", "_") for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} would both be named {new!r}")
        seen[new] = old
    return df.toDF(*names)


def type_prices(raw: DataFrame) -> DataFrame:
    """Typed price rows from text rows: prices as doubles, volume as int, unreadable text
    as NULL; Date and Symbol unchanged; Year and Month of Date when it is a real
    ``yyyy-MM-dd`` date, else NULL."""
    df = normalize_names(raw)
    day = parse_iso_date("Date")
    typed = {c: lenient_double(c) for c in PRICE_COLUMNS}
    typed["Volume"] = lenient_int("Volume")
    typed["Year"] = F.year(day).cast("int")
    typed["Month"] = F.month(day).cast("int")
    return df.select([(typed.get(c, F.col(c))).alias(c) for c in TYPED_COLUMNS])


def _schema_key(schema) -> list[tuple[str, str]]:
    return sorted((f.name, f.dataType.simpleString()) for f in schema.fields)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    overwrite_schema: bool = False,
) -> None:
    """Overwrite a partitioned Parquet table. If the table exists with another schema the
    write is refused (and the table left as it is) unless ``overwrite_schema``. Rows are
    rebalanced by the partition columns first (see :func:`lakehold.sources.files.balanced`),
    so a folder gets few files while a very large one is still split across tasks; NULL
    partition values get their own folder."""
    spark = df.sparkSession
    if has_data_files(spark, path) and not overwrite_schema:
        existing = spark.read.parquet(path).schema
        if _schema_key(existing) != _schema_key(df.schema):
            raise SchemaChanged(f"{path} has columns {sorted(existing.names)}, the new rows {sorted(df.columns)}")
    balanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def read_partitioned(df_reader, path: str, columns: Sequence[str] = TYPED_COLUMNS) -> DataFrame:
    """Read a partitioned price table back with its columns in table order."""
    df = df_reader.parquet(path)
    return df.select([c for c in columns if c in df.columns] + [c for c in df.columns if c not in columns])


def year_month_from_text(raw: DataFrame) -> DataFrame:
    """Symbol, Date, and Year and Month taken from the date text by position."""
    year, month = year_month_by_position("Date")
    return raw.select("Symbol", "Date", year.alias("Year"), month.alias("Month"))


def restated_quotes(raw: DataFrame) -> DataFrame:
    """Symbol and trading days quoted with two or more different closing texts."""
    return (
        raw.filter(F.col("Date").isNotNull())
        .groupBy("Symbol", "Date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("Close")).alias("closes"))
        .filter(F.size("closes") >= 2)
    )


def monthly_summary(typed: DataFrame) -> DataFrame:
    """Monthly open, high, low, close and volume per symbol. Exact repeated rows count
    once. Open is the greatest Open on the month's first trading day and close the
    greatest Close on its last, NULL when that day has none."""
    rows = typed.filter(F.col("Year").isNotNull() & F.col("Month").isNotNull()).distinct()
    first_key = F.struct(F.col("Date"), F.col("Open").isNull(), -F.col("Open"))
    last_key = F.struct(F.col("Date"), F.col("Close").isNotNull(), F.col("Close"))
    return rows.groupBy("Symbol", "Year", "Month").agg(
        F.count_distinct("Date").alias("trading_days"),
        F.min_by("Open", first_key).alias("open"),
        F.max("High").alias("high"),
        F.min("Low").alias("low"),
        F.max_by("Close", last_key).alias("close"),
        F.sum(F.col("Volume").cast("bigint")).alias("volume"),
    )


def missing_trading_days(typed: DataFrame) -> DataFrame:
    """Weekdays inside each symbol's quoted stretch (first to last valid date) that have no
    quote with a readable date; a day quoted only under unreadable date text (such as
    ``2005/03/04``) therefore shows as missing. The calendar is generated per symbol with ``sequence`` (at most one row per day
    of the stretch), then anti-joined with the quoted days."""
    quoted = typed.filter(F.col("Year").isNotNull()).select("Symbol", F.to_date("Date").alias("day")).distinct()
    spans = quoted.groupBy("Symbol").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    calendar = spans.select(
        "Symbol", F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("day")
    ).filter(~F.dayofweek("day").isin(1, 7))
    return calendar.join(quoted, ["Symbol", "day"], "left_anti")


def trading_day():
    """Date text as a calendar date, written ``yyyy-MM-dd`` or ``yyyy/MM/dd``, else NULL."""
    slashed = F.when(F.col("Date").rlike(r"^\d{4}/\d{2}/\d{2}\z"), F.translate("Date", "/", "-"))
    return parse_iso_date(F.coalesce(slashed, F.col("Date")))


def quote_values() -> list:
    """The six figures of a quote, typed."""
    return [lenient_double(c).alias(c) for c in PRICE_COLUMNS] + [lenient_int("Volume").alias("Volume")]


def latest_quotes(landings: DataFrame) -> DataFrame:
    """One quote per symbol and trading day: the row that landed last (ties to the greatest
    ``landing_id``), taken whole, with how many rows landed for that day and whether their
    closing texts differ. Rows without a trading day are left out. A single aggregation."""
    newest = F.max_by(F.struct(*quote_values(), "landing_id", "arrival_ts"), F.struct("arrival_ts", "landing_id"))
    return (
        landings.withColumn("trading_day", trading_day())
        .filter(F.col("trading_day").isNotNull())
        .groupBy("Symbol", "trading_day")
        .agg(
            newest.alias("q"),
            F.count(F.lit(1)).alias("quotes"),
            F.coalesce(F.min("Close") != F.max("Close"), F.lit(False)).alias("restated"),
        )
        .select("Symbol", "trading_day", *[f"q.{c}" for c in [*QUOTE_COLUMNS, "landing_id", "arrival_ts"]], "quotes", "restated")
    )


def quote_changes(landings: DataFrame) -> DataFrame:
    """What each load (the rows of one ``arrival_ts``) changed in the table of latest quotes.

    A load puts in the row with its greatest ``landing_id`` for each symbol and trading day.
    That is an ``insert`` where the day had no quote, an ``update`` where one of the six
    figures differs from the load before, and no change otherwise. Each load is first reduced
    to one row a day; the window then reads a day's loads, which are few."""
    by_load = Window.partitionBy("Symbol", "trading_day").orderBy("loaded_at")
    loads = (
        landings.withColumn("trading_day", trading_day())
        .filter(F.col("trading_day").isNotNull())
        .groupBy("Symbol", "trading_day", F.col("arrival_ts").alias("loaded_at"))
        .agg(F.max_by(F.struct(*quote_values()), "landing_id").alias("quote"))
        .withColumn("before", F.lag("quote").over(by_load))
    )
    change = F.when(F.col("before").isNull(), "insert").when(~F.col("quote").eqNullSafe(F.col("before")), "update")
    return loads.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "loaded_at", "Symbol", "trading_day", "change", "quote.*", F.col("before.Close").alias("previous_close")
    )


def returns_and_volatility(quotes: DataFrame, days: int = 20) -> DataFrame:
    """Daily return, moving average, volatility and drawdown of each symbol's adjusted close,
    over its quoted days with a price above 0. The average and the volatility are NULL until
    ``days`` prices or returns are there. A window holds one symbol's trading days, which
    are few however many quotes landed."""
    price, by_day = F.col("AdjClose"), Window.partitionBy("Symbol").orderBy("trading_day")
    recent = by_day.rowsBetween(1 - days, 0)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("daily_return")
    return (
        quotes.filter(price > 0)
        .select("Symbol", "trading_day", "AdjClose", (price / F.lag(price).over(by_day) - 1).alias("daily_return"))
        .select(
            "*",
            F.when(F.count(price).over(recent) == days, F.avg(price).over(recent)).alias(f"avg_{days}"),
            F.when(F.count(change).over(recent) == days, F.stddev_samp(change).over(recent)).alias(f"volatility_{days}"),
            (price / F.max(price).over(so_far) - 1).alias("drawdown"),
        )
    )
