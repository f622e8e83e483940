"""Retail transaction layers: cleaning (silver), customer metrics (gold) and the reports
that watch the landed rows.

All functions take and return DataFrames; none collects data. Groupings by a possibly
hot key (the unknown user, a popular item) are plain aggregations, which Spark combines
map-side before the shuffle, so a key holding a large share of rows costs one partial
row per task rather than one oversized task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.functions.parsing import (
    exact_double_mean,
    exact_double_sum,
    lenient_double,
    lenient_int,
    line_total,
    parse_timestamp_lenient,
    parse_timestamp_strict,
)

# The eight columns of a landed transaction CSV row, in file order.
CSV_COLUMNS = [
    "UserId",
    "TransactionId",
    "TransactionTime",
    "ItemCode",
    "ItemDescription",
    "NumberOfItemsPurchased",
    "CostPerItem",
    "Country",
]
# Landed rows also carry the landing file and its landing time.
LANDED_COLUMNS = [*CSV_COLUMNS, "source_file", "arrival_ts"]
LANDED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LANDED_COLUMNS[:-1]] + [T.StructField("arrival_ts", T.TimestampType(), True)]
)
# The incremental model's silver rows: exactly eight typed columns.
SILVER_INCREMENTAL_SCHEMA = T.StructType(
    [
        T.StructField("UserId", T.StringType(), True),
        T.StructField("TransactionId", T.StringType(), True),
        T.StructField("TransactionTime", T.TimestampType(), True),
        T.StructField("ItemCode", T.StringType(), True),
        T.StructField("ItemDescription", T.StringType(), True),
        T.StructField("NumberOfItemsPurchased", T.IntegerType(), True),
        T.StructField("CostPerItem", T.DoubleType(), True),
        T.StructField("Country", T.StringType(), True),
    ]
)
# The raw user id that stands for an unknown customer, and its cleaned label.
UNKNOWN_USER_RAW = "-1"
UNKNOWN_USER = "Unknown"
# The customer the incremental silver model leaves out.
EXCLUDED_USERS = ("364791",)

def mark_unknown_user(c: str = "UserId"):
    """The whole value ``'-1'`` becomes ``'Unknown'``; anything else, NULL included, stays."""
    col = F.col(c)
    return F.when(col == UNKNOWN_USER_RAW, F.lit(UNKNOWN_USER)).otherwise(col)


def known_customer(c: str = "UserId"):
    """The UserId without spaces around it; NULL where it names no customer."""
    user = F.trim(c)
    return F.when(~user.isin("", UNKNOWN_USER_RAW, UNKNOWN_USER), user)


def canonical_country(c: str = "Country"):
    """A country's spelling in lower case, without white space around it."""
    return F.lower(F.regexp_replace(F.col(c), r"^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$", ""))


def clean_transactions(df: DataFrame) -> DataFrame:
    """Silver rows from bronze rows, keeping every row and column in order.

    UserId ``'-1'`` becomes ``'Unknown'``; TransactionTime is parsed leniently;
    quantity becomes an int and unit price a double, unreadable text becoming NULL.
    A single projection: no shuffle."""
    cleaned = {
        "UserId": mark_unknown_user(),
        "TransactionTime": parse_timestamp_lenient("TransactionTime"),
        "NumberOfItemsPurchased": lenient_int("NumberOfItemsPurchased"),
        "CostPerItem": lenient_double("CostPerItem"),
    }
    return df.select([cleaned.get(c, F.col(c)).alias(c) for c in df.columns])


def clean_transactions_incremental(df: DataFrame, exclude_users: Sequence[str] = EXCLUDED_USERS) -> DataFrame:
    """The incremental model's silver rows: rows with a customer that is not excluded,
    exactly eight columns, and purchase times parsed strictly."""
    kept = df.filter(F.col("UserId").isNotNull() & ~F.col("UserId").isin(list(exclude_users)))
    return kept.select(
        mark_unknown_user().alias("UserId"),
        F.col("TransactionId"),
        parse_timestamp_strict("TransactionTime").alias("TransactionTime"),
        F.col("ItemCode"),
        F.col("ItemDescription"),
        lenient_int("NumberOfItemsPurchased").alias("NumberOfItemsPurchased"),
        lenient_double("CostPerItem").alias("CostPerItem"),
        F.col("Country"),
    )


def with_line_total(df: DataFrame, name: str = "TransactionTotal") -> DataFrame:
    """Add items times unit price, NULL when either is NULL."""
    return df.withColumn(name, line_total("NumberOfItemsPurchased", "CostPerItem"))


def customer_metrics(silver: DataFrame) -> DataFrame:
    """Gold: per cleaned UserId text, total spend, mean spend per line (not per
    transaction), items bought and exact distinct items. One aggregation; the
    distinct count is planned as a partial aggregate on (UserId, ItemCode)."""
    total = line_total("NumberOfItemsPurchased", "CostPerItem")
    return silver.groupBy("UserId").agg(
        exact_double_sum(total).alias("total_spend"),
        exact_double_mean(total).alias("avg_spend_per_transaction"),
        F.sum(F.col("NumberOfItemsPurchased").cast("bigint")).alias("total_items_purchased"),
        F.count_distinct("ItemCode").alias("distinct_items_purchased"),
    )


def spend_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customer metrics after a correction beside the spend before it. ``status`` tells whether
    a customer is ``new``, ``gone`` or ``kept``; the NULL customer is matched with itself."""
    old = before.select(F.col("UserId").alias("_user"), F.col("total_spend").alias("previous_spend"), F.lit(True).alias("_old"))
    joined = after.withColumn("_new", F.lit(True)).join(old, F.col("UserId").eqNullSafe(F.col("_user")), "full")
    status = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "gone").otherwise("kept")
    return joined.select(
        F.coalesce("UserId", "_user").alias("UserId"), status.alias("status"), *after.columns[1:], "previous_spend"
    )


def money_total_of_raw():
    """Aggregate: the sum over raw rows of quantity times unit price, both read
    leniently; NULL when no row has both."""
    return exact_double_sum(line_total(lenient_int("NumberOfItemsPurchased"), lenient_double("CostPerItem")))


def money_total(df: DataFrame) -> DataFrame:
    """One row with the money total of raw rows (see :func:`money_total_of_raw`)."""
    return df.agg(money_total_of_raw().alias("total"))


def bad_values(df: DataFrame) -> DataFrame:
    """Landed rows whose quantity, unit price or purchase time is present but unreadable,
    with the reasons in the order quantity, price, time. Empty text counts as bad."""
    checks = [
        ("bad_quantity", F.col("NumberOfItemsPurchased").isNotNull() & lenient_int("NumberOfItemsPurchased").isNull()),
        ("bad_cost", F.col("CostPerItem").isNotNull() & lenient_double("CostPerItem").isNull()),
        ("bad_time", F.col("TransactionTime").isNotNull() & parse_timestamp_lenient("TransactionTime").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return df.withColumn("reasons", reasons).filter(F.size("reasons") > 0)


def duplicate_lines(df: DataFrame) -> DataFrame:
    """Contents (the eight CSV columns, NULL equal to NULL) landed more than once, with
    the number of copies, distinct landing files and first and last landing times.
    Rows are first counted per content and landing file, then per content, so both levels
    combine map-side and no row is duplicated for a distinct count."""
    per_file = df.groupBy(*CSV_COLUMNS, "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return (
        per_file.groupBy(*CSV_COLUMNS)
        .agg(
            F.sum("n").alias("copies"),
            F.count("source_file").alias("files"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .filter(F.col("copies") >= 2)
    )


def arrival_lag(df: DataFrame) -> DataFrame:
    """Per UTC landing day: rows landed and how many whole days after purchase."""
    purchased = parse_timestamp_lenient("TransactionTime")
    arrival_date = F.to_date("arrival_ts")
    lag = F.datediff(arrival_date, F.to_date(purchased))
    return (
        df.select(arrival_date.alias("arrival_date"), lag.alias("lag"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag").isNull()).alias("unreadable_time"),
            F.count_if(F.col("lag").between(0, 1)).alias("same_or_next_day"),
            F.count_if(F.col("lag").between(2, 7)).alias("late_2_to_7"),
            F.count_if(F.col("lag") > 7).alias("late_over_7"),
            F.count_if(F.col("lag") < 0).alias("negative_lag"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def returns_by_country_month(silver: DataFrame) -> DataFrame:
    """Returned lines (negative quantities), items and refund value per Country and
    UTC month of purchase."""
    returns = silver.filter(F.col("NumberOfItemsPurchased") < 0)
    total = line_total("NumberOfItemsPurchased", "CostPerItem")
    return returns.groupBy("Country", F.trunc("TransactionTime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("return_lines"),
        (-F.sum(F.col("NumberOfItemsPurchased").cast("bigint"))).alias("returned_items"),
        (-exact_double_sum(total)).alias("refund_value"),
    )


def purchase_frequency(silver: DataFrame) -> DataFrame:
    """Per known customer: transactions, first and last purchase, active days and the
    mean gap in days between purchases."""
    known = silver.filter(
        F.col("UserId").isNotNull()
        & (F.col("UserId") != UNKNOWN_USER)
        & F.col("TransactionTime").isNotNull()
        & F.col("TransactionId").isNotNull()
    )
    g = known.groupBy("UserId").agg(
        F.count_distinct("TransactionId").alias("transactions"),
        F.min("TransactionTime").alias("first_purchase"),
        F.max("TransactionTime").alias("last_purchase"),
        F.count_distinct(F.to_date("TransactionTime")).alias("active_days"),
    )
    span_days = (F.unix_micros("last_purchase") - F.unix_micros("first_purchase")) / F.lit(86_400_000_000.0)
    return g.withColumn(
        "mean_days_between",
        F.when(F.col("transactions") >= 2, span_days / (F.col("transactions") - 1)),
    )


def description_variants(df: DataFrame) -> DataFrame:
    """Items sold under two or more description texts, with the text on most rows
    (ties to the least text). Counts are per (item, text) first, so a popular item
    is combined map-side."""
    pairs = (
        df.filter(F.col("ItemCode").isNotNull() & F.col("ItemDescription").isNotNull())
        .groupBy("ItemCode", "ItemDescription")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min_by(F.col("ItemDescription"), F.struct((-F.col("n")).alias("neg"), F.col("ItemDescription").alias("text")))
    return (
        pairs.groupBy("ItemCode")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("rows"),
            best.alias("main_description"),
        )
        .filter(F.col("variants") >= 2)
    )


def country_variants(df: DataFrame) -> DataFrame:
    """Country spellings that reduce to the same trimmed lower-case text."""
    per_text = (
        df.filter(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("canonical", canonical_country())
    )
    return (
        per_text.groupBy("canonical")
        .agg(F.sort_array(F.collect_list("Country")).alias("variants"), F.sum("n").alias("rows"))
        .filter(F.size("variants") >= 2)
    )


def file_quality(df: DataFrame) -> DataFrame:
    """Per landing file: rows and counts of missing ids, unknown users, unreadable
    values and rows purchased more than seven days before the file landed."""
    # The time is asked for twice; as a column it is read from the text only once.
    df = df.withColumn("_purchased", parse_timestamp_lenient("TransactionTime"))
    purchased = F.col("_purchased")
    bad_q = F.col("NumberOfItemsPurchased").isNotNull() & lenient_int("NumberOfItemsPurchased").isNull()
    bad_c = F.col("CostPerItem").isNotNull() & lenient_double("CostPerItem").isNull()
    bad_t = F.col("TransactionTime").isNotNull() & purchased.isNull()
    late = purchased < (F.col("arrival_ts") - F.expr("INTERVAL 7 DAYS"))
    return df.groupBy("source_file").agg(
        F.min("arrival_ts").alias("arrival_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("TransactionId").isNull()).alias("null_transaction_id"),
        F.count_if(F.col("UserId") == UNKNOWN_USER_RAW).alias("unknown_user"),
        F.count_if(bad_q).alias("bad_quantity"),
        F.count_if(bad_c).alias("bad_cost"),
        F.count_if(bad_t).alias("bad_time"),
        F.count_if(late).alias("late_rows"),
    )


def latest_rows_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows of each non-NULL key that carry the key's greatest ``order_col``, repeats
    kept. The per-key maximum is a partial aggregate, joined back on the key."""
    latest = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(order_col).alias("_latest"))
    return (
        df.join(latest, key)
        .filter(F.col(order_col) == F.col("_latest"))
        .drop("_latest")
        .select(df.columns)
    )


def correction_changes(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per corrected TransactionId: line count and money value before and after."""
    total = line_total(lenient_int("NumberOfItemsPurchased"), lenient_double("CostPerItem"))
    new = (
        latest_rows_per_key(corrections, "TransactionId", "arrival_ts")
        .groupBy("TransactionId")
        .agg(F.count(F.lit(1)).alias("new_lines"), exact_double_sum(total).alias("new_total"))
    )
    old = (
        lines.join(new.select("TransactionId"), "TransactionId", "left_semi")
        .groupBy("TransactionId")
        .agg(F.count(F.lit(1)).alias("old_lines"), exact_double_sum(total).alias("old_total"))
    )
    out = new.join(old, "TransactionId", "left").withColumn("old_lines", F.coalesce("old_lines", F.lit(0)))
    return out.select(
        "TransactionId",
        F.when(F.col("old_lines") == 0, F.lit("new")).otherwise(F.lit("reissued")).alias("status"),
        F.col("old_lines").cast("bigint").alias("old_lines"),
        "new_lines",
        "old_total",
        "new_total",
    )
