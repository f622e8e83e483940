"""Report and dashboard jobs over the landed transaction rows and their cleaned layers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.parsing import exact_double_sum, exact_sum_parts, line_total, merged_double_sum
from lakehold.operators import catalog, quality, reporting, transactions
from lakehold.operators.baskets import bought_together
from lakehold.operators.customers import cohort_retention, match_returns
from lakehold.operators.demand import forecast_demand, weekly_units
from lakehold.operators.segments import behaviour_groups, buying_behaviour
from lakehold.operators.transactions import UNKNOWN_USER
from lakehold.plans.incremental import reconcile_raw_to_bronze
from lakehold.plans.medallion import gold_frame, landed_rows, load_bronze, load_gold, load_silver, silver_frame
from lakehold.session import new_run_location, use_utc
from lakehold.sources.files import read_raw_csv, write_csv, write_table


def _revenue() -> F.Column:
    return exact_double_sum(line_total("NumberOfItemsPurchased", "CostPerItem"))


def _customers() -> F.Column:
    known = F.col("UserId").isNotNull() & (F.col("UserId") != UNKNOWN_USER)
    return F.count_distinct(F.when(known, F.col("UserId")))


def bad_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with unreadable quantity, price or time, written to a quarantine table."""
    path = f"{new_run_location(spark, 'bad_values')}/quarantine/bad_values"
    write_table(transactions.bad_values(landed_rows(spark, data_dir)), path)
    return spark.read.parquet(path)


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items most often bought with each item, returns left out."""
    use_utc(spark)
    return bought_together(silver_frame(spark, data_dir).filter("NumberOfItemsPurchased > 0"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first purchase, and how many buy again later."""
    return cohort_retention(silver_frame(spark, data_dir))


def returns_matched_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned line with the purchase behind it, if one explains it."""
    return match_returns(silver_frame(spark, data_dir))


def customer_behaviour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five groups of customers who buy alike. The measures are stored first, since the search
    for groups reads them many times."""
    path = f"{new_run_location(spark, 'behaviour_groups')}/gold/buying_behaviour"
    write_table(buying_behaviour(silver_frame(spark, data_dir)), path)
    return behaviour_groups(spark.read.parquet(path))


def item_demand_forecast(spark: SparkSession, data_dir: str, start: date = date(2024, 12, 2)) -> DataFrame:
    """Units each item is expected to sell in the four weeks from ``start`` on, for reordering.
    The weekly units are stored first, since both the model and the forecast read them."""
    path = f"{new_run_location(spark, 'demand_forecast')}/gold/weekly_units"
    write_table(weekly_units(silver_frame(spark, data_dir)), path)
    return forecast_demand(spark.read.parquet(path), start)


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze from the landed rows and compare the two money totals."""
    root = new_run_location(spark, "reconcile")
    landed = landed_rows(spark, data_dir)
    load_bronze(landed, f"{root}/bronze")
    return reconcile_raw_to_bronze(spark, landed, f"{root}/bronze")


def duplicate_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.duplicate_lines(landed_rows(spark, data_dir))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return transactions.arrival_lag(landed_rows(spark, data_dir))


def returns_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.returns_by_country_month(silver_frame(spark, data_dir))


def customer_purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.purchase_frequency(silver_frame(spark, data_dir))


def item_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.description_variants(landed_rows(spark, data_dir))


def country_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.country_variants(landed_rows(spark, data_dir))


def corrections_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = data_dir.rstrip("/")
    return transactions.correction_changes(
        spark.read.parquet(f"{d}/transaction_lines.parquet"), spark.read.parquet(f"{d}/transaction_corrections.parquet")
    )


def null_counts_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(silver_frame(spark, data_dir))


def csv_export_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, export it as one headered UTF-8 CSV folder, and read it back as text."""
    root = new_run_location(spark, "csv_export")
    landed = landed_rows(spark, data_dir)
    load_bronze(landed, f"{root}/bronze")
    load_silver(spark, f"{root}/bronze", f"{root}/silver")
    load_gold(spark, f"{root}/silver", f"{root}/gold")
    export = f"{root}/export/customers_csv"
    gold = spark.read.parquet(f"{root}/gold")
    write_csv(gold, export, header=True)
    return read_raw_csv(spark, export)


def top_customers_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` biggest-spending customers, in a stable order, numbered from 1."""
    gold = gold_frame(spark, data_dir)
    top = gold.orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_last("UserId")).limit(n)
    ranked = reporting.top_n_per_group(
        top.withColumn("_all", F.lit(1)), ["_all"], [F.desc_nulls_last("total_spend"), F.asc_nulls_last("UserId")], n, "position"
    )
    return ranked.select(F.col("position").cast("int"), *gold.columns)


def spend_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart query: revenue, lines, transactions and customers per country and month,
    largest revenue first, capped at the chart row limit."""
    silver = silver_frame(spark, data_dir)
    return reporting.summarize(
        silver,
        ["Country", F.trunc("TransactionTime", "month").alias("month")],
        {
            "revenue": _revenue(),
            "lines": F.count(F.lit(1)),
            "transactions": F.count_distinct("TransactionId"),
            "customers": _customers(),
        },
        order_by=[F.desc_nulls_last("revenue"), F.asc_nulls_last("Country"), F.asc_nulls_last("month")],
        limit=reporting.CHART_ROW_LIMIT,
    )


def spend_by_time_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines per week (``P1W``) and per six hours (``PT6H``). The rows are read and
    added up once, by six hours; weeks are made of those sums."""
    smallest = reporting.by_grain("TransactionTime", "PT6H").alias("at")
    total = line_total("NumberOfItemsPurchased", "CostPerItem")
    small = (
        silver_frame(spark, data_dir)
        .filter(F.col("TransactionTime").isNotNull())
        .groupBy(smallest)
        .agg(exact_sum_parts(total).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    grains = [F.struct(F.lit(g).alias("grain"), reporting.by_grain("at", g).alias("bucket_start")) for g in ("P1W", "PT6H")]
    return (
        small.select(F.inline(F.array(*grains)), "revenue", "lines")
        .groupBy("grain", "bucket_start")
        .agg(merged_double_sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    )


def last_n_days_spend(spark: SparkSession, data_dir: str, anchor: datetime = datetime(2024, 12, 31), n: int = 30) -> DataFrame:
    """Daily revenue, lines and customers over the ``n`` days before ``anchor`` (UTC)."""
    rows = reporting.last_days(silver_frame(spark, data_dir), "TransactionTime", n, anchor)
    return rows.groupBy(F.to_date("TransactionTime").alias("day")).agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"), _customers().alias("customers")
    )


def spend_vs_prior_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per country beside the country's revenue a month earlier."""
    silver = silver_frame(spark, data_dir)
    monthly = (
        silver.withColumn("month", F.trunc("TransactionTime", "month"))
        .filter(F.col("month").isNotNull())
        .groupBy("Country", "month")
        .agg(_revenue().alias("revenue"))
    )
    return reporting.compare_period(monthly, ["Country"], "month", "revenue")


def country_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.filter_values(silver_frame(spark, data_dir), "Country")


def drill_down_cell(spark: SparkSession, data_dir: str, country: str = "United Kingdom", month: datetime = datetime(2024, 3, 1)) -> DataFrame:
    """Rows of one chart cell (a country in a month) regrouped by item."""
    silver = silver_frame(spark, data_dir)
    start = month
    end = datetime(month.year + (month.month == 12), month.month % 12 + 1, 1)
    in_month = (F.col("TransactionTime") >= F.lit(start)) & (F.col("TransactionTime") < F.lit(end))
    return reporting.drill(
        silver,
        {"Country": country},
        where=in_month,
        by=["ItemCode"],
        metrics={
            "lines": F.count(F.lit(1)),
            "quantity": F.sum(F.col("NumberOfItemsPurchased").cast("bigint")),
            "revenue": _revenue(),
        },
    )


def top_items_by_revenue(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` items with the highest revenue in each country."""
    silver = silver_frame(spark, data_dir).filter(F.col("Country").isNotNull() & F.col("ItemCode").isNotNull())
    items = silver.groupBy("Country", "ItemCode").agg(_revenue().alias("revenue")).filter(F.col("revenue").isNotNull())
    ranked = reporting.top_n_per_group(items, ["Country"], [F.desc("revenue"), F.asc("ItemCode")], n)
    return ranked.select("Country", F.col("rank").cast("int"), "ItemCode", "revenue")


def approx_distinct_items_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_frame(spark, data_dir).groupBy("Country").agg(reporting.approx_distinct("ItemCode").alias("distinct_items"))


def approx_line_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = silver_frame(spark, data_dir).withColumn("t", line_total("NumberOfItemsPurchased", "CostPerItem"))
    p = totals.filter(F.col("t").isNotNull()).groupBy("Country").agg(reporting.approx_percentiles("t", [0.5, 0.9, 0.99]).alias("p"))
    return p.select("Country", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def create_reporting_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, register it, and create (then replace) the view
    ``reporting.transaction_totals`` with the line total."""
    use_utc(spark)
    root = new_run_location(spark, "reporting_view")
    load_bronze(landed_rows(spark, data_dir), f"{root}/bronze")
    load_silver(spark, f"{root}/bronze", f"{root}/silver")
    catalog.create_schema(spark, "reporting", f"{root}/catalog/reporting.db")
    catalog.register_table(spark, "reporting.transactions_silver", f"{root}/silver", partitioned=False)
    sql = (
        "SELECT *, CAST(NumberOfItemsPurchased AS DOUBLE) * CostPerItem AS TransactionTotal "
        "FROM reporting.transactions_silver"
    )
    catalog.create_view(spark, "reporting.transaction_totals", sql)
    return catalog.create_view(spark, "reporting.transaction_totals", sql)
