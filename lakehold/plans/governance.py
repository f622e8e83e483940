"""Catalog and data-quality jobs: inventory, registration and drops, ad-hoc SQL, saved
suites over the layers, starter models and pass-rate history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.operators import catalog, quality
from lakehold.operators.prices import type_prices
from lakehold.plans.incremental import totals_differ
from lakehold.plans.medallion import landed_rows, load_bronze, load_gold, load_silver
from lakehold.plans.prices import raw_prices
from lakehold.session import has_data_files, new_run_location, use_utc

# The data set's tables, as registered for browsing.
DATASET_TABLES = [
    "transaction_lines",
    "transaction_corrections",
    "price_quotes",
    "commit_log",
    "expectation_specs",
    "profile_docs",
]


def register_dataset(spark: SparkSession, data_dir: str, schema: str, location: str, tables=DATASET_TABLES) -> None:
    """Register each table's files under its own name in ``schema``."""
    catalog.create_schema(spark, schema, location)
    for t in tables:
        catalog.register_table(spark, f"{schema}.{t}", f"{data_dir.rstrip('/')}/{t}.parquet", partitioned=False)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables of the data set with their columns, types and row counts. The schema they
    are registered in is the run's own and is dropped again; files stay."""
    root = new_run_location(spark, "inventory")
    schema = f"dataset_{uuid.uuid4().hex[:12]}"
    register_dataset(spark, data_dir, schema, f"{root}/catalog/{schema}.db")
    listed = catalog.inventory(spark, schema)
    for t in DATASET_TABLES:
        catalog.drop_table(spark, f"{schema}.{t}")
    catalog.drop_schema(spark, schema)
    return listed


def catalog_drop_keep_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register bronze as ``lake_bronze.transactions`` over files outside the schema's
    directory, drop the table and the schema (twice, to show both are idempotent), and
    read the files back by location."""
    root = new_run_location(spark, "catalog_drop")
    bronze = f"{root}/files/bronze/transactions"
    load_bronze(landed_rows(spark, data_dir), bronze)
    catalog.create_schema(spark, "lake_bronze", f"{root}/catalog/lake_bronze.db")
    catalog.register_table(spark, "lake_bronze.transactions", bronze, partitioned=False)
    for _ in range(2):
        catalog.drop_table(spark, "lake_bronze.transactions")
        catalog.drop_schema(spark, "lake_bronze")
    rows = spark.read.parquet(bronze).count()
    result = [(catalog.table_exists(spark, "lake_bronze.transactions") if catalog.schema_exists(spark, "lake_bronze") else False,
               catalog.schema_exists(spark, "lake_bronze"), rows)]
    return spark.createDataFrame(result, "table_exists boolean, schema_exists boolean, rows_after_drop bigint")


# An example of a question a user may submit: how much each table holds for each month.
EXAMPLE_SQL = """
WITH dated AS (
  SELECT 'transaction_lines' AS source, CAST(arrival_ts AS DATE) AS day FROM transaction_lines
  UNION ALL SELECT 'price_quotes', TRY_CAST(replace(Date, '/', '-') AS DATE) FROM price_quotes
  UNION ALL SELECT 'commit_log', CAST(commit_ts AS DATE) FROM commit_log
)
SELECT trunc(day, 'month') AS month,
       count_if(source = 'transaction_lines') AS landed_lines,
       count_if(source = 'price_quotes') AS quotes,
       count_if(source = 'commit_log') AS commits
FROM dated
GROUP BY 1
"""


def adhoc_sql(spark: SparkSession, data_dir: str, text: str = EXAMPLE_SQL, **args) -> DataFrame:
    """Register the data set's tables as views and run the user's SQL text over them."""
    use_utc(spark)
    for t in ("transaction_lines", "price_quotes", "commit_log"):
        spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet").createOrReplaceTempView(t)
    return catalog.run_sql(spark, text, **args)


def _layers(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    use_utc(spark)
    load_bronze(landed_rows(spark, data_dir), f"{root}/bronze")
    load_silver(spark, f"{root}/bronze", f"{root}/silver")
    load_gold(spark, f"{root}/silver", f"{root}/gold")
    return {name: spark.read.parquet(f"{root}/{name}") for name in ("bronze", "silver", "gold")}


def validate_layers(spark: SparkSession, data_dir: str, layers: dict[str, DataFrame], results_path: str, run_id: str) -> DataFrame:
    """Run the saved bronze, silver and gold suites on their layers; store and return
    the results."""
    specs = spark.read.parquet(f"{data_dir.rstrip('/')}/expectation_specs.parquet")
    tables = {"transactions_silver": layers["silver"], "transactions_bronze": layers["bronze"], "customers_gold": layers["gold"]}
    out = None
    for suite, layer in (("bronze_suite", "bronze"), ("silver_suite", "silver"), ("gold_suite", "gold")):
        res = quality.run_suite(layers[layer], quality.load_suites(specs, [suite]), tables)
        out = res if out is None else out.unionByName(res)
    quality.store_results(out, results_path, run_id)
    return spark.read.parquet(results_path).filter(F.col("run_id") == run_id).drop("run_id", "run_time")


def transaction_suites_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_location(spark, "transaction_suites")
    layers = _layers(spark, data_dir, f"{root}/lake")
    return validate_layers(spark, data_dir, layers, f"{root}/validation_results", uuid.uuid4().hex)


# Data tests over the layers, each a query for the rows that break a rule.
LAYER_TESTS = {
    "totals_equal_csv_to_bronze": "SELECT * FROM landed_to_bronze WHERE NOT success",
    "one_customer_per_transaction": """
        SELECT TransactionId FROM transactions_silver WHERE TransactionId IS NOT NULL
        GROUP BY TransactionId HAVING count(DISTINCT UserId) > 1""",
    "bought_before_landing": "SELECT * FROM transactions_silver WHERE TransactionTime > arrival_ts",
    "price_not_negative": "SELECT * FROM transactions_silver WHERE CostPerItem < 0",
    "gold_items_equal_silver": """
        SELECT 'items differ' AS problem
        WHERE NOT ((SELECT sum(total_items_purchased) FROM customers_gold)
                   <=> (SELECT sum(NumberOfItemsPurchased) FROM transactions_silver))""",
    "missing_column": "SELECT Discount FROM transactions_silver",
}


def sql_tests_run(spark: SparkSession, data_dir: str, tests: dict[str, str] = LAYER_TESTS) -> DataFrame:
    """Build the layers and run ``tests`` on them as SQL over the views
    ``transactions_bronze``, ``transactions_silver``, ``customers_gold`` and
    ``landed_to_bronze`` (the money totals before and after loading)."""
    layers = _layers(spark, data_dir, f"{new_run_location(spark, 'sql_tests')}/lake")
    views = {
        "transactions_bronze": layers["bronze"],
        "transactions_silver": layers["silver"],
        "customers_gold": layers["gold"],
        "landed_to_bronze": totals_differ(landed_rows(spark, data_dir), layers["bronze"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    results = quality.run_sql_tests(spark, tests)
    for name in views:
        spark.catalog.dropTempView(name)
    return results


def starter_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two starter models from literal rows as tables in a fresh schema, and run
    the starter suite's ``unique`` and ``not_null`` tests on each. The names are dropped
    afterwards; the models' files stay in the run's folder."""
    root = new_run_location(spark, "starter_models")
    schema = f"models_{uuid.uuid4().hex[:12]}"
    catalog.create_schema(spark, schema, f"{root}/catalog/{schema}.db")
    first_sql = "SELECT 1 AS id UNION ALL SELECT CAST(NULL AS INT) AS id"
    models = {
        "first": catalog.materialize(spark, first_sql, f"{schema}.my_first_model", path=f"{root}/my_first_model"),
    }
    second_sql = f"SELECT * FROM {schema}.my_first_model WHERE id = 1"
    models["second"] = catalog.materialize(spark, second_sql, f"{schema}.my_second_model", path=f"{root}/my_second_model")
    specs = spark.read.parquet(f"{data_dir.rstrip('/')}/expectation_specs.parquet")
    tests = quality.load_suites(specs, ["starter_suite"])
    out = None
    for model, df in models.items():
        res = quality.run_suite(df, tests).select(
            F.lit(model).alias("model"),
            F.col("expectation_type").alias("test"),
            F.col("failing_rows").alias("failures"),
        )
        out = res if out is None else out.unionByName(res)
    for name in ("my_first_model", "my_second_model"):
        catalog.drop_table(spark, f"{schema}.{name}")
    catalog.drop_schema(spark, schema)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def validation_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the price table and the transaction layers, then validate the price
    table again after its old rows are removed; keep every run's results in one table
    and summarise pass rates per suite and expectation."""
    root = new_run_location(spark, "pass_rates")
    results = f"{root}/validation_results"
    specs = spark.read.parquet(f"{data_dir.rstrip('/')}/expectation_specs.parquet")
    typed = type_prices(raw_prices(spark, data_dir))
    price_suite = quality.load_suites(specs, ["price_suite"])
    quality.store_results(quality.run_suite(typed, price_suite), results, uuid.uuid4().hex)
    layers = _layers(spark, data_dir, f"{root}/lake")
    validate_layers(spark, data_dir, layers, results, uuid.uuid4().hex)
    recent = typed.filter(~F.coalesce(F.col("Date") < "2010-02-01", F.lit(False)))
    quality.store_results(quality.run_suite(recent, price_suite), results, uuid.uuid4().hex)
    if not has_data_files(spark, results):
        raise RuntimeError("no validation results were stored")
    return quality.pass_rates(spark.read.parquet(results))
