"""Upkeep jobs over the stored layers: erasing a customer, compacting bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.operators.profiles import document_user
from lakehold.operators.upkeep import compact, current_files, erase_rows
from lakehold.plans.incremental import append_new_transactions, arrival_batches
from lakehold.plans.medallion import landed_rows, load_bronze, load_gold, load_silver
from lakehold.session import make_folder, new_run_location, use_utc
from lakehold.sources.files import write_table

ERASURE_SCHEMA = "table_name string, rows_before long, rows_erased long, rows_after long, owner_unreadable long"


def customer_erasure(spark: SparkSession, data_dir: str, customer: str = "364791") -> DataFrame:
    """Store all layers, the corrections and the profiles, erase one customer from each, and
    report the rows that went. Profiles nobody can read stay, and are counted for a look by hand."""
    use_utc(spark)
    root = new_run_location(spark, "customer_erasure")
    files = {name: make_folder(spark, f"{root}/{name}/files") for name in ("bronze", "silver", "gold", "corrections", "profiles")}
    load_bronze(landed_rows(spark, data_dir), files["bronze"])
    load_silver(spark, files["bronze"], files["silver"])
    load_gold(spark, files["silver"], files["gold"])
    for name, source in (("corrections", "transaction_corrections"), ("profiles", "profile_docs")):
        write_table(spark.read.parquet(f"{data_dir.rstrip('/')}/{source}.parquet"), files[name])
    rows = []
    for name in files:
        owner, unreadable = F.trim("UserId"), None
        if name == "profiles":
            owner, unreadable = document_user(), F.json_object_keys("body").isNull()
        counts = erase_rows(spark, f"{root}/{name}", owner == customer, unreadable)
        rows.append((name, *counts))
    return spark.createDataFrame(rows, ERASURE_SCHEMA)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze run by run, then rewrite its small files into few large ones. Later runs
    append to :func:`lakehold.operators.upkeep.current_files`."""
    use_utc(spark)
    table = f"{new_run_location(spark, 'bronze_compaction')}/bronze/transactions"
    for batch in arrival_batches(landed_rows(spark, data_dir)):
        append_new_transactions(spark, batch.rows, current_files(spark, table))
    return compact(spark, table)
