"""Incremental bronze and silver, and the jobs built on them.

A load run takes the rows landed at one time. Bronze appends the rows of transaction ids
it has not seen, all rows of such an id included; rows of known ids (late lines, re-sent
rows) and NULL-id rows after the first run are never loaded, and nothing is updated.
Silver follows each bronze run with the cleaned, kept rows of the ids that run added.

Runs can be grouped into batches: :func:`lakehold.operators.keys.first_arrival_rows`
applies the per-run rule to a whole batch at once, so a backfill of months of landing
files is a handful of Spark jobs rather than one job per file. Every step is safe to
repeat: a repeated bronze batch finds all its ids known, and silver skips ids it holds.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.functions.parsing import exact_double_sum, lenient_double, lenient_int, line_total
from lakehold.operators.keys import first_arrival_rows, first_contents, new_rows, orphans, sized_keys, upsert
from lakehold.operators.snapshots import read_version, save_version
from lakehold.operators.transactions import (
    CSV_COLUMNS,
    LANDED_COLUMNS,
    LANDED_SCHEMA,
    SILVER_INCREMENTAL_SCHEMA,
    clean_transactions,
    clean_transactions_incremental,
    customer_metrics,
    money_total,
    money_total_of_raw,
    spend_changes,
)
from lakehold.plans.medallion import gold_frame, landed_rows
from lakehold.session import has_data_files, new_run_location, use_utc
from lakehold.sources.files import read_landed_csv, write_table

KEY = "TransactionId"
ARRIVAL = "arrival_ts"


@dataclass
class RunResult:
    landed_after: datetime | None
    landed_until: datetime | None
    bronze_rows: int
    silver_rows: int


def _count_into(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The bronze table, read with its declared schema (no footer inference)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The incremental silver table, read with its declared schema."""
    return spark.read.schema(SILVER_INCREMENTAL_SCHEMA).parquet(path)


def append_new_transactions(spark: SparkSession, batch: DataFrame, bronze_path: str) -> int:
    """Append to bronze the rows of ``batch`` that an incremental run adds; the first run
    creates the table. Returns the number of rows appended."""
    known = read_bronze(spark, bronze_path).select(KEY) if has_data_files(spark, bronze_path) else None
    if known is not None and known.isEmpty():
        known = None
    delta = first_arrival_rows(batch, KEY, ARRIVAL, known_keys=known)
    delta, obs = _count_into(delta.select(LANDED_COLUMNS), "bronze_append")
    delta.write.mode("append").parquet(bronze_path)
    return int(obs.get.get("n", 0))


def arrival_between(start: datetime, end: datetime):
    """Rows that landed from ``start`` to ``end``, both included."""
    return F.col(ARRIVAL).between(F.lit(start), F.lit(end))


def extend_silver(spark: SparkSession, bronze_path: str, silver_path: str, landed_in) -> int:
    """Append to silver the cleaned, kept bronze rows that landed in the run (``landed_in``
    is a condition on their landing time) and whose TransactionId silver does not hold
    yet. NULL-id rows are added only while silver is empty (they can only come from the
    first run), so repeating a run adds nothing. The landing-time condition reaches the
    Parquet scan, where row-group statistics skip files of other runs."""
    use_utc(spark)
    bronze = read_bronze(spark, bronze_path).filter(landed_in)
    cleaned = clean_transactions_incremental(bronze)
    if has_data_files(spark, silver_path) and not read_silver(spark, silver_path).isEmpty():
        cleaned = new_rows(cleaned, read_silver(spark, silver_path), KEY, nulls="anti").filter(F.col(KEY).isNotNull())
    cleaned, obs = _count_into(cleaned, "silver_append")
    cleaned.write.mode("append").parquet(silver_path)
    return int(obs.get.get("n", 0))


@dataclass
class Batch:
    """Landed rows of the runs with landing time after ``after`` and up to ``until``
    (either bound may be open)."""

    rows: DataFrame
    after: datetime | None
    until: datetime | None

    def condition(self):
        cond = F.lit(True)
        if self.after is not None:
            cond = cond & (F.col(ARRIVAL) > F.lit(self.after))
        if self.until is not None:
            cond = cond & (F.col(ARRIVAL) <= F.lit(self.until))
        return cond


def run_batch(spark: SparkSession, batch: Batch, bronze_path: str, silver_path: str) -> RunResult:
    """One incremental step over a batch of landing runs: bronze, then silver."""
    b = append_new_transactions(spark, batch.rows, bronze_path)
    s = extend_silver(spark, bronze_path, silver_path, batch.condition())
    return RunResult(batch.after, batch.until, b, s)


def arrival_batches(landed: DataFrame, pieces: int = 2) -> list[Batch]:
    """Split landed rows into ``pieces`` batches of whole landing runs by arrival time,
    in arrival order. Only the cut points (scalars) reach the Spark driver."""
    qs = [i / pieces for i in range(1, pieces)]
    cuts = landed.agg(F.percentile_approx(F.col(ARRIVAL), qs, 10000)).collect()[0][0] if qs else []
    bounds = list(zip([None, *cuts], [*cuts, None]))
    batches = [Batch(landed, after, until) for after, until in bounds]
    return [Batch(b.rows.filter(b.condition()), b.after, b.until) for b in batches]


def build_incremental(spark: SparkSession, landed: DataFrame, root: str, pieces: int = 2) -> tuple[str, str, list[RunResult]]:
    """Bronze and silver under ``root`` from the landed rows, run batch by batch in
    arrival order."""
    bronze, silver = f"{root}/bronze/transactions", f"{root}/silver/transactions"
    batches = arrival_batches(landed, pieces)
    return bronze, silver, [run_batch(spark, b, bronze, silver) for b in batches]


def _incremental(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str, str]:
    use_utc(spark)
    root = new_run_location(spark, job)
    bronze, silver, _ = build_incremental(spark, landed_rows(spark, data_dir), root)
    return root, bronze, silver


def bronze_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final bronze after loading every landing run incrementally."""
    _, bronze, _ = _incremental(spark, data_dir, "bronze_incremental")
    return read_bronze(spark, bronze)


def silver_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final silver after following every incremental bronze run."""
    _, _, silver = _incremental(spark, data_dir, "silver_incremental")
    return read_silver(spark, silver)


def write_gold(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Rebuild gold in full from silver."""
    write_table(customer_metrics(read_silver(spark, silver_path)), gold_path)


def gold_incremental_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer metrics rebuilt from the incrementally built silver table."""
    root, _, silver = _incremental(spark, data_dir, "gold_incremental")
    write_gold(spark, silver, f"{root}/gold/customers")
    return spark.read.parquet(f"{root}/gold/customers")


def bronze_silver_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids in incremental bronze that incremental silver lacks, with the
    number of bronze rows of each."""
    _, bronze, silver = _incremental(spark, data_dir, "bronze_silver_relationships")
    lost = orphans(read_bronze(spark, bronze), KEY, read_silver(spark, silver), KEY)
    return lost.groupBy(KEY).agg(F.count(F.lit(1)).alias("orphan_rows"))


TEST_SCHEMA = T.StructType(
    [
        T.StructField("test", T.StringType(), False),
        T.StructField("failures", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)


def totals_agree(a: float | None, b: float | None, tolerance: float = 1e-9) -> bool:
    """Two money totals agree when both are NULL or they are within ``tolerance``
    relative; a single NULL is a difference."""
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tolerance * max(abs(a), abs(b))


def totals_differ(a: DataFrame, b: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row comparing the money totals of two tables of landed rows."""
    x = money_total(a).collect()[0][0]
    y = money_total(b).collect()[0][0]
    schema = "a double, b double, success boolean"
    return a.sparkSession.createDataFrame([(x, y, totals_agree(x, y, tolerance))], schema)


def incremental_tests(spark: SparkSession, landed: DataFrame, bronze_path: str, silver_path: str) -> DataFrame:
    """The four data tests of the incremental layers, as failure counts. The tests take
    four aggregations (bronze's NULL count and money total share one); only their
    scalars reach the Spark driver."""
    bronze, silver = read_bronze(spark, bronze_path), read_silver(spark, silver_path)
    x = landed.agg(money_total_of_raw()).collect()[0][0]
    b = bronze.agg(F.count_if(F.col(KEY).isNull()).alias("nulls"), money_total_of_raw().alias("total")).collect()[0]
    failures = [
        ("bronze_TransactionId_not_null", b["nulls"]),
        ("bronze_TransactionId_relationships", orphans(bronze, KEY, silver, KEY).count()),
        ("silver_TransactionId_not_null", silver.filter(F.col(KEY).isNull()).count()),
        ("totals_equal_csv_to_bronze", 0 if totals_agree(x, b["total"]) else 1),
    ]
    rows = [(name, int(n), "pass" if n == 0 else "fail") for name, n in failures]
    return spark.createDataFrame(rows, TEST_SCHEMA)


def build_and_test_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and silver incrementally, run their tests, and write gold only when
    every test passes. Returns the test report (all tests run, whatever fails)."""
    root, bronze, silver = _incremental(spark, data_dir, "build_and_test")
    report_path = f"{root}/test_results"
    write_table(incremental_tests(spark, landed_rows(spark, data_dir), bronze, silver), report_path)
    report = spark.read.parquet(report_path)
    if report.filter(F.col("failures") > 0).limit(1).count() == 0:
        write_gold(spark, silver, f"{root}/gold/customers")
    return report


def late_lines(spark: SparkSession, landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Landed rows the incremental load never loaded, with the reason: ``null_id``,
    ``resent`` (an identical row was loaded) or ``late_line``; and when the id loaded."""
    content = LANDED_COLUMNS[:8]
    firsts = bronze.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(ARRIVAL).alias("first_loaded_arrival"))
    earliest = bronze.agg(F.min(ARRIVAL)).collect()[0][0]
    # Only ids with rows of another arrival have missed rows; these few ids pick them.
    keyed = landed.filter(F.col(KEY).isNotNull())
    once = F.coalesce((F.min(ARRIVAL) == F.max(ARRIVAL)) & (F.count(ARRIVAL) == F.count(F.lit(1))), F.lit(False))
    times = keyed.groupBy(KEY).agg(once.alias("_once"), F.min(ARRIVAL).alias("_arrival")).join(firsts, KEY, "left")
    complete = F.col("_once") & F.coalesce(F.col("_arrival") == F.col("first_loaded_arrival"), F.lit(False))
    late = sized_keys(times.filter(~complete).select(KEY, "first_loaded_arrival"))
    missed = keyed.join(late, KEY).filter(~F.coalesce(F.col(ARRIVAL) == F.col("first_loaded_arrival"), F.lit(False)))
    null_id = landed.filter(F.col(KEY).isNull() & ~F.coalesce(F.col(ARRIVAL) == F.lit(earliest), F.lit(False)))
    # Distinct loaded contents of the ids that have missed rows; one left join then tells
    # re-sent rows (an identical row was loaded) from late lines.
    loaded_contents = (
        bronze.join(late, KEY, "left_semi")
        .select(*[F.col(c).alias(f"_b_{c}") for c in content])
        .distinct()
        .withColumn("_loaded", F.lit(True))
    )
    same = None
    for c in content:
        eq = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        same = eq if same is None else same & eq
    reason = F.when(F.col("_loaded"), F.lit("resent")).otherwise(F.lit("late_line"))
    tagged = missed.join(loaded_contents, same, "left").withColumn("reason", reason)
    cols = [*LANDED_COLUMNS, "reason", "first_loaded_arrival"]
    nulls = null_id.withColumns({"reason": F.lit("null_id"), "first_loaded_arrival": F.lit(None).cast("timestamp")})
    return tagged.select(cols).unionByName(nulls.select(cols))


def late_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build incremental bronze, then write the landed rows it never loaded to a side
    table and return them."""
    root, bronze, _ = _incremental(spark, data_dir, "late_line_quarantine")
    quarantine = f"{root}/quarantine/late_lines"
    write_table(late_lines(spark, landed_rows(spark, data_dir), read_bronze(spark, bronze)), quarantine)
    return spark.read.parquet(quarantine)


# Landed rows, queried in their files, with whether the incremental load adds each.
JUDGED_ROWS_SQL = """
WITH keyed AS (SELECT * FROM landed_files WHERE TransactionId IS NOT NULL),
firsts AS (SELECT TransactionId, min(arrival_ts) AS first_ts FROM keyed GROUP BY TransactionId)
SELECT k.*, k.arrival_ts = f.first_ts AS is_new FROM keyed k JOIN firsts f ON k.TransactionId = f.TransactionId
UNION ALL
SELECT l.*, l.arrival_ts = (SELECT min(arrival_ts) FROM landed_files) FROM landed_files l WHERE TransactionId IS NULL
"""


def landing_load_preview(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per landing file: the rows an incremental load would add and skip, and their money
    totals, from SQL over the files where they lie. Nothing is loaded."""
    use_utc(spark)
    read_landed_csv(spark, landing_root, CSV_COLUMNS).createOrReplaceTempView("landed_files")
    is_new = F.col("is_new")
    # The sums name the total several times; as a column it is read from the texts only once.
    judged = spark.sql(JUDGED_ROWS_SQL).withColumn("total", line_total(lenient_int("NumberOfItemsPurchased"), lenient_double("CostPerItem")))
    total = F.col("total")
    return judged.groupBy("source_file", ARRIVAL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_new).alias("new_rows"),
        F.count_if(~is_new).alias("skipped_rows"),
        F.count_distinct(F.when(is_new, F.col(KEY))).alias("new_transactions"),
        exact_double_sum(F.when(is_new, total)).alias("new_value"),
        exact_double_sum(F.when(~is_new, total)).alias("skipped_value"),
    )


def new_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction rows whose TransactionId the landed lines lack, under SQL ``NOT IN``
    null rules (``sql``) and plain anti-join rules (``anti``)."""
    d = data_dir.rstrip("/")
    source = spark.read.parquet(f"{d}/transaction_corrections.parquet")
    target = spark.read.parquet(f"{d}/transaction_lines.parquet")
    tagged = [
        new_rows(source, target, KEY, nulls=mode).select(F.lit(mode).alias("semantics"), *source.columns)
        for mode in ("sql", "anti")
    ]
    return tagged[0].unionByName(tagged[1])


def merge_corrections(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Merge the re-issued transactions into the versioned transaction table at ``table``:
    version 0 is the landed lines, version 1 the merge, written to its own snapshot."""
    d = data_dir.rstrip("/")
    save_version(spark, spark.read.parquet(f"{d}/transaction_lines.parquet"), table)
    current = read_version(spark, table)
    corrections = spark.read.parquet(f"{d}/transaction_corrections.parquet")
    save_version(spark, upsert(current, corrections, KEY, ARRIVAL), table, operation="MERGE", parameters={"key": KEY})
    return read_version(spark, table)


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table after the re-issued transactions replaced the landed ones."""
    return merge_corrections(spark, data_dir, f"{new_run_location(spark, 'upsert_corrections')}/transactions")


def gold_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the re-issued transactions through silver into gold, and return each customer's
    metrics beside the spend before. Customers without a line left are reported, but not in gold."""
    use_utc(spark)
    root = new_run_location(spark, "gold_after_corrections")
    silver, gold = f"{root}/silver/transactions", f"{root}/gold/customers"
    write_table(clean_transactions(merge_corrections(spark, data_dir, f"{root}/transactions")), silver)
    write_table(customer_metrics(spark.read.parquet(silver)), gold)
    return spend_changes(gold_frame(spark, data_dir), spark.read.parquet(gold))


def fold_in(spark: SparkSession, batch: Batch, bronze_path: str, silver_path: str) -> None:
    """One run of the incremental load that keeps late lines: all rows of the batch but re-sent
    copies go to bronze, and cleaned to silver. The batch's silver rows have their own folder,
    which a repeated run writes again; bronze then knows every content and gains nothing."""
    loaded = read_bronze(spark, bronze_path) if has_data_files(spark, bronze_path) else None
    first_contents(batch.rows, CSV_COLUMNS, ARRIVAL, loaded).select(LANDED_COLUMNS).write.mode("append").parquet(bronze_path)
    run = batch.until.strftime("%Y%m%dT%H%M%S%f") if batch.until else "latest"
    added = read_bronze(spark, bronze_path).filter(batch.condition())
    write_table(clean_transactions_incremental(added), f"{silver_path}/landed_until={run}")


def silver_late_line_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental silver that folds late lines into transactions already loaded."""
    use_utc(spark)
    root = new_run_location(spark, "silver_late_lines")
    bronze, silver = f"{root}/bronze/transactions", f"{root}/silver/transactions"
    for batch in arrival_batches(landed_rows(spark, data_dir)):
        fold_in(spark, batch, bronze, silver)
    return read_silver(spark, silver).select(SILVER_INCREMENTAL_SCHEMA.names)


def reconcile_raw_to_bronze(spark: SparkSession, landed: DataFrame, bronze_path: str) -> DataFrame:
    """Money totals of the landed rows and of bronze, and whether they agree."""
    return totals_differ(landed, spark.read.parquet(bronze_path)).select(
        F.col("a").alias("raw_total"), F.col("b").alias("bronze_total"), "success"
    )
