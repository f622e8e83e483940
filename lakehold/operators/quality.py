"""Data-quality checks and saved suites.

A suite is a list of expectations, each ``{expectation_id, expectation_type, column_name,
kwargs}``, as saved in an expectation table. Running a suite on a batch computes every
column metric (minimum, NULL count, values outside a set) in **one** aggregation over the
batch; ``unique`` and ``relationships`` each add one aggregation or anti join. Only the
resulting scalars reach the Spark driver, where they become one result row per expectation.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.operators.keys import orphans

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("expectation_id", T.LongType(), True),
        T.StructField("suite_name", T.StringType(), True),
        T.StructField("expectation_type", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("success", T.BooleanType(), True),
        T.StructField("observed_value", T.DoubleType(), True),
        T.StructField("failing_rows", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# Expectation types understood here, by what they measure.
COLUMN_EXISTS = ("expect_column_to_exist",)
MIN_BETWEEN = ("expect_column_min_to_be_between",)
IN_SET = ("expect_column_distinct_values_to_be_in_set",)
NOT_NULL = ("expect_column_values_to_not_be_null", "not_null")
UNIQUE = ("unique",)
RELATIONSHIPS = ("relationships",)
KNOWN_TYPES = COLUMN_EXISTS + MIN_BETWEEN + IN_SET + NOT_NULL + UNIQUE + RELATIONSHIPS


def resolve_column(df: DataFrame, name: str | None) -> str | None:
    """The batch's own spelling of ``name``, matched case-insensitively, or None."""
    if name is None:
        return None
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def load_suites(specs: DataFrame, suites: Iterable[str]) -> list[dict]:
    """The expectations of the named suites, in id order. A suite is a handful of
    definitions, so it is read to the Spark driver like any configuration."""
    rows = specs.filter(F.col("suite_name").isin(list(suites))).orderBy("expectation_id").collect()
    return [r.asDict() for r in rows]


def _parse(spec: dict) -> dict | None:
    try:
        kwargs = json.loads(spec["kwargs"]) if spec.get("kwargs") is not None else {}
    except (TypeError, ValueError):
        return None
    return kwargs if isinstance(kwargs, dict) else None


def run_suite(
    batch: DataFrame,
    expectations: list[dict],
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run ``expectations`` on ``batch`` and return one result row per expectation.

    ``tables`` names the other tables that ``relationships`` expectations point to."""
    spark = batch.sparkSession
    tables = tables or {}
    plans, aggs = [], {}
    for i, spec in enumerate(expectations):
        kwargs = _parse(spec)
        etype = spec.get("expectation_type")
        plan = {"spec": spec, "kwargs": kwargs, "error": None, "metric": None}
        if kwargs is None:
            plan["error"] = "bad_kwargs"
        elif etype not in KNOWN_TYPES:
            plan["error"] = "unknown_type"
        else:
            name = kwargs.get("column", kwargs.get("column_name", spec.get("column_name")))
            col = resolve_column(batch, name)
            plan["column"] = col
            if etype not in COLUMN_EXISTS and col is None:
                plan["error"] = "missing_column"
            elif etype in MIN_BETWEEN:
                aggs[f"m{i}"] = F.min(F.col(col).try_cast("double"))
            elif etype in NOT_NULL:
                aggs[f"m{i}"] = F.count_if(F.col(col).isNull())
            elif etype in IN_SET:
                kind = batch.schema[col].dataType
                values = [F.lit(v).cast("string").try_cast(kind) for v in kwargs.get("value_set") or [] if v is not None]
                allowed = F.coalesce(F.col(col).isin(values), F.lit(False)) if values else F.lit(False)
                aggs[f"m{i}"] = F.count_if(F.col(col).isNotNull() & ~allowed)
        plans.append(plan)
    metrics = batch.agg(*[a.alias(k) for k, a in aggs.items()]).collect()[0].asDict() if aggs else {}

    rows = []
    for i, plan in enumerate(plans):
        spec, kwargs, etype = plan["spec"], plan["kwargs"], plan["spec"].get("expectation_type")
        success = observed = failing = None
        if plan["error"] is None:
            col = plan.get("column")
            if etype in COLUMN_EXISTS:
                success = col is not None
            elif etype in MIN_BETWEEN:
                observed = metrics[f"m{i}"]
                lo, hi = kwargs.get("min_value"), kwargs.get("max_value")
                success = observed is not None and (lo is None or observed >= lo) and (hi is None or observed <= hi)
            elif etype in NOT_NULL or etype in IN_SET:
                failing = int(metrics[f"m{i}"])
                success = failing == 0
            elif etype in UNIQUE:
                failing = (
                    batch.filter(F.col(col).isNotNull()).groupBy(col).count().filter(F.col("count") > 1).count()
                )
                success = failing == 0
            elif etype in RELATIONSHIPS:
                parent = tables.get(kwargs.get("to"))
                field = resolve_column(parent, kwargs.get("field")) if parent is not None else None
                if field is None:
                    plan["error"] = "missing_column"
                    success = False
                else:
                    failing = orphans(batch, col, parent, field).count()
                    success = failing == 0
        elif plan["error"] == "missing_column":
            success = False
        rows.append(
            (
                spec.get("expectation_id"),
                spec.get("suite_name"),
                etype,
                spec.get("column_name"),
                success,
                None if observed is None else float(observed),
                failing,
                plan["error"],
            )
        )
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def store_results(results: DataFrame, path: str, run_id: str, run_time: datetime | None = None) -> None:
    """Append a run's results, stamped with its id and time, to the results table."""
    stamp = run_time or datetime.now(timezone.utc).replace(tzinfo=None)
    results.withColumns({"run_id": F.lit(run_id), "run_time": F.lit(stamp).cast("timestamp")}).write.mode(
        "append"
    ).parquet(path)


def pass_rates(results: DataFrame) -> DataFrame:
    """Per suite and expectation, over all stored runs: runs, passes, failures, errors,
    pass rate and the first and last run time."""
    return results.groupBy("suite_name", "expectation_id", "expectation_type").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_if(F.col("success")).alias("passes"),
        F.count_if(~F.col("success")).alias("failures"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        (F.count_if(F.col("success")) / F.count(F.lit(1))).alias("pass_rate"),
        F.min("run_time").alias("first_run"),
        F.max("run_time").alias("last_run"),
    )


def check_counts(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Turn named failing-row queries into ``test, failures, status`` rows, each query
    passing when it returns no rows. All counts come from one job."""
    parts = []
    for name, df in checks.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test"), "failures"))
    if not parts:
        raise ValueError("no checks given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


SQL_TEST_SCHEMA = "test string, status string, failing_rows bigint"


def run_sql_tests(spark: SparkSession, tests: Mapping[str, str]) -> DataFrame:
    """Run queries saved as tests: each maps a name to SQL text that selects failing rows,
    and passes when there are none. A query that cannot run has status ``error`` and no
    count, and the others still run."""
    rows = []
    for name, text in tests.items():
        try:
            failing = spark.sql(text).count()
            rows.append((name, "fail" if failing else "pass", failing))
        except PySparkException:
            rows.append((name, "error", None))
    return spark.createDataFrame(rows, SQL_TEST_SCHEMA)


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: all rows and the rows where the column is NULL, in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(df.columns)])
    return agg.select(F.col("_rows").alias("rows"), F.explode(stacked).alias("s")).select(
        "s.column_name", "rows", "s.null_rows"
    )


def profile(df: DataFrame) -> DataFrame:
    """Typed per-column profile in one aggregation: non-NULL count; for numeric columns
    mean, sample standard deviation, minimum and maximum as doubles; for other columns
    the least and greatest value as text (dates and timestamps included)."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    aggs, entries = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"nn{i}"))
        if isinstance(f.dataType, numeric):
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
            entries.append((f.name, i, True))
        else:
            aggs += [F.min(c).cast("string").alias(f"lt{i}"), F.max(c).cast("string").alias(f"gt{i}")]
            entries.append((f.name, i, False))
    one = df.agg(*aggs)
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    structs = []
    for name, i, is_num in entries:
        structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"nn{i}").alias("non_null"),
                (F.col(f"mean{i}") if is_num else null_d).alias("mean"),
                (F.col(f"sd{i}") if is_num else null_d).alias("stddev"),
                (F.col(f"lo{i}") if is_num else null_d).alias("min_num"),
                (F.col(f"hi{i}") if is_num else null_d).alias("max_num"),
                (null_s if is_num else F.col(f"lt{i}")).alias("min_text"),
                (null_s if is_num else F.col(f"gt{i}")).alias("max_text"),
            )
        )
    return one.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def min_between(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """One check row: the column's minimum lies in ``[lo, hi]``; a NULL minimum fails."""
    spec = {"expectation_id": None, "suite_name": None, "expectation_type": MIN_BETWEEN[0], "column_name": column,
            "kwargs": json.dumps({"column": column, "min_value": lo, "max_value": hi})}
    return run_suite(df, [spec])


def column_exists(df: DataFrame, column: str) -> bool:
    """Whether ``df`` has ``column``, matched case-insensitively; reads no data."""
    return resolve_column(df, column) is not None
