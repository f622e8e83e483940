"""Reference SQL: what each job returns, stated as plain SQL over the raw tables.

The statements run on DuckDB with the data set's tables registered as views under their
own names (``transaction_lines``, ``price_quotes``, ...). They restate each result from
its definition, independently of the Spark plans, and give the tests their expected
results. Money sums are taken over ``DECIMAL(38,6)`` and returned as doubles, as the jobs
do, so that the result does not depend on the order rows are added in.
"""

from __future__ import annotations

# Text patterns, the same rules as ``lakehold.functions.parsing``.
_INT = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_TS_LENIENT = "'^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)'"
_TS_STRICT = "'^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$'"


def lenient_int(x: str) -> str:
    t = f"trim({x})"
    digits = f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0')"
    return (
        f"(CASE WHEN regexp_full_match({t}, {_INT}) "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || {digits} AS INTEGER) END)"
    )


def lenient_double(x: str) -> str:
    t = f"trim({x})"
    return f"(CASE WHEN regexp_full_match({t}, {_DEC}) AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"


def _timestamp(x: str, pattern: str) -> str:
    g = [f"TRY_CAST(regexp_extract({x}, {pattern}, {i}) AS INTEGER)" for i in range(1, 7)]
    text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {', '.join(g)})"
    ok = f"regexp_matches({x}, {pattern}) AND {g[3]} <= 23 AND {g[4]} <= 59 AND {g[5]} <= 59 AND {g[0]} BETWEEN 1 AND 9999"
    return f"(CASE WHEN {ok} THEN TRY_CAST({text} AS TIMESTAMP) END)"


def lenient_timestamp(x: str) -> str:
    return _timestamp(x, _TS_LENIENT)


def strict_timestamp(x: str) -> str:
    return _timestamp(x, _TS_STRICT)


def exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


def exact_mean(x: str) -> str:
    return f"(CAST(sum(CAST({x} AS DECIMAL(38,6))) AS DOUBLE) / count({x}))"


LINE_TOTAL = "(CAST(NumberOfItemsPurchased AS DOUBLE) * CostPerItem)"
CSV_COLUMNS = "UserId, TransactionId, TransactionTime, ItemCode, ItemDescription, NumberOfItemsPurchased, CostPerItem, Country"
LANDED_COLUMNS = CSV_COLUMNS + ", source_file, arrival_ts"


def silver_of(table: str) -> str:
    """Cleaned rows of a table of landed rows, every row and column kept."""
    return f"""SELECT CASE WHEN UserId = '-1' THEN 'Unknown' ELSE UserId END AS UserId, TransactionId,
       {lenient_timestamp('TransactionTime')} AS TransactionTime, ItemCode, ItemDescription,
       {lenient_int('NumberOfItemsPurchased')} AS NumberOfItemsPurchased,
       {lenient_double('CostPerItem')} AS CostPerItem, Country, source_file, arrival_ts
FROM {table}"""


def gold_of(silver: str) -> str:
    return f"""SELECT UserId, {exact_sum(LINE_TOTAL)} AS total_spend, {exact_mean(LINE_TOTAL)} AS avg_spend_per_transaction,
       sum(CAST(NumberOfItemsPurchased AS BIGINT)) AS total_items_purchased,
       count(DISTINCT ItemCode) AS distinct_items_purchased
FROM ({silver}) s GROUP BY UserId"""


SILVER_CLEAN_FULL_SQL = silver_of("transaction_lines")
GOLD_CUSTOMER_METRICS_SQL = gold_of(SILVER_CLEAN_FULL_SQL)

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT TransactionId, ItemCode FROM ({SILVER_CLEAN_FULL_SQL}) s
              WHERE TransactionId IS NOT NULL AND ItemCode IS NOT NULL AND NumberOfItemsPurchased > 0),
items AS (SELECT ItemCode, count(*) AS transactions FROM held GROUP BY 1),
pairs AS (SELECT a.ItemCode, b.ItemCode AS other_item, count(*) AS together
          FROM held a JOIN held b ON a.TransactionId = b.TransactionId AND a.ItemCode <> b.ItemCode GROUP BY 1, 2)
SELECT p.ItemCode, row_number() OVER (PARTITION BY p.ItemCode ORDER BY together DESC, other_item COLLATE "C") AS rank, other_item,
       together, i.transactions, together / i.transactions AS share,
       together / i.transactions / (o.transactions / (SELECT count(DISTINCT TransactionId) FROM held)) AS lift
FROM pairs p JOIN items i ON p.ItemCode = i.ItemCode JOIN items o ON p.other_item = o.ItemCode QUALIFY rank <= 5"""

INCREMENTAL_BRONZE_SQL = f"""
WITH firsts AS (SELECT TransactionId, min(arrival_ts) AS fa FROM transaction_lines WHERE TransactionId IS NOT NULL GROUP BY 1)
SELECT t.UserId, t.TransactionId, t.TransactionTime, t.ItemCode, t.ItemDescription, t.NumberOfItemsPurchased,
       t.CostPerItem, t.Country, t.source_file, t.arrival_ts
FROM transaction_lines t LEFT JOIN firsts f ON t.TransactionId = f.TransactionId
WHERE t.arrival_ts = (SELECT min(arrival_ts) FROM transaction_lines)
   OR (t.TransactionId IS NOT NULL AND t.arrival_ts = f.fa)"""

INCREMENTAL_SILVER_SQL = f"""
SELECT CASE WHEN UserId = '-1' THEN 'Unknown' ELSE UserId END AS UserId, TransactionId,
       {strict_timestamp('TransactionTime')} AS TransactionTime, ItemCode, ItemDescription,
       {lenient_int('NumberOfItemsPurchased')} AS NumberOfItemsPurchased,
       {lenient_double('CostPerItem')} AS CostPerItem, Country
FROM ({INCREMENTAL_BRONZE_SQL}) b
WHERE UserId IS NOT NULL AND UserId <> '364791'"""

GOLD_INCREMENTAL_CUSTOMERS_SQL = gold_of(INCREMENTAL_SILVER_SQL)

BRONZE_SILVER_RELATIONSHIPS_SQL = f"""
WITH b AS ({INCREMENTAL_BRONZE_SQL}), s AS ({INCREMENTAL_SILVER_SQL})
SELECT TransactionId, count(*) AS orphan_rows FROM b
WHERE TransactionId IS NOT NULL AND TransactionId NOT IN (SELECT TransactionId FROM s WHERE TransactionId IS NOT NULL)
GROUP BY TransactionId"""

LATE_LINE_QUARANTINE_SQL = f"""
WITH b AS ({INCREMENTAL_BRONZE_SQL}),
     firsts AS (SELECT TransactionId, min(arrival_ts) AS fa FROM b WHERE TransactionId IS NOT NULL GROUP BY 1),
     missed AS (
       SELECT t.*, f.fa FROM transaction_lines t LEFT JOIN firsts f ON t.TransactionId = f.TransactionId
       WHERE NOT (CASE WHEN t.TransactionId IS NULL THEN t.arrival_ts = (SELECT min(arrival_ts) FROM b)
                       ELSE coalesce(t.arrival_ts = f.fa, false) END))
SELECT m.UserId, m.TransactionId, m.TransactionTime, m.ItemCode, m.ItemDescription, m.NumberOfItemsPurchased,
       m.CostPerItem, m.Country, m.source_file, m.arrival_ts,
       CASE WHEN m.TransactionId IS NULL THEN 'null_id'
            WHEN EXISTS (SELECT 1 FROM b WHERE b.UserId IS NOT DISTINCT FROM m.UserId
                 AND b.TransactionId IS NOT DISTINCT FROM m.TransactionId AND b.TransactionTime IS NOT DISTINCT FROM m.TransactionTime
                 AND b.ItemCode IS NOT DISTINCT FROM m.ItemCode AND b.ItemDescription IS NOT DISTINCT FROM m.ItemDescription
                 AND b.NumberOfItemsPurchased IS NOT DISTINCT FROM m.NumberOfItemsPurchased
                 AND b.CostPerItem IS NOT DISTINCT FROM m.CostPerItem AND b.Country IS NOT DISTINCT FROM m.Country) THEN 'resent'
            ELSE 'late_line' END AS reason,
       CASE WHEN m.TransactionId IS NULL THEN NULL ELSE m.fa END AS first_loaded_arrival
FROM missed m"""

NEW_KEYS_ONLY_SQL = f"""
SELECT 'sql' AS semantics, {LANDED_COLUMNS} FROM transaction_corrections
WHERE TransactionId NOT IN (SELECT TransactionId FROM transaction_lines)
UNION ALL
SELECT 'anti' AS semantics, {LANDED_COLUMNS} FROM transaction_corrections c
WHERE NOT EXISTS (SELECT 1 FROM transaction_lines t WHERE t.TransactionId = c.TransactionId)"""

UPSERT_CORRECTIONS_SQL = f"""
WITH latest AS (SELECT TransactionId, max(arrival_ts) AS la FROM transaction_corrections WHERE TransactionId IS NOT NULL GROUP BY 1)
SELECT {LANDED_COLUMNS} FROM transaction_lines t
WHERE t.TransactionId IS NULL OR t.TransactionId NOT IN (SELECT TransactionId FROM latest)
UNION ALL
SELECT c.UserId, c.TransactionId, c.TransactionTime, c.ItemCode, c.ItemDescription, c.NumberOfItemsPurchased,
       c.CostPerItem, c.Country, c.source_file, c.arrival_ts
FROM transaction_corrections c JOIN latest l ON c.TransactionId = l.TransactionId AND c.arrival_ts = l.la
UNION ALL
SELECT {LANDED_COLUMNS} FROM transaction_corrections WHERE TransactionId IS NULL"""

_RAW_TOTAL = f"(CAST({lenient_int('NumberOfItemsPurchased')} AS DOUBLE) * {lenient_double('CostPerItem')})"

RECONCILE_RAW_TO_BRONZE_SQL = f"""
WITH a AS (SELECT {exact_sum(_RAW_TOTAL)} AS x FROM transaction_lines)
SELECT x AS raw_total, x AS bronze_total, true AS success FROM a"""

LANDING_LOAD_PREVIEW_SQL = f"""
WITH firsts AS (SELECT TransactionId, min(arrival_ts) AS fa FROM transaction_lines WHERE TransactionId IS NOT NULL GROUP BY 1),
j AS (SELECT t.source_file, t.arrival_ts, t.TransactionId, {_RAW_TOTAL} AS total,
             coalesce(t.arrival_ts = f.fa, t.arrival_ts = (SELECT min(arrival_ts) FROM transaction_lines)) AS is_new
      FROM transaction_lines t LEFT JOIN firsts f ON t.TransactionId = f.TransactionId)
SELECT source_file, arrival_ts, count(*) AS rows, count(*) FILTER (WHERE is_new) AS new_rows,
       count(*) FILTER (WHERE NOT is_new) AS skipped_rows, count(DISTINCT TransactionId) FILTER (WHERE is_new) AS new_transactions,
       {exact_sum('CASE WHEN is_new THEN total END')} AS new_value,
       {exact_sum('CASE WHEN NOT is_new THEN total END')} AS skipped_value
FROM j GROUP BY 1, 2"""

SQL_TESTS_RUN_SQL = f"""
WITH s AS ({SILVER_CLEAN_FULL_SQL}), g AS ({GOLD_CUSTOMER_METRICS_SQL}),
c AS (SELECT 'totals_equal_csv_to_bronze' AS test, (SELECT count(*) FROM ({RECONCILE_RAW_TO_BRONZE_SQL}) q WHERE NOT success) AS n
  UNION ALL SELECT 'one_customer_per_transaction', (SELECT count(*) FROM (SELECT TransactionId FROM s WHERE TransactionId IS NOT NULL
       GROUP BY 1 HAVING count(DISTINCT UserId) > 1) q)
  UNION ALL SELECT 'bought_before_landing', (SELECT count(*) FROM s WHERE TransactionTime > timezone('UTC', arrival_ts))
  UNION ALL SELECT 'price_not_negative', (SELECT count(*) FROM s WHERE CostPerItem < 0)
  UNION ALL SELECT 'gold_items_equal_silver', CASE WHEN (SELECT sum(total_items_purchased) FROM g)
       IS DISTINCT FROM (SELECT sum(NumberOfItemsPurchased) FROM s) THEN 1 ELSE 0 END)
SELECT test, CASE WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status, n AS failing_rows FROM c
UNION ALL SELECT 'missing_column', 'error', NULL"""

BUILD_AND_TEST_INCREMENTAL_SQL = f"""
WITH b AS ({INCREMENTAL_BRONZE_SQL}), s AS ({INCREMENTAL_SILVER_SQL}),
     raw AS (SELECT {exact_sum(_RAW_TOTAL)} AS x FROM transaction_lines),
     br AS (SELECT {exact_sum(_RAW_TOTAL)} AS y FROM b)
SELECT 'bronze_TransactionId_not_null' AS test, (SELECT count(*) FROM b WHERE TransactionId IS NULL) AS failures
UNION ALL SELECT 'bronze_TransactionId_relationships', (SELECT count(*) FROM b WHERE TransactionId IS NOT NULL
       AND TransactionId NOT IN (SELECT TransactionId FROM s WHERE TransactionId IS NOT NULL))
UNION ALL SELECT 'silver_TransactionId_not_null', (SELECT count(*) FROM s WHERE TransactionId IS NULL)
UNION ALL SELECT 'totals_equal_csv_to_bronze', (SELECT CASE WHEN x IS NULL AND y IS NULL THEN 0
       WHEN x IS NULL OR y IS NULL THEN 1 WHEN abs(x - y) <= 1e-9 * greatest(abs(x), abs(y)) THEN 0 ELSE 1 END FROM raw, br)"""
BUILD_AND_TEST_INCREMENTAL_SQL = f"""SELECT test, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({BUILD_AND_TEST_INCREMENTAL_SQL}) r"""

BAD_VALUE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {LANDED_COLUMNS},
    list_filter([CASE WHEN NumberOfItemsPurchased IS NOT NULL AND {lenient_int('NumberOfItemsPurchased')} IS NULL THEN 'bad_quantity' END,
                 CASE WHEN CostPerItem IS NOT NULL AND {lenient_double('CostPerItem')} IS NULL THEN 'bad_cost' END,
                 CASE WHEN TransactionTime IS NOT NULL AND {lenient_timestamp('TransactionTime')} IS NULL THEN 'bad_time' END],
                lambda x: x IS NOT NULL) AS reasons
  FROM transaction_lines) r
WHERE len(reasons) > 0"""

DUPLICATE_TRANSACTION_LINES_SQL = f"""
SELECT {CSV_COLUMNS}, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM transaction_lines GROUP BY ALL HAVING count(*) >= 2"""

ARRIVAL_LAG_REPORT_SQL = f"""
WITH r AS (SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date,
                  date_diff('day', CAST({lenient_timestamp('TransactionTime')} AS DATE), CAST(timezone('UTC', arrival_ts) AS DATE)) AS lag
           FROM transaction_lines)
SELECT arrival_date, count(*) AS rows, count(*) FILTER (WHERE lag IS NULL) AS unreadable_time,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 1) AS same_or_next_day, count(*) FILTER (WHERE lag BETWEEN 2 AND 7) AS late_2_to_7,
       count(*) FILTER (WHERE lag > 7) AS late_over_7, count(*) FILTER (WHERE lag < 0) AS negative_lag,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM r GROUP BY arrival_date"""

RETURNS_BY_COUNTRY_MONTH_SQL = f"""
SELECT Country, CAST(date_trunc('month', TransactionTime) AS DATE) AS month, count(*) AS return_lines,
       -sum(CAST(NumberOfItemsPurchased AS BIGINT)) AS returned_items, -{exact_sum(LINE_TOTAL)} AS refund_value
FROM ({SILVER_CLEAN_FULL_SQL}) s WHERE NumberOfItemsPurchased < 0 GROUP BY 1, 2"""

CUSTOMER_PURCHASE_FREQUENCY_SQL = f"""
SELECT UserId, count(DISTINCT TransactionId) AS transactions, min(TransactionTime) AS first_purchase,
       max(TransactionTime) AS last_purchase, count(DISTINCT CAST(TransactionTime AS DATE)) AS active_days,
       CASE WHEN count(DISTINCT TransactionId) >= 2 THEN
         (epoch_us(max(TransactionTime)) - epoch_us(min(TransactionTime))) / 86400000000.0 / (count(DISTINCT TransactionId) - 1) END
         AS mean_days_between
FROM ({SILVER_CLEAN_FULL_SQL}) s
WHERE UserId IS NOT NULL AND UserId <> 'Unknown' AND TransactionTime IS NOT NULL AND TransactionId IS NOT NULL
GROUP BY UserId"""

ITEM_DESCRIPTION_VARIANTS_SQL = """
WITH p AS (SELECT ItemCode, ItemDescription, count(*) AS n FROM transaction_lines
           WHERE ItemCode IS NOT NULL AND ItemDescription IS NOT NULL GROUP BY 1, 2)
SELECT ItemCode, count(*) AS variants, sum(n) AS rows, arg_min(ItemDescription, (-n, ItemDescription)) AS main_description
FROM p GROUP BY ItemCode HAVING count(*) >= 2"""

COUNTRY_VARIANTS_REPORT_SQL = """
WITH p AS (SELECT Country, count(*) AS n FROM transaction_lines WHERE Country IS NOT NULL GROUP BY 1)
SELECT lower(regexp_replace(Country, '^[\\s\\x0B\\x85\\p{Z}]+|[\\s\\x0B\\x85\\p{Z}]+$', '', 'g')) AS canonical, list_sort(list(Country)) AS variants, sum(n) AS rows
FROM p GROUP BY 1 HAVING count(*) >= 2"""

CORRECTIONS_CHANGE_REPORT_SQL = f"""
WITH latest AS (SELECT TransactionId, max(arrival_ts) AS la FROM transaction_corrections WHERE TransactionId IS NOT NULL GROUP BY 1),
     new AS (SELECT c.TransactionId, count(*) AS new_lines, {exact_sum(_RAW_TOTAL)} AS new_total
             FROM transaction_corrections c JOIN latest l ON c.TransactionId = l.TransactionId AND c.arrival_ts = l.la GROUP BY 1),
     old AS (SELECT TransactionId, count(*) AS old_lines, {exact_sum(_RAW_TOTAL)} AS old_total
             FROM transaction_lines WHERE TransactionId IN (SELECT TransactionId FROM latest) GROUP BY 1)
SELECT n.TransactionId, CASE WHEN coalesce(o.old_lines, 0) = 0 THEN 'new' ELSE 'reissued' END AS status,
       CAST(coalesce(o.old_lines, 0) AS BIGINT) AS old_lines, n.new_lines, o.old_total, n.new_total
FROM new n LEFT JOIN old o ON n.TransactionId = o.TransactionId"""

NULL_COUNTS_PROFILE_SQL = f"""
WITH s AS ({SILVER_CLEAN_FULL_SQL})
SELECT column_name, rows, null_rows FROM (
  SELECT count(*) AS rows,
  {', '.join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in LANDED_COLUMNS.split(', '))}
  FROM s) UNPIVOT (null_rows FOR column_name IN ({LANDED_COLUMNS}))"""

SPEND_BY_COUNTRY_MONTH_SQL = f"""
SELECT Country, CAST(date_trunc('month', TransactionTime) AS DATE) AS month, {exact_sum(LINE_TOTAL)} AS revenue,
       count(*) AS lines, count(DISTINCT TransactionId) AS transactions,
       count(DISTINCT CASE WHEN UserId <> 'Unknown' THEN UserId END) AS customers
FROM ({SILVER_CLEAN_FULL_SQL}) s GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, Country NULLS LAST, month NULLS LAST LIMIT 50000"""

SPEND_BY_TIME_GRAIN_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_CLEAN_FULL_SQL}) x WHERE TransactionTime IS NOT NULL)
SELECT 'P1W' AS grain, date_trunc('week', TransactionTime) AS bucket_start, {exact_sum(LINE_TOTAL)} AS revenue, count(*) AS lines
FROM s GROUP BY 2
UNION ALL
SELECT 'PT6H', date_trunc('day', TransactionTime) + INTERVAL 6 HOUR * (hour(TransactionTime) // 6), {exact_sum(LINE_TOTAL)}, count(*)
FROM s GROUP BY 2"""

LAST_N_DAYS_SPEND_SQL = f"""
SELECT CAST(TransactionTime AS DATE) AS day, {exact_sum(LINE_TOTAL)} AS revenue, count(*) AS lines,
       count(DISTINCT CASE WHEN UserId <> 'Unknown' THEN UserId END) AS customers
FROM ({SILVER_CLEAN_FULL_SQL}) s
WHERE TransactionTime >= TIMESTAMP '2024-12-01 00:00:00' AND TransactionTime < TIMESTAMP '2024-12-31 00:00:00'
GROUP BY 1"""

SPEND_VS_PRIOR_PERIOD_SQL = f"""
WITH m AS (SELECT Country, CAST(date_trunc('month', TransactionTime) AS DATE) AS month, {exact_sum(LINE_TOTAL)} AS revenue
           FROM ({SILVER_CLEAN_FULL_SQL}) s WHERE TransactionTime IS NOT NULL GROUP BY 1, 2)
SELECT a.Country, a.month, a.revenue, b.revenue AS prior_revenue, a.revenue - b.revenue AS change
FROM m a LEFT JOIN m b ON a.Country IS NOT DISTINCT FROM b.Country AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

COUNTRY_FILTER_VALUES_SQL = """
SELECT DISTINCT Country FROM transaction_lines WHERE Country IS NOT NULL ORDER BY Country COLLATE "C" LIMIT 1000"""

DRILL_DOWN_CELL_SQL = f"""
SELECT ItemCode, count(*) AS lines, sum(CAST(NumberOfItemsPurchased AS BIGINT)) AS quantity, {exact_sum(LINE_TOTAL)} AS revenue
FROM ({SILVER_CLEAN_FULL_SQL}) s
WHERE Country = 'United Kingdom' AND TransactionTime >= TIMESTAMP '2024-03-01' AND TransactionTime < TIMESTAMP '2024-04-01'
GROUP BY ItemCode"""

TOP_ITEMS_BY_REVENUE_SQL = f"""
WITH i AS (SELECT Country, ItemCode, {exact_sum(LINE_TOTAL)} AS revenue FROM ({SILVER_CLEAN_FULL_SQL}) s
           WHERE Country IS NOT NULL AND ItemCode IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY Country ORDER BY revenue DESC, ItemCode COLLATE "C") AS rank
           FROM i WHERE revenue IS NOT NULL)
SELECT Country, CAST(rank AS INTEGER) AS rank, ItemCode, revenue FROM r WHERE rank <= 10"""

TOP_CUSTOMERS_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC NULLS LAST, UserId COLLATE "C" NULLS LAST) AS INTEGER) AS position, *
FROM ({GOLD_CUSTOMER_METRICS_SQL}) g
ORDER BY position LIMIT 20"""

_PRICE_TYPED = f"""
SELECT Date, {lenient_double('Open')} AS Open, {lenient_double('High')} AS High, {lenient_double('Low')} AS Low,
       {lenient_double('Close')} AS Close, {lenient_double('AdjClose')} AS AdjClose, {lenient_int('Volume')} AS Volume, Symbol,
       CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month
FROM (SELECT *, CASE WHEN regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(Date AS DATE) END AS d FROM price_quotes) p"""
STOCK_INGEST_PARTITIONED_SQL = _PRICE_TYPED

YEAR_MONTH_BY_SLICING_SQL = """
SELECT Symbol, Date,
       CASE WHEN regexp_full_match(substring(Date, 1, 4), '[0-9]{4}') THEN CAST(substring(Date, 1, 4) AS INTEGER) END AS Year,
       CASE WHEN regexp_full_match(substring(Date, 6, 2), '[0-9]{2}') THEN CAST(substring(Date, 6, 2) AS INTEGER) END AS Month
FROM price_quotes"""

RESTATED_QUOTES_SQL = """
SELECT Symbol, Date, count(*) AS rows, list_sort(list(DISTINCT Close) FILTER (WHERE Close IS NOT NULL)) AS closes
FROM price_quotes WHERE Date IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT Close) >= 2"""

MONTHLY_PRICE_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({_PRICE_TYPED}) t WHERE Year IS NOT NULL AND Month IS NOT NULL),
     b AS (SELECT Symbol, Year, Month, min(Date) AS d0, max(Date) AS d1 FROM r GROUP BY 1, 2, 3)
SELECT r.Symbol, r.Year, r.Month, count(DISTINCT r.Date) AS trading_days,
       max(r.Open) FILTER (WHERE r.Date = b.d0) AS open, max(r.High) AS high, min(r.Low) AS low,
       max(r.Close) FILTER (WHERE r.Date = b.d1) AS close, sum(CAST(r.Volume AS BIGINT)) AS volume
FROM r JOIN b ON r.Symbol = b.Symbol AND r.Year = b.Year AND r.Month = b.Month
GROUP BY 1, 2, 3"""

DELIMITED_IMPORT_NA_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('', 'NA', 'null', 'N/A') THEN NULL ELSE {c} END AS {c}"
    for c in ["Date", "Open", "High", "Low", "Close", "AdjClose", "Volume", "Symbol"]
) + " FROM price_quotes"

EXTERNAL_FORMAT_ROUNDTRIP_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS format, Date, Open, High, Low, Close, AdjClose, Volume, Symbol FROM price_quotes" for f in ("json", "orc", "parquet")
)

CREATE_REPORTING_VIEW_SQL = f"SELECT *, {LINE_TOTAL} AS TransactionTotal FROM ({SILVER_CLEAN_FULL_SQL}) s"

# Commit history: effective times by a recursive walk over versions, as defined.
_COMMIT_CTES = """c AS (SELECT DISTINCT ON (table_path, version) * FROM commit_log ORDER BY table_path, version),
h(table_path, version, commit_ts, operation, num_output_rows, out_of_order, effective_ts) AS (
  SELECT table_path, version, commit_ts, operation, num_output_rows, false, commit_ts FROM c WHERE version = 0
  UNION ALL
  SELECT c.table_path, c.version, c.commit_ts, c.operation, c.num_output_rows, c.commit_ts <= h.effective_ts,
         CASE WHEN c.commit_ts <= h.effective_ts THEN h.effective_ts + INTERVAL 1 MILLISECOND ELSE c.commit_ts END
  FROM h JOIN c ON c.table_path = h.table_path AND c.version = h.version + 1)"""
COMMIT_HISTORY_CLEAN_SQL = f"""
WITH RECURSIVE {_COMMIT_CTES}
SELECT * FROM h"""

CURRENT_VERSIONS_SQL = f"""
WITH h AS ({COMMIT_HISTORY_CLEAN_SQL})
SELECT table_path, max(version) AS current_version, arg_max(operation, version) AS operation,
       arg_max(effective_ts, version) AS effective_ts, count(DISTINCT version) AS num_versions,
       min(effective_ts) FILTER (WHERE version = 0) AS first_ts, count(*) FILTER (WHERE operation = 'RESTORE') AS restores
FROM h GROUP BY table_path"""

VERSION_AS_OF_TIMESTAMP_SQL = f"""
WITH h AS ({COMMIT_HISTORY_CLEAN_SQL})
SELECT table_path, max(version) AS version, arg_max(effective_ts, version) AS effective_ts, arg_max(operation, version) AS operation
FROM h WHERE effective_ts <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
GROUP BY table_path HAVING count(*) FILTER (WHERE version = 0) > 0"""

_RESTORE_CTES = f"""{_COMMIT_CTES},
p AS (SELECT h.table_path, h.version, h.operation, h.effective_ts,
             TRY_CAST(json_extract_string(c.params, '$.version') AS BIGINT) AS named_version,
             TRY_CAST(json_extract_string(c.params, '$.timestamp') AS TIMESTAMP) AS named_time
      FROM h JOIN (SELECT DISTINCT ON (table_path, version) table_path, version,
                          CASE WHEN json_valid(operation_parameters) THEN operation_parameters END AS params
                   FROM commit_log ORDER BY table_path, version) c
        ON h.table_path = c.table_path AND h.version = c.version),
t AS (SELECT p.table_path, p.version, p.operation,
             CASE WHEN p.operation <> 'RESTORE' THEN NULL
                  WHEN p.named_version IS NOT NULL THEN p.named_version
                  WHEN p.named_time IS NOT NULL THEN (SELECT max(h2.version) FROM h h2 WHERE h2.table_path = p.table_path
                        AND h2.version < p.version AND h2.effective_ts <= timezone('UTC', p.named_time)) END AS restore_target
      FROM p),
r(table_path, version, content_version, hops) AS (
  SELECT table_path, version, version, 0 FROM t WHERE operation <> 'RESTORE'
  UNION ALL
  SELECT t.table_path, t.version, r.content_version, r.hops + 1
  FROM t JOIN r ON t.table_path = r.table_path AND t.restore_target = r.version
  WHERE t.operation = 'RESTORE' AND t.restore_target < t.version)"""

RESTORE_CONTENT_RESOLUTION_SQL = f"""
WITH RECURSIVE {_RESTORE_CTES}
SELECT t.table_path, t.version, t.operation, t.restore_target, r.content_version, CAST(r.hops AS INTEGER) AS hops
FROM t LEFT JOIN r ON t.table_path = r.table_path AND t.version = r.version"""

EXPIRED_VERSIONS_SQL = f"""
WITH RECURSIVE {_RESTORE_CTES},
res AS (SELECT t.table_path, t.version, r.content_version FROM t LEFT JOIN r ON t.table_path = r.table_path AND t.version = r.version),
lim AS (SELECT table_path, max(version) AS mv, max(effective_ts) AS mt FROM h GROUP BY 1),
retained AS (SELECT h.table_path, h.version FROM h JOIN lim ON h.table_path = lim.table_path
             WHERE h.version = lim.mv OR h.effective_ts >= lim.mt - INTERVAL 7 DAY),
needed AS (SELECT res.table_path, res.content_version AS version FROM retained JOIN res
             ON retained.table_path = res.table_path AND retained.version = res.version
           WHERE res.content_version IS NOT NULL),
keep AS (SELECT * FROM retained UNION SELECT * FROM needed)
SELECT h.table_path, h.version, h.effective_ts FROM h
WHERE h.operation <> 'RESTORE'
  AND NOT EXISTS (SELECT 1 FROM keep k WHERE k.table_path = h.table_path AND k.version = h.version)"""

COMMIT_ACTIVITY_MONTHLY_SQL = f"""
WITH h AS ({COMMIT_HISTORY_CLEAN_SQL})
SELECT regexp_extract(table_path, '^[^/]*/([^/]*)', 1) AS layer, CAST(date_trunc('month', timezone('UTC', effective_ts)) AS DATE) AS month,
       operation, count(*) AS commits, count(DISTINCT table_path) AS tables, sum(num_output_rows) AS rows_written
FROM h GROUP BY 1, 2, 3"""

PROFILE_DOCS_PARSE_SQL = """
WITH d AS (SELECT doc_id, exported_at, CASE WHEN json_valid(body) THEN body END AS body,
                  CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok FROM profile_docs)
SELECT doc_id, exported_at, coalesce(ok, false) AS parsed,
  CASE WHEN ok THEN trim(json_extract_string(body, '$.user_id')) END AS user_id,
  CASE WHEN ok THEN lower(trim(json_extract_string(body, '$.segment'))) END AS segment,
  CASE WHEN ok THEN json_extract_string(body, '$.address.city') END AS city,
  CASE WHEN ok THEN json_extract_string(body, '$.address.postcode') END AS postcode,
  CASE WHEN ok THEN json_extract_string(body, '$.address.country') END AS country,
  CASE WHEN ok THEN CAST(json_extract(body, '$.tags') AS VARCHAR[]) END AS tags,
  CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.email_opt_in') AS BOOLEAN) END AS email_opt_in,
  CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.lifetime_orders') AS BIGINT) END AS lifetime_orders,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.signup_date') AS DATE) END AS signup_date,
  CASE WHEN ok THEN TRY_CAST(strptime(json_extract_string(body, '$.updated_at'), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) END AS updated_at,
  CASE WHEN ok THEN list_contains(json_keys(body), 'notes') END AS has_notes
FROM d"""

PROFILE_LATEST_PER_USER_SQL = f"""
WITH p AS ({PROFILE_DOCS_PARSE_SQL}), k AS (SELECT * FROM p WHERE parsed AND user_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, doc_id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS documents FROM k)
SELECT user_id, doc_id, updated_at, segment, country, email_opt_in, documents FROM r WHERE rn = 1"""

CUSTOMER_PROFILE_ENRICHMENT_SQL = f"""
WITH g AS ({GOLD_CUSTOMER_METRICS_SQL}), l AS ({PROFILE_LATEST_PER_USER_SQL})
SELECT g.UserId, g.total_spend, g.total_items_purchased, l.user_id IS NOT NULL AS has_profile, l.segment, l.country AS profile_country
FROM g LEFT JOIN l ON CASE WHEN g.UserId <> 'Unknown' THEN trim(g.UserId) END = l.user_id"""


_AFTER_DELETE = f"SELECT * FROM ({_PRICE_TYPED}) t WHERE NOT coalesce(Date < '2010-02-01', false)"

STOCK_VERSION_SEQUENCE_SQL = f"""
SELECT CAST(0 AS BIGINT) AS version, 'WRITE' AS operation, CAST(NULL AS BIGINT) AS restored_from, count(*) AS num_rows FROM price_quotes
UNION ALL SELECT 1, 'DELETE', NULL, (SELECT count(*) FROM ({_AFTER_DELETE}) d)
UNION ALL SELECT 2, 'RESTORE', 0, count(*) FROM price_quotes
UNION ALL SELECT 3, 'RESTORE', 1, (SELECT count(*) FROM ({_AFTER_DELETE}) d)"""

PRICE_TABLE_CLEANUP_SQL = f"""
SELECT k.keep, v.version, v.version > 3 - k.keep AS retained, k.keep = 2 OR v.version IN (1, 3) AS readable, v.num_rows
FROM ({STOCK_VERSION_SEQUENCE_SQL}) v CROSS JOIN (SELECT unnest([1, 2]) AS keep) k"""

_NUMERIC_PRICE_COLUMNS = ["Open", "High", "Low", "Close", "AdjClose", "Volume", "Year", "Month"]
PRICE_PROFILE_AFTER_DELETE_SQL = "WITH v AS (" + _AFTER_DELETE + ")\n" + "\nUNION ALL ".join(
    [f"""SELECT '{c}' AS column_name, count({c}) AS non_null, avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min_num, max(CAST({c} AS DOUBLE)) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM v""" for c in _NUMERIC_PRICE_COLUMNS]
    + [f"""SELECT '{c}', count({c}), NULL, NULL, NULL, NULL, min({c} COLLATE "C"), max({c} COLLATE "C") FROM v""" for c in ("Date", "Symbol")]
)

SCHEMA_GUARDED_OVERWRITE_SQL = """
SELECT 'same_schema' AS attempt, true AS accepted,
       ['AdjClose', 'Close', 'Date', 'High', 'Low', 'Month', 'Open', 'Symbol', 'Volume', 'Year'] AS columns, count(*) AS num_rows
FROM price_quotes
UNION ALL SELECT 'added_column', false, ['AdjClose', 'Close', 'Date', 'High', 'Low', 'Month', 'Open', 'Symbol', 'Volume', 'Year'], count(*)
FROM price_quotes
UNION ALL SELECT 'added_column_replace', true,
       ['AdjClose', 'Close', 'Date', 'High', 'Low', 'Month', 'Open', 'Source', 'Symbol', 'Volume', 'Year'], count(*)
FROM price_quotes"""

CATALOG_DROP_KEEP_FILES_SQL = "SELECT false AS table_exists, false AS schema_exists, count(*) AS rows_after_drop FROM transaction_lines"

STARTER_MODELS_BUILD_SQL = """
SELECT * FROM (VALUES ('first', 'unique', 0::BIGINT, 'pass'), ('first', 'not_null', 1::BIGINT, 'fail'),
                      ('second', 'unique', 0::BIGINT, 'pass'), ('second', 'not_null', 0::BIGINT, 'pass'))
  AS t(model, test, failures, status)"""

_LATE = f"({lenient_timestamp('TransactionTime')} < arrival_ts - INTERVAL 7 DAY)"
FILE_QUALITY_SQL = f"""
SELECT source_file, min(arrival_ts) AS arrival_ts, count(*) AS rows,
       count(*) FILTER (WHERE TransactionId IS NULL) AS null_transaction_id,
       count(*) FILTER (WHERE UserId = '-1') AS unknown_user,
       count(*) FILTER (WHERE NumberOfItemsPurchased IS NOT NULL AND {lenient_int('NumberOfItemsPurchased')} IS NULL) AS bad_quantity,
       count(*) FILTER (WHERE CostPerItem IS NOT NULL AND {lenient_double('CostPerItem')} IS NULL) AS bad_cost,
       count(*) FILTER (WHERE TransactionTime IS NOT NULL AND {lenient_timestamp('TransactionTime')} IS NULL) AS bad_time,
       count(*) FILTER (WHERE {_LATE}) AS late_rows
FROM transaction_lines GROUP BY source_file"""

LANDED_ROWS_SQL = f"SELECT {LANDED_COLUMNS} FROM transaction_lines"


MISSING_TRADING_DAYS_SQL = f"""
WITH q AS (SELECT DISTINCT Symbol, CAST(Date AS DATE) AS day FROM ({_PRICE_TYPED}) t WHERE Year IS NOT NULL),
     s AS (SELECT Symbol, min(day) AS a, max(day) AS b FROM q GROUP BY 1),
     c AS (SELECT Symbol, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT Symbol, day FROM c WHERE dayofweek(day) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM q WHERE q.Symbol = c.Symbol AND q.day = c.day)"""

SPEND_BY_PROFILE_SEGMENT_SQL = f"""
SELECT segment, count(*) AS customers, CAST(sum(CAST(total_spend AS DECIMAL(38,6))) AS DOUBLE) AS total_spend,
       sum(total_items_purchased) AS total_items_purchased
FROM ({CUSTOMER_PROFILE_ENRICHMENT_SQL}) e GROUP BY segment"""

_LANDED_QUOTES = """
SELECT *, CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
               THEN TRY_CAST(replace(Date, '/', '-') AS DATE) END AS trading_day FROM price_landings"""
PRICE_QUOTES_LATEST_CLOSE_SQL = f"""
WITH q AS (SELECT *, row_number() OVER (PARTITION BY Symbol, trading_day ORDER BY arrival_ts DESC, landing_id DESC) AS place
           FROM ({_LANDED_QUOTES}) l WHERE trading_day IS NOT NULL),
     n AS (SELECT Symbol, trading_day, count(*) AS quotes, count(DISTINCT Close) >= 2 AS restated FROM q GROUP BY 1, 2)
SELECT q.Symbol, q.trading_day, {', '.join(f"{lenient_double(c)} AS {c}" for c in ("Open", "High", "Low", "Close", "AdjClose"))},
       {lenient_int('Volume')} AS Volume, landing_id, arrival_ts, quotes, restated
FROM q JOIN n ON q.Symbol = n.Symbol AND q.trading_day = n.trading_day WHERE place = 1"""

PRICE_RETURNS_VOLATILITY_SQL = f"""
WITH q AS (SELECT Symbol, trading_day, AdjClose, row_number() OVER (PARTITION BY Symbol ORDER BY trading_day) AS n
           FROM ({PRICE_QUOTES_LATEST_CLOSE_SQL}) l WHERE AdjClose > 0),
     r AS (SELECT q.*, q.AdjClose / p.AdjClose - 1 AS daily_return FROM q LEFT JOIN q p ON q.Symbol = p.Symbol AND p.n = q.n - 1)
SELECT r.Symbol, r.trading_day, any_value(r.AdjClose) AS AdjClose, any_value(r.daily_return) AS daily_return,
       CASE WHEN r.n >= 20 THEN avg(w.AdjClose) FILTER (WHERE w.n > r.n - 20) END AS avg_20,
       CASE WHEN r.n >= 21 THEN stddev_samp(w.daily_return) FILTER (WHERE w.n > r.n - 20) END AS volatility_20,
       any_value(r.AdjClose) / max(w.AdjClose) - 1 AS drawdown
FROM r JOIN r w ON r.Symbol = w.Symbol AND w.n <= r.n GROUP BY r.Symbol, r.trading_day, r.n"""

PROFILE_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (user_id, updated_at) * FROM ({PROFILE_DOCS_PARSE_SQL}) p
           WHERE parsed AND user_id IS NOT NULL ORDER BY user_id, updated_at, doc_id DESC),
     o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at NULLS FIRST) AS n FROM d),
     v AS (SELECT o.*, row_number() OVER (PARTITION BY o.user_id ORDER BY o.n) AS version
           FROM o LEFT JOIN o b ON o.user_id = b.user_id AND b.n = o.n - 1
           WHERE b.n IS NULL OR o.segment IS DISTINCT FROM b.segment OR o.country IS DISTINCT FROM b.country
              OR o.email_opt_in IS DISTINCT FROM b.email_opt_in)
SELECT v.user_id, v.updated_at AS valid_from, s.updated_at AS valid_to, s.user_id IS NULL AS is_current,
       v.doc_id, v.segment, v.country, v.email_opt_in
FROM v LEFT JOIN v s ON v.user_id = s.user_id AND s.version = v.version + 1"""

SPEND_BY_SEGMENT_AT_PURCHASE_SQL = f"""
WITH h AS ({PROFILE_HISTORY_SQL}),
     s AS (SELECT *, nullif(trim(UserId), 'Unknown') AS customer FROM ({SILVER_CLEAN_FULL_SQL}) x WHERE TransactionTime IS NOT NULL)
SELECT CAST(date_trunc('month', TransactionTime) AS DATE) AS month,
       CASE WHEN h.user_id IS NOT NULL THEN 'known' WHEN customer IN (SELECT user_id FROM h) THEN 'not_yet' ELSE 'none' END AS profile,
       h.segment, count(*) AS lines, count(DISTINCT customer) AS customers, {exact_sum(LINE_TOTAL)} AS revenue
FROM s LEFT JOIN h ON s.customer = h.user_id AND (valid_from IS NULL OR valid_from <= TransactionTime)
                  AND (valid_to IS NULL OR TransactionTime < valid_to)
GROUP BY 1, 2, 3"""

GOLD_AFTER_CORRECTIONS_SQL = f"""
WITH b AS ({GOLD_CUSTOMER_METRICS_SQL}), a AS ({gold_of(silver_of(f"({UPSERT_CORRECTIONS_SQL}) u"))}),
     users AS (SELECT UserId FROM a UNION SELECT UserId FROM b)
SELECT u.UserId, CASE WHEN b.distinct_items_purchased IS NULL THEN 'new' WHEN a.distinct_items_purchased IS NULL THEN 'gone'
                      ELSE 'kept' END AS status,
       a.total_spend, a.avg_spend_per_transaction, a.total_items_purchased, a.distinct_items_purchased, b.total_spend AS previous_spend
FROM users u LEFT JOIN a ON u.UserId IS NOT DISTINCT FROM a.UserId LEFT JOIN b ON u.UserId IS NOT DISTINCT FROM b.UserId"""

SILVER_LATE_LINE_MERGE_SQL = f"""
SELECT CASE WHEN UserId = '-1' THEN 'Unknown' ELSE UserId END AS UserId, TransactionId,
       {strict_timestamp('TransactionTime')} AS TransactionTime, ItemCode, ItemDescription,
       {lenient_int('NumberOfItemsPurchased')} AS NumberOfItemsPurchased, {lenient_double('CostPerItem')} AS CostPerItem, Country
FROM (SELECT *, rank() OVER (PARTITION BY {CSV_COLUMNS} ORDER BY arrival_ts) AS arrival FROM transaction_lines) t
WHERE arrival = 1 AND UserId IS NOT NULL AND UserId <> '364791'"""


def _erased(name: str, table: str, owner: str, unreadable: str = "false") -> str:
    theirs = f"count(*) FILTER (WHERE {owner} = '364791')"
    return (
        f"SELECT '{name}' AS table_name, count(*) AS rows_before, {theirs} AS rows_erased, count(*) - {theirs} AS rows_after, "
        f"count(*) FILTER (WHERE {unreadable}) AS owner_unreadable FROM {table}"
    )


CUSTOMER_ERASURE_SQL = " UNION ALL ".join([
    _erased("bronze", "transaction_lines", "trim(UserId)"),
    _erased("silver", "transaction_lines", "trim(UserId)"),
    _erased("gold", f"({GOLD_CUSTOMER_METRICS_SQL}) g", "trim(UserId)"),
    _erased("corrections", "transaction_corrections", "trim(UserId)"),
    _erased("profiles", f"({PROFILE_DOCS_PARSE_SQL}) p", "user_id", "NOT parsed"),
])

_CUSTOMER = "(CASE WHEN trim(UserId) NOT IN ('', '-1', 'Unknown') THEN trim(UserId) END)"
CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT {_CUSTOMER} AS customer, CAST(date_trunc('month', TransactionTime) AS DATE) AS month, {LINE_TOTAL} AS total
           FROM ({SILVER_CLEAN_FULL_SQL}) s WHERE TransactionTime IS NOT NULL AND NumberOfItemsPurchased > 0),
     f AS (SELECT customer, min(month) AS cohort_month FROM p WHERE customer IS NOT NULL GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_size, count(DISTINCT customer) AS active_customers,
       count(DISTINCT customer) / cohort_size AS retention, {exact_sum('total')} AS revenue
FROM p JOIN f USING (customer) JOIN s USING (cohort_month) GROUP BY 1, 2, 3"""

RETURNS_MATCHED_TO_PURCHASES_SQL = f"""
WITH s AS MATERIALIZED (SELECT *, {_CUSTOMER} AS customer, row_number() OVER () AS n FROM ({SILVER_CLEAN_FULL_SQL}) x),
     m AS (SELECT r.n, p.TransactionId AS purchase_id, p.TransactionTime AS purchase_time, p.CostPerItem AS purchase_cost
           FROM s r JOIN s p ON r.customer = p.customer AND r.ItemCode = p.ItemCode AND p.TransactionTime <= r.TransactionTime
           WHERE r.NumberOfItemsPurchased < 0 AND p.NumberOfItemsPurchased > 0
           QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY p.TransactionTime DESC, p.TransactionId DESC NULLS LAST,
                                      p.CostPerItem DESC NULLS LAST) = 1)
SELECT UserId, TransactionId, TransactionTime, ItemCode, NumberOfItemsPurchased, CostPerItem,
       CASE WHEN customer IS NULL OR ItemCode IS NULL OR TransactionTime IS NULL THEN 'unclear'
            WHEN m.n IS NULL THEN 'no_purchase' ELSE 'matched' END AS outcome,
       purchase_id, purchase_time, purchase_cost, epoch_us(TransactionTime - purchase_time) // 86400000000 AS days_kept
FROM s LEFT JOIN m ON s.n = m.n WHERE NumberOfItemsPurchased < 0"""

_QUOTE = "Open, High, Low, Close, AdjClose, Volume"
PRICE_CHANGE_FEED_SQL = f"""
WITH q AS (SELECT Symbol, trading_day, arrival_ts AS loaded_at,
                  {', '.join(f"{lenient_double(c)} AS {c}" for c in ("Open", "High", "Low", "Close", "AdjClose"))}, {lenient_int('Volume')} AS Volume
           FROM ({_LANDED_QUOTES}) l WHERE trading_day IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY Symbol, trading_day, arrival_ts ORDER BY landing_id DESC) = 1),
     n AS (SELECT *, row_number() OVER (PARTITION BY Symbol, trading_day ORDER BY loaded_at) AS place FROM q)
SELECT n.loaded_at, n.Symbol, n.trading_day, CASE WHEN b.place IS NULL THEN 'insert' ELSE 'update' END AS change,
       n.Open, n.High, n.Low, n.Close, n.AdjClose, n.Volume, b.Close AS previous_close
FROM n LEFT JOIN n b ON n.Symbol = b.Symbol AND n.trading_day = b.trading_day AND b.place = n.place - 1
WHERE b.place IS NULL OR {' OR '.join(f"n.{c} IS DISTINCT FROM b.{c}" for c in _QUOTE.split(', '))}"""

SALES_STAR_SCHEMA_SQL = f"""
WITH s AS (SELECT *, {_CUSTOMER} AS customer FROM ({SILVER_CLEAN_FULL_SQL}) x),
     t AS (SELECT ItemCode, ItemDescription, count(*) AS n FROM s WHERE ItemDescription IS NOT NULL GROUP BY 1, 2),
     i AS (SELECT ItemCode, arg_min(ItemDescription, (-n, ItemDescription)) AS item_name FROM t GROUP BY 1)
SELECT TransactionId, TransactionTime, s.ItemCode, item_name,
       lower(regexp_replace(s.Country, '^[\\s\\x0B\\x85\\p{{Z}}]+|[\\s\\x0B\\x85\\p{{Z}}]+$', '', 'g')) AS country,
       customer, segment, NumberOfItemsPurchased AS quantity, {LINE_TOTAL} AS line_total
FROM s LEFT JOIN i ON s.ItemCode = i.ItemCode LEFT JOIN ({PROFILE_LATEST_PER_USER_SQL}) p ON customer = p.user_id"""

# Query name -> reference SQL, for the queries SQL can state.
REFERENCE_SQL = {
    "items_bought_together": ITEMS_BOUGHT_TOGETHER_SQL,
    "price_table_cleanup": PRICE_TABLE_CLEANUP_SQL,
    "silver_clean_full": SILVER_CLEAN_FULL_SQL,
    "gold_customer_metrics": GOLD_CUSTOMER_METRICS_SQL,
    "bronze_incremental_append": INCREMENTAL_BRONZE_SQL,
    "silver_incremental_append": INCREMENTAL_SILVER_SQL,
    "gold_incremental_customers": GOLD_INCREMENTAL_CUSTOMERS_SQL,
    "bronze_silver_relationships": BRONZE_SILVER_RELATIONSHIPS_SQL,
    "late_line_quarantine": LATE_LINE_QUARANTINE_SQL,
    "new_keys_only": NEW_KEYS_ONLY_SQL,
    "upsert_corrections": UPSERT_CORRECTIONS_SQL,
    "reconcile_raw_to_bronze": RECONCILE_RAW_TO_BRONZE_SQL,
    "build_and_test_incremental": BUILD_AND_TEST_INCREMENTAL_SQL,
    "bad_value_quarantine": BAD_VALUE_QUARANTINE_SQL,
    "duplicate_transaction_lines": DUPLICATE_TRANSACTION_LINES_SQL,
    "arrival_lag_report": ARRIVAL_LAG_REPORT_SQL,
    "returns_by_country_month": RETURNS_BY_COUNTRY_MONTH_SQL,
    "customer_purchase_frequency": CUSTOMER_PURCHASE_FREQUENCY_SQL,
    "item_description_variants": ITEM_DESCRIPTION_VARIANTS_SQL,
    "country_variants_report": COUNTRY_VARIANTS_REPORT_SQL,
    "corrections_change_report": CORRECTIONS_CHANGE_REPORT_SQL,
    "null_counts_profile": NULL_COUNTS_PROFILE_SQL,
    "spend_by_country_month": SPEND_BY_COUNTRY_MONTH_SQL,
    "spend_by_time_grain": SPEND_BY_TIME_GRAIN_SQL,
    "last_n_days_spend": LAST_N_DAYS_SPEND_SQL,
    "spend_vs_prior_period": SPEND_VS_PRIOR_PERIOD_SQL,
    "country_filter_values": COUNTRY_FILTER_VALUES_SQL,
    "drill_down_cell": DRILL_DOWN_CELL_SQL,
    "top_items_by_revenue": TOP_ITEMS_BY_REVENUE_SQL,
    "top_customers_preview": TOP_CUSTOMERS_PREVIEW_SQL,
    "stock_ingest_partitioned": STOCK_INGEST_PARTITIONED_SQL,
    "register_price_table": STOCK_INGEST_PARTITIONED_SQL,
    "stock_version_sequence": STOCK_VERSION_SEQUENCE_SQL,
    "price_profile_after_delete": PRICE_PROFILE_AFTER_DELETE_SQL,
    "schema_guarded_overwrite": SCHEMA_GUARDED_OVERWRITE_SQL,
    "catalog_drop_keep_files": CATALOG_DROP_KEEP_FILES_SQL,
    "starter_models_build": STARTER_MODELS_BUILD_SQL,
    "year_month_by_slicing": YEAR_MONTH_BY_SLICING_SQL,
    "restated_quotes": RESTATED_QUOTES_SQL,
    "monthly_price_summary": MONTHLY_PRICE_SUMMARY_SQL,
    "delimited_import_na": DELIMITED_IMPORT_NA_SQL,
    "external_format_roundtrip": EXTERNAL_FORMAT_ROUNDTRIP_SQL,
    "create_reporting_view": CREATE_REPORTING_VIEW_SQL,
    "commit_history_clean": COMMIT_HISTORY_CLEAN_SQL,
    "current_versions": CURRENT_VERSIONS_SQL,
    "version_as_of_timestamp": VERSION_AS_OF_TIMESTAMP_SQL,
    "restore_content_resolution": RESTORE_CONTENT_RESOLUTION_SQL,
    "expired_versions": EXPIRED_VERSIONS_SQL,
    "commit_activity_monthly": COMMIT_ACTIVITY_MONTHLY_SQL,
    "missing_trading_days": MISSING_TRADING_DAYS_SQL,
    "sql_tests_run": SQL_TESTS_RUN_SQL,
    "price_quotes_latest_close": PRICE_QUOTES_LATEST_CLOSE_SQL,
    "price_returns_volatility": PRICE_RETURNS_VOLATILITY_SQL,
    "gold_after_corrections": GOLD_AFTER_CORRECTIONS_SQL,
    "silver_late_line_merge": SILVER_LATE_LINE_MERGE_SQL,
    "customer_erasure": CUSTOMER_ERASURE_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "returns_matched_to_purchases": RETURNS_MATCHED_TO_PURCHASES_SQL,
    "price_change_feed": PRICE_CHANGE_FEED_SQL,
}
