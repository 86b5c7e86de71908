"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

The SQL states each result directly from its definition (distinct counts,
joins with their fan-out), independently of the jobs' Spark plans. Tables
are visible as views named after the input tables.
"""

ELIGIBLE = """eligible AS (
  SELECT user_id, sign_up_date FROM app_users
  WHERE lower(rtrim(sdk_merchant)) = 'main' AND NOT is_high_frequency)"""

ANCHOR_ORDERS = """anchor_orders AS (
  SELECT order_id, user_id, order_creation_date, status FROM order_log
  WHERE regexp_matches(status, 'succ|compl|conf', 'i')
    AND order_creation_date > TIMESTAMP '2017-04-01 00:00:00')"""

ACTIVITY_ORDERS = """activity_orders AS (
  SELECT order_id, user_id, order_creation_date, status FROM order_log
  WHERE regexp_matches(status, 'succ|comp|conf', 'i')
    AND order_creation_date > TIMESTAMP '2017-04-01 00:00:00')"""

FIRST_ORDER_ANCHORS = """anchors AS (
  SELECT e.user_id, min(o.order_creation_date) AS first_order_ts,
         CAST(date_trunc('month', min(o.order_creation_date)) AS DATE) AS cohort_month
  FROM eligible e JOIN anchor_orders o ON o.user_id = e.user_id
  GROUP BY e.user_id)"""

SIGNUP_ANCHORS = """signups AS (
  SELECT user_id, sign_up_date, CAST(date_trunc('month', sign_up_date) AS DATE) AS cohort_month
  FROM eligible WHERE sign_up_date IS NOT NULL)"""

COUNTED_TXNS = """counted AS (
  SELECT DISTINCT txn_id, ts, metric AS Metric, value, user_id, order_id, ingested_at
  FROM unit_txns WHERE metric IS NOT NULL AND value IS NOT NULL)"""

HOURLY = COUNTED_TXNS + """,
hourly AS (
  SELECT date_trunc('hour', ts) AS hour_start, Metric,
         CASE WHEN day(ts) <= 15 THEN 'FirstHalf' ELSE 'SecondHalf' END AS HalfOfMonth,
         CAST(hour(ts) AS INTEGER) AS Hour, sum(value) AS total, count(*) AS row_count
  FROM counted GROUP BY ALL)"""

THRESHOLDS_AT_0_8 = HOURLY + """,
limits AS (
  SELECT HalfOfMonth, Hour, Metric,
         list_sort(list(total))[CAST(ceil(0.8 * count(*)) AS INTEGER)] AS Threshold, count(*) AS points
  FROM hourly
  WHERE hour_start >= TIMESTAMP '2018-12-01 00:00:00' AND hour_start < TIMESTAMP '2019-02-01 00:00:00'
  GROUP BY ALL)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
