"""Intake checks: orders, payments, the transaction feed, and database landing."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import MonitorConfig
from cohortlens.functions.expressions import wall_clock
from cohortlens.operators import quality as Q
from cohortlens.operators.thresholds import counted_txns
from cohortlens.sources.jdbc import key_ranges
from cohortlens.sources.landing import LandedTable, in_key_order
from cohortlens.sources.schemas import APP_USERS, ORDER_LOG, PAYMENT_ROWS
from cohortlens.sources.storage import run_folder
from cohortlens.sources.tables import Tables

DEFAULT = MonitorConfig()


def split_orders(orders: DataFrame, users: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write passing orders to ``<out_dir>/outcome=clean`` and failing ones,
    with their reason, to ``<out_dir>/outcome=quarantine``: one scan and one
    write, and the two tables' rows add up to the input's. Returns both
    tables; either may be empty."""
    checked = Q.order_intake(orders, users).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    checked.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    # The declared schema reads a folder that lacks one outcome, or both.
    written = orders.sparkSession.read.schema(checked.schema).parquet(out_dir)
    return (written.where("outcome = 'clean'").drop("outcome", "reason"),
            written.where("outcome = 'quarantine'").drop("outcome"))


def order_intake_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    _, quarantine = split_orders(t.order_log, t.app_users, out_dir or run_folder(spark, "order_intake"))
    return quarantine.select("order_id", "reason")


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.orphan_payments(t.payment_rows, t.order_log).select("payment_id", "order_id", "payAmt")


def txn_feed_validation(spark: SparkSession, tables_dir: str, lateness: timedelta = DEFAULT.lateness) -> DataFrame:
    return Q.feed_checks(Tables(spark, tables_dir).unit_txns, lateness)


def late_txn_audit(spark: SparkSession, tables_dir: str, lateness: timedelta = DEFAULT.lateness) -> DataFrame:
    return Q.late_audit(counted_txns(Tables(spark, tables_dir).unit_txns), lateness)


def feed_payment_reconciliation(spark: SparkSession, tables_dir: str, start: datetime = datetime(2018, 12, 1),
                                end: datetime = datetime(2019, 3, 1)) -> DataFrame:
    """Orders whose amount or discount in the feed differs from the payments
    database, among those in the feed or created while it ran."""
    t = Tables(spark, tables_dir)
    created = F.col("order_creation_date")
    return Q.feed_payment_differences(
        counted_txns(t.unit_txns, ("txn_id", "metric", "value", "order_id")),
        t.order_log.where((created >= wall_clock(start)) & (created < wall_clock(end))), t.payment_rows)


def text_key_ranges(spark: SparkSession, tables_dir: str, ranges: int = 16) -> DataFrame:
    """Balanced ranges of user_id for reading users and orders in parallel."""
    t = Tables(spark, tables_dir)
    users, orders = (key_ranges(table, "user_id", ranges).select(F.lit(name).alias("table_name"), "*")
                     for name, table in (("app_users", t.app_users), ("order_log", t.order_log)))
    return users.union(orders)


LANDED = {"app_users": ("users", APP_USERS), "order_log": ("orders", ORDER_LOG),
          "payment_rows": ("payments", PAYMENT_ROWS)}


def land_tables(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Land source tables as Parquet in ranges of their key, with their
    declared schemas, and report rows and rows holding a NULL, counted on the
    landed copies."""
    counts = []
    for name, df in sources.items():
        schema = LANDED[name][1]
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        in_key_order(typed, schema.names[0]).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        landed = spark.read.schema(schema).parquet(f"{out_dir}/{name}")
        counts.append(landed.agg(F.count(F.lit(1)).alias("row_count"),
                                 F.count(F.when(Q.rows_with_null(landed), True)).alias("rows_with_null"))
                      .select(F.lit(name).alias("table_name"), "row_count", "rows_with_null"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def db_extract_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the users, orders and payments extracts. Against a live database
    the same landing takes ``sources.jdbc.read_jdbc_ranges`` frames."""
    t = Tables(spark, tables_dir)
    sources = {name: getattr(t, name) for name in LANDED}
    return land_tables(spark, sources, out_dir or run_folder(spark, "landing"))


def land_changes(spark: SparkSession, extracts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Bring the landed copies of users, orders and payments below ``out_dir``
    up to date with new full extracts. Returns table_name, row_key and change
    of each row that was new, changed or deleted."""
    parts = []
    for name, extract in extracts.items():
        schema = LANDED[name][1]
        key = schema.names[0]
        changes = LandedTable(f"{out_dir}/{name}", schema, key).land(extract)
        parts.append(changes.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), "change"))
    return reduce(DataFrame.union, parts)


# --- DuckDB reference SQL --------------------------------------------------

ORDER_INTAKE_VALIDATION_SQL = """
SELECT order_id, CASE WHEN user_id IS NULL THEN 'null_user'
                      WHEN user_id NOT IN (SELECT user_id FROM app_users) THEN 'unknown_user'
                      WHEN order_creation_date IS NULL THEN 'null_date'
                      ELSE 'null_status' END AS reason
FROM order_log
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM app_users)
   OR order_creation_date IS NULL OR status IS NULL"""

ORPHAN_PAYMENTS_SQL = """
SELECT payment_id, order_id, payAmt FROM payment_rows
WHERE order_id NOT IN (SELECT order_id FROM order_log)"""

TXN_FEED_VALIDATION_SQL = """
WITH once AS (SELECT DISTINCT * FROM unit_txns),
late AS (SELECT * FROM once WHERE ingested_at > date_trunc('hour', ts) + INTERVAL 2 HOUR)
SELECT 'repeat' AS "check", (SELECT count(*) FROM unit_txns) - (SELECT count(DISTINCT txn_id) FROM unit_txns) AS "rows"
UNION ALL SELECT 'null_metric', count(*) FROM once WHERE metric IS NULL
UNION ALL SELECT 'unknown_metric', count(*) FROM once
          WHERE metric IS NOT NULL AND metric NOT IN ('GMV', 'Discount', 'Credits', 'Cashback')
UNION ALL SELECT 'null_value', count(*) FROM once WHERE value IS NULL
UNION ALL SELECT 'negative_value', count(*) FROM once WHERE value < 0
UNION ALL SELECT 'late', count(*) FROM late"""

LATE_TXN_AUDIT_SQL = """
WITH counted AS (SELECT DISTINCT txn_id, ts, metric AS Metric, value, ingested_at FROM unit_txns
                 WHERE metric IS NOT NULL AND value IS NOT NULL),
tagged AS (SELECT *, date_trunc('hour', ts) AS hour_start,
                  ingested_at > date_trunc('hour', ts) + INTERVAL 2 HOUR AS late FROM counted)
SELECT hour_start, Metric, count(*) FILTER (WHERE late) AS late_rows,
       CAST(sum(value) FILTER (WHERE late) AS DOUBLE) AS late_total,
       CAST(coalesce(sum(value) FILTER (WHERE NOT late), 0) AS DOUBLE) AS on_time_total,
       max(date_diff('second', ts, ingested_at)) FILTER (WHERE late) AS max_delay_seconds
FROM tagged GROUP BY hour_start, Metric HAVING count(*) FILTER (WHERE late) > 0"""

DB_EXTRACT_LANDING_SQL = """
SELECT 'app_users' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE user_id IS NULL OR sign_up_date IS NULL OR sdk_merchant IS NULL
                        OR is_high_frequency IS NULL) AS rows_with_null FROM app_users
UNION ALL
SELECT 'order_log', count(*), count(*) FILTER (WHERE order_id IS NULL OR user_id IS NULL
       OR order_creation_date IS NULL OR status IS NULL OR domain IS NULL OR sub_domain IS NULL) FROM order_log
UNION ALL
SELECT 'payment_rows', count(*), count(*) FILTER (WHERE payment_id IS NULL OR order_id IS NULL
       OR payAmt IS NULL OR discount IS NULL OR paid_at IS NULL) FROM payment_rows"""


FEED_PAYMENT_RECONCILIATION_SQL = """
WITH counted AS (SELECT DISTINCT txn_id, metric, value, order_id FROM unit_txns
                 WHERE value IS NOT NULL AND metric IN ('GMV', 'Discount') AND order_id IS NOT NULL),
compared AS (SELECT order_id FROM counted UNION SELECT order_id FROM order_log
             WHERE order_creation_date >= TIMESTAMP '2018-12-01' AND order_creation_date < TIMESTAMP '2019-03-01'),
sides AS (
  SELECT order_id, m.metric AS Metric,
         CAST(coalesce((SELECT sum(value) FROM counted c WHERE c.order_id = k.order_id AND c.metric = m.metric), 0) AS DECIMAL(28,4)) AS feed_amount,
         CAST(coalesce((SELECT sum(CASE m.metric WHEN 'GMV' THEN payAmt ELSE discount END) FROM payment_rows p
                        WHERE p.order_id = k.order_id), 0) AS DECIMAL(28,4)) AS paid_amount
  FROM compared k CROSS JOIN (VALUES ('GMV'), ('Discount')) m(metric))
SELECT order_id, Metric, feed_amount, paid_amount, feed_amount - paid_amount AS difference
FROM sides WHERE feed_amount <> paid_amount"""
