"""Checks on landed orders, payments and the transaction feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import KNOWN_METRICS
from cohortlens.functions.expressions import as_double, hour_start

ORDER_REASONS = ("null_user", "unknown_user", "null_date", "null_status")


def order_intake(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders tagged with the first failing check, NULL when all pass.

    The user lookup is a left join on user_id against one row per user;
    adaptive execution splits the partition of a user who owns a large share
    of orders.
    """
    known = users.select(F.col("user_id").alias("_known")).distinct()
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(F.col("_known").isNull(), "unknown_user")
              .when(F.col("order_creation_date").isNull(), "null_date")
              .when(F.col("status").isNull(), "null_status"))
    return (orders.join(known, orders["user_id"] == known["_known"], "left")
            .withColumn("reason", reason).drop("_known"))


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose order_id is in no order row."""
    return payments.join(orders.select("order_id"), "order_id", "left_anti")


def feed_payment_differences(counted: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose GMV or discount in the feed differs from what was paid.

    ``orders`` holds the order_ids to compare besides those in the feed.
    Every side is summed per order before the joins.
    """
    def total(metric: str):
        return F.coalesce(F.sum(F.when(F.col("Metric") == metric, F.col("value"))), F.lit(0))

    money = "decimal(28,4)"
    feed = (counted.where(F.col("order_id").isNotNull() & F.col("Metric").isin("GMV", "Discount"))
            .groupBy("order_id").agg(total("GMV").alias("feed_gmv"), total("Discount").alias("feed_discount")))
    paid = payments.groupBy("order_id").agg(F.sum("payAmt").alias("paid_gmv"), F.sum("discount").alias("paid_discount"))
    both = feed.join(orders.select("order_id").distinct(), "order_id", "full").join(paid, "order_id", "left")

    def side(metric: str, name: str):
        feed_amount, paid_amount = (F.coalesce(f"{kind}_{name}", F.lit(0)).cast(money) for kind in ("feed", "paid"))
        return F.struct(F.lit(metric).alias("Metric"), feed_amount.alias("feed_amount"), paid_amount.alias("paid_amount"),
                        (feed_amount - paid_amount).cast(money).alias("difference"))

    return both.select("order_id", F.inline(F.array(side("GMV", "gmv"), side("Discount", "discount")))).where("difference <> 0")


def late_condition(ts: str, ingested: str, lateness: timedelta):
    """Arrived after the end of the event's clock hour plus ``lateness``."""
    seconds = int(lateness.total_seconds()) + 3600
    deadline = hour_start(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    return F.col(ingested) > deadline


def feed_checks(txns: DataFrame, lateness: timedelta = timedelta(hours=1),
                metrics: tuple[str, ...] = KNOWN_METRICS) -> DataFrame:
    """Counts of repeated deliveries and, once per txn_id, of NULL or unknown
    metrics, NULL or negative values and late arrivals. One shuffle on
    txn_id, then a single global aggregate."""
    # Copies of a txn_id are identical rows, so grouping by the columns the
    # checks read is one group per txn_id (a hash aggregate, no sort).
    per_txn = (txns.groupBy("txn_id", "metric", "value", "ts", "ingested_at")
               .agg(F.count(F.lit(1)).alias("copies")))

    def flagged(cond):
        return F.count(F.when(cond, True))

    totals = per_txn.agg(
        F.sum(F.col("copies") - 1).alias("repeat"),
        flagged(F.col("metric").isNull()).alias("null_metric"),
        flagged(F.col("metric").isNotNull() & ~F.col("metric").isin(list(metrics))).alias("unknown_metric"),
        flagged(F.col("value").isNull()).alias("null_value"),
        flagged(F.col("value") < 0).alias("negative_value"),
        flagged(late_condition("ts", "ingested_at", lateness)).alias("late"),
    )
    names = ["repeat", "null_metric", "unknown_metric", "null_value", "negative_value", "late"]
    rows = F.array(*[F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows"))
                     for n in names])
    return totals.select(F.inline(rows))


def late_audit(counted: DataFrame, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per hour and metric with late rows: their count and sum, the on-time
    sum, and the longest delay in whole seconds."""
    late = late_condition("ts", "ingested_at", lateness)
    rows = counted.withColumn("hour_start", hour_start("ts")).withColumn("_late", late)
    out = rows.groupBy("hour_start", "Metric").agg(
        F.count(F.when(F.col("_late"), True)).alias("late_rows"),
        F.sum(F.when(F.col("_late"), F.col("value"))).alias("late_total"),
        F.coalesce(F.sum(F.when(~F.col("_late"), F.col("value"))), F.lit(0)).alias("on_time_total"),
        F.max(F.when(F.col("_late"), F.timestamp_diff("SECOND", "ts", "ingested_at"))).alias("max_delay_seconds"),
    )
    return (out.where(F.col("late_rows") > 0)
            .select("hour_start", "Metric", F.col("late_rows").cast("long"),
                    as_double("late_total").alias("late_total"), as_double("on_time_total").alias("on_time_total"),
                    F.col("max_delay_seconds").cast("long")))


def rows_with_null(df: DataFrame):
    """True when any column of the row is NULL."""
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(f"`{c}`").isNull()
    return cond
