"""Live hourly totals and the streaming overage monitor.

Totals are a watermarked tumbling-window aggregate in ``update`` mode, so a
changed hour is emitted in the micro-batch that changed it, while the hour
is still open. Each transaction counts once: a watermarked deduplication on
(txn_id, event time) drops redelivered copies and forgets them with the
hour.

Sinks are ``foreachBatch`` writers that stay correct when a batch is
replayed after a restart: totals are recorded with their batch id (the last
one per hour wins), and an alert is appended only if its (hour, metric) is
not in the alert log yet.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.expressions import half_of_month, wall_clock
from cohortlens.sources.storage import ensure_table
from cohortlens.streaming.feed import event_time, run_to_end

TOTAL_UPDATES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("Metric", T.StringType()),
    T.StructField("total", T.DecimalType(28, 2)),
    T.StructField("row_count", T.LongType()),
])

STREAM_ALERTS = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("Metric", T.StringType()),
    T.StructField("Threshold", T.DoubleType()),
    T.StructField("total_at_alert", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])


def live_hourly_totals(feed: DataFrame, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Streaming totals per clock hour and metric (emit in ``update`` mode)."""
    counted = (event_time(feed, lateness)
               .dropDuplicates(["txn_id", "_et"])
               .where(F.col("metric").isNotNull() & F.col("value").isNotNull()))
    # The zone-less hour_start is fixed by the UTC window, so it adds no groups.
    agg = counted.groupBy(F.window("_et", "1 hour"), "hour_start", F.col("metric")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("row_count"))
    return agg.select("hour_start",
                      F.col("metric").alias("Metric"),
                      F.col("total").cast("decimal(28,2)").alias("total"), "row_count")


def start_hourly_totals(spark: SparkSession, feed: DataFrame, updates_path: str, checkpoint: str,
                        lateness: timedelta = timedelta(hours=1), available_now: bool = True):
    ensure_table(spark, updates_path, TOTAL_UPDATES)

    def record(batch: DataFrame, batch_id: int) -> None:
        # One file per batch: it holds a row for each hour and metric that changed.
        (batch.select(F.lit(batch_id).cast("long").alias("batch_id"), "*")
         .repartition(1).write.mode("append").parquet(updates_path))

    writer = (live_hourly_totals(feed, lateness).writeStream.outputMode("update")
              .foreachBatch(record).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_totals(spark: SparkSession, updates_path: str) -> DataFrame:
    """The last recorded total of every hour and metric."""
    updates = spark.read.schema(TOTAL_UPDATES).parquet(updates_path)
    last = updates.groupBy("hour_start", "Metric").agg(
        F.max(F.struct("batch_id", "total", "row_count")).alias("u"))
    return last.select("hour_start", "Metric", F.col("u.total").cast("double").alias("total"),
                       F.col("u.row_count").alias("row_count"))


def alert_batch(spark: SparkSession, updates: DataFrame, limits: DataFrame, log_path: str,
                batch_id: int, since: datetime) -> None:
    """Append the breaching hours of one batch of updated totals that the
    log does not hold yet. ``limits`` (HalfOfMonth, Hour, Metric, Threshold)
    has at most 48 rows per metric, so it is broadcast."""
    breaching = (updates.where(F.col("hour_start") >= wall_clock(since))
                 .withColumn("HalfOfMonth", half_of_month("hour_start"))
                 .withColumn("Hour", F.hour("hour_start"))
                 .join(F.broadcast(limits), ["HalfOfMonth", "Hour", "Metric"])
                 .where(F.col("total") > F.col("Threshold"))
                 .select("hour_start", "Metric", F.col("Threshold").cast("double").alias("Threshold"),
                         F.col("total").cast("double").alias("total_at_alert"),
                         F.lit(batch_id).cast("long").alias("batch_id")))
    # The log holds at most one row per hour and metric: small, unpartitioned.
    logged = spark.read.schema(STREAM_ALERTS).parquet(log_path).select("hour_start", "Metric")
    (breaching.join(logged, ["hour_start", "Metric"], "left_anti")
     # A shuffle of the few new alerts: the aggregate before it keeps all its tasks.
     .repartition(1).write.mode("append").parquet(log_path))


def start_alerts(spark: SparkSession, feed: DataFrame, limits: DataFrame, log_path: str, checkpoint: str,
                 since: datetime, lateness: timedelta = timedelta(hours=1), available_now: bool = True):
    ensure_table(spark, log_path, STREAM_ALERTS)
    limits = limits.select("HalfOfMonth", "Hour", "Metric", "Threshold").cache()
    writer = (live_hourly_totals(feed, lateness).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: alert_batch(spark, df, limits, log_path, batch_id, since))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_alerts(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(STREAM_ALERTS).parquet(log_path).select(
        "hour_start", "Metric", "Threshold", "total_at_alert")


__all__ = ["live_hourly_totals", "start_hourly_totals", "latest_totals", "start_alerts", "read_alerts", "run_to_end"]
