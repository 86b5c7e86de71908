"""Live incidents: runs of consecutive hours over their threshold, kept as state.

The incidents follow the table of live hourly totals, which has a row for each
hour and metric that a micro-batch changed. So the busy part, adding up
transactions, stays spread over all tasks, and the state of a metric sees a few
rows per batch. It holds the hours of open incidents only: an incident is closed
by a timer once no row on time can take the hour after it over the threshold,
and is then forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cohortlens.functions.expressions import half_of_month, micros, wall_clock
from cohortlens.sources.storage import ensure_table
from cohortlens.streaming.monitor import TOTAL_UPDATES

HOUR = 3600
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Hours are counted in seconds since 1970 by the clock on the wall.
INCIDENTS = T.StructType([T.StructField("Metric", T.StringType()), T.StructField("first_hour", T.LongType()), T.StructField("last_hour", T.LongType()),
                          T.StructField("total", T.DecimalType(38, 2)), T.StructField("state", T.StringType())])
INCIDENT = Row(*INCIDENTS.names)
LOGGED = T.StructType([*INCIDENTS, T.StructField("batch_id", T.LongType())])


def runs(totals: dict[int, Decimal]) -> dict[int, tuple[int, Decimal]]:
    """Each run of consecutive hours by its first one, with its last one and its total."""
    found, first = {}, None
    for hour in sorted(totals):
        first = first if hour - HOUR in totals else hour
        found[first] = (hour, totals[hour] + (found[first][1] if first in found else 0))
    return found


class IncidentTracker(StatefulProcessor):
    """State of one metric: the live totals of the hours in its open incidents."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.hours = handle.getMapState("hours", "hour long", "total decimal(38,2)")

    def _totals(self) -> dict[int, Decimal]:
        return {hour: total for (hour,), (total,) in self.hours.iterator()}

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self._totals()
        after = dict(before)
        for row in sorted(rows, key=lambda r: r.batch_id):
            # An hour that was over its threshold for a time stays in its incident.
            if row.breaching or row.hour in after:
                after[row.hour] = row.total
        for hour, total in after.items():
            if before.get(hour) != total:
                self.hours.updateValue((hour,), (total,))
        old, new = runs(before), runs(after)
        for first, (last, total) in new.items():
            if old.get(first) != (last, total):
                self.handle.registerTimer((last + 2 * HOUR) * 1000)
                yield INCIDENT(key[0], first, last, total, "open")
        for first in old.keys() - new.keys():  # a late hour has joined it to an earlier incident
            yield INCIDENT(key[0], first, first, Decimal(0), "merged")

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = expiredTimerInfo.getExpiryTimeInMs() // 1000
        for first, (last, total) in runs(self._totals()).items():
            if last + 2 * HOUR <= now:
                for hour in range(first, last + 1, HOUR):
                    self.hours.removeKey((hour,))
                yield INCIDENT(key[0], first, last, total, "closed")

    def close(self) -> None:
        pass


def start_incidents(spark: SparkSession, updates_path: str, limits: DataFrame, log_path: str, checkpoint: str, since: datetime,
                    lateness: timedelta = timedelta(hours=1), available_now: bool = True):
    """Follow the hourly totals that ``start_hourly_totals`` writes to ``updates_path``.

    ``limits`` (HalfOfMonth, Hour, Metric, Threshold) has at most 48 rows a
    metric. Every change of an incident is appended to the log at ``log_path``.
    """
    ensure_table(spark, log_path, LOGGED)
    seconds = F.floor(micros("hour_start") / 1_000_000)
    # An hour's total may change until a row of that lateness can no longer come.
    delay = int((lateness + timedelta(hours=2)).total_seconds()) + 1
    updates = (spark.readStream.schema(TOTAL_UPDATES).parquet(updates_path).where(F.col("hour_start") >= wall_clock(since))
               .withColumn("HalfOfMonth", half_of_month("hour_start")).withColumn("Hour", F.hour("hour_start"))
               .join(F.broadcast(limits.select("HalfOfMonth", "Hour", "Metric", "Threshold")), ["HalfOfMonth", "Hour", "Metric"], "left")
               .select("Metric", "batch_id", "total", seconds.alias("hour"), F.coalesce(F.col("total") > F.col("Threshold"), F.lit(False)).alias("breaching"),
                       F.timestamp_seconds(seconds).alias("_et")).withWatermark("_et", f"{delay} seconds"))
    incidents = updates.groupBy("Metric").transformWithState(IncidentTracker(), INCIDENTS, "Update", "EventTime")

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition(1).write.mode("append").parquet(log_path)

    writer = incidents.writeStream.outputMode("update").foreachBatch(record).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # state with timers needs this store; a query keeps the one it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, usual)


def read_incidents(spark: SparkSession, log_path: str) -> DataFrame:
    """Every incident as it was last recorded. A replayed batch adds rows that say the same."""
    log = spark.read.schema(LOGGED).parquet(log_path)
    latest = log.groupBy("Metric", "first_hour").agg(F.max(F.struct("batch_id", (F.col("state") != "open").alias("ended"), "last_hour", "total", "state")).alias("i"))

    def at(hour: str):
        return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col(hour).cast("decimal(18,6)"))).alias(hour)

    found = latest.where("i.state <> 'merged'").select("Metric", "first_hour", "i.last_hour", "i.total", "i.state")
    return found.select("Metric", at("first_hour"), at("last_hour"), ((F.col("last_hour") - F.col("first_hour")) / HOUR + 1).cast("int").alias("hours"),
                        F.col("total").cast("double").alias("total"), "state")
