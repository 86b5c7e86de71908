"""Exactly-once ingest of the transaction feed.

Each micro-batch is deduplicated on txn_id and appended to one table, but
for txn_ids that the table holds already. The table is partitioned by outcome,
accepted (a known metric and a value) or quarantined, and by event day.
Copies of a transaction are identical, so they share both; the anti-join
reads only the batch's days and its range of ids. A replayed batch
(after a stop or a failure during its write) therefore adds nothing, and
late rows are never dropped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import KNOWN_METRICS
from cohortlens.sources.schemas import UNIT_TXNS
from cohortlens.sources.storage import ensure_table, write_partitioned_append
from cohortlens.streaming.feed import run_to_end

ACCEPTED, QUARANTINED = "accepted", "quarantined"
PARTITIONS = ("outcome", "ts_date")
STORED = T.StructType(UNIT_TXNS.fields + [T.StructField("outcome", T.StringType()), T.StructField("ts_date", T.DateType())])


def stored_range(days: list[date], low: int, high: int) -> Column:
    """Rows of the stored table that can hold a copy of a batch's rows. Ids
    follow arrival order, so most files of a day lie outside the range."""
    return F.col("ts_date").isin(days) & F.col("txn_id").between(low, high)


def ingest_batch(spark: SparkSession, batch: DataFrame, table: str, metrics: tuple[str, ...] = KNOWN_METRICS) -> None:
    """Append the transactions of ``batch`` that ``table`` does not hold yet."""
    day = F.to_date("ts")
    reach = batch.agg(F.collect_set(day).alias("days"), F.min("txn_id").alias("low"), F.max("txn_id").alias("high")).first()
    if not reach["days"]:
        return
    good = F.col("metric").isin(list(metrics)) & F.col("value").isNotNull()
    rows = (batch.dropDuplicates(["txn_id"]).withColumn("ts_date", day)
            .withColumn("outcome", F.when(good, ACCEPTED).otherwise(QUARANTINED)).select(*STORED.fieldNames()))
    stored = spark.read.schema(STORED).parquet(table).where(stored_range(*reach)).select("txn_id")
    write_partitioned_append(rows.join(stored, "txn_id", "left_anti"), table, PARTITIONS, "txn_id")


def start_ingest(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str,
                 metrics: tuple[str, ...] = KNOWN_METRICS, available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery."""
    ensure_table(spark, table, STORED, PARTITIONS)
    writer = (feed.writeStream
              .foreachBatch(lambda df, _batch_id: ingest_batch(spark, df, table, metrics))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_to_end(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str,
                  metrics: tuple[str, ...] = KNOWN_METRICS) -> None:
    run_to_end(start_ingest(spark, feed, table, checkpoint, metrics))


def read_ingested(spark: SparkSession, table: str, outcome: str = ACCEPTED) -> DataFrame:
    return spark.read.schema(STORED).parquet(table).where(F.col("outcome") == outcome).drop(*PARTITIONS)
