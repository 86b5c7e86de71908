"""The alert log: one row per (hour_start, Metric), append-only.

Merging inserts only keys the log does not hold yet (a left anti-join on
the key), so replaying a batch, or rerunning a job, adds nothing. The log
holds at most one row per clock hour and metric (about 35,000 a year for
four metrics), so it is one small unpartitioned table and each merge
appends one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.storage import ensure_table

KEY = ["hour_start", "Metric"]

ALERT_LOG = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("Metric", T.StringType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("running_total", T.DoubleType()),
    T.StructField("Threshold", T.DoubleType()),
    T.StructField("recorded_note", T.StringType()),
])


def read_alert_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERT_LOG).parquet(path)


def merge_alerts(spark: SparkSession, alerts: DataFrame, path: str, note: str = "new") -> None:
    """Append the alerts whose key is not in the log yet."""
    ensure_table(spark, path, ALERT_LOG)
    incoming = (alerts.dropDuplicates(KEY)
                .withColumn("recorded_note", F.lit(note))
                .select(*ALERT_LOG.fieldNames()))
    logged = spark.read.schema(ALERT_LOG).parquet(path).select(*KEY)
    incoming.join(logged, KEY, "left_anti").coalesce(1).write.mode("append").parquet(path)
