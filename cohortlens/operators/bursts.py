"""The heaviest 60 minutes of every user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.expressions import from_micros, micros

HOUR = 3_600_000_000
BLOCK = 2 * HOUR


def _block(at: Column) -> Column:
    return at - F.pmod(at, F.lit(BLOCK))


def burst_peaks(counted: DataFrame) -> DataFrame:
    """Per user and metric the largest sum of ``value`` over any 60 minutes that end at a transaction.

    Time is cut into blocks of two hours. Only transactions of a block's last
    hour can count in spans of the next block too, so only they are sent twice.
    A user with a tenth of all transactions is spread over all blocks, not put
    into one window. A span's sum is the running total at its end less the one
    60 minutes before, which takes the same time however full the hour is.
    """
    at = F.col("at")
    placed = (counted.where(F.col("user_id").isNotNull()).select("user_id", "Metric", "value", micros("ts").alias("at"))
              .withColumn("block", F.explode(F.array_distinct(F.array(_block(at), _block(at + HOUR - 1))))))
    by_time = Window.partitionBy("user_id", "Metric", "block").orderBy("at")
    until, before = (by_time.rangeBetween(Window.unboundedPreceding, end) for end in (0, -HOUR))
    total = F.sum("value").over(until) - F.coalesce(F.sum("value").over(before), F.lit(0))
    rows = F.count("*").over(until) - F.count("*").over(before)
    spans = placed.select("*", (-total).alias("less"), rows.alias("rows")).where(F.col("block") == _block(at))
    # The smallest negative total is the largest total; among equal ones the earliest is taken.
    best = spans.groupBy("user_id", "Metric").agg(F.min(F.struct("less", "at", "rows")).alias("best"))
    return best.select("user_id", "Metric", (-F.col("best.less")).alias("peak_total"), from_micros("best.at").alias("peak_end"),
                       F.col("best.rows").alias("peak_rows"))
