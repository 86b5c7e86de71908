"""What single users normally run up in an hour, from mergeable daily summaries.

Unlike hourly totals, of which there are a few per bucket, users' hours are as
many as the transactions. Each day's are kept as quantile sketches, one per
hour and metric. The limits of any period come from merging its days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.expressions import half_of_month
from cohortlens.operators.thresholds import BUCKET, with_hour

#: Size of the quantile sketches. Up to so many points are held exactly; beyond, a limit's rank
#: errs by more than 0.5% of the points once in a hundred limits, and hardly ever by 1%.
SKETCH_K = 1024


def save_user_hours(counted: DataFrame, path: str) -> None:
    """Save a sketch of users' hourly totals for each day, hour and metric of ``counted``.

    Each day is a partition of its own: saving a day again replaces it, and
    saving a new one leaves the others alone.
    """
    points = with_hour(counted.where(F.col("user_id").isNotNull())).groupBy("user_id", "hour_start", "Hour", "Metric").agg(
        F.sum("value").cast("double").alias("total"))
    sketches = points.groupBy(F.to_date("hour_start").alias("day"), "Hour", "Metric").agg(
        F.kll_sketch_agg_double("total", SKETCH_K).alias("sketch"), F.count("*").alias("points"))
    (sketches.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def user_hour_limits(spark: SparkSession, path: str, days: Sequence[date], levels: Sequence[float], months: int = 2) -> DataFrame:
    """For each of ``days`` the limits that its preceding ``months`` give, from saved sketches alone."""
    saved = spark.read.schema("Hour int, Metric string, sketch binary, points bigint, day date").parquet(path)
    used_by = F.filter(F.array(*map(F.lit, days)), lambda d: (F.col("day") < d) & (F.col("day") >= F.add_months(d, -months)))
    merged = saved.select("*", half_of_month("day").alias("HalfOfMonth"), F.explode(used_by).alias("as_of")).groupBy("as_of", *BUCKET).agg(
        F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"), F.sum("points").alias("points"))
    limits = F.array(*(F.struct(F.lit(float(x)).alias("level"), F.kll_sketch_get_quantile_double("sketch", F.lit(float(x))).alias("limit_est")) for x in levels))
    return merged.select("as_of", *BUCKET, F.inline(limits), "points")
