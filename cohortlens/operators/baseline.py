"""A robust hourly baseline: expected total and spread per bucket.

Beside the fixed percentile rule, each (half of month, hour of day,
metric) bucket gets the median of its calibration points and their median
absolute deviation (MAD). A monitored hour scores (total - median) /
(1.4826 x MAD), a z-score that outliers in the calibration window barely
move; hours beyond the cut-off, in either direction, are flagged. Points per
bucket are bounded by the days of the calibration window, so the medians
come from sorted arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import MonitorConfig, as_datetime
from cohortlens.functions.expressions import wall_clock
from cohortlens.operators.thresholds import BUCKET, bucket_points, calibration_sample

MAD_TO_SIGMA = 1.4826


def _median(sorted_values: Column) -> Column:
    n = F.size(sorted_values)
    lower = F.element_at(sorted_values, ((n + 1) / 2).cast("int"))
    upper = F.element_at(sorted_values, (n / 2).cast("int") + 1)
    return (lower + upper) / 2


def baseline_model(hourly: DataFrame, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    pts = bucket_points(calibration_sample(hourly, cfg)).withColumn(
        "_pts", F.transform("points_sorted", lambda x: x.cast("double")))
    pts = pts.withColumn("expected", _median(F.col("_pts")))
    deviations = F.array_sort(F.transform("_pts", lambda x: F.abs(x - F.col("expected"))))
    return pts.select(*BUCKET, "expected", (F.lit(MAD_TO_SIGMA) * _median(deviations)).alias("spread"),
                      F.size("_pts").cast("long").alias("points"))


def score_hours(hourly: DataFrame, model: DataFrame, cfg: MonitorConfig = MonitorConfig(),
                cutoff: float = 3.5) -> DataFrame:
    """Monitored hours with their expected total, score and flag. A bucket
    whose history never varied has no score and flags every other total."""
    monitored = hourly.where(F.col("hour_start") >= wall_clock(as_datetime(cfg.as_of)))
    total = F.col("total").cast("double")
    off = total - F.col("expected")
    score = F.when(F.col("spread") > 0, off / F.col("spread"))
    return (monitored.join(model, list(BUCKET))
            .select("hour_start", "Metric", "HalfOfMonth", "Hour", total.alias("total"),
                    "expected", "spread", "points", score.alias("score"),
                    F.when(off > 0, "high").when(off < 0, "low").alias("direction"),
                    F.when(F.col("spread") > 0, F.abs(score) > cutoff).otherwise(off != 0).alias("flagged")))
