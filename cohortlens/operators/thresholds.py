"""Hourly totals, percentile thresholds, running totals and breaches.

Sample points for a threshold are hourly totals, one per calendar day's
hour, so a bucket (half of month, hour of day, metric) holds at most one
point per day of the calibration window. That bound comes from the
calendar, not from the data volume: collecting a bucket's points into one
sorted array is safe at any scale and gives an exact discrete percentile
with plain array functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import MonitorConfig, add_months, as_datetime, as_level
from cohortlens.functions.expressions import as_double, half_of_month, hour_start, month_start, wall_clock
from cohortlens.sources.storage import cut_lineage

BUCKET = ("HalfOfMonth", "Hour", "Metric")


COUNTED_COLUMNS = ("txn_id", "ts", "metric", "value", "user_id", "ingested_at")
# What hourly totals, thresholds and running totals read.
HOURLY_COLUMNS = ("txn_id", "ts", "metric", "value")


def counted_txns(txns: DataFrame, columns: Sequence[str] = COUNTED_COLUMNS) -> DataFrame:
    """One row per txn_id, without rows whose metric or value is NULL.
    ``metric`` becomes ``Metric``.

    Redelivered copies are identical rows, so a ``distinct`` over any column
    set that holds txn_id keeps one per txn_id. It runs as a hash aggregate
    (a ``dropDuplicates`` on txn_id needs a sort-based ``first``). Jobs pass
    only the columns they read, so the shuffle carries no more. Each use of
    the result is a shuffle of its own, as filters differ between uses: a
    job that needs the rows twice writes them first.
    """
    return (txns.where(F.col("metric").isNotNull() & F.col("value").isNotNull())
            .select(*columns).distinct()
            .withColumnRenamed("metric", "Metric"))


def with_hour(df: DataFrame, ts: str = "ts") -> DataFrame:
    return (df.withColumn("hour_start", hour_start(ts))
            .withColumn("HalfOfMonth", half_of_month(ts))
            .withColumn("Hour", F.hour(ts)))


def hourly_totals(counted: DataFrame) -> DataFrame:
    """Decimal total and row count per clock hour and metric."""
    return (with_hour(counted)
            .groupBy("hour_start", "Metric", "HalfOfMonth", "Hour")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("row_count")))


def calibration_window(txns: DataFrame, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Rows with ts in [as_of - months, as_of); literal bounds reach the scan."""
    return txns.where((F.col("ts") >= wall_clock(cfg.calibration_start)) & (F.col("ts") < wall_clock(as_datetime(cfg.as_of))))


def since_calibration(txns: DataFrame, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Rows with ts from the calibration start on: all that thresholds and
    the hours monitored after them need. The literal bound reaches the
    Parquet scan, so older history is skipped by row-group statistics and
    never shuffled by the deduplication."""
    return txns.where(F.col("ts") >= wall_clock(cfg.calibration_start))


def calibration_hourly(txns: DataFrame, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Hourly totals of the calibration window only. Copies of a
    transaction share their ts, so bounding ts before deduplicating still
    keeps exactly one of each."""
    return hourly_totals(counted_txns(calibration_window(txns, cfg), HOURLY_COLUMNS))


def half_month_profile(hourly: DataFrame) -> DataFrame:
    """The 2 x 24 totals per calendar month and metric. Each hourly row is
    one day's hour, so its count is the number of contributing days."""
    return (hourly.groupBy(month_start("hour_start").alias("month"), "HalfOfMonth", "Hour", "Metric")
            .agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("days")))


def _rank_for(level: Decimal, n: Column) -> Column:
    """1-based rank of the discrete percentile: ceil(level * n), exactly."""
    return F.ceil(F.lit(level) * n).cast("int")


def bucket_points(sample: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sorted sample points per bucket (bounded by days in the window)."""
    return (sample.groupBy(*keys, *BUCKET)
            .agg(F.array_sort(F.collect_list("total")).alias("points_sorted")))


def discrete_percentile(points_sorted: Column, level: Decimal) -> Column:
    return F.element_at(points_sorted, _rank_for(level, F.size(points_sorted)))


def thresholds_from_points(points: DataFrame, level, keys: Sequence[str] = ()) -> DataFrame:
    """Threshold (kept decimal) and point count per bucket."""
    level = as_level(level)
    return points.select(*keys, *BUCKET,
                         discrete_percentile(F.col("points_sorted"), level).alias("Threshold"),
                         F.size("points_sorted").cast("long").alias("points"))


def calibration_sample(hourly: DataFrame, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    return hourly.where((F.col("hour_start") >= wall_clock(cfg.calibration_start))
                        & (F.col("hour_start") < wall_clock(as_datetime(cfg.as_of))))


def thresholds(hourly: DataFrame, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """The ``cfg.level`` discrete percentile of each bucket's hourly totals
    over the calibration window: the ceil(level x n)-th smallest point."""
    return thresholds_from_points(bucket_points(calibration_sample(hourly, cfg)), cfg.level)


def approx_thresholds(hourly: DataFrame, cfg: MonitorConfig = MonitorConfig(), accuracy: int = 10000) -> DataFrame:
    """Thresholds from ``percentile_approx``: a fixed-size sketch per bucket,
    for calibration windows too long to hold every point."""
    level = float(as_level(cfg.level))
    return (calibration_sample(hourly, cfg).groupBy(*BUCKET)
            .agg(F.percentile_approx("total", level, accuracy).alias("Threshold"),
                 F.count(F.lit(1)).alias("points")))


def level_study(hourly: DataFrame, levels: Sequence, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """For each level: sample points per metric and how many exceed their
    own bucket's threshold at that level. One pass over the sorted arrays."""
    exact = [as_level(x) for x in levels]
    def above(lv: Decimal) -> Column:
        limit = discrete_percentile(F.col("points_sorted"), lv)
        return F.size(F.filter("points_sorted", lambda p: p > limit))

    per_level = F.array(*[F.struct(F.lit(float(lv)).alias("level"), above(lv).alias("above")) for lv in exact])
    points = bucket_points(calibration_sample(hourly, cfg))
    return (points.select("Metric", F.size("points_sorted").alias("n"), F.inline(per_level))
            .groupBy("level", "Metric")
            .agg(F.sum("n").cast("long").alias("points"), F.sum("above").cast("long").alias("above"))
            .withColumn("share", F.col("above") / F.col("points")))


def history_as_of(hourly: DataFrame, months: int, last_as_of) -> DataFrame:
    """Each hourly total tagged with the run dates whose calibration window
    holds it: the ``months`` month starts after its own month, up to
    ``last_as_of``. A generator, not a join: every point becomes ``months``
    rows."""
    steps = F.sequence(F.lit(1), F.lit(months))
    return (hourly.withColumn("_k", F.explode(steps))
            .withColumn("as_of", F.add_months(month_start("hour_start"), F.col("_k")))
            .where(F.col("as_of") <= last_as_of).drop("_k"))


def monthly_thresholds(hourly: DataFrame, txns: DataFrame, months: int = 2, level=Decimal("0.8")) -> DataFrame:
    """Thresholds recalibrated on the first day of every month, from the
    month after the earliest ts through the month after the latest ts.
    The last run date is a scalar subquery over the feed."""
    last = txns.select(F.add_months(F.trunc(F.to_date(F.max("ts")), "month"), 1)).scalar()
    tagged = history_as_of(hourly, months, last)
    return thresholds_from_points(bucket_points(tagged, ["as_of"]), level, ["as_of"])


def threshold_drift(monthly: DataFrame) -> DataFrame:
    """Each run date's threshold beside the same bucket's threshold of the
    month before, with the absolute and relative change.

    ``monthly`` holds as_of, the bucket columns and Threshold. A bucket's
    window holds one row per run date, so it stays small at any data
    volume. The previous threshold is NULL when the month before has none
    (the first run date, or a month without points), and the relative
    change is NULL when the previous threshold is 0.
    """
    w = Window.partitionBy(*BUCKET).orderBy("as_of")
    prev = F.lag(F.struct("as_of", "Threshold")).over(w)
    return (monthly.withColumn("_prev", prev)
            .withColumn("previous_threshold",
                        F.when(F.col("_prev.as_of") == F.add_months("as_of", -1), F.col("_prev.Threshold")))
            .select("as_of", *BUCKET, "Threshold", "previous_threshold",
                    (F.col("Threshold") - F.col("previous_threshold")).alias("change")))


def running_totals(rows: DataFrame) -> DataFrame:
    """Running total of ``value`` per clock hour and metric, ordered by
    (ts, txn_id).

    A two-level prefix sum, so a burst hour never has to sit in one task:
    rows are summed inside one-second slices, each slice learns the total of
    the slices before it in its hour (at most 3,600 per hour), and the two
    are added. Only the second-level window sees a whole hour, and it sees
    one row per second.
    """
    rows = (rows.withColumn("hour_start", hour_start("ts"))
            .withColumn("_slice", F.minute("ts") * 60 + F.second("ts")))
    part = ["Metric", "hour_start", "_slice"]
    within = (Window.partitionBy(*part).orderBy("ts", "txn_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumn("_local", F.sum("value").over(within))
    before = (Window.partitionBy("Metric", "hour_start").orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    slices = (rows.groupBy(*part).agg(F.sum("value").alias("_slice_total"))
              .withColumn("_before", F.coalesce(F.sum("_slice_total").over(before), F.lit(0)))
              .drop("_slice_total"))
    return (local.join(slices, part)
            .withColumn("running_total", F.col("_before") + F.col("_local"))
            .drop("_slice", "_local", "_before"))


def first_breaches(counted: DataFrame, limits: DataFrame, join_keys: Sequence[str] = BUCKET,
                   since: datetime | None = None) -> DataFrame:
    """For every hour and metric whose running total goes strictly above its
    bucket's threshold, the first transaction in (ts, txn_id) order that
    does so.

    Only hours that can breach get running totals: a running total never
    exceeds the hour's sum of positive values, so hours whose positive sum
    stays at or under the threshold are dropped first by a join of
    per-hour aggregates to the small threshold table.
    ``limits`` holds ``join_keys`` and ``Threshold``; hourly rows expose
    ``as_of`` (their month's first day) for per-month thresholds.
    """
    rows = with_hour(counted).withColumn("as_of", month_start("hour_start"))
    if since is not None:
        rows = rows.where(F.col("ts") >= wall_clock(since))
    headroom = (rows.groupBy("hour_start", "Metric", "HalfOfMonth", "Hour", "as_of")
                .agg(F.sum(F.greatest(F.col("value"), F.lit(0))).alias("_positive")))
    candidates = (headroom.join(limits, list(join_keys))
                  .where(F.col("_positive") > F.col("Threshold"))
                  .select("hour_start", "Metric", "Threshold", "as_of"))
    # Written, the few candidates have a known size, and Spark sends them to
    # the rows instead of shuffling all rows by hour.
    candidates = cut_lineage(counted.sparkSession, candidates, "candidate_hours")
    scoped = rows.join(candidates.select("hour_start", "Metric"), ["hour_start", "Metric"], "left_semi")
    totals = running_totals(scoped.select("txn_id", "ts", "Metric", "value"))
    over = (totals.join(candidates, ["hour_start", "Metric"])
            .where(F.col("running_total") > F.col("Threshold")))
    first = over.groupBy("hour_start", "Metric").agg(
        F.min(F.struct("ts", "txn_id", "running_total", "Threshold", "as_of")).alias("b"))
    return first.select("hour_start", "Metric", "b.txn_id", "b.running_total", "b.Threshold", "b.as_of")


def hourly_overages(hourly: DataFrame, limits: DataFrame, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Monitored hours whose whole total is strictly above the threshold."""
    monitored = hourly.where(F.col("hour_start") >= wall_clock(as_datetime(cfg.as_of)))
    return (monitored.join(limits, list(BUCKET))
            .where(F.col("total") > F.col("Threshold"))
            .select("hour_start", "Metric", "total", "Threshold",
                    (F.col("total") - F.col("Threshold")).alias("excess")))


def overages_in_force(hourly: DataFrame, versions: DataFrame) -> DataFrame:
    """Hours whose total is above the threshold that was in force when they began.

    ``versions`` holds as_of, the bucket columns and Threshold. A bucket keeps
    its threshold until a later as_of brings another. A bucket's versions are
    put into one short sorted list, so hours meet them by an equal bucket, and
    the small side is the one that Spark sends around.
    """
    lists = versions.groupBy(*BUCKET).agg(F.array_sort(F.collect_list(F.struct("as_of", "Threshold"))).alias("versions"))
    begun = F.filter("versions", lambda v: v["as_of"] <= F.col("hour_start"))
    return (hourly.join(lists, list(BUCKET)).withColumn("begun", begun).where(F.size("begun") > 0)
            .withColumn("valid", F.element_at("begun", -1)).where(F.col("total") > F.col("valid.Threshold"))
            .select("hour_start", "Metric", "total", "valid.Threshold", "valid.as_of"))


def _with_run(overages: DataFrame) -> DataFrame:
    """Tag breaching hours with a run key: hours of one run of consecutive
    hours share their hour number minus their rank. The window holds one
    row per breaching hour of a metric, a calendar bound (at most 24 a
    day), never raw transactions."""
    hour_no = F.datediff(F.to_date("hour_start"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("hour_start")
    rank = F.row_number().over(Window.partitionBy("Metric").orderBy("hour_start"))
    return overages.withColumn("_run", hour_no - rank)


def overage_episodes(overages: DataFrame) -> DataFrame:
    """Runs of consecutive breaching clock hours of a metric, one row each:
    first and last hour, hours, summed excess, and the peak excess with its
    (earliest) hour."""
    return (_with_run(overages).groupBy("Metric", "_run")
            .agg(F.min("hour_start").alias("episode_start"), F.max("hour_start").alias("last_hour"),
                 F.count(F.lit(1)).alias("hours"), F.sum("excess").alias("total_excess"),
                 F.min(F.struct((-F.col("excess")).alias("neg"), "hour_start")).alias("_peak"))
            .select("Metric", "episode_start", "last_hour", "hours", "total_excess",
                    (-F.col("_peak.neg")).alias("peak_excess"), F.col("_peak.hour_start").alias("peak_hour")))


def episode_top_users(counted: DataFrame, overages: DataFrame, k: int = 3) -> DataFrame:
    """The k users adding most over all hours of each episode, ties by
    user_id, with their share of the episode's total.

    Each breaching hour is tagged with its episode's first hour, so rows
    meet their episode through an equi-join on (hour, metric), not a range
    join. Per-user sums are partially aggregated before the shuffle and the
    ``row_number() <= k`` filter is limited per map task.
    """
    hours = (_with_run(overages)
             .withColumn("episode_start", F.min("hour_start").over(Window.partitionBy("Metric", "_run")))
             .select("hour_start", "Metric", "episode_start", "total"))
    totals = hours.groupBy("Metric", "episode_start").agg(F.sum("total").alias("episode_total"))
    rows = (with_hour(counted).where(F.col("user_id").isNotNull())
            .join(hours.select("hour_start", "Metric", "episode_start"), ["hour_start", "Metric"]))
    per_user = rows.groupBy("Metric", "episode_start", "user_id").agg(F.sum("value").alias("user_total"))
    w = Window.partitionBy("Metric", "episode_start").orderBy(F.col("user_total").desc(), F.col("user_id"))
    ranked = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(totals, ["Metric", "episode_start"])
            .select("Metric", "episode_start", F.col("rank").cast("int").alias("rank"), "user_id",
                    as_double("user_total").alias("user_total"),
                    (F.col("user_total") / F.col("episode_total")).cast("double").alias("share")))


def top_contributors(counted: DataFrame, overages: DataFrame, k: int = 3) -> DataFrame:
    """The k users adding most to each breaching hour, ties by user_id.

    Spark inserts a partial per-group limit before the shuffle for a
    ``row_number() <= k`` filter, so a breaching hour with millions of users
    sends at most k rows per map task to the final ranking.
    """
    rows = (with_hour(counted).where(F.col("user_id").isNotNull())
            .join(overages.select("hour_start", "Metric"), ["hour_start", "Metric"], "left_semi"))
    per_user = rows.groupBy("hour_start", "Metric", "user_id").agg(F.sum("value").alias("user_total"))
    w = Window.partitionBy("hour_start", "Metric").orderBy(F.col("user_total").desc(), F.col("user_id"))
    ranked = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(overages.select("hour_start", "Metric", "total"), ["hour_start", "Metric"])
            .select("hour_start", "Metric", F.col("rank").cast("int").alias("rank"), "user_id",
                    as_double("user_total").alias("user_total"),
                    (F.col("user_total") / F.col("total")).cast("double").alias("share")))


