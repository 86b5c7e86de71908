"""Threshold calibration and the batch overage monitor."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import MonitorConfig, as_datetime
from cohortlens.functions.expressions import as_double, wall_clock
from cohortlens.operators import thresholds as TH
from cohortlens.operators.baseline import baseline_model, score_hours
from cohortlens.operators.bursts import burst_peaks
from cohortlens.operators.campaigns import overage_campaigns as trace_campaigns
from cohortlens.operators.user_limits import save_user_hours
from cohortlens.operators.user_limits import user_hour_limits as limits_from_summaries
from cohortlens.plans.reference_sql import COUNTED_TXNS, HOURLY, THRESHOLDS_AT_0_8, with_ctes
from cohortlens.sources.alert_log import merge_alerts, read_alert_log
from cohortlens.sources.storage import cut_lineage, run_folder
from cohortlens.sources.tables import Tables
from cohortlens.sources.threshold_files import read_thresholds_csv, write_thresholds_csv

DEFAULT = MonitorConfig()
STUDY_LEVELS = tuple(Decimal(x) / 100 for x in range(50, 100, 5)) + (Decimal("0.99"),)
BREACH_COLUMNS = ("hour_start", "Metric", "txn_id", "running_total", "Threshold")


def _hourly(t: Tables) -> DataFrame:
    return TH.hourly_totals(TH.counted_txns(t.unit_txns, TH.HOURLY_COLUMNS))


def _limits(t: Tables, cfg: MonitorConfig) -> DataFrame:
    return TH.thresholds(TH.calibration_hourly(t.unit_txns, cfg), cfg)


def _monitor_counted(t: Tables, cfg: MonitorConfig, columns=TH.HOURLY_COLUMNS) -> DataFrame:
    """Counted transactions from the calibration start on."""
    return TH.counted_txns(TH.since_calibration(t.unit_txns, cfg), columns)


def _written(t: Tables, counted: DataFrame) -> DataFrame:
    """Deduplicated transactions that a job reads several times: written
    once, so that the feed is read and shuffled once."""
    return cut_lineage(t.spark, counted, "counted_txns")


def _monitor_hourly(t: Tables, cfg: MonitorConfig) -> DataFrame:
    """Hourly totals of the calibration window and the monitored hours,
    written once for both uses; one row per hour and metric."""
    return cut_lineage(t.spark, TH.hourly_totals(_monitor_counted(t, cfg)), "hourly_totals")


def calibration_window(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return TH.calibration_window(Tables(spark, tables_dir).unit_txns, cfg)


def hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _hourly(Tables(spark, tables_dir))
    return h.select("hour_start", "Metric", "HalfOfMonth", "Hour", as_double("total").alias("total"), "row_count")


def half_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = TH.half_month_profile(_hourly(Tables(spark, tables_dir)))
    return p.select("month", "HalfOfMonth", "Hour", "Metric", as_double("total").alias("total"), "days")


def thresholds(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT,
               csv_path: str | None = None) -> DataFrame:
    """Learn thresholds and save them as a headed CSV; returns them with
    their point counts."""
    limits = cut_lineage(spark, _limits(Tables(spark, tables_dir), cfg), "limits")
    write_thresholds_csv(limits, csv_path or run_folder(spark, "thresholds"))
    return limits.select(*TH.BUCKET, as_double("Threshold").alias("Threshold"), "points")


def threshold_round_trip(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT,
                         csv_path: str | None = None) -> DataFrame:
    path = csv_path or run_folder(spark, "thresholds")
    write_thresholds_csv(_limits(Tables(spark, tables_dir), cfg), path)
    return read_thresholds_csv(spark, path)


def approx_thresholds(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    a = TH.approx_thresholds(TH.calibration_hourly(Tables(spark, tables_dir).unit_txns, cfg), cfg)
    return a.select(*TH.BUCKET, as_double("Threshold").alias("Threshold"), "points")


def threshold_level_study(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT,
                          levels=STUDY_LEVELS) -> DataFrame:
    hourly = TH.calibration_hourly(Tables(spark, tables_dir).unit_txns, cfg)
    return TH.level_study(hourly, levels, cfg).orderBy("level", "Metric")


def monthly_threshold_history(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    m = TH.monthly_thresholds(_hourly(t), t.unit_txns, cfg.months, cfg.level)
    return m.select("as_of", *TH.BUCKET, as_double("Threshold").alias("Threshold"), "points")


def threshold_drift(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Per bucket, how far each month's recalibrated threshold moved from
    the previous month's: a drifting threshold means the traffic pattern it
    guards has changed."""
    t = Tables(spark, tables_dir)
    d = TH.threshold_drift(TH.monthly_thresholds(_hourly(t), t.unit_txns, cfg.months, cfg.level))
    relative = F.when(F.col("previous_threshold") != 0,
                      as_double("change") / as_double("previous_threshold"))
    return d.select("as_of", *TH.BUCKET, as_double("Threshold").alias("Threshold"),
                    as_double("previous_threshold").alias("previous_threshold"),
                    as_double("change").alias("change"), relative.alias("relative_change"))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    c = _written(t, TH.counted_txns(t.unit_txns, TH.HOURLY_COLUMNS))
    rt = TH.running_totals(c.select("txn_id", "ts", "Metric", "value"))
    return rt.select("txn_id", "ts", "Metric", "hour_start", as_double("running_total").alias("running_total"))


def hourly_overages(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    hourly = _monitor_hourly(Tables(spark, tables_dir), cfg)
    o = TH.hourly_overages(hourly, TH.thresholds(hourly, cfg), cfg)
    return o.select("hour_start", "Metric", *[as_double(c).alias(c) for c in ("total", "Threshold", "excess")])


def alert_episodes(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Consecutive breaching hours of each metric merged into episodes, so a
    sustained overage reads as one incident with its length and peak."""
    hourly = _monitor_hourly(Tables(spark, tables_dir), cfg)
    e = TH.overage_episodes(TH.hourly_overages(hourly, TH.thresholds(hourly, cfg), cfg))
    return e.select("Metric", "episode_start", "last_hour", "hours", as_double("total_excess").alias("total_excess"),
                    as_double("peak_excess").alias("peak_excess"), "peak_hour").orderBy("Metric", "episode_start")


def episode_top_users(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT, k: int = 3) -> DataFrame:
    """Per alert episode, the users adding most over all of its hours, to
    tell one abuser from broad traffic."""
    t = Tables(spark, tables_dir)
    counted = _written(t, _monitor_counted(t, cfg, (*TH.HOURLY_COLUMNS, "user_id")))
    hourly = TH.hourly_totals(counted)
    return TH.episode_top_users(counted, TH.hourly_overages(hourly, TH.thresholds(hourly, cfg), cfg), k)


def _first_breach_frame(t: Tables, cfg: MonitorConfig) -> DataFrame:
    counted = _written(t, _monitor_counted(t, cfg))
    limits = TH.thresholds(TH.hourly_totals(counted), cfg).select(*TH.BUCKET, "Threshold")
    fb = TH.first_breaches(counted, limits, since=as_datetime(cfg.as_of))
    return fb.select("hour_start", "Metric", "txn_id", as_double("running_total").alias("running_total"),
                     as_double("Threshold").alias("Threshold"))


def first_breach(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT,
                 alert_log: str | None = None) -> DataFrame:
    """Batch monitor: the first transaction that takes each hour and metric
    over its threshold, recorded in an alert log so a rerun adds nothing."""
    log = alert_log or run_folder(spark, "alert_log")
    merge_alerts(spark, _first_breach_frame(Tables(spark, tables_dir), cfg), log, note="new")
    return read_alert_log(spark, log).select(*BREACH_COLUMNS)


def alert_log_merge(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT,
                    split: datetime = datetime(2019, 2, 15), alert_log: str | None = None) -> DataFrame:
    """Seed a log with the breaches before ``split`` as 'existing', merge the
    full batch into it twice (the second merge must change nothing), and
    return the log."""
    t = Tables(spark, tables_dir)
    log = alert_log or run_folder(spark, "alert_log")
    breaches = cut_lineage(spark, _first_breach_frame(t, cfg), "breaches")
    merge_alerts(spark, breaches.where(F.col("hour_start") < wall_clock(split)), log, note="existing")
    merge_alerts(spark, breaches, log, note="new")
    merge_alerts(spark, breaches, log, note="new")
    return read_alert_log(spark, log)


def rolling_overage_backfill(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Judge every month's hours against the thresholds learned from its two
    preceding months."""
    t = Tables(spark, tables_dir)
    counted = _written(t, TH.counted_txns(t.unit_txns, TH.HOURLY_COLUMNS))
    history = TH.monthly_thresholds(TH.hourly_totals(counted), t.unit_txns, cfg.months, cfg.level)
    fb = TH.first_breaches(counted, history.select("as_of", *TH.BUCKET, "Threshold"), ["as_of", *TH.BUCKET])
    return fb.select("as_of", "hour_start", "Metric", "txn_id", as_double("running_total").alias("running_total"),
                     as_double("Threshold").alias("Threshold"))


def breach_top_users(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT, k: int = 3) -> DataFrame:
    t = Tables(spark, tables_dir)
    counted = _written(t, _monitor_counted(t, cfg, (*TH.HOURLY_COLUMNS, "user_id")))
    hourly = TH.hourly_totals(counted)
    overages = TH.hourly_overages(hourly, TH.thresholds(hourly, cfg), cfg)
    return TH.top_contributors(counted, overages, k)


def overage_campaigns(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Trace each breaching hour to the campaigns behind it."""
    t = Tables(spark, tables_dir)
    counted = _written(t, _monitor_counted(t, cfg))
    hourly = TH.hourly_totals(counted)
    overages = cut_lineage(spark, TH.hourly_overages(hourly, TH.thresholds(hourly, cfg), cfg), "overages")
    c = trace_campaigns(counted, overages, t.txn_campaigns, t.campaigns)
    return c.withColumns({name: as_double(name) for name in ("campaign_total", "share")})


def user_burst_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's heaviest 60 minutes per metric, across clock hours."""
    t = Tables(spark, tables_dir)
    peaks = burst_peaks(TH.counted_txns(t.unit_txns, (*TH.HOURLY_COLUMNS, "user_id")))
    return peaks.withColumn("peak_total", as_double("peak_total"))


def hourly_baseline_model(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT,
                          cutoff: float = 3.5) -> DataFrame:
    """Median/MAD baseline per bucket and a robust score for every monitored hour."""
    hourly = _monitor_hourly(Tables(spark, tables_dir), cfg)
    return score_hours(hourly, baseline_model(hourly, cfg), cfg, cutoff)


RECALIBRATED = {date(2018, 12, 20): None, date(2019, 1, 7): ("GMV",), date(2019, 1, 31): None, date(2019, 2, 18): ("GMV",)}


def thresholds_in_force(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT,
                        recalibrated: dict[date, tuple[str, ...] | None] = RECALIBRATED) -> DataFrame:
    """Judge every past hour by the threshold of its time. ``recalibrated``
    gives the dates of calibration, each with its metrics or ``None`` for all."""
    hourly = cut_lineage(spark, _hourly(Tables(spark, tables_dir)), "hourly_totals")
    versions = []
    for as_of, metrics in recalibrated.items():
        learned = TH.thresholds(hourly if metrics is None else hourly.where(F.col("Metric").isin(*metrics)), replace(cfg, as_of=as_of))
        versions.append(learned.select(F.lit(as_of).alias("as_of"), *TH.BUCKET, "Threshold"))
    over = TH.overages_in_force(hourly, reduce(DataFrame.union, versions))
    return over.select("hour_start", "Metric", as_double("total").alias("total"), as_double("Threshold").alias("Threshold"), "as_of")


def user_hour_limits(spark: SparkSession, tables_dir: str, first: date = date(2019, 2, 1), last: date = date(2019, 3, 1),
                     levels: tuple[float, ...] = (0.8, 0.95, 0.99), path: str | None = None) -> DataFrame:
    """Limits for a single user's hour, relearned every day from ``first`` to
    ``last``. The days before the last one are saved, that one is added, and
    all limits come from the saved summaries."""
    path = path or run_folder(spark, "user_hours")
    counted = TH.counted_txns(Tables(spark, tables_dir).unit_txns, (*TH.HOURLY_COLUMNS, "user_id"))
    newest = F.col("ts") >= wall_clock(last - timedelta(days=1))
    for days in (~newest, newest):
        save_user_hours(counted.where(days), path)
    return limits_from_summaries(spark, path, [first + timedelta(days=i) for i in range((last - first).days + 1)], levels)


# --- DuckDB reference SQL --------------------------------------------------

CALIBRATION_WINDOW_SQL = """
SELECT * FROM unit_txns
WHERE ts >= TIMESTAMP '2018-12-01 00:00:00' AND ts < TIMESTAMP '2019-02-01 00:00:00'"""

HOURLY_TOTALS_SQL = with_ctes(HOURLY) + """
SELECT hour_start, Metric, HalfOfMonth, Hour, CAST(total AS DOUBLE) AS total, row_count FROM hourly"""

HALF_MONTH_PROFILE_SQL = with_ctes(COUNTED_TXNS) + """
SELECT CAST(date_trunc('month', ts) AS DATE) AS month,
       CASE WHEN day(ts) <= 15 THEN 'FirstHalf' ELSE 'SecondHalf' END AS HalfOfMonth,
       CAST(hour(ts) AS INTEGER) AS Hour, Metric, CAST(sum(value) AS DOUBLE) AS total,
       count(DISTINCT CAST(ts AS DATE)) AS days
FROM counted GROUP BY ALL"""

THRESHOLDS_SQL = with_ctes(THRESHOLDS_AT_0_8) + """
SELECT HalfOfMonth, Hour, Metric, CAST(Threshold AS DOUBLE) AS Threshold, points FROM limits"""

THRESHOLD_ROUND_TRIP_SQL = with_ctes(THRESHOLDS_AT_0_8) + """
SELECT HalfOfMonth, Hour, Metric, CAST(Threshold AS DECIMAL(18, 2)) AS Threshold FROM limits"""

RUNNING_TOTALS_SQL = with_ctes(COUNTED_TXNS) + """
SELECT txn_id, ts, Metric, date_trunc('hour', ts) AS hour_start,
       CAST(sum(value) OVER (PARTITION BY Metric, date_trunc('hour', ts) ORDER BY ts, txn_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM counted"""

HOURLY_OVERAGES_SQL = with_ctes(THRESHOLDS_AT_0_8) + """
SELECT h.hour_start, h.Metric, CAST(h.total AS DOUBLE) AS total, CAST(l.Threshold AS DOUBLE) AS Threshold,
       CAST(h.total - l.Threshold AS DOUBLE) AS excess
FROM hourly h JOIN limits l USING (HalfOfMonth, Hour, Metric)
WHERE h.hour_start >= TIMESTAMP '2019-02-01 00:00:00' AND h.total > l.Threshold"""

_RUNNING = """running AS (
  SELECT txn_id, ts, Metric, date_trunc('hour', ts) AS hour_start,
         CASE WHEN day(ts) <= 15 THEN 'FirstHalf' ELSE 'SecondHalf' END AS HalfOfMonth,
         CAST(hour(ts) AS INTEGER) AS Hour,
         sum(value) OVER (PARTITION BY Metric, date_trunc('hour', ts) ORDER BY ts, txn_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
  FROM counted)"""

FIRST_BREACH_SQL = with_ctes(THRESHOLDS_AT_0_8, _RUNNING) + """
SELECT hour_start, Metric, arg_min(txn_id, (ts, txn_id)) AS txn_id,
       CAST(arg_min(running_total, (ts, txn_id)) AS DOUBLE) AS running_total,
       CAST(any_value(l.Threshold) AS DOUBLE) AS Threshold
FROM running r JOIN limits l USING (HalfOfMonth, Hour, Metric)
WHERE r.hour_start >= TIMESTAMP '2019-02-01 00:00:00' AND r.running_total > l.Threshold
GROUP BY hour_start, Metric"""

ALERT_LOG_MERGE_SQL = "SELECT *, CASE WHEN hour_start < TIMESTAMP '2019-02-15 00:00:00' THEN 'existing' " \
    "ELSE 'new' END AS recorded_note FROM (" + FIRST_BREACH_SQL + ")"

BREACH_TOP_USERS_SQL = with_ctes(THRESHOLDS_AT_0_8, """overages AS (
  SELECT h.hour_start, h.Metric, h.total FROM hourly h JOIN limits l USING (HalfOfMonth, Hour, Metric)
  WHERE h.hour_start >= TIMESTAMP '2019-02-01 00:00:00' AND h.total > l.Threshold)""", """per_user AS (
  SELECT date_trunc('hour', c.ts) AS hour_start, c.Metric, c.user_id, sum(c.value) AS user_total
  FROM counted c WHERE c.user_id IS NOT NULL GROUP BY ALL)""") + """
SELECT * FROM (
  SELECT o.hour_start, o.Metric,
         CAST(row_number() OVER (PARTITION BY o.hour_start, o.Metric ORDER BY u.user_total DESC, u.user_id) AS INTEGER) AS rank,
         u.user_id, CAST(u.user_total AS DOUBLE) AS user_total, CAST(u.user_total / o.total AS DOUBLE) AS share
  FROM overages o JOIN per_user u USING (hour_start, Metric))
WHERE rank <= 3"""

THRESHOLD_LEVEL_STUDY_SQL = with_ctes(HOURLY, """pts AS (
  SELECT HalfOfMonth, Hour, Metric, list_sort(list(total)) AS p FROM hourly
  WHERE hour_start >= TIMESTAMP '2018-12-01 00:00:00' AND hour_start < TIMESTAMP '2019-02-01 00:00:00'
  GROUP BY ALL)""", """levels AS (
  SELECT CAST(l AS DECIMAL(4, 2)) AS level FROM (VALUES (0.50), (0.55), (0.60), (0.65), (0.70), (0.75),
                                                    (0.80), (0.85), (0.90), (0.95), (0.99)) v(l))""") + """
SELECT CAST(level AS DOUBLE) AS level, Metric, sum(len(p)) AS points,
       sum(len(list_filter(p, lambda x: x > p[CAST(ceil(level * len(p)) AS INTEGER)]))) AS above,
       sum(len(list_filter(p, lambda x: x > p[CAST(ceil(level * len(p)) AS INTEGER)]))) / sum(len(p)) AS share
FROM pts CROSS JOIN levels GROUP BY level, Metric"""

_TAGGED = """tagged AS (
  SELECT h.*, CAST(date_trunc('month', h.hour_start) + INTERVAL (k) MONTH AS DATE) AS as_of
  FROM hourly h CROSS JOIN (VALUES (1), (2)) s(k))"""

_HISTORY = """history AS (
  SELECT as_of, HalfOfMonth, Hour, Metric,
         list_sort(list(total))[CAST(ceil(0.8 * count(*)) AS INTEGER)] AS Threshold, count(*) AS points
  FROM tagged
  WHERE as_of <= (SELECT CAST(date_trunc('month', max(ts)) + INTERVAL 1 MONTH AS DATE) FROM unit_txns)
  GROUP BY ALL)"""

MONTHLY_THRESHOLD_HISTORY_SQL = with_ctes(HOURLY, _TAGGED, _HISTORY) + """
SELECT as_of, HalfOfMonth, Hour, Metric, CAST(Threshold AS DOUBLE) AS Threshold, points FROM history"""

ROLLING_OVERAGE_BACKFILL_SQL = with_ctes(HOURLY, _TAGGED, _HISTORY, _RUNNING) + """
SELECT l.as_of, r.hour_start, r.Metric, arg_min(r.txn_id, (r.ts, r.txn_id)) AS txn_id,
       CAST(arg_min(r.running_total, (r.ts, r.txn_id)) AS DOUBLE) AS running_total,
       CAST(any_value(l.Threshold) AS DOUBLE) AS Threshold
FROM running r JOIN history l
  ON l.as_of = CAST(date_trunc('month', r.hour_start) AS DATE) AND l.HalfOfMonth = r.HalfOfMonth
 AND l.Hour = r.Hour AND l.Metric = r.Metric
WHERE r.running_total > l.Threshold
GROUP BY l.as_of, r.hour_start, r.Metric"""

THRESHOLD_DRIFT_SQL = with_ctes(HOURLY, _TAGGED, _HISTORY) + """
SELECT h.as_of, h.HalfOfMonth, h.Hour, h.Metric, CAST(h.Threshold AS DOUBLE) AS Threshold,
       CAST(p.Threshold AS DOUBLE) AS previous_threshold, CAST(h.Threshold - p.Threshold AS DOUBLE) AS change,
       CASE WHEN p.Threshold <> 0
            THEN CAST(h.Threshold - p.Threshold AS DOUBLE) / CAST(p.Threshold AS DOUBLE) END AS relative_change
FROM history h LEFT JOIN history p
  ON p.as_of = CAST(h.as_of - INTERVAL 1 MONTH AS DATE) AND p.HalfOfMonth = h.HalfOfMonth
 AND p.Hour = h.Hour AND p.Metric = h.Metric"""

ALERT_EPISODES_SQL = with_ctes(THRESHOLDS_AT_0_8, """overages AS (
  SELECT h.hour_start, h.Metric, h.total - l.Threshold AS excess
  FROM hourly h JOIN limits l USING (HalfOfMonth, Hour, Metric)
  WHERE h.hour_start >= TIMESTAMP '2019-02-01 00:00:00' AND h.total > l.Threshold)""", """runs AS (
  SELECT *, datediff('day', DATE '1970-01-01', CAST(hour_start AS DATE)) * 24 + hour(hour_start)
            - row_number() OVER (PARTITION BY Metric ORDER BY hour_start) AS run
  FROM overages)""") + """
SELECT Metric, min(hour_start) AS episode_start, max(hour_start) AS last_hour, count(*) AS hours,
       CAST(sum(excess) AS DOUBLE) AS total_excess, CAST(max(excess) AS DOUBLE) AS peak_excess,
       arg_min(hour_start, (-excess, hour_start)) AS peak_hour
FROM runs GROUP BY Metric, run"""

EPISODE_TOP_USERS_SQL = with_ctes(THRESHOLDS_AT_0_8, """overages AS (
  SELECT h.hour_start, h.Metric, h.total FROM hourly h JOIN limits l USING (HalfOfMonth, Hour, Metric)
  WHERE h.hour_start >= TIMESTAMP '2019-02-01 00:00:00' AND h.total > l.Threshold)""", """runs AS (
  SELECT *, datediff('day', DATE '1970-01-01', CAST(hour_start AS DATE)) * 24 + hour(hour_start)
            - row_number() OVER (PARTITION BY Metric ORDER BY hour_start) AS run
  FROM overages)""", """hours AS (
  SELECT hour_start, Metric, total, min(hour_start) OVER (PARTITION BY Metric, run) AS episode_start FROM runs)""",
                                  """per_user AS (
  SELECT h.Metric, h.episode_start, c.user_id, sum(c.value) AS user_total
  FROM counted c JOIN hours h ON h.hour_start = date_trunc('hour', c.ts) AND h.Metric = c.Metric
  WHERE c.user_id IS NOT NULL GROUP BY ALL)""", """totals AS (
  SELECT Metric, episode_start, sum(total) AS episode_total FROM hours GROUP BY ALL)""") + """
SELECT * FROM (
  SELECT u.Metric, u.episode_start,
         CAST(row_number() OVER (PARTITION BY u.Metric, u.episode_start ORDER BY u.user_total DESC, u.user_id) AS INTEGER) AS rank,
         u.user_id, CAST(u.user_total AS DOUBLE) AS user_total, CAST(u.user_total / t.episode_total AS DOUBLE) AS share
  FROM per_user u JOIN totals t USING (Metric, episode_start))
WHERE rank <= 3"""


OVERAGE_CAMPAIGNS_SQL = with_ctes(THRESHOLDS_AT_0_8) + """,
over AS (SELECT h.hour_start, h.Metric, h.total, l.Threshold FROM hourly h JOIN limits l USING (HalfOfMonth, Hour, Metric)
         WHERE h.hour_start >= TIMESTAMP '2019-02-01 00:00:00' AND h.total > l.Threshold)
SELECT o.hour_start, o.Metric, tc.campaign_id, any_value(ca.campaign_name) AS campaign_name,
       CAST(sum(c.value) AS DOUBLE) AS campaign_total, count(*) AS row_count,
       CASE WHEN any_value(o.total) <> 0 THEN CAST(sum(c.value) AS DOUBLE) / CAST(any_value(o.total) AS DOUBLE) END AS share,
       any_value(o.total) - sum(c.value) <= any_value(o.Threshold) AS decisive,
       CASE WHEN count(ca.campaign_id) > 0
            THEN count(*) FILTER (WHERE c.ts < ca.starts_at OR c.ts >= ca.ends_at) END AS outside_rows
FROM counted c JOIN over o ON o.hour_start = date_trunc('hour', c.ts) AND o.Metric = c.Metric
LEFT JOIN txn_campaigns tc ON tc.txn_id = c.txn_id LEFT JOIN campaigns ca ON ca.campaign_id = tc.campaign_id
GROUP BY o.hour_start, o.Metric, tc.campaign_id"""

USER_BURST_PEAKS_SQL = with_ctes(COUNTED_TXNS) + """,
spans AS (SELECT user_id, Metric, ts, sum(value) OVER w AS total, count(*) OVER w AS n FROM counted WHERE user_id IS NOT NULL
          WINDOW w AS (PARTITION BY user_id, Metric ORDER BY ts
                       RANGE BETWEEN INTERVAL '59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW))
SELECT user_id, Metric, CAST(total AS DOUBLE) AS peak_total, ts AS peak_end, n AS peak_rows FROM spans
QUALIFY row_number() OVER (PARTITION BY user_id, Metric ORDER BY total DESC, ts) = 1"""

THRESHOLDS_IN_FORCE_SQL = HOURLY.join(["WITH ", """,
versions(as_of, just) AS (VALUES (DATE '2018-12-20', NULL), (DATE '2019-01-07', 'GMV'), (DATE '2019-01-31', NULL), (DATE '2019-02-18', 'GMV')),
limits AS (
  SELECT as_of, HalfOfMonth, Hour, Metric, list_sort(list(total))[CAST(ceil(0.8 * count(*)) AS INTEGER)] AS Threshold
  FROM versions JOIN hourly ON (just IS NULL OR just = Metric) AND hour_start >= as_of - INTERVAL 2 MONTH AND hour_start < as_of
  GROUP BY ALL),
judged AS (
  SELECT h.*, (SELECT max(as_of) FROM limits l WHERE l.as_of <= h.hour_start AND l.Hour = h.Hour AND l.Metric = h.Metric
               AND l.HalfOfMonth = h.HalfOfMonth) AS as_of FROM hourly h)
SELECT hour_start, Metric, CAST(total AS DOUBLE), CAST(Threshold AS DOUBLE), as_of
FROM judged JOIN limits USING (as_of, HalfOfMonth, Hour, Metric) WHERE total > Threshold"""])
