"""Thresholds, running totals and breaches on the hand-made transactions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import handmade as H
from cohortlens.config import MonitorConfig
from cohortlens.operators import thresholds as TH

CFG = MonitorConfig(as_of=datetime(2017, 6, 1), months=2)


@pytest.fixture(scope="module")
def counted(spark):
    return TH.counted_txns(H.txns(spark))


def test_discrete_percentile_thresholds(counted):
    limits = TH.thresholds(TH.hourly_totals(counted), CFG)
    got = sorted((r.HalfOfMonth, r.Hour, r.Metric, r.Threshold, r.points) for r in limits.collect())
    assert got == [
        ("FirstHalf", 10, "Discount", Decimal("2.00"), 1),
        ("FirstHalf", 10, "GMV", Decimal("40.00"), 5),
        ("SecondHalf", 10, "GMV", Decimal("7.00"), 1),
    ]


def test_first_breach_is_strict_and_needs_a_threshold(counted):
    limits = TH.thresholds(TH.hourly_totals(counted), CFG).select(*TH.BUCKET, "Threshold")
    got = [(r.hour_start, r.Metric, r.txn_id, r.running_total, r.Threshold)
           for r in TH.first_breaches(counted, limits, since=CFG.as_of).collect()]
    assert got == [(datetime(2017, 6, 3, 10), "GMV", 12, Decimal("41.00"), Decimal("40.00"))]


def test_running_totals_order_by_time_then_id(spark):
    rows = [(1, "2019-01-01 10:00:05", "GMV", "5.00"), (3, "2019-01-01 10:00:05", "GMV", "1.00"),
            (2, "2019-01-01 10:00:05", "GMV", "2.00"), (4, "2019-01-01 10:59:59", "GMV", "-4.00"),
            (5, "2019-01-01 11:00:00", "GMV", "9.00")]
    df = spark.createDataFrame([(i, H.ts(t), m, H.dec(v, 2)) for i, t, m, v in rows],
                               "txn_id long, ts timestamp_ntz, Metric string, value decimal(18,2)")
    got = {r.txn_id: float(r.running_total) for r in TH.running_totals(df).collect()}
    assert got == {1: 5.0, 2: 7.0, 3: 8.0, 4: 4.0, 5: 9.0}


def test_first_crossing_counts_even_if_total_dips(spark):
    rows = [(1, "2019-01-01 10:01:00", "GMV", "50.00"), (2, "2019-01-01 10:02:00", "GMV", "-45.00"),
            (3, "2019-01-01 10:03:00", "GMV", "1.00")]
    df = spark.createDataFrame([(i, H.ts(t), m, H.dec(v, 2), None, None, H.ts(t)) for i, t, m, v in rows],
                               "txn_id long, ts timestamp_ntz, metric string, value decimal(18,2), "
                               "user_id string, order_id long, ingested_at timestamp_ntz")
    limits = spark.createDataFrame([("FirstHalf", 10, "GMV", Decimal("40.00"))],
                                   "HalfOfMonth string, Hour int, Metric string, Threshold decimal(18,2)")
    got = [(r.txn_id, float(r.running_total)) for r in TH.first_breaches(TH.counted_txns(df), limits).collect()]
    assert got == [(1, 50.0)]


def test_thresholds_never_fall_as_level_rises(counted):
    hourly = TH.hourly_totals(counted)
    previous = None
    for level in ("0.5", "0.8", "0.95", "1"):
        cur = {(r.HalfOfMonth, r.Hour, r.Metric): r.Threshold
               for r in TH.thresholds(hourly, MonitorConfig(as_of=CFG.as_of, level=Decimal(level))).collect()}
        if previous:
            assert all(cur[k] >= previous[k] for k in previous)
        previous = cur


def test_level_must_be_a_share():
    with pytest.raises(ValueError):
        TH.thresholds_from_points(None, 0)


def test_half_of_month_puts_day_15_first(spark):
    df = spark.createDataFrame([(H.ts("2019-01-15 23:59:59"),), (H.ts("2019-01-16 00:00:00"),)], "ts timestamp_ntz")
    got = [r.h for r in df.select(TH.half_of_month("ts").alias("h")).collect()]
    assert got == ["FirstHalf", "SecondHalf"]


def test_duplicate_deliveries_count_once(spark):
    base = H.txns(spark)
    doubled = base.unionByName(base.where(F.col("txn_id") <= 3))
    once = {tuple(r) for r in TH.hourly_totals(TH.counted_txns(base)).collect()}
    twice = {tuple(r) for r in TH.hourly_totals(TH.counted_txns(doubled)).collect()}
    assert once == twice


def test_overage_episodes_merge_consecutive_hours(spark):
    dt, D = datetime, Decimal
    rows = [
        # A run across midnight with a tied peak (the earlier hour wins), then a gap.
        (dt(2019, 2, 3, 22), "GMV", D("5.00")), (dt(2019, 2, 3, 23), "GMV", D("9.00")),
        (dt(2019, 2, 4, 0), "GMV", D("9.00")), (dt(2019, 2, 4, 2), "GMV", D("1.50")),
        # Another metric at the same hours is its own episode.
        (dt(2019, 2, 3, 23), "Credits", D("2.00")),
    ]
    df = spark.createDataFrame(rows, "hour_start timestamp_ntz, Metric string, excess decimal(28,2)")
    got = sorted(tuple(r) for r in TH.overage_episodes(df).collect())
    assert got == [
        ("Credits", dt(2019, 2, 3, 23), dt(2019, 2, 3, 23), 1, D("2.00"), D("2.00"), dt(2019, 2, 3, 23)),
        ("GMV", dt(2019, 2, 3, 22), dt(2019, 2, 4, 0), 3, D("23.00"), D("9.00"), dt(2019, 2, 3, 23)),
        ("GMV", dt(2019, 2, 4, 2), dt(2019, 2, 4, 2), 1, D("1.50"), D("1.50"), dt(2019, 2, 4, 2)),
    ]
