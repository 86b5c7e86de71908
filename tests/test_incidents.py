"""Incidents as hours arrive one batch at a time, with a restart before each. All totals are made up for the tests."""

from datetime import datetime
from decimal import Decimal

from cohortlens.plans import stream_jobs, threshold_jobs
from cohortlens.streaming.feed import run_to_end
from cohortlens.streaming.incidents import read_incidents, start_incidents
from cohortlens.streaming.monitor import TOTAL_UPDATES


def at(hour):
    return datetime(2017, 6, 3, hour)


def test_incidents_open_grow_join_and_close(spark, scratch):
    limits = spark.createDataFrame([("FirstHalf", h, "GMV", 40) for h in range(24)], "HalfOfMonth string, Hour int, Metric string, Threshold int")

    def state_after(batch_id, *hours):
        spark.createDataFrame([(batch_id, at(h), metric, Decimal(total), 1) for h, metric, total in hours], TOTAL_UPDATES).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/updates")
        run_to_end(start_incidents(spark, f"{scratch}/updates", limits, f"{scratch}/log", f"{scratch}/checkpoint", at(5)))
        return sorted((r.first_hour.hour, r.last_hour.hour, r.hours, r.total, r.state) for r in read_incidents(spark, f"{scratch}/log").collect())

    assert state_after(0, (4, "GMV", 500), (10, "GMV", 100), (11, "GMV", 40), (10, "Credits", 100)) == [(10, 10, 1, 100.0, "open")]
    assert state_after(1, (12, "GMV", 90)) == [(10, 10, 1, 100.0, "open"), (12, 12, 1, 90.0, "open")]
    # Late rows take hour 11 over its threshold, and a reversal takes hour 12 below it again.
    assert state_after(2, (11, "GMV", 70), (12, "GMV", 30)) == [(10, 12, 3, 200.0, "open")]
    assert state_after(3, (18, "GMV", 1)) == [(10, 12, 3, 200.0, "closed")]
    assert state_after(4, (18, "GMV", 41), (19, "GMV", 41)) == [(10, 12, 3, 200.0, "closed"), (18, 19, 2, 82.0, "open")]


def test_incidents_of_a_feed_without_late_rows_are_the_episodes(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/unit_txns.parquet").where("ingested_at < ts + interval 1 hour").coalesce(1).write.parquet(f"{scratch}/unit_txns.parquet")
    episodes = threshold_jobs.alert_episodes(spark, scratch).select("Metric", "episode_start", "last_hour", "hours")
    found = stream_jobs.live_incidents(spark, scratch).select("Metric", "first_hour", "last_hour", "hours")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, episodes.collect())) != []
