"""The live ingest and monitor, replayed from files with stops and restarts.

Every transaction here is made up for the tests.
"""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.sources import schemas
from cohortlens.sources.storage import ensure_table
from cohortlens.streaming import ingest as I
from cohortlens.streaming import monitor as M
from cohortlens.streaming.feed import read_feed, run_to_end

T0 = datetime(2019, 2, 3, 10, 0, 0)


def row(txn_id, minutes, metric, value, arrival_minutes=None):
    ts = T0 + timedelta(minutes=minutes)
    arrived = T0 + timedelta(minutes=arrival_minutes if arrival_minutes is not None else minutes)
    return (txn_id, ts, metric, Decimal(value) if value is not None else None, "u1", None, arrived)


# Arrival-ordered files; file 2 redelivers txn 2 and file 3 brings a late copy
# of hour 10 (arrives after hour 12 has started) plus rows for the quarantine.
FILES = [
    [row(1, 5, "GMV", "30.00"), row(2, 20, "GMV", "15.00"), row(3, 40, "Credits", "2.00")],
    [row(2, 20, "GMV", "15.00", 61), row(4, 65, "GMV", "50.00"), row(5, 70, "gmv", "1.00")],
    [row(6, 130, "GMV", "5.00"), row(7, 30, "GMV", "100.00", 200), row(8, 140, None, "3.00"),
     row(9, 150, "GMV", None)],
]


def stage(spark, folder, files, start=0):
    for n, rows in enumerate(files, start):
        spark.createDataFrame(rows, schemas.UNIT_TXNS).coalesce(1).write.parquet(f"{folder}/feed/part-{n}")


def feed(spark, folder):
    return read_feed(spark, f"{folder}/feed/*", max_files_per_trigger=1)


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    stage(spark, scratch, FILES[:1])
    args = (f"{scratch}/txns", f"{scratch}/ckpt")
    I.ingest_to_end(spark, feed(spark, scratch), *args)
    stage(spark, scratch, FILES[1:], 1)
    I.ingest_to_end(spark, feed(spark, scratch), *args)
    I.ingest_to_end(spark, feed(spark, scratch), *args)
    accepted = sorted(r.txn_id for r in I.read_ingested(spark, args[0]).collect())
    quarantined = sorted(r.txn_id for r in I.read_ingested(spark, args[0], I.QUARANTINED).collect())
    assert accepted == [1, 2, 3, 4, 6, 7]
    assert quarantined == [5, 8, 9]


def test_replayed_batch_adds_nothing(spark, scratch):
    stage(spark, scratch, FILES)
    batch = spark.read.schema(schemas.UNIT_TXNS).parquet(f"{scratch}/feed/*")
    ensure_table(spark, f"{scratch}/a", I.STORED, I.PARTITIONS)
    I.ingest_batch(spark, batch, f"{scratch}/a")
    I.ingest_batch(spark, batch, f"{scratch}/a")
    assert I.read_ingested(spark, f"{scratch}/a").count() == 6
    assert I.read_ingested(spark, f"{scratch}/a", I.QUARANTINED).count() == 3


def test_live_totals_count_each_txn_once_and_may_drop_late_rows(spark, scratch):
    stage(spark, scratch, FILES)
    run_to_end(M.start_hourly_totals(spark, feed(spark, scratch), f"{scratch}/u", f"{scratch}/c",
                                     timedelta(hours=1)))
    got = {(r.hour_start.hour, r.Metric): (r.total, r.row_count) for r in M.latest_totals(spark, f"{scratch}/u").collect()}
    assert got[(11, "GMV")] == (50.0, 1)
    assert got[(11, "gmv")] == (1.0, 1)
    assert got[(10, "Credits")] == (2.0, 1)
    assert got[(12, "GMV")] == (5.0, 1)
    # Txn 7 arrives 2h50m after its hour starts: it may be counted or dropped.
    assert got[(10, "GMV")] in {(45.0, 2), (145.0, 3)}


def test_alerts_fire_once_and_survive_replays(spark, scratch):
    stage(spark, scratch, FILES[:2])
    limits = spark.createDataFrame([("FirstHalf", 10, "GMV", Decimal("40.00")), ("FirstHalf", 11, "GMV", Decimal("60.00"))],
                                   "HalfOfMonth string, Hour int, Metric string, Threshold decimal(18,2)")
    args = (limits, f"{scratch}/alerts", f"{scratch}/ckpt", datetime(2019, 2, 1))
    run_to_end(M.start_alerts(spark, feed(spark, scratch), *args))
    stage(spark, scratch, FILES[2:], 2)
    run_to_end(M.start_alerts(spark, feed(spark, scratch), *args))
    run_to_end(M.start_alerts(spark, feed(spark, scratch), *args))
    alerts = [(r.hour_start.hour, r.Metric, r.Threshold, r.total_at_alert) for r in M.read_alerts(spark, args[1]).collect()]
    assert alerts == [(10, "GMV", 40.0, 45.0)]


def test_stream_keys_match_batch_for_on_time_rows(spark, scratch):
    stage(spark, scratch, FILES[:2])
    run_to_end(M.start_hourly_totals(spark, feed(spark, scratch), f"{scratch}/u", f"{scratch}/c"))
    batch = (spark.read.parquet(f"{scratch}/feed/*").dropDuplicates(["txn_id"])
             .where(F.col("metric").isNotNull() & F.col("value").isNotNull())
             .select(F.date_trunc("hour", "ts").alias("h"), "metric").distinct().count())
    assert M.latest_totals(spark, f"{scratch}/u").count() == batch


def test_old_transaction_redelivered_in_a_later_batch_is_stored_once(spark, scratch):
    stage(spark, scratch, [FILES[0], [row(50, 500, "GMV", "1.00")], [row(1, 5, "GMV", "30.00", 900), row(51, 900, "GMV", "2.00")]])
    args = (f"{scratch}/txns", f"{scratch}/ckpt")
    I.ingest_to_end(spark, feed(spark, scratch), *args)
    assert sorted(r.txn_id for r in I.read_ingested(spark, args[0]).collect()) == [1, 2, 3, 50, 51]


def test_stored_ids_are_bounded_in_the_scan(spark, scratch):
    ensure_table(spark, f"{scratch}/a", I.STORED, I.PARTITIONS)
    scan = spark.read.schema(I.STORED).parquet(f"{scratch}/a").where(I.stored_range([T0.date()], 5, 9)).select("txn_id")
    pushed = scan._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(txn_id,5)" in pushed


def test_alert_state_keeps_its_tasks(spark, scratch):
    stage(spark, scratch, FILES[:1])
    limits = spark.createDataFrame([("FirstHalf", 10, "GMV", Decimal("40.00"))],
                                   "HalfOfMonth string, Hour int, Metric string, Threshold decimal(18,2)")
    query = M.start_alerts(spark, feed(spark, scratch), limits, f"{scratch}/alerts", f"{scratch}/ckpt", datetime(2019, 2, 1))
    run_to_end(query)
    status = spark.sparkContext.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(job).stageIds}
    tasks = [info.numTasks for s in stages if (info := status.getStageInfo(s))]
    # Deduplication and totals each keep their state in as many tasks as there are shuffle partitions.
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) >= 2
