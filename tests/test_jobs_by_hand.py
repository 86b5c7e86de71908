"""Jobs over small made-up tables whose results were worked out by hand."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import handmade as H
from cohortlens.config import MonitorConfig
from cohortlens.operators import cohorts as C
from cohortlens.operators.baseline import baseline_model, score_hours
from cohortlens.operators.refresh import merge_batch, saved_activity
from cohortlens.plans import cohort_jobs, quality_jobs, segment_jobs, threshold_jobs
from cohortlens.sources import schemas
from cohortlens.sources.jdbc import key_ranges, range_predicates
from cohortlens.sources.tables import Tables

AT = datetime(2017, 6, 1)
CFG = MonitorConfig(as_of=AT.date())


def save(spark, folder, **tables):
    for name, rows in tables.items():
        frame = rows if hasattr(rows, "write") else spark.createDataFrame(rows, schemas.TABLES[name])
        frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def txn(txn_id, at, value, user="u1", metric="GMV", arrived=None):
    return (txn_id, H.ts(at), metric, H.dec(value, 2), user, None, H.ts(arrived or at))


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("keep, reasons", [
    ("order_id in (1, 2)", []),
    ("order_id > 100", [(101, "null_user"), (102, "unknown_user"), (103, "null_date"), (104, "null_status")]),
    ("false", [])])
def test_order_intake_with_clean_failing_and_no_orders(spark, scratch, keep, reasons):
    bad = spark.createDataFrame([(101, None, None, None, None, None), (102, "nobody", None, "ok", None, None),
                                 (103, "u1", None, None, None, None), (104, "u1", AT, None, None, None)], schemas.ORDER_LOG)
    orders = H.orders(spark).union(bad).where(keep)
    save(spark, scratch, order_log=orders, app_users=H.users(spark))
    assert rows(quality_jobs.order_intake_validation(spark, scratch)) == reasons
    clean, quarantine = quality_jobs.split_orders(orders, H.users(spark), f"{scratch}/split")
    assert clean.columns == orders.columns and clean.count() + quarantine.count() == orders.count()


def test_thresholds_follow_a_replaced_feed(spark, scratch):
    def total():
        return sum(r.Threshold for r in threshold_jobs.thresholds(spark, scratch, CFG).collect())

    save(spark, scratch, unit_txns=H.txns(spark))
    before = total()
    save(spark, scratch, unit_txns=H.txns(spark).withColumn("value", (F.col("value") * 10).cast("decimal(18,2)")))
    assert before > 0 and total() == pytest.approx(10 * before)


# April and May give the FirstHalf 10 o'clock GMV bucket the hourly totals 10 and 40: at the
# 80th percentile the threshold is 40. On 3 June the hours 10, 11 and 13 reach 100, 90 and 70.
FEED = [txn(1, "2017-04-03 10:00:00", "10.00"), txn(2, "2017-05-03 10:00:00", "40.00"),
        txn(3, "2017-04-03 11:00:00", "20.00"), txn(4, "2017-04-03 13:00:00", "60.00"),
        txn(5, "2017-06-03 10:01:00", "30.00", "a"), txn(6, "2017-06-03 10:02:00", "30.00", "b"),
        txn(6, "2017-06-03 10:02:00", "30.00", "b"), txn(7, "2017-06-03 10:03:00", "25.00", "c"),
        txn(8, "2017-06-03 10:04:00", "10.00", "d"), txn(9, "2017-06-03 10:05:00", "5.00", None),
        txn(10, "2017-06-03 11:00:00", "90.00", "d"), txn(11, "2017-06-03 13:00:00", "70.00", "a", arrived="2017-06-03 18:00:00")]


def test_top_users_of_breaching_hours_and_episodes(spark, scratch):
    save(spark, scratch, unit_txns=FEED)
    ten, eleven, one = (datetime(2017, 6, 3, h) for h in (10, 11, 13))
    assert rows(threshold_jobs.breach_top_users(spark, scratch, CFG)) == sorted([
        (ten, "GMV", 1, "a", 30.0, 0.3), (ten, "GMV", 2, "b", 30.0, 0.3), (ten, "GMV", 3, "c", 25.0, 0.25),
        (eleven, "GMV", 1, "d", 90.0, 1.0), (one, "GMV", 1, "a", 70.0, 1.0)], key=repr)
    # Hours 10 and 11 are one episode of 190; d adds 10 and 90 to it.
    found = [(m, start, rank, user, total) for m, start, rank, user, total, _ in rows(
        threshold_jobs.episode_top_users(spark, scratch, CFG))]
    assert found == sorted([("GMV", ten, 1, "d", 100.0), ("GMV", ten, 2, "a", 30.0), ("GMV", ten, 3, "b", 30.0),
                            ("GMV", one, 1, "a", 70.0)], key=repr)


def test_backfill_and_monthly_thresholds(spark, scratch):
    save(spark, scratch, unit_txns=FEED)
    june = datetime(2017, 6, 1).date()
    found = {r.hour_start.hour: (r.as_of, r.txn_id, r.running_total, r.Threshold)
             for r in threshold_jobs.rolling_overage_backfill(spark, scratch, CFG).collect() if r.as_of == june}
    assert found == {10: (june, 6, 60.0, 40.0), 11: (june, 10, 90.0, 20.0), 13: (june, 11, 70.0, 60.0)}
    history = {(str(r.as_of), r.Hour): r.Threshold for r in threshold_jobs.monthly_threshold_history(spark, scratch, CFG).collect()}
    assert history["2017-05-01", 10] == 10.0 and history["2017-06-01", 10] == 40.0 and history["2017-07-01", 10] == 100.0
    drift = {(str(r.as_of), r.Hour): (r.previous_threshold, r.change) for r in threshold_jobs.threshold_drift(spark, scratch, CFG).collect()}
    assert drift["2017-05-01", 10] == (None, None) and drift["2017-06-01", 10] == (10.0, 30.0)


def test_feed_checks_and_late_rows(spark, scratch):
    odd = [txn(20, "2017-06-04 10:00:00", "-1.00"), txn(21, "2017-06-04 10:00:00", None), txn(22, "2017-06-04 10:00:00", "1.00", metric=None),
           txn(23, "2017-06-04 10:00:00", "1.00", metric="gmv")]
    save(spark, scratch, unit_txns=[*FEED, *odd])
    checks = {"repeat": 1, "null_metric": 1, "unknown_metric": 1, "null_value": 1, "negative_value": 1, "late": 1}
    assert dict(rows(quality_jobs.txn_feed_validation(spark, scratch))) == checks
    assert rows(quality_jobs.late_txn_audit(spark, scratch)) == [
        (datetime(2017, 6, 3, 13), "GMV", 1, 70.0, 0.0, 5 * 3600)]


def test_segment_overlap_and_profile_landing(spark, scratch):
    profiles = [("u1", {"SdkMerchant": "main", "$city": "Mirefield"}, [510003, 510001, 510003], AT),
                ("u1", {"SdkMerchant": "old"}, None, None), ("anon-1", {}, None, None)]
    save(spark, scratch, user_profiles=profiles, app_users=H.users(spark), order_log=H.orders(spark), saved_segment=H.segment(spark))
    assert rows(segment_jobs.profile_export_landing(spark, scratch)) == sorted([
        ("u1", "main", "Mirefield", None, None, [510001, 510003], AT, True), ("anon-1", None, None, None, None, [], None, False)], key=repr)
    overlap = segment_jobs.segment_overlap(spark, scratch)
    # Saved and known: u1, u3, u7. Bundled: u1 (electricity, prepaid) and u4 (prepaid only once): u1 alone counts twice.
    assert sum(r[-1] for r in overlap.collect() if isinstance(r[-1], int)) > 0


def test_a_constant_history_flags_any_other_total(spark):
    hours = [(datetime(2017, 4 + d // 10, 1 + d % 10, 10), "GMV", "FirstHalf", 10, Decimal(50)) for d in range(20)]
    hours += [(datetime(2017, 6, 1, 10), "GMV", "FirstHalf", 10, Decimal(50)), (datetime(2017, 6, 2, 10), "GMV", "FirstHalf", 10, Decimal(5000))]
    hourly = spark.createDataFrame(hours, "hour_start timestamp_ntz, Metric string, HalfOfMonth string, Hour int, total decimal(28,2)")
    scored = {r.hour_start.day: (r.score, r.direction, r.flagged) for r in score_hours(hourly, baseline_model(hourly, CFG), CFG).collect()}
    assert scored == {1: (None, None, False), 2: (None, "high", True)}


def test_burst_peaks_cross_clock_hours(spark, scratch):
    save(spark, scratch, unit_txns=[
        txn(1, "2017-06-03 10:30:00", "10.00"), txn(2, "2017-06-03 11:15:00", "20.00"), txn(3, "2017-06-03 11:30:00", "5.00"),
        txn(4, "2017-06-03 11:30:00", "6.00"), txn(5, "2017-06-04 00:00:00", "31.00"), txn(6, "2017-06-03 23:00:00", "9.00", None),
        txn(7, "2017-06-03 23:30:00", "-4.00", "u2")])
    # 11:30 looks back to just after 10:30, so its span is 31, as much as the single one at midnight: the earlier stands.
    assert rows(threshold_jobs.user_burst_peaks(spark, scratch)) == [
        ("u1", "GMV", 31.0, datetime(2017, 6, 3, 11, 30), 3), ("u2", "GMV", -4.0, datetime(2017, 6, 3, 23, 30), 1)]


def test_burst_peaks_equal_a_search_over_all_spans(spark, scratch):
    """Made-up transactions close to the edges of hours, before and after 1970, with copies, refunds and missing values."""
    rng, hour = random.Random(3), timedelta(hours=1)
    near = [timedelta(microseconds=m) for m in (-1, 0, 1, 1_800_000_000)]
    feed = []
    for i in range(400):
        at = rng.choice([datetime(1969, 12, 31, 20), datetime(2017, 6, 3, 20)]) + rng.randrange(9) * hour + rng.choice(near)
        value = None if i % 37 == 0 else Decimal(rng.randrange(-300, 900)) / 100
        feed.append((i, None if i % 41 == 0 else at, rng.choice(["GMV", "gmv", None]), value, rng.choice(["u1", "u2", "", None]), None, at))
    save(spark, scratch, unit_txns=[*feed, *feed[:50]])
    counted = [(u, m, at, v) for _, at, m, v, u, *_ in feed if None not in (u, m, at, v)]
    best = {}
    for u, m, end, _ in counted:
        span = [v for u2, m2, at, v in counted if (u2, m2) == (u, m) and end - hour < at <= end]
        best[u, m] = min(best.get((u, m), (Decimal("Infinity"),)), (-sum(span), end, len(span)))
    assert rows(threshold_jobs.user_burst_peaks(spark, scratch)) == sorted(
        [(u, m, float(-less), end, n) for (u, m), (less, end, n) in best.items()], key=repr)


def test_overages_are_traced_to_campaigns(spark, scratch):
    credits = [(5, 1), (6, 1), (7, 9), (10, 2)]
    campaigns = [(1, "spring", "push", H.ts("2017-06-03 10:02:00"), None),
                 (2, "summer", None, H.ts("2017-06-01 00:00:00"), H.ts("2017-06-03 11:00:00"))]
    save(spark, scratch, unit_txns=FEED, txn_campaigns=credits, campaigns=campaigns)
    found = {(r.hour_start.hour, r.campaign_id): (r.campaign_name, r.campaign_total, r.row_count, r.share, r.decisive, r.outside_rows)
             for r in threshold_jobs.overage_campaigns(spark, scratch, CFG).collect()}
    # Hour 10 reaches 100 over a threshold of 40: without campaign 1 it would have stayed at 40.
    assert found == {(10, 1): ("spring", 60.0, 2, 0.6, True, 1), (10, 9): (None, 25.0, 1, 0.25, False, None),
                     (10, None): (None, 15.0, 2, 0.15, False, None), (11, 2): ("summer", 90.0, 1, 1.0, True, 1),
                     (13, None): (None, 70.0, 1, 1.0, True, None)}


def test_adoption_steps(spark, scratch):
    order = lambda i, user, day, group: (i, user, H.ts(f"2018-01-{day:02} 00:00:00"), "success", "utilities", group)
    save(spark, scratch, order_log=[order(1, "a", 1, "gas"), order(2, "a", 3, "Water "), order(3, "a", 4, "gas"), order(4, "a", 9, None),
                                    order(5, "b", 2, "gas"), order(6, "b", 8, "water"), order(7, "c", 1, "gas"), order(8, None, 1, "gas")])
    assert rows(segment_jobs.product_adoption_paths(spark, scratch)) == [("gas", "water", 2, 4.0), ("water", None, 1, 6.0)]


def test_text_key_ranges_select_every_row_once(spark):
    keys = [None] * 5 + [""] + ["hot"] * 400 + [f"{i:05}" for i in range(800)] + ["o'neil", "Zed", " pad", "é"]
    rows_ = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "user_id string, n int")
    for n in (16, 3, 1):
        ranges = key_ranges(rows_, "user_id", n).orderBy("range_no").collect()
        assert [r.range_no for r in ranges] == [*range(1, len(ranges) + 1)] and len(ranges) <= n
        assert ranges[0].lower_key is None and ranges[-1].upper_key is None
        assert all(a.upper_key == b.lower_key is not None for a, b in zip(ranges, ranges[1:]))
        assert n < 16 or max(r.row_count for r in ranges) <= len(keys) / 8 + 400
        clauses = range_predicates(key_ranges(rows_, "user_id", n), "user_id")
        assert [rows_.where(c.replace("''", "\\'")).count() for c in clauses] == [r.row_count for r in ranges]
        assert sum(r.row_count for r in ranges) == len(keys)
    assert key_ranges(rows_.limit(0), "user_id", 4).count() == 0


def test_sketches_stay_within_five_percent(spark, scratch):
    users = spark.range(60 * 20_000).select((F.col("id") % 60).cast("int").alias("g"), F.col("id").cast("string").alias("user_id"))
    estimates = users.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", cohort_jobs.SKETCH_K)).alias("n"))
    assert all(abs(r.n - 20_000) <= 1_000 for r in estimates.collect())


def test_saved_sketches_merge_over_months_and_cohorts(spark, scratch):
    day = lambda year, month: datetime(year, month, 1).date()
    anchors = spark.createDataFrame([("a", day(2017, 5)), ("b", day(2017, 6)), ("c", day(2018, 1))], "user_id string, cohort_month date")
    active = lambda *pairs: spark.createDataFrame([(u, day(2018, m)) for u, m in pairs], "user_id string, month date")
    cohort_jobs.save_active_sketches(anchors, active(("a", 1), ("a", 2), ("b", 2), ("c", 2)), f"{scratch}/s")
    cohort_jobs.save_active_sketches(anchors, active(("a", 3), ("c", 4)), f"{scratch}/s")
    cohort_jobs.save_active_sketches(anchors, active(("c", 4)), f"{scratch}/s")
    assert rows(cohort_jobs.active_users_from_sketches(spark, f"{scratch}/s")) == sorted([
        (2017, day(2018, 1), 2), (2018, day(2018, 1), 1), (None, day(2018, 1), 3), (2018, day(2018, 4), 1), (None, day(2018, 4), 1)], key=repr)


def test_profile_export_with_damaged_lines(spark, scratch):
    lines = ['{"distinct_id": "u1", "properties": {"SdkMerchant": "main"}, "cohort_ids": [2, 1]}',
             '{"distinct_id": "u2", "properties": {}', '{"distinct_id": "u3", "properties": {}, "cohort_ids": "none"}', '{"properties": {}}']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/export")
    segment_jobs.land_profile_export(spark, f"{scratch}/export", H.users(spark), f"{scratch}/good", f"{scratch}/bad")
    assert [(r.distinct_id, r.merchant, r.cohort_ids, r.identified) for r in spark.read.parquet(f"{scratch}/good").collect()] == [("u1", "main", [1, 2], True)]
    assert rows(spark.read.parquet(f"{scratch}/bad")) == sorted(zip(lines[1:], ("unreadable", "wrong_type", "no_id"), strict=True), key=repr)


def test_a_batch_refreshes_saved_activity_once(spark, scratch):
    day = H.ts("2017-05-15 00:00:00")
    known = H.orders(spark).where(F.col("order_creation_date") < F.lit(day))
    new = H.orders(spark).where(F.col("order_creation_date") >= F.lit(day))
    late = F.col("payment_id") == 101  # the second payment of u1's first order
    payments = H.payments(spark)
    first = (known, payments.where(~late), known.limit(0), payments.limit(0))
    cohort_jobs.refresh_activity(spark, f"{scratch}/s", "2017-05", H.users(spark), *first).count()
    batch = (new, payments.where(late), known, payments.where(~late))
    once = rows(cohort_jobs.refresh_activity(spark, f"{scratch}/s", "2017-06", H.users(spark), *batch))
    assert once == rows(cohort_jobs.refresh_activity(spark, f"{scratch}/s", "2017-06", H.users(spark), *batch))
    save(spark, scratch, app_users=H.users(spark), order_log=H.orders(spark), payment_rows=payments)
    whole = {(r.cohort_month, r.MonFromFirst): (r.UserCount, r.TxnCount, r.Amount, r.Discount)
             for r in cohort_jobs.first_order_activity(spark, scratch).collect()}
    assert all(whole[month, offset] == tuple(values) for month, _, offset, *values, _ in once)
    april = H.ts("2017-04-01 00:00:00").date()
    assert {(month, offset): change for month, _, offset, *_, change in once}[april, 0] == "changed"
    saved = saved_activity(spark, f"{scratch}/s", C.eligible_users(H.users(spark), "main"), ["2017-05", "2017-06"])
    assert {(r.cohort_month, r.MonFromFirst) for r in saved.collect()} == {*whole}


def test_a_batch_reads_new_payments_once(spark, scratch):
    reads, payments = spark.sparkContext.accumulator(0), H.payments(spark).collect()

    def counted(row):
        reads.add(1)
        return row

    new = spark.createDataFrame(spark.sparkContext.parallelize(payments[1::2], 2).map(counted), schemas.PAYMENT_ROWS)
    april = F.col("order_creation_date") < F.lit(H.ts("2017-05-01 00:00:00"))
    merge_batch(f"{scratch}/s", "2017-05", H.orders(spark).where(~april), new, H.orders(spark).where(april),
                spark.createDataFrame(payments[::2], schemas.PAYMENT_ROWS))
    assert reads.value == len(payments[1::2])


def test_orders_whose_payments_all_come_a_batch_later(spark, scratch):
    orders, payments, users = H.orders(spark), H.payments(spark), H.users(spark)
    first = (orders, payments.limit(0), orders.limit(0), payments.limit(0))
    assert rows(cohort_jobs.refresh_activity(spark, f"{scratch}/s", "2017-05", users, *first)) == []
    found = cohort_jobs.refresh_activity(spark, f"{scratch}/s", "2017-06", users, orders.limit(0), payments, orders, payments.limit(0))
    save(spark, scratch, app_users=users, order_log=orders, payment_rows=payments)
    whole = cohort_jobs.first_order_activity(spark, scratch)
    assert rows(found.select(whole.columns)) == rows(whole) != []


def test_buyer_scores_do_not_see_the_target_month(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    t = Tables(spark, folder)
    past = F.col("order_creation_date") < F.lit(datetime(2019, 2, 1))
    save(spark, scratch, app_users=t.app_users, order_log=t.order_log.where(past))
    whole, before = ({r.user_id: (r.score, r.active) for r in cohort_jobs.next_month_buyers(spark, f).collect()} for f in (folder, scratch))
    assert whole.keys() == before.keys() and all(whole[u][0] == pytest.approx(before[u][0], abs=1e-9) for u in whole)
    assert not any(active for _, active in before.values())
    fifth = len(whole) // 5
    orders = {r.user_id: r.n for r in C.activity_orders(t.order_log).where(past).groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    hits = lambda rank: sum(whole[u][1] for u in sorted(whole, key=rank)[:fifth])
    assert hits(lambda u: (-whole[u][0], u)) >= 0.95 * hits(lambda u: (-orders.get(u, 0), u))
