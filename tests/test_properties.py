"""Laws that hold on any data: additivity, bounds, invariance."""

import pytest
from pyspark.sql import functions as F

from cohortlens.config import CohortConfig, MonitorConfig
from cohortlens.operators import cohorts as C
from cohortlens.operators import matrix as MX
from cohortlens.operators import segments as S
from cohortlens.operators import thresholds as TH
from cohortlens.plans import cohort_jobs, report_jobs
from cohortlens.sources.tables import Tables

CFG = CohortConfig()


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


def _activity(t, ids, keys=()):
    users = C.restrict_to(C.eligible_users(t.app_users), ids)
    return C.first_order_activity(users, t.order_log, t.payment_rows, CFG, keys)


def test_disjoint_segments_add_up_to_their_union(t):
    ids = t.app_users.select("user_id")
    even = ids.where(F.crc32("user_id") % 2 == 0)
    odd = ids.where(F.crc32("user_id") % 2 == 1)
    parts = _activity(t, even).unionByName(_activity(t, odd))
    summed = parts.groupBy("cohort_month", "MonFromFirst").agg(
        *[F.sum(c).alias(c) for c in ("UserCount", "TxnCount", "Amount", "Discount")])
    whole = _activity(t, None)
    assert sorted(map(tuple, summed.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_active_users_never_exceed_cohort_size(t):
    users = C.eligible_users(t.app_users)
    anchors = C.first_order_anchors(users, C.anchor_orders(t.order_log, CFG))
    act = C.cohort_activity(anchors, C.user_month_spend(C.activity_orders(t.order_log, CFG), t.payment_rows))
    joined = act.join(C.cohort_sizes(anchors).withColumnRenamed("UserCount", "size"), "cohort_month")
    assert joined.where(F.col("UserCount") > F.col("size")).count() == 0


def test_matrix_cells_sum_to_activity_totals(t):
    users = C.eligible_users(t.app_users).withColumn("segment", F.lit("None"))
    anchors = C.first_order_anchors(users, C.anchor_orders(t.order_log, CFG), ["segment"])
    act = C.cohort_activity(anchors, C.user_month_spend(C.activity_orders(t.order_log, CFG), t.payment_rows), ["segment"])
    tag = F.lit("FirstOrder").alias("anchor")
    long = MX.report_long(C.cohort_sizes(anchors, ["segment"]).select(tag, "*"), act.select(tag, "*"), ["anchor", "segment"])
    cells = (long.where(F.col("report") == "TxnCount").groupBy("cohort_month").agg(F.sum("value").alias("v"))
             .where(F.col("v").isNotNull()))
    totals = act.groupBy("cohort_month").agg(F.sum("TxnCount").cast("double").alias("v"))
    assert sorted(map(tuple, cells.collect())) == sorted(map(tuple, totals.collect()))


def test_repeated_segment_ids_and_repartitioning_change_nothing(t):
    ids = S.saved_segment_ids(t.saved_segment)
    doubled = ids.unionByName(ids).repartition(3)
    a = sorted(map(tuple, _activity(t, ids).collect()), key=repr)
    b = sorted(map(tuple, _activity(t, doubled).collect()), key=repr)
    assert a == b
    users = C.eligible_users(t.app_users).repartition(17)
    c = C.first_order_activity(users, t.order_log.repartition(5), t.payment_rows.repartition(11), CFG)
    assert sorted(map(tuple, c.collect()), key=repr) == sorted(map(tuple, _activity(t, None).collect()), key=repr)


def test_level_study_laws(t):
    study = TH.level_study(TH.hourly_totals(TH.counted_txns(t.unit_txns)), ["0.5", "0.8", "0.95"], MonitorConfig())
    rows = {(r.level, r.Metric): r for r in study.collect()}
    for (level, metric), r in rows.items():
        assert r.share <= 1 - level + 1e-12
    for metric in {m for _, m in rows}:
        aboves = [rows[(lv, metric)].above for lv in (0.5, 0.8, 0.95)]
        assert aboves == sorted(aboves, reverse=True)


def test_first_breach_keys_cover_hourly_overages(t):
    cfg = MonitorConfig()
    counted = TH.counted_txns(t.unit_txns)
    hourly = TH.hourly_totals(counted)
    limits = TH.thresholds(hourly, cfg)
    over = {(r.hour_start, r.Metric) for r in TH.hourly_overages(hourly, limits, cfg).collect()}
    first = {(r.hour_start, r.Metric) for r in TH.first_breaches(counted, limits.select(*TH.BUCKET, "Threshold"),
                                                                   since=cfg.as_of).collect()}
    assert over <= first


def test_main_merchant_retention_equals_the_single_merchant_job(spark, data_root):
    sf = f"{data_root}/sf0.01"
    every = cohort_jobs.merchant_retention_rates(spark, sf).where(F.col("merchant") == "main").drop("merchant")
    single = cohort_jobs.cohort_retention_rates(spark, sf)
    assert sorted(map(tuple, every.collect()), key=repr) == sorted(map(tuple, single.collect()), key=repr)


def test_segment_cells_are_a_subset_of_everyone(spark, data_root):
    rows = report_jobs.segment_report_delta(spark, f"{data_root}/sf0.01").collect()
    with_segment = [r for r in rows if r.segment_users is not None]
    assert with_segment and len(with_segment) < len(rows)
    for r in with_segment:
        assert r.segment_users <= r.all_users
        if r.report == "UniqTxnCount" and r.segment_value is not None:
            assert r.segment_value <= r.all_value
