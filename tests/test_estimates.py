"""Queries without one exact answer: approximations within their error
bounds, and the projection and baseline against brute-force pandas."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from cohortlens.plans import cohort_jobs, stream_jobs, threshold_jobs
from cohortlens.plans import quality_jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def within(est, exact):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


def test_approx_cohort_sizes(spark, sf):
    exact = {r.cohort_month: r.UserCount for r in cohort_jobs.first_order_cohort_size(spark, sf).collect()}
    est = {r.cohort_month: r.UserCount_est for r in cohort_jobs.approx_cohort_sizes(spark, sf).collect()}
    assert exact.keys() == est.keys()
    assert all(within(est[k], exact[k]) for k in exact)


def test_approx_cohort_active_users(spark, sf):
    exact = {(r.cohort_month, r.MonFromFirst): r for r in cohort_jobs.first_order_activity(spark, sf).collect()}
    est = {(r.cohort_month, r.MonFromFirst): r for r in cohort_jobs.approx_cohort_active_users(spark, sf).collect()}
    assert exact.keys() == est.keys()
    for k, e in exact.items():
        a = est[k]
        assert within(a.UserCount_est, e.UserCount)
        assert (a.TxnCount, a.Amount, a.Discount) == (e.TxnCount, e.Amount, e.Discount)


def test_approx_thresholds_pick_a_point_near_the_rank(spark, sf):
    hourly = threshold_jobs.hourly_totals(spark, sf).toPandas()
    sample = hourly[(hourly.hour_start >= datetime(2018, 12, 1)) & (hourly.hour_start < datetime(2019, 2, 1))]
    points = sample.groupby(["HalfOfMonth", "Hour", "Metric"])["total"].apply(lambda s: sorted(s.round(2)))
    approx = threshold_jobs.approx_thresholds(spark, sf).toPandas()
    assert len(approx) == len(points)
    for r in approx.itertuples():
        pts = points[(r.HalfOfMonth, r.Hour, r.Metric)]
        n = len(pts)
        target = math.ceil(0.8 * n)
        ranks = [i + 1 for i, p in enumerate(pts) if abs(p - r.Threshold) < 1e-6]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, math.ceil(0.01 * n))
        assert r.points == n


def test_ltv_projection_against_pandas(spark, sf):
    act = cohort_jobs.first_order_activity(spark, sf).toPandas()
    sizes = cohort_jobs.first_order_cohort_size(spark, sf).toPandas().set_index("cohort_month")["UserCount"]
    from cohortlens.operators import cohorts as C
    from cohortlens.sources.tables import Tables
    t = Tables(spark, sf)
    last = C.user_month_spend(C.activity_orders(t.order_log), t.payment_rows).agg({"month": "max"}).first()[0]
    proj = cohort_jobs.ltv_projection(spark, sf).toPandas()

    def reach(m):
        return (last.year - m.year) * 12 + last.month - m.month

    amounts = {(r.cohort_month, r.MonFromFirst): (0.0 if pd.isna(r.Amount) else r.Amount) for r in act.itertuples()}
    horizon = max(reach(m) for m in sizes.index)
    for k in range(horizon + 1):
        reached = [m for m in sizes.index if reach(m) >= k]
        curve = sum(amounts.get((m, k), 0.0) for m in reached) / sum(sizes[m] for m in reached)
        for m in sizes.index:
            row = proj[(proj.cohort_month == m) & (proj.MonFromFirst == k)].iloc[0]
            if k <= reach(m):
                assert not row.projected and row.amount == pytest.approx(amounts.get((m, k), 0.0))
            else:
                assert row.projected and row.amount == pytest.approx(sizes[m] * curve)
    assert len(proj) == len(sizes) * (horizon + 1)


def test_baseline_model_against_numpy(spark, sf):
    hourly = threshold_jobs.hourly_totals(spark, sf).toPandas()
    sample = hourly[(hourly.hour_start >= datetime(2018, 12, 1)) & (hourly.hour_start < datetime(2019, 2, 1))]
    model = {}
    for key, g in sample.groupby(["HalfOfMonth", "Hour", "Metric"]):
        v = g.total.to_numpy()
        med = float(np.median(v))
        model[key] = (med, 1.4826 * float(np.median(np.abs(v - med))))
    scored = threshold_jobs.hourly_baseline_model(spark, sf).toPandas()
    assert (scored.hour_start >= datetime(2019, 2, 1)).all()
    for r in scored.itertuples():
        med, spread = model[(r.HalfOfMonth, r.Hour, r.Metric)]
        assert r.expected == pytest.approx(med) and r.spread == pytest.approx(spread)
        if spread > 0:
            assert r.score == pytest.approx((r.total - med) / spread)
            assert r.flagged == (abs(r.score) > 3.5)


def test_stream_totals_within_the_lateness_rule(spark, data_root):
    tables = f"{data_root}/sf0.001"
    batch = {(r.hour_start, r.Metric): r for r in threshold_jobs.hourly_totals(spark, tables).collect()}
    late = {(r.hour_start, r.Metric): r for r in quality_jobs.late_txn_audit(spark, tables).collect()}
    live = {(r.hour_start, r.Metric): r for r in stream_jobs.stream_hourly_totals(spark, tables).collect()}
    for key, b in batch.items():
        if key not in late:
            assert key in live and live[key].total == pytest.approx(b.total) and live[key].row_count == b.row_count
        elif key in live:
            on_time = b.row_count - late[key].late_rows
            assert on_time <= live[key].row_count <= b.row_count
    assert set(live) <= set(batch)


def test_stream_alerts_cover_on_time_breaches(spark, data_root):
    tables = f"{data_root}/sf0.001"
    alerts = {(r.hour_start, r.Metric): r for r in stream_jobs.stream_alerts(spark, tables).collect()}
    overages = {(r.hour_start, r.Metric): r for r in threshold_jobs.hourly_overages(spark, tables).collect()}
    late = {(r.hour_start, r.Metric) for r in quality_jobs.late_txn_audit(spark, tables).collect()}
    for key in overages:
        if key not in late:
            assert key in alerts
    for a in alerts.values():
        assert a.total_at_alert > a.Threshold
        assert a.hour_start >= datetime(2019, 2, 1)
