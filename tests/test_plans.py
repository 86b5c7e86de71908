"""Physical plans: filters reach the scan, no Python in the data path, no
Cartesian products, and the running total is not one window per hour."""

import pytest

from cohortlens.operators import thresholds
from cohortlens.plans import cohort_jobs, report_jobs, segment_jobs, threshold_jobs
from cohortlens.sources.storage import cut_lineage


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """The plans of the intermediate tables that a job writes, in order."""
    plans = []

    def record(spark, df, name):
        plans.append((name, plan(df)))
        return cut_lineage(spark, df, name)

    for module in (threshold_jobs, report_jobs, thresholds):
        monkeypatch.setattr(module, "cut_lineage", record)
    return plans


@pytest.fixture
def no_static_broadcast(spark):
    """Plan joins as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_history_cutoff_is_pushed_to_the_scan(spark, tables):
    p = plan(cohort_jobs.anchor_orders(spark, tables))
    pushed = p.split("PushedFilters: ")[1]
    assert "GreaterThan(order_creation_date," in pushed


@pytest.mark.parametrize("job", [cohort_jobs.first_order_activity, cohort_jobs.signup_activity,
                                 segment_jobs.multi_segment_activity, threshold_jobs.first_breach,
                                 threshold_jobs.rolling_overage_backfill, threshold_jobs.breach_top_users,
                                 threshold_jobs.episode_top_users, threshold_jobs.alert_episodes,
                                 segment_jobs.profile_export_landing, report_jobs.report_txn_count])
def test_no_python_or_cartesian_product(spark, tables, job):
    p = plan(job(spark, tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in p


@pytest.mark.parametrize("job", [report_jobs.first_order_report, report_jobs.report_txn_count, report_jobs.segment_report_delta])
def test_reports_join_payments_once(spark, tables, written, no_static_broadcast, job):
    p = plan(job(spark, tables)) + "".join(text for _, text in written)
    assert p.count("payment_rows.parquet") == 1


def test_payments_and_orders_are_summed_before_they_meet_users(spark, tables, no_static_broadcast):
    lines = plan(cohort_jobs.first_order_activity(spark, tables)).splitlines()
    payments = next(i for i, line in enumerate(lines) if "payment_rows.parquet" in line)
    # Going up from the payments scan, a sum per order comes before the first join.
    above = [line for line in reversed(lines[:payments]) if "Join" in line or "HashAggregate" in line]
    assert "HashAggregate(keys=[order_id" in above[0] and "sum(" in above[0]


def test_running_total_window_is_split_below_the_hour(spark, tables):
    p = plan(threshold_jobs.running_totals(spark, tables))
    assert "_slice" in p and "Window" in p


def test_burst_peaks_send_rows_once_and_add_each_up_once(spark, tables, no_static_broadcast):
    p = plan(threshold_jobs.user_burst_peaks(spark, tables))
    # One exchange each for copies, for blocks of time, and for the best span of a user.
    assert p.count("Exchange hashpartitioning") == 3
    # Running totals take one step a row; a frame with a moving start is summed anew for every row.
    assert p.count("RangeFrame, ") == p.count("RangeFrame, unboundedpreceding") > 0


def test_top_users_rank_is_limited_before_the_shuffle(spark, tables):
    p = plan(threshold_jobs.breach_top_users(spark, tables))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("job", [threshold_jobs.approx_thresholds, threshold_jobs.threshold_level_study,
                                 threshold_jobs.hourly_overages, threshold_jobs.breach_top_users,
                                 threshold_jobs.hourly_baseline_model, threshold_jobs.first_breach])
def test_monitor_jobs_skip_history_before_calibration(spark, tables, written, job):
    p = plan(job(spark, tables)) + "".join(text for _, text in written)
    feed = [scan for scan in p.split("FileScan parquet ")[1:] if "unit_txns.parquet" in scan.split("ReadSchema")[0]]
    assert feed and all("GreaterThanOrEqual(ts,2018-12-01" in s.split("PushedFilters: ")[1].split("]")[0] for s in feed)


@pytest.mark.parametrize("job", [threshold_jobs.first_breach, threshold_jobs.running_totals, threshold_jobs.breach_top_users,
                                 threshold_jobs.episode_top_users, threshold_jobs.hourly_overages,
                                 threshold_jobs.rolling_overage_backfill])
def test_the_feed_is_deduplicated_once(spark, tables, written, no_static_broadcast, job):
    p = plan(job(spark, tables)) + "".join(text for _, text in written)
    # Finding the latest run date reads ts alone; only a deduplication reads ids.
    scans = [scan.split("ReadSchema: ")[1].splitlines()[0] for scan in p.split("FileScan parquet ")[1:]
             if "unit_txns.parquet" in scan.split("ReadSchema")[0]]
    assert sum("txn_id" in columns for columns in scans) == 1


def test_only_hours_that_can_breach_are_joined(spark, tables, written):
    """Candidate hours are written first; their size lets Spark send them to the rows."""
    threshold_jobs.rolling_overage_backfill(spark, tables)
    assert [name for name, _ in written] == ["counted_txns", "candidate_hours"]
    frame = threshold_jobs.rolling_overage_backfill(spark, tables)
    joins = [line for line in plan(frame).splitlines() if "Join [hour_start" in line and "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_hourly_jobs_shuffle_only_the_columns_they_read(spark, tables):
    p = plan(threshold_jobs.hourly_totals(spark, tables))
    read = p.split("ReadSchema: ")[1].split(">")[0]
    assert "user_id" not in read and "ingested_at" not in read
