"""Zone-less times compare alike whatever the session's time zone is."""

import os

import pytest

from cohortlens.plans import cohort_jobs, quality_jobs, segment_jobs, stream_jobs, threshold_jobs

JOBS = [cohort_jobs.anchor_orders, cohort_jobs.signup_activity, threshold_jobs.calibration_window, threshold_jobs.hourly_overages,
        threshold_jobs.alert_log_merge, threshold_jobs.hourly_baseline_model, threshold_jobs.user_burst_peaks, segment_jobs.product_adoption_paths,
        quality_jobs.feed_payment_reconciliation, stream_jobs.stream_alerts]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_do_not_depend_on_the_zone(spark, data_root, job):
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(sorted(map(repr, job(spark, os.path.join(data_root, "sf0.001")).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] != []
