"""Each job against its DuckDB reference SQL, on the regular and the odd tables.

The SQL states results from their definitions (distinct counts, joins
with their fan-out), so it checks the jobs' Spark plans independently.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from cohortlens.plans import cohort_jobs, quality_jobs, report_jobs, segment_jobs, stream_jobs, threshold_jobs

MODULES = [cohort_jobs, segment_jobs, report_jobs, threshold_jobs, quality_jobs, stream_jobs]
TABLES = ["app_users", "order_log", "payment_rows", "unit_txns", "user_profiles", "saved_segment", "profile_cohorts",
          "txn_campaigns", "campaigns"]

PAIRS = sorted(
    (m.__name__.rsplit(".", 1)[1], name[:-4].lower())
    for m in MODULES for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_")
)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("module,job", PAIRS)
def test_job_matches_reference_sql(spark, folder, module, job):
    path, con = folder
    mod = next(m for m in MODULES if m.__name__.endswith(module))
    got = getattr(mod, job)(spark, path).collect()
    expected = con.execute(getattr(mod, job.upper() + "_SQL")).fetchall()
    assert _rows(got) == _rows(expected)
