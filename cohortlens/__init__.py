"""Cohort spend reports and hourly overage monitoring on Spark.

The library groups users by the month of their first order or sign-up, reports
what each cohort does in every later month, learns percentile thresholds per
half of month, hour of day and metric, and flags hours whose running totals
exceed them, in batch or with Structured Streaming.

Layout:

- ``functions``: column expressions (status and merchant matching, month
  labels and offsets, hour buckets).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``sources``: declared schemas, readers and writers (Parquet, CSV, JSON, JDBC).
- ``plans``: end-to-end jobs that take ``(spark, tables_dir)``.
- ``streaming``: the live ingest and overage monitor.
"""

from cohortlens.config import CohortConfig, MonitorConfig

__all__ = ["CohortConfig", "MonitorConfig"]
