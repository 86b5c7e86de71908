"""A SparkSession configured for the library's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cohortlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with adaptive execution and a UTC clock.

    Adaptive query execution re-plans joins from runtime sizes (a small side
    becomes a broadcast only once its real size is known), coalesces small
    shuffle partitions and splits skewed ones. Timestamps in the data are
    zone-less wall-clock values; a UTC session makes the casts that the
    streaming watermark needs lossless.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
