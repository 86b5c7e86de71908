"""Reading the unit transaction feed as a stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.expressions import hour_start
from cohortlens.sources.schemas import UNIT_TXNS


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files under ``path`` (a folder or glob) as a stream, with the
    declared schema. Files are taken in arrival order."""
    reader = spark.readStream.schema(UNIT_TXNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def event_time(df: DataFrame, lateness: timedelta) -> DataFrame:
    """Add ``_et``, the zone-less ts read as a UTC instant (independent of
    the session time zone, so hour windows match clock hours), and a
    watermark on it.

    A row counts as on time when it arrives within an hour plus
    ``lateness`` of its clock hour's start, so an on-time row can trail the
    newest event by up to that much. The watermark delay is therefore one
    hour plus ``lateness`` (plus one second, so the boundary row is kept);
    an hour's state is dropped once the watermark passes its end.
    """
    delay = int((lateness + timedelta(hours=1)).total_seconds()) + 1
    ts = F.col("ts")
    instant = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                               F.second(ts), F.lit("UTC"))
    return (df.withColumn("_et", instant).withColumn("hour_start", hour_start("ts"))
            .withWatermark("_et", f"{delay} seconds"))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
