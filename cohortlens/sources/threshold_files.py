"""Thresholds saved as a headed CSV: HalfOfMonth, Hour, Metric, Threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.schemas import THRESHOLDS_CSV


def write_thresholds_csv(limits: DataFrame, path: str) -> None:
    """Write (replacing any earlier write to ``path``)."""
    (limits.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in THRESHOLDS_CSV.fields])
     .write.mode("overwrite").option("header", True).csv(path))


def read_thresholds_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read with the declared schema. The header must match it, and a value
    that does not parse as its type fails the read."""
    return (spark.read.schema(THRESHOLDS_CSV)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path))
