"""Read corpus tables and write intermediate results to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as it is."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
