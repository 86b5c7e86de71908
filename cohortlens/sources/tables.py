"""Read the input tables from a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    The declared schema skips inference; filters and column pruning still
    reach the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily read input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def feed_pattern(self, name: str = "unit_txns") -> str:
        """Glob matching every file of a feed in the folder, for stream reads."""
        return f"{self.tables_dir.rstrip('/')}/{name}*.parquet"
