"""Saved segments as headed CSV files: the row index first, then ``$distinct_id``.

Ids are written and read as text, byte for byte: the writer keeps leading
and trailing spaces (Spark's CSV writer trims them unless told not to),
quotes every value and doubles embedded quotes (RFC 4180), and marks a
missing value as a backslash-N marker, so an empty id stays distinct from a missing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.schemas import SEGMENT_CSV

NULL_MARK = "\\N"


def with_row_index(ids: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Give each id a unique row index (unique, not dense; no single-task
    numbering)."""
    return ids.select(F.monotonically_increasing_id().alias("row_idx"), F.col(id_col).alias("distinct_id"))


def write_segment_csv(rows: DataFrame, path: str) -> None:
    """Write ``(row_idx, distinct_id)`` rows, replacing any earlier file set."""
    (rows.select("row_idx", F.col("distinct_id").alias("$distinct_id"))
     .write.mode("overwrite")
     .option("header", True)
     .option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"')
     .option("nullValue", NULL_MARK)
     .csv(path))


def read_segment_csv(spark: SparkSession, path: str, check_header: bool = True) -> DataFrame:
    """Read a saved segment with ids as text. With ``check_header`` the file's
    header must name the declared columns; a malformed row fails the read."""
    df = (spark.read.schema(SEGMENT_CSV)
          .option("header", True)
          .option("enforceSchema", not check_header)
          .option("mode", "FAILFAST")
          .option("escape", '"')
          .option("nullValue", NULL_MARK)
          .csv(path))
    return df.select("row_idx", F.col("`$distinct_id`").alias("distinct_id"))


def segment_ids_from_csv(spark: SparkSession, path: str, check_header: bool = True) -> DataFrame:
    """The distinct ids of a saved segment file, dropping its index column."""
    return read_segment_csv(spark, path, check_header).select(F.col("distinct_id").alias("user_id")).distinct()
