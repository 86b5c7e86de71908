"""Write and read the four report tables.

Tables live under ``<root>/as_of=<YYYY-MM-DD>/anchor=<a>/segment=<s>/report=<r>``.
The four tables of one run date, anchor and segment share their offset
columns and are written by one job; it overwrites exactly that
combination's folder, so a rerun replaces its own run date, anchor and
segment and leaves every other report untouched. Reports of different runs
may differ in their offset columns, so tables are read one folder at a time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.matrix import REPORT_MEASURES, report_wide, wide_to_long

REPORT_NAMES = tuple(name for name, _ in REPORT_MEASURES)


def combination_path(root: str, as_of: date, anchor: str, segment: str) -> str:
    return f"{root.rstrip('/')}/as_of={as_of.isoformat()}/anchor={anchor}/segment={segment}"


def report_path(root: str, report: str, as_of: date, anchor: str, segment: str) -> str:
    return f"{combination_path(root, as_of, anchor, segment)}/report={report}"


def observed_offsets(long: DataFrame) -> dict[tuple[str, str], list[int]]:
    """Offset columns of every (anchor, segment) report.

    The list is collected to the driver; its size is bounded by the number
    of month offsets (twice the months of history), not by the data.
    """
    rows = long.select("anchor", "segment", "MonFromFirst").distinct().collect()
    out: dict[tuple[str, str], list[int]] = {}
    for r in rows:
        out.setdefault((r["anchor"], r["segment"]), []).append(r["MonFromFirst"])
    return {k: sorted(v) for k, v in out.items()}


def write_reports(long: DataFrame, root: str, as_of: date,
                  combinations: list[tuple[str, str]], parallelism: int = 8) -> list[str]:
    """Write the four wide tables of every (anchor, segment) combination.

    ``long`` must already be materialised (see ``storage.cut_lineage``); each
    combination is one small pivot of it, keyed by report, and the
    combinations are independent Spark jobs submitted together from a thread
    pool. Returns the written combination folders.
    """
    offsets = observed_offsets(long)
    tasks = []
    for anchor, segment in combinations:
        part = long.where((F.col("anchor") == anchor) & (F.col("segment") == segment))
        tables = report_wide(part, offsets.get((anchor, segment), []), anchor, by_report=True)
        tasks.append((tables, combination_path(root, as_of, anchor, segment)))

    def write(task):
        tables, path = task
        tables.write.mode("overwrite").partitionBy("report").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(write, tasks))


LONG_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("cohort_month", T.DateType()),
    T.StructField("cohort_label", T.StringType()),
    T.StructField("user_count", T.LongType()),
    T.StructField("MonFromFirst", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def read_report(spark: SparkSession, root: str, as_of: date, anchor: str, segment: str) -> DataFrame:
    """Read one combination's four tables back as long rows with ``as_of``.

    A combination written without rows (an empty segment) reads back empty;
    a missing folder fails the read.
    """
    try:
        tables = spark.read.parquet(combination_path(root, as_of, anchor, segment))
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], LONG_SCHEMA).withColumn("as_of", F.lit(as_of.isoformat()))
    parts = [wide_to_long(tables.where(F.col("report") == report).drop("report"), report, anchor)
             for report in REPORT_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("as_of", F.lit(as_of.isoformat()))
