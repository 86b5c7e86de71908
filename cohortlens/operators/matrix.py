"""Cohort-by-offset report tables.

A report has four measures over the same grid: every cohort of the size
table crossed with the month offsets observed in that report's activity.
The grid is tiny (cohorts and offsets are both bounded by the months of
history), and each report keeps its own offset set, so it is built per
report key from an array of that report's offsets, gathered by a window
over one row per cohort, then ``explode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.expressions import as_double, month_label

# Report table name and the activity column it shows.
REPORT_MEASURES = (
    ("TxnCount", "TxnCount"),
    ("UniqTxnCount", "UserCount"),
    ("GMV", "Amount"),
    ("Discount", "Discount"),
)

REPORT_COLUMNS = ("report", "cohort_month", "cohort_label", "user_count", "MonFromFirst", "value")


def report_offsets(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Observed offsets, and how many cohorts reach each."""
    return (activity.groupBy(*keys, "MonFromFirst")
            .agg(F.count(F.lit(1)).alias("cohorts")))


def report_long(sizes: DataFrame, activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All four report tables in long form.

    ``sizes``: keys, cohort_month, UserCount. ``activity``: keys,
    cohort_month, MonFromFirst, UserCount, TxnCount, Amount, Discount.
    ``keys`` must be non-empty (a report is at least tagged by its anchor).

    A cell is 0 when its cohort has activity elsewhere but none (or only
    NULL amounts) at the offset, and NULL at every offset of a cohort with
    no activity at all.
    """
    if not keys:
        raise ValueError("report_long needs at least one key column")
    keys = list(keys)
    # One row per cohort with its measures by offset: at most one entry per
    # month of history. Activity is read once; the rest works on these rows.
    measures = F.struct(*[as_double(column).alias(report) for report, column in REPORT_MEASURES])
    observed = activity.select(*keys, "cohort_month", F.lit(None).cast("long").alias("user_count"),
                               F.struct("MonFromFirst", measures.alias("measures")).alias("cell"))
    known = sizes.select(*keys, "cohort_month", F.col("UserCount").alias("user_count"),
                         F.lit(None).cast(observed.schema["cell"].dataType).alias("cell"))
    cohorts = known.unionByName(observed).groupBy(*keys, "cohort_month").agg(
        F.max("user_count").alias("user_count"), F.map_from_entries(F.collect_list("cell")).alias("cells"))
    offsets = F.array_sort(F.array_distinct(F.flatten(
        F.collect_list(F.map_keys("cells")).over(Window.partitionBy(*keys)))))
    grid = (cohorts.withColumn("offsets", offsets).where(F.col("user_count").isNotNull())
            .select(*keys, "cohort_month", "user_count", "cells", F.explode("offsets").alias("MonFromFirst")))
    cell = F.try_element_at("cells", "MonFromFirst")
    values = F.array(*[
        F.struct(F.lit(report).alias("report"),
                 F.when(F.size("cells") > 0, F.coalesce(cell[report], F.lit(0.0))).alias("value"))
        for report, _ in REPORT_MEASURES
    ])
    return (grid.select(*keys, "cohort_month", "user_count", "MonFromFirst", F.inline(values))
            .select(*keys, "report", "cohort_month", month_label("cohort_month").alias("cohort_label"),
                    "user_count", "MonFromFirst", "value"))


def report_wide(long: DataFrame, offsets: Sequence[int], label: str, by_report: bool = False) -> DataFrame:
    """Report tables in wide form: label, UserCount, then one column per
    offset ascending, rows in chronological cohort order. With
    ``by_report`` the rows of all four tables come together, led by a
    ``report`` column and ordered by report, then cohort."""
    offsets = sorted(offsets)
    keys = ["report"] if by_report else []
    grouped = long.groupBy(*keys, "cohort_month", "cohort_label", "user_count")
    if offsets:
        wide = grouped.pivot("MonFromFirst", offsets).agg(F.first("value"))
    else:
        wide = grouped.agg(F.count(F.lit(1)).alias("_rows")).drop("_rows")
    # One row per report and cohort month: a single sorted partition, with
    # no sampling job for a global sort.
    return (wide.coalesce(1).sortWithinPartitions(*keys, "cohort_month")
            .select(*keys, F.col("cohort_label").alias(label), F.col("user_count").alias("UserCount"),
                    *[F.col(f"`{o}`").alias(str(o)) for o in offsets]))


def wide_to_long(wide: DataFrame, report: str, label: str) -> DataFrame:
    """Turn a wide report table back into long rows."""
    offset_cols = [c for c in wide.columns if c not in (label, "UserCount")]
    if not offset_cols:
        return wide.select(
            F.lit(report).alias("report"), F.to_date(F.col(label), "MMMM-yyyy").alias("cohort_month"),
            F.col(label).alias("cohort_label"), F.col("UserCount").alias("user_count"),
            F.lit(None).cast("int").alias("MonFromFirst"), F.lit(None).cast("double").alias("value")).where(F.lit(False))
    long = wide.unpivot([label, "UserCount"], offset_cols, "MonFromFirst", "value")
    return long.select(
        F.lit(report).alias("report"),
        F.to_date(F.col(label), "MMMM-yyyy").alias("cohort_month"),
        F.col(label).alias("cohort_label"),
        F.col("UserCount").alias("user_count"),
        F.col("MonFromFirst").cast("int").alias("MonFromFirst"),
        F.col("value").cast("double").alias("value"))
