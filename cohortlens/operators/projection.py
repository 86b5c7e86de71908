"""Lifetime-value projection of cohort spend.

Each first-order cohort has been observed up to the last month of data.
For months it has not reached yet, its spend is projected from older
cohorts: the average spend per cohort member at that month offset, over
the cohorts that have reached it, times this cohort's size. The curve is
additive, so reversals (negative amounts) need no special case.

All inputs are aggregated tables (cohorts x offsets, both bounded by the
months of history), so the grid and its windows are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.expressions import as_double, month_offset


def project_spend(activity: DataFrame, sizes: DataFrame, last_month: Column) -> DataFrame:
    """``activity``: cohort_month, MonFromFirst, Amount; ``sizes``:
    cohort_month, UserCount; ``last_month``: the last month of data (a
    scalar column). Returns one row per cohort and offset 0 .. the oldest
    cohort's reach, with ``projected`` set where the cohort has not reached
    the offset."""
    cohorts = (sizes.select("cohort_month", F.col("UserCount").alias("cohort_size"))
               .withColumn("reached", month_offset(last_month, "cohort_month")))
    horizon = cohorts.select(F.max("reached")).scalar()
    grid = cohorts.withColumn("MonFromFirst", F.explode(F.sequence(F.lit(0), F.greatest(horizon, F.lit(0)))))
    observed = activity.where(F.col("MonFromFirst") >= 0).select("cohort_month", "MonFromFirst", "Amount")
    cells = (grid.join(observed, ["cohort_month", "MonFromFirst"], "left")
             .withColumn("projected", F.col("MonFromFirst") > F.col("reached")))
    curve = cells.groupBy("MonFromFirst").agg(
        F.sum(F.when(~F.col("projected"), F.coalesce("Amount", F.lit(0)))).alias("_spend"),
        F.sum(F.when(~F.col("projected"), F.col("cohort_size"))).alias("_members"))
    amount = F.when(F.col("projected"), F.col("cohort_size") * (F.col("_spend") / F.col("_members"))) \
        .otherwise(F.coalesce("Amount", F.lit(0)))
    w = (Window.partitionBy("cohort_month").orderBy("MonFromFirst")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cells.join(curve, "MonFromFirst")
            .withColumn("amount", as_double(amount))
            .withColumn("cumulative_amount", F.sum("amount").over(w))
            .withColumn("cumulative_per_user", F.col("cumulative_amount") / F.col("cohort_size"))
            .select("cohort_month", "MonFromFirst", "cohort_size", "projected", "amount",
                    "cumulative_amount", "cumulative_per_user"))
