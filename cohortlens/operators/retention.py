"""Who comes back: repeat orders by month, and customers kept, lost and won between months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.expressions import month_offset, month_start

#: Size of the sketches of a month's active users, as a power of two. Sets of up to that size are
#: held exactly; of larger ones an estimate errs by more than 2% of both months' users once in a million.
SKETCH_K = 16


def repeat_curve(anchors: DataFrame, activity: DataFrame, last_month: date) -> DataFrame:
    """Share of users who have ordered again within so many months of their first order.

    Users who joined late are counted only for the months that their cohort
    has reached by ``last_month``: of those who had not returned before a month
    (``at_risk``), the share that stays away is multiplied over all months so
    far. One row per month offset for the cohorts of each year, and with a null
    year for all users.

    A user's orders are reduced to the latest one of each month before they
    meet the first order: only if that is later has the user returned.
    """
    months = activity.where(F.col("user_id").isNotNull()).groupBy("user_id", month_start("order_creation_date").alias("month")).agg(
        F.max("order_creation_date").alias("latest"))
    returns = anchors.join(months, "user_id").where("latest > first_order_ts").groupBy("user_id").agg(F.min("month").alias("month"))
    reached = month_offset(F.lit(last_month), "cohort_month")
    users = anchors.join(returns, "user_id", "left").groupBy(F.year("cohort_month").alias("cohort_year"), reached.alias("reached"),
                                                           month_offset("month", "cohort_month").alias("returned_at")).count()
    # From here on there is a row per pair of months.
    offsets = F.explode(F.expr("sequence(0, least(reached, coalesce(returned_at, reached)))")).alias("MonFromFirst")
    seen = users.where("reached >= 0").select(F.explode(F.array("cohort_year", F.lit(None).cast("int"))).alias("cohort_year"), "returned_at", "count", offsets)
    at_risk = seen.groupBy("cohort_year", "MonFromFirst").agg(
        F.sum("count").alias("at_risk"), F.coalesce(F.sum(F.when(F.col("returned_at") == F.col("MonFromFirst"), F.col("count"))), F.lit(0)).alias("returned"))
    so_far = Window.partitionBy("cohort_year").orderBy("MonFromFirst").rowsBetween(Window.unboundedPreceding, 0)
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return at_risk.withColumn("returned_share", 1 - away)


def save_active_users(spend: DataFrame, path: str) -> None:
    """Save a sketch of each month's users of ``spend`` (user_id, month).

    Each month is a partition of its own: saving a month again replaces it,
    and saving a new one leaves the others alone.
    """
    (spend.groupBy("month").agg(F.theta_sketch_agg("user_id", SKETCH_K).alias("sketch")).repartition("month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def movements(spark: SparkSession, path: str) -> DataFrame:
    """Users kept, lost and won between every two saved months, from their sketches alone."""
    saved = spark.read.schema("sketch binary, month date").parquet(path)
    last = saved.agg(F.max("month")).first()[0]
    later = F.explode(F.sequence(F.add_months("month", 1), F.lit(last), F.expr("interval 1 month"))).alias("to_month")
    pairs = (saved.where(F.col("month") < F.lit(last)).select(F.col("month").alias("from_month"), F.col("sketch").alias("before"), later)
             .join(saved.select(F.col("month").alias("to_month"), F.col("sketch").alias("after")), "to_month"))
    return pairs.select("from_month", "to_month", *(F.theta_sketch_estimate(sketch).alias(name) for name, sketch in (
        ("kept_est", F.theta_intersection("before", "after")), ("lost_est", F.theta_difference("before", "after")),
        ("won_est", F.theta_difference("after", "before")))))
