"""Eligible users, anchors, cohort sizes and month-by-month cohort activity.

Every function here takes DataFrames and returns a DataFrame; nothing is
collected. Functions that take ``keys`` work on users tagged with extra
columns (a segment name, a merchant), so one pass computes the cohorts of
many segments or merchants at once instead of one job per value.

Plan shape, chosen for skewed data (one user may own a large share of all
orders):

* Orders are reduced to one row per user (first order) or per user and
  month (spend) *before* they meet the users table. Partial aggregation
  collapses a hot user inside each map task, so no join ever carries that
  user's raw order rows.
* Payments are reduced to one row per order before the order join, keeping
  the payment count so that an order with two payments still counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import CohortConfig
from cohortlens.functions.expressions import (
    after, as_double, contains_any, folded, folded_equals, month_offset,
    month_start,
)

ORDER_COLUMNS = ("order_id", "user_id", "order_creation_date", "status")


def eligible_users(users: DataFrame, merchant: str = "main") -> DataFrame:
    """Users of ``merchant`` (case and trailing spaces ignored) not flagged
    high-frequency. A NULL merchant or flag excludes the user."""
    return (users.where(folded_equals("sdk_merchant", merchant) & ~F.col("is_high_frequency"))
            .select("user_id", "sign_up_date"))


def eligible_users_by_merchant(users: DataFrame) -> DataFrame:
    """Every non-flagged user, tagged with its folded merchant key."""
    return (users.where(F.col("sdk_merchant").isNotNull() & ~F.col("is_high_frequency"))
            .select("user_id", "sign_up_date", folded("sdk_merchant").alias("merchant")))


def restrict_to(users: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Keep users whose id equals one of ``ids.user_id`` exactly.

    ``None`` means no restriction; an empty ``ids`` keeps nobody. Repeated
    ids change nothing (a semi-join never multiplies rows).
    """
    if ids is None:
        return users
    return users.join(ids.select("user_id"), "user_id", "left_semi")


def anchor_orders(orders: DataFrame, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Orders that can be a user's first order."""
    return (orders.where(after("order_creation_date", cfg.history_start, cfg.end_date)
                         & contains_any("status", cfg.anchor_statuses))
            .select(*ORDER_COLUMNS))


def activity_orders(orders: DataFrame, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Orders that count as activity; a looser status match than anchoring."""
    return (orders.where(after("order_creation_date", cfg.history_start, cfg.end_date)
                         & contains_any("status", cfg.activity_statuses))
            .select(*ORDER_COLUMNS))


def first_order_anchors(users: DataFrame, anchors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each user's earliest anchor order and the cohort month it sets.

    ``users`` holds one row per user and key. Output: user_id, keys,
    first_order_ts, cohort_month.
    """
    firsts = (anchors.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.min("order_creation_date").alias("first_order_ts")))
    return (users.select("user_id", *keys).join(firsts, "user_id")
            .withColumn("cohort_month", month_start("first_order_ts")))


def signup_anchors(users: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Users with a sign-up time, and their sign-up cohort month."""
    return (users.where(F.col("sign_up_date").isNotNull())
            .select("user_id", *keys, "sign_up_date", month_start("sign_up_date").alias("cohort_month")))


def cohort_sizes(anchors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Users per cohort month. Anchors hold one row per user and key, so a
    plain count is the distinct-user count without a second shuffle."""
    return anchors.groupBy(*keys, "cohort_month").agg(F.count(F.lit(1)).alias("UserCount"))


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Payment count, amount and discount per order; sums are NULL when
    every value is NULL."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payAmt").alias("amount"),
        F.sum("discount").alias("discount"),
    )


def user_month_spend(activity: DataFrame, payments: DataFrame) -> DataFrame:
    """Per user and calendar month: payment rows, amount and discount on
    activity orders. Amounts stay decimal."""
    orders = (activity.where(F.col("user_id").isNotNull())
              .select("order_id", "user_id", month_start("order_creation_date").alias("month")))
    return (orders.join(payments_per_order(payments), "order_id")
            .groupBy("user_id", "month")
            .agg(F.sum("payments").alias("txn_count"),
                 F.sum("amount").alias("amount"),
                 F.sum("discount").alias("discount")))


def cohort_activity(anchors: DataFrame, spend: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Active users, payment rows, amount and discount per cohort and month
    offset. ``spend`` has one row per user and month, and a user and month
    fix the offset, so counting rows counts distinct active users."""
    joined = (anchors.select("user_id", *keys, "cohort_month")
              .join(spend, "user_id")
              .withColumn("MonFromFirst", month_offset("month", "cohort_month")))
    return joined.groupBy(*keys, "cohort_month", "MonFromFirst").agg(
        F.count(F.lit(1)).alias("UserCount"),
        F.sum("txn_count").alias("TxnCount"),
        F.sum("amount").alias("Amount"),
        F.sum("discount").alias("Discount"),
    )


def first_order_activity(users: DataFrame, orders: DataFrame, payments: DataFrame,
                         cfg: CohortConfig = CohortConfig(), keys: Sequence[str] = ()) -> DataFrame:
    anchors = first_order_anchors(users, anchor_orders(orders, cfg), keys)
    return cohort_activity(anchors, user_month_spend(activity_orders(orders, cfg), payments), keys)


def signup_cohort_users(users: DataFrame, cfg: CohortConfig = CohortConfig(),
                        keys: Sequence[str] = ()) -> DataFrame:
    """Sign-up anchors of users who signed up after the history start, the
    users whose later months a sign-up report follows."""
    return signup_anchors(users, keys).where(after("sign_up_date", cfg.history_start, cfg.end_date))


def signup_activity(users: DataFrame, orders: DataFrame, payments: DataFrame,
                    cfg: CohortConfig = CohortConfig(), keys: Sequence[str] = ()) -> DataFrame:
    anchors = signup_cohort_users(users, cfg, keys)
    return cohort_activity(anchors, user_month_spend(activity_orders(orders, cfg), payments), keys)


def converted_users(orders: DataFrame, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Distinct ids of users with any successful-looking order, at any time."""
    return (orders.where(contains_any("status", cfg.conversion_statuses) & F.col("user_id").isNotNull())
            .select("user_id").distinct())


def signup_conversion(users: DataFrame, orders: DataFrame, cfg: CohortConfig = CohortConfig(),
                      keys: Sequence[str] = ()) -> DataFrame:
    """Per sign-up cohort month, users who ever converted."""
    converted = signup_anchors(users, keys).join(converted_users(orders, cfg), "user_id", "left_semi")
    return converted.groupBy(*keys, "cohort_month").agg(F.count(F.lit(1)).alias("AtleastOnce"))


def retention_rates(activity: DataFrame, sizes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Active users over cohort size, per cohort and offset with activity."""
    return (activity.join(sizes.withColumnRenamed("UserCount", "cohort_size"), [*keys, "cohort_month"])
            .select(*keys, "cohort_month", "MonFromFirst",
                    F.col("UserCount").alias("active_users"), "cohort_size",
                    (F.col("UserCount") / F.col("cohort_size")).alias("retention")))


def cumulative_amounts(activity: DataFrame, sizes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Running amount per cohort over ascending offsets, in total and per
    cohort member. The window runs over the aggregated activity, one small
    partition per cohort."""
    w = (Window.partitionBy(*keys, "cohort_month").orderBy("MonFromFirst")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = F.sum(F.coalesce(F.col("Amount"), F.lit(0))).over(w)
    return (activity.join(sizes.withColumnRenamed("UserCount", "cohort_size"), [*keys, "cohort_month"])
            .select(*keys, "cohort_month", "MonFromFirst",
                    as_double(cumulative).alias("cumulative_amount"), "cohort_size")
            .withColumn("cumulative_per_user", F.col("cumulative_amount") / F.col("cohort_size"))
            .drop("cohort_size"))


def conversion_rates(sizes: DataFrame, conversion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Share of each sign-up cohort that ever converted; 0 when none did."""
    return (sizes.join(conversion, [*keys, "cohort_month"], "left")
            .withColumn("AtleastOnce", F.coalesce("AtleastOnce", F.lit(0)).cast("long"))
            .withColumn("rate", F.col("AtleastOnce") / F.col("UserCount")))


#: Why a payment is missing from a first-order report, in the order in which reasons are looked for.
OUTCOMES = ("no_order", "status", "before_start", "unknown_user", "other_merchant", "high_frequency", "no_first_order", "reported")


def payment_outcomes(users: DataFrame, orders: DataFrame, payments: DataFrame, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """How many payments, and what amount and discount, a first-order report counts or leaves out, by reason.

    Payments are summed per order and then per user before they meet the next
    table, so neither a hot order nor a hot user is ever joined row by row.
    """
    def missing(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    per_order = payments_per_order(payments).join(orders.select(*ORDER_COLUMNS, F.lit(True).alias("known")), "order_id", "left")
    created = after("order_creation_date", cfg.history_start, cfg.end_date)
    by_order = (F.when(F.col("known").isNull(), "no_order").when(missing(contains_any("status", cfg.activity_statuses)), "status")
                .when(missing(created), "before_start"))
    sums = [F.sum(c).alias(c) for c in ("payments", "amount", "discount")]
    per_user = per_order.groupBy(by_order.alias("outcome"), "user_id").agg(*sums)
    anchors = first_order_anchors(eligible_users(users, cfg.merchant), anchor_orders(orders, cfg)).select("user_id", F.lit(True).alias("anchored"))
    checked = per_user.join(users.select("user_id", "sdk_merchant", "is_high_frequency", F.lit(True).alias("listed")), "user_id", "left").join(
        anchors, "user_id", "left")
    by_user = (F.when(F.col("listed").isNull(), "unknown_user").when(missing(folded_equals("sdk_merchant", cfg.merchant)), "other_merchant")
               .when(missing(~F.col("is_high_frequency")), "high_frequency").when(F.col("anchored").isNull(), "no_first_order").otherwise("reported"))
    found = checked.groupBy(F.coalesce("outcome", by_user).alias("outcome")).agg(*sums)
    every = users.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(found, "outcome", "left").fillna(0, ["payments"]).select(
        "outcome", "payments", *(F.coalesce(c, F.lit(0)).cast("decimal(28,4)").alias(c) for c in ("amount", "discount")))
