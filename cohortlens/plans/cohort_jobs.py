"""Cohort jobs: eligibility, anchors, sizes, conversion and monthly activity."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import CohortConfig, add_months
from cohortlens.functions.expressions import as_double, month_label, month_start
from cohortlens.operators import cohorts as C
from cohortlens.operators.buyers import next_month_scores
from cohortlens.operators.disjoint import combined_results, save_results
from cohortlens.operators.lift import balance, matched_users, mean_lift
from cohortlens.operators.projection import project_spend
from cohortlens.operators.refresh import changed_cells, merge_batch, saved_activity, saved_batches
from cohortlens.operators.retention import movements, repeat_curve, save_active_users
from cohortlens.operators.thresholds import counted_txns
from cohortlens.plans.reference_sql import (
    ACTIVITY_ORDERS, ANCHOR_ORDERS, ELIGIBLE, FIRST_ORDER_ANCHORS, SIGNUP_ANCHORS, with_ctes,
)
from cohortlens.sources.storage import cut_lineage, run_folder
from cohortlens.sources.tables import Tables

DEFAULT = CohortConfig()
#: Size of the distinct-count sketches: 2**14 buckets err by more than 3% once in 10,000 groups.
SKETCH_K = 14
ACTIVITY_COLUMNS = ("UserCount", "MonFromFirst", "TxnCount", "Amount", "Discount")


def _finish_activity(activity: DataFrame, label: str, keys=()) -> DataFrame:
    return (activity.select(*keys, "cohort_month", month_label("cohort_month").alias(label),
                            "UserCount", "MonFromFirst", "TxnCount",
                            as_double("Amount").alias("Amount"), as_double("Discount").alias("Discount"))
            .orderBy(*keys, "cohort_month", "MonFromFirst"))


def eligible_users(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return C.eligible_users(Tables(spark, tables_dir).app_users, cfg.merchant)


def anchor_orders(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return C.anchor_orders(Tables(spark, tables_dir).order_log, cfg)


def activity_orders(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return C.activity_orders(Tables(spark, tables_dir).order_log, cfg)


def _first_order_anchors(t: Tables, cfg: CohortConfig) -> DataFrame:
    return C.first_order_anchors(C.eligible_users(t.app_users, cfg.merchant), C.anchor_orders(t.order_log, cfg))


def first_order_anchor(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _first_order_anchors(Tables(spark, tables_dir), cfg).select("user_id", "first_order_ts", "cohort_month")


def signup_anchor(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.signup_anchors(C.eligible_users(t.app_users, cfg.merchant))


def first_order_sizes(t: Tables, cfg: CohortConfig, ids: DataFrame | None = None) -> DataFrame:
    users = C.restrict_to(C.eligible_users(t.app_users, cfg.merchant), ids)
    return C.cohort_sizes(C.first_order_anchors(users, C.anchor_orders(t.order_log, cfg)))


def first_order_cohort_size(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    sizes = first_order_sizes(Tables(spark, tables_dir), cfg)
    return sizes.select("cohort_month", month_label("cohort_month").alias("FirstOrder"), "UserCount").orderBy("cohort_month")


def signup_sizes(t: Tables, cfg: CohortConfig) -> DataFrame:
    return C.cohort_sizes(C.signup_anchors(C.eligible_users(t.app_users, cfg.merchant)))


def signup_cohort_size(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    sizes = signup_sizes(Tables(spark, tables_dir), cfg)
    return sizes.select("cohort_month", month_label("cohort_month").alias("SignUp"), "UserCount").orderBy("cohort_month")


def signup_conversion(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    conv = C.signup_conversion(C.eligible_users(t.app_users, cfg.merchant), t.order_log, cfg)
    return conv.select("cohort_month", month_label("cohort_month").alias("SignUp"), "AtleastOnce").orderBy("cohort_month")


def signup_conversion_rate(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    conv = C.signup_conversion(C.eligible_users(t.app_users, cfg.merchant), t.order_log, cfg)
    rates = C.conversion_rates(signup_sizes(t, cfg), conv)
    return rates.select("cohort_month", month_label("cohort_month").alias("SignUp"),
                        "UserCount", "AtleastOnce", "rate").orderBy("cohort_month")


def first_order_activity_frame(t: Tables, cfg: CohortConfig, ids: DataFrame | None = None) -> DataFrame:
    users = C.restrict_to(C.eligible_users(t.app_users, cfg.merchant), ids)
    return C.first_order_activity(users, t.order_log, t.payment_rows, cfg)


def first_order_activity(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    """Per first-order cohort and month offset: active users, payment rows,
    amount and discount."""
    return _finish_activity(first_order_activity_frame(Tables(spark, tables_dir), cfg), "FirstOrder")


def signup_activity(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    act = C.signup_activity(C.eligible_users(t.app_users, cfg.merchant), t.order_log, t.payment_rows, cfg)
    return _finish_activity(act, "SignUp")


def user_month_spend(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    spend = C.user_month_spend(C.activity_orders(t.order_log, cfg), t.payment_rows)
    spend = C.restrict_to(spend, C.eligible_users(t.app_users, cfg.merchant))
    return spend.select("user_id", "month", "txn_count", as_double("amount").alias("amount"),
                        as_double("discount").alias("discount"))


def cohort_retention_rates(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    rates = C.retention_rates(first_order_activity_frame(t, cfg), first_order_sizes(t, cfg))
    return rates.select("cohort_month", month_label("cohort_month").alias("FirstOrder"), "MonFromFirst",
                        "active_users", "cohort_size", "retention").orderBy("cohort_month", "MonFromFirst")


def signup_retention_rates(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    """Share of each sign-up cohort active in each month offset.

    The cohort is the users a sign-up report follows (signed up after the
    history start), so the denominator counts exactly the users whose
    activity the numerator can see and no rate exceeds 1.
    """
    t = Tables(spark, tables_dir)
    followed = C.signup_cohort_users(C.eligible_users(t.app_users, cfg.merchant), cfg)
    activity = C.cohort_activity(followed, C.user_month_spend(C.activity_orders(t.order_log, cfg), t.payment_rows))
    rates = C.retention_rates(activity, C.cohort_sizes(followed))
    return rates.select("cohort_month", month_label("cohort_month").alias("SignUp"), "MonFromFirst",
                        "active_users", "cohort_size", "retention").orderBy("cohort_month", "MonFromFirst")


def cohort_cumulative_gmv(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    cum = C.cumulative_amounts(first_order_activity_frame(t, cfg), first_order_sizes(t, cfg))
    return cum.select("cohort_month", month_label("cohort_month").alias("FirstOrder"), "MonFromFirst",
                      "cumulative_amount", "cumulative_per_user").orderBy("cohort_month", "MonFromFirst")


def merchant_first_order_activity(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    """First-order activity of every merchant in one pass, keyed by merchant."""
    t = Tables(spark, tables_dir)
    users = C.eligible_users_by_merchant(t.app_users)
    act = C.first_order_activity(users, t.order_log, t.payment_rows, cfg, keys=["merchant"])
    return _finish_activity(act, "FirstOrder", ["merchant"])


def merchant_retention_rates(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    """First-order retention of every merchant in one pass: users are keyed
    by merchant once, so adding merchants adds groups, not jobs."""
    t = Tables(spark, tables_dir)
    anchors = C.first_order_anchors(C.eligible_users_by_merchant(t.app_users), C.anchor_orders(t.order_log, cfg),
                                    ["merchant"])
    spend = C.user_month_spend(C.activity_orders(t.order_log, cfg), t.payment_rows)
    keys = ["merchant"]
    rates = C.retention_rates(C.cohort_activity(anchors, spend, keys), C.cohort_sizes(anchors, keys), keys)
    return rates.select("merchant", "cohort_month", month_label("cohort_month").alias("FirstOrder"), "MonFromFirst",
                        "active_users", "cohort_size", "retention").orderBy("merchant", "cohort_month", "MonFromFirst")


def approx_cohort_sizes(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT,
                        lg_config_k: int = SKETCH_K) -> DataFrame:
    """Cohort sizes from mergeable HLL sketches (one per cohort)."""
    anchors = _first_order_anchors(Tables(spark, tables_dir), cfg)
    sk = anchors.groupBy("cohort_month").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    return sk.select("cohort_month", month_label("cohort_month").alias("FirstOrder"),
                     F.hll_sketch_estimate("sketch").alias("UserCount_est")).orderBy("cohort_month")


def approx_cohort_active_users(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT,
                               lg_config_k: int = SKETCH_K) -> DataFrame:
    """Activity with active users estimated from HLL sketches; the sketches
    merge with ``hll_union_agg`` to roll offsets, segments or merchants up."""
    t = Tables(spark, tables_dir)
    anchors = _first_order_anchors(t, cfg)
    spend = C.user_month_spend(C.activity_orders(t.order_log, cfg), t.payment_rows)
    joined = (anchors.select("user_id", "cohort_month").join(spend, "user_id")
              .withColumn("MonFromFirst", C.month_offset("month", "cohort_month")))
    agg = joined.groupBy("cohort_month", "MonFromFirst").agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"),
        F.sum("txn_count").alias("TxnCount"), F.sum("amount").alias("Amount"), F.sum("discount").alias("Discount"))
    return agg.select("cohort_month", month_label("cohort_month").alias("FirstOrder"), "MonFromFirst",
                      F.hll_sketch_estimate("sketch").alias("UserCount_est"), "TxnCount",
                      as_double("Amount").alias("Amount"), as_double("Discount").alias("Discount")
                      ).orderBy("cohort_month", "MonFromFirst")


def save_active_sketches(anchors: DataFrame, spend: DataFrame, path: str) -> None:
    """Save one sketch of active users per cohort and calendar month.

    Each month is a partition of its own, written whole: saving a month
    again replaces it, and saving a new one leaves the others alone.
    """
    active = anchors.select("user_id", "cohort_month").join(spend.select("user_id", "month"), "user_id")
    (active.groupBy("month", "cohort_month").agg(F.hll_sketch_agg("user_id", SKETCH_K).alias("sketch"))
     .repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def active_users_from_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct active users per cohort year and quarter, and for
    all cohorts together, from saved sketches alone."""
    saved = spark.read.schema("cohort_month date, sketch binary, month date").parquet(path)
    by_year = (saved.groupBy(F.year("cohort_month").alias("cohort_year"), F.trunc("month", "quarter").alias("quarter_start"))
               .agg(F.hll_union_agg("sketch").alias("sketch")))
    together = (by_year.groupBy("quarter_start").agg(F.hll_union_agg("sketch").alias("sketch"))
                .select(F.lit(None).cast("int").alias("cohort_year"), "quarter_start", "sketch"))
    return by_year.unionByName(together).select("cohort_year", "quarter_start",
                                                F.hll_sketch_estimate("sketch").alias("UserCount_est"))


def merged_active_users(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT,
                        path: str | None = None) -> DataFrame:
    """Quarterly active users per cohort year: the months up to the last one
    are saved, the last is added, and the saved sketches are merged."""
    t = Tables(spark, tables_dir)
    path = path or run_folder(spark, "active_sketches")
    anchors = _first_order_anchors(t, cfg)
    spend = cut_lineage(spark, C.user_month_spend(C.activity_orders(t.order_log, cfg), t.payment_rows), "spend")
    last = spend.agg(F.max("month")).first()[0]
    save_active_sketches(anchors, spend.where(F.col("month") < F.lit(last)), path)
    save_active_sketches(anchors, spend.where(F.col("month") == F.lit(last)), path)
    return active_users_from_sketches(spark, path)


def refresh_activity(spark: SparkSession, path: str, batch: str, users: DataFrame, new_orders: DataFrame,
                     new_payments: DataFrame, known_orders: DataFrame, known_payments: DataFrame,
                     cfg: CohortConfig = DEFAULT) -> DataFrame:
    """Merge a batch into the activity saved under ``path`` and return the
    report cells that it adds or changes. Batches are named by month, like
    2019-02, and follow each other in that order."""
    merge_batch(path, batch, new_orders, new_payments, known_orders, known_payments, cfg)
    eligible = C.eligible_users(users, cfg.merchant)
    saved = saved_batches(spark, path)
    after = cut_lineage(spark, saved_activity(spark, path, eligible, saved), "activity")
    before = saved_activity(spark, path, eligible, [b for b in saved if b < batch])
    return changed_cells(before, after).select(
        "cohort_month", month_label("cohort_month").alias("FirstOrder"), "MonFromFirst", "UserCount", "TxnCount",
        as_double("Amount").alias("Amount"), as_double("Discount").alias("Discount"), "change")


def next_month_buyers(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT,
                      target: date = date(2019, 2, 1)) -> DataFrame:
    """Chance of every cohort user to order again in the month ``target``."""
    t = Tables(spark, tables_dir)
    users = cut_lineage(spark, _first_order_anchors(t, cfg).where(F.col("first_order_ts") < F.lit(target)), "anchors")
    orders = C.activity_orders(t.order_log, cfg).where(F.col("user_id").isNotNull())
    months = cut_lineage(spark, orders.groupBy("user_id", month_start("order_creation_date").alias("month"))
                         .agg(F.count("*").alias("orders")), "user_months")
    return next_month_scores(months, users, target)


def customer_movements(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT, path: str | None = None) -> DataFrame:
    """Customers kept, lost and won between any two months: the months up to
    the last one are saved, the last is added, and the saved sketches compared."""
    t, path = Tables(spark, tables_dir), path or run_folder(spark, "active_months")
    spend = C.user_month_spend(C.activity_orders(t.order_log, cfg), t.payment_rows).select("user_id", "month")
    spend = cut_lineage(spark, C.restrict_to(spend, C.eligible_users(t.app_users, cfg.merchant)), "user_months")
    last = F.lit(spend.agg(F.max("month")).first()[0])
    for months in (F.col("month") < last, F.col("month") == last):
        save_active_users(spend.where(months), path)
    return movements(spark, path)


def repeat_order_curve(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT, last_month: date = date(2019, 2, 1)) -> DataFrame:
    """Share of new customers who order again within so many months."""
    t = Tables(spark, tables_dir)
    cfg = replace(cfg, end_date=add_months(last_month, 1) - timedelta(days=1))
    return repeat_curve(_first_order_anchors(t, cfg), C.activity_orders(t.order_log, cfg), last_month)


def combined_segment_activity(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT, path: str | None = None) -> DataFrame:
    """Save every merchant's finished results, and add them up without going back to the orders."""
    t, path = Tables(spark, tables_dir), path or run_folder(spark, "user_sets")
    users = C.eligible_users_by_merchant(t.app_users).withColumnRenamed("merchant", "user_set")
    anchors = cut_lineage(spark, C.first_order_anchors(users, C.anchor_orders(t.order_log, cfg), ["user_set"]), "anchors")
    spend = C.user_month_spend(C.activity_orders(t.order_log, cfg), t.payment_rows)
    save_results(path, users, C.cohort_sizes(anchors, ["user_set"]), C.cohort_activity(anchors, spend, ["user_set"]))
    return _finish_activity(combined_results(spark, path)[1], "FirstOrder")


HISTORY = ("counted_rows", "txn_count", "amount")


def campaign_lift(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT, month: date = date(2019, 1, 1),
                  report_path: str | None = None) -> DataFrame:
    """What each participant in a campaign of ``month`` spent in the month after it, beside a comparable user.

    The mean lift with its margin of error, and how far the two groups differed
    before the campaign month, are written below ``report_path`` as ``mean_lift``
    and ``balance``.
    """
    t, path = Tables(spark, tables_dir), report_path or run_folder(spark, "campaign_lift")
    start, end = F.lit(month), F.lit(add_months(month, 1))
    users = C.signup_anchors(C.eligible_users(t.app_users, cfg.merchant)).where(F.col("sign_up_date") < start).select("user_id")
    feed = counted_txns(t.unit_txns.where(F.col("ts") < end), ("txn_id", "ts", "metric", "value", "user_id"))
    during = feed.where(F.col("ts") >= start).join(t.txn_campaigns, "txn_id", "left_semi")
    rows = feed.where(F.col("ts") < start).groupBy("user_id").agg(F.count("*").alias("counted_rows"))
    activity = C.activity_orders(t.order_log, cfg)
    known = t.payment_rows.where(F.coalesce(F.col("paid_at") < start, F.lit(True)))
    before = C.user_month_spend(activity.where(F.col("order_creation_date") < start), known).groupBy("user_id").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("amount").alias("amount"))
    took_part = during.select("user_id").distinct().withColumn("took_part", F.lit(True))
    described = (users.join(rows, "user_id", "left").join(before, "user_id", "left").join(took_part, "user_id", "left")
                 .fillna(0, ["counted_rows", "txn_count"]).withColumns({"amount": F.coalesce("amount", F.lit(0)),
                                                                       "took_part": F.coalesce("took_part", F.lit(False))}))
    described = cut_lineage(spark, described, "histories")
    pairs = cut_lineage(spark, matched_users(spark, described, HISTORY), "pairs")

    later = activity.where((F.col("order_creation_date") >= end) & (F.col("order_creation_date") < F.lit(add_months(month, 2))))
    spend = cut_lineage(spark, C.user_month_spend(later, t.payment_rows).select("user_id", as_double("amount").alias("spend")), "spend")
    theirs = spend.select(F.col("user_id").alias("matched_user_id"), F.col("spend").alias("theirs"))
    lifts = (described.where("took_part").select("user_id").join(spend, "user_id", "left").join(pairs, "user_id", "left")
             .join(theirs, "matched_user_id", "left").withColumn("spend", F.coalesce("spend", F.lit(0.0)))
             .withColumn("matched_spend", F.when(F.col("matched_user_id").isNotNull(), F.coalesce("theirs", F.lit(0.0)))))
    lifts = cut_lineage(spark, lifts.select("user_id", "spend", "matched_user_id", "matched_spend", (F.col("spend") - F.col("matched_spend")).alias("lift")), "lifts")
    balance(described, pairs, HISTORY).coalesce(1).write.parquet(f"{path}/balance")
    mean_lift(lifts).write.parquet(f"{path}/mean_lift")
    return lifts


def ltv_projection(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    """Observed and projected monthly spend per first-order cohort."""
    t = Tables(spark, tables_dir)
    # Orders meet payments once; the projection works on the small tables written from that.
    spend = cut_lineage(spark, C.user_month_spend(C.activity_orders(t.order_log, cfg), t.payment_rows), "spend")
    anchors = cut_lineage(spark, _first_order_anchors(t, cfg), "anchors")
    activity = cut_lineage(spark, C.cohort_activity(anchors, spend), "activity")
    proj = project_spend(activity, C.cohort_sizes(anchors), spend.select(F.max("month")).scalar())
    return proj.withColumn("FirstOrder", month_label("cohort_month")).select(
        "cohort_month", "FirstOrder", "MonFromFirst", "cohort_size", "projected", "amount",
        "cumulative_amount", "cumulative_per_user").orderBy("cohort_month", "MonFromFirst")


# --- DuckDB reference SQL --------------------------------------------------

ELIGIBLE_USERS_SQL = with_ctes(ELIGIBLE) + "SELECT user_id, sign_up_date FROM eligible"

ANCHOR_ORDERS_SQL = with_ctes(ANCHOR_ORDERS) + "SELECT * FROM anchor_orders"

ACTIVITY_ORDERS_SQL = with_ctes(ACTIVITY_ORDERS) + "SELECT * FROM activity_orders"

FIRST_ORDER_ANCHOR_SQL = with_ctes(ELIGIBLE, ANCHOR_ORDERS, FIRST_ORDER_ANCHORS) + "SELECT * FROM anchors"

SIGNUP_ANCHOR_SQL = with_ctes(ELIGIBLE, SIGNUP_ANCHORS) + "SELECT * FROM signups"

FIRST_ORDER_COHORT_SIZE_SQL = with_ctes(ELIGIBLE, ANCHOR_ORDERS, FIRST_ORDER_ANCHORS) + """
SELECT cohort_month, strftime(cohort_month, '%B-%Y') AS FirstOrder, count(DISTINCT user_id) AS UserCount
FROM anchors GROUP BY cohort_month ORDER BY cohort_month"""

SIGNUP_COHORT_SIZE_SQL = with_ctes(ELIGIBLE, SIGNUP_ANCHORS) + """
SELECT cohort_month, strftime(cohort_month, '%B-%Y') AS SignUp, count(DISTINCT user_id) AS UserCount
FROM signups GROUP BY cohort_month ORDER BY cohort_month"""

SIGNUP_CONVERSION_SQL = with_ctes(ELIGIBLE, SIGNUP_ANCHORS) + """
SELECT s.cohort_month, strftime(s.cohort_month, '%B-%Y') AS SignUp, count(DISTINCT s.user_id) AS AtleastOnce
FROM signups s JOIN order_log o ON o.user_id = s.user_id
WHERE regexp_matches(o.status, 'succ|conf|compl', 'i')
GROUP BY s.cohort_month ORDER BY s.cohort_month"""

SIGNUP_CONVERSION_RATE_SQL = with_ctes(ELIGIBLE, SIGNUP_ANCHORS) + """,
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS UserCount FROM signups GROUP BY cohort_month),
conv AS (SELECT s.cohort_month, count(DISTINCT s.user_id) AS AtleastOnce
         FROM signups s JOIN order_log o ON o.user_id = s.user_id
         WHERE regexp_matches(o.status, 'succ|conf|compl', 'i') GROUP BY s.cohort_month)
SELECT z.cohort_month, strftime(z.cohort_month, '%B-%Y') AS SignUp, z.UserCount,
       coalesce(c.AtleastOnce, 0) AS AtleastOnce, coalesce(c.AtleastOnce, 0) / z.UserCount AS rate
FROM sizes z LEFT JOIN conv c USING (cohort_month) ORDER BY z.cohort_month"""

_FIRST_ORDER_PAIRS = """pairs AS (
  SELECT a.cohort_month, o.user_id,
         CAST(12 * (year(o.order_creation_date) - year(a.cohort_month))
              + month(o.order_creation_date) - month(a.cohort_month) AS INTEGER) AS MonFromFirst,
         p.payAmt, p.discount
  FROM anchors a JOIN activity_orders o ON o.user_id = a.user_id
  JOIN payment_rows p ON p.order_id = o.order_id)"""

_ACTIVITY_SELECT = """SELECT cohort_month, strftime(cohort_month, '%B-%Y') AS {label}, count(DISTINCT user_id) AS UserCount,
       MonFromFirst, count(*) AS TxnCount, CAST(sum(payAmt) AS DOUBLE) AS Amount,
       CAST(sum(discount) AS DOUBLE) AS Discount
FROM pairs GROUP BY cohort_month, MonFromFirst ORDER BY cohort_month, MonFromFirst"""

FIRST_ORDER_ACTIVITY_SQL = (with_ctes(ELIGIBLE, ANCHOR_ORDERS, ACTIVITY_ORDERS, FIRST_ORDER_ANCHORS, _FIRST_ORDER_PAIRS)
                            + _ACTIVITY_SELECT.format(label="FirstOrder"))

_SIGNUP_PAIRS = """pairs AS (
  SELECT s.cohort_month, o.user_id,
         CAST(12 * (year(o.order_creation_date) - year(s.sign_up_date))
              + month(o.order_creation_date) - month(s.sign_up_date) AS INTEGER) AS MonFromFirst,
         p.payAmt, p.discount
  FROM signups s JOIN activity_orders o ON o.user_id = s.user_id
  JOIN payment_rows p ON p.order_id = o.order_id
  WHERE s.sign_up_date > TIMESTAMP '2017-04-01 00:00:00')"""

SIGNUP_ACTIVITY_SQL = (with_ctes(ELIGIBLE, ACTIVITY_ORDERS, SIGNUP_ANCHORS, _SIGNUP_PAIRS)
                       + _ACTIVITY_SELECT.format(label="SignUp"))

USER_MONTH_SPEND_SQL = with_ctes(ELIGIBLE, ACTIVITY_ORDERS) + """
SELECT o.user_id, CAST(date_trunc('month', o.order_creation_date) AS DATE) AS month, count(*) AS txn_count,
       CAST(sum(p.payAmt) AS DOUBLE) AS amount, CAST(sum(p.discount) AS DOUBLE) AS discount
FROM activity_orders o JOIN eligible e ON e.user_id = o.user_id
JOIN payment_rows p ON p.order_id = o.order_id
GROUP BY ALL"""

_FIRST_ORDER_ACTIVITY_CTES = (ELIGIBLE, ANCHOR_ORDERS, ACTIVITY_ORDERS, FIRST_ORDER_ANCHORS, _FIRST_ORDER_PAIRS,
                              """activity AS (SELECT cohort_month, MonFromFirst, count(DISTINCT user_id) AS UserCount,
       count(*) AS TxnCount, sum(payAmt) AS Amount, sum(discount) AS Discount FROM pairs GROUP BY ALL)""",
                              """sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS UserCount
       FROM anchors GROUP BY cohort_month)""")

COHORT_RETENTION_RATES_SQL = with_ctes(*_FIRST_ORDER_ACTIVITY_CTES) + """
SELECT a.cohort_month, strftime(a.cohort_month, '%B-%Y') AS FirstOrder, a.MonFromFirst,
       a.UserCount AS active_users, z.UserCount AS cohort_size, a.UserCount / z.UserCount AS retention
FROM activity a JOIN sizes z USING (cohort_month) ORDER BY 1, 3"""

SIGNUP_RETENTION_RATES_SQL = with_ctes(ELIGIBLE, ACTIVITY_ORDERS, SIGNUP_ANCHORS, _SIGNUP_PAIRS, """activity AS (
  SELECT cohort_month, MonFromFirst, count(DISTINCT user_id) AS UserCount FROM pairs GROUP BY ALL)""", """sizes AS (
  SELECT cohort_month, count(*) AS UserCount FROM signups
  WHERE sign_up_date > TIMESTAMP '2017-04-01 00:00:00' GROUP BY cohort_month)""") + """
SELECT a.cohort_month, strftime(a.cohort_month, '%B-%Y') AS SignUp, a.MonFromFirst,
       a.UserCount AS active_users, z.UserCount AS cohort_size, a.UserCount / z.UserCount AS retention
FROM activity a JOIN sizes z USING (cohort_month) ORDER BY 1, 3"""

COHORT_CUMULATIVE_GMV_SQL = with_ctes(*_FIRST_ORDER_ACTIVITY_CTES) + """
SELECT a.cohort_month, strftime(a.cohort_month, '%B-%Y') AS FirstOrder, a.MonFromFirst,
       CAST((SELECT sum(coalesce(b.Amount, 0)) FROM activity b
             WHERE b.cohort_month = a.cohort_month AND b.MonFromFirst <= a.MonFromFirst) AS DOUBLE) AS cumulative_amount,
       CAST((SELECT sum(coalesce(b.Amount, 0)) FROM activity b
             WHERE b.cohort_month = a.cohort_month AND b.MonFromFirst <= a.MonFromFirst) AS DOUBLE)
         / z.UserCount AS cumulative_per_user
FROM activity a JOIN sizes z USING (cohort_month) ORDER BY 1, 3"""

_MERCHANT_ELIGIBLE = """eligible AS (
  SELECT user_id, lower(rtrim(sdk_merchant)) AS merchant FROM app_users
  WHERE sdk_merchant IS NOT NULL AND NOT is_high_frequency)"""

_MERCHANT_ANCHORS = """anchors AS (
  SELECT e.user_id, e.merchant, CAST(date_trunc('month', min(o.order_creation_date)) AS DATE) AS cohort_month
  FROM eligible e JOIN anchor_orders o ON o.user_id = e.user_id GROUP BY e.user_id, e.merchant)"""

_MERCHANT_PAIRS = """pairs AS (
  SELECT a.merchant, a.cohort_month, o.user_id,
         CAST(12 * (year(o.order_creation_date) - year(a.cohort_month))
              + month(o.order_creation_date) - month(a.cohort_month) AS INTEGER) AS MonFromFirst,
         p.payAmt, p.discount
  FROM anchors a JOIN activity_orders o ON o.user_id = a.user_id
  JOIN payment_rows p ON p.order_id = o.order_id)"""

MERCHANT_FIRST_ORDER_ACTIVITY_SQL = with_ctes(_MERCHANT_ELIGIBLE, ANCHOR_ORDERS, ACTIVITY_ORDERS, _MERCHANT_ANCHORS,
                                              _MERCHANT_PAIRS) + """
SELECT merchant, cohort_month, strftime(cohort_month, '%B-%Y') AS FirstOrder, count(DISTINCT user_id) AS UserCount,
       MonFromFirst, count(*) AS TxnCount, CAST(sum(payAmt) AS DOUBLE) AS Amount,
       CAST(sum(discount) AS DOUBLE) AS Discount
FROM pairs GROUP BY merchant, cohort_month, MonFromFirst ORDER BY 1, 2, 5"""

MERCHANT_RETENTION_RATES_SQL = with_ctes(_MERCHANT_ELIGIBLE, ANCHOR_ORDERS, ACTIVITY_ORDERS, _MERCHANT_ANCHORS,
                                         _MERCHANT_PAIRS, """activity AS (
  SELECT merchant, cohort_month, MonFromFirst, count(DISTINCT user_id) AS UserCount FROM pairs GROUP BY ALL)""",
                                         """sizes AS (
  SELECT merchant, cohort_month, count(*) AS UserCount FROM anchors GROUP BY ALL)""") + """
SELECT a.merchant, a.cohort_month, strftime(a.cohort_month, '%B-%Y') AS FirstOrder, a.MonFromFirst,
       a.UserCount AS active_users, z.UserCount AS cohort_size, a.UserCount / z.UserCount AS retention
FROM activity a JOIN sizes z USING (merchant, cohort_month) ORDER BY 1, 2, 4"""

REPEAT_ORDER_CURVE_SQL = with_ctes(ELIGIBLE, ANCHOR_ORDERS, ACTIVITY_ORDERS, FIRST_ORDER_ANCHORS, """users AS (
  SELECT a.user_id, a.cohort_month, date_diff('month', a.cohort_month, DATE '2019-02-01') AS reached,
         date_diff('month', a.cohort_month, min(o.order_creation_date)) AS back
  FROM anchors a LEFT JOIN activity_orders o ON o.user_id = a.user_id AND o.order_creation_date > a.first_order_ts
       AND o.order_creation_date < TIMESTAMP '2019-03-01'
  WHERE a.cohort_month <= DATE '2019-02-01' GROUP BY a.user_id, a.cohort_month)""", """counts AS (
  SELECT y AS cohort_year, CAST(m AS INTEGER) AS MonFromFirst, count(*) AS at_risk, count(*) FILTER (WHERE back = m) AS returned
  FROM users, unnest([year(cohort_month), NULL]) t(y), range(0, 200) r(m)
  WHERE m <= reached AND (back IS NULL OR back >= m) GROUP BY y, m)""") + """
SELECT cohort_year, MonFromFirst, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY cohort_year ORDER BY MonFromFirst) AS returned_share FROM counts"""

COMBINED_SEGMENT_ACTIVITY_SQL = with_ctes("""eligible AS (
  SELECT user_id FROM app_users WHERE sdk_merchant IS NOT NULL AND NOT is_high_frequency)""",
                                          ANCHOR_ORDERS, ACTIVITY_ORDERS, FIRST_ORDER_ANCHORS) + """
SELECT cohort_month, strftime(cohort_month, '%B-%Y') AS FirstOrder, count(DISTINCT user_id) AS UserCount,
       CAST(date_diff('month', cohort_month, o.order_creation_date) AS INTEGER) AS MonFromFirst, count(*) AS TxnCount,
       CAST(sum(payAmt) AS DOUBLE) AS Amount, CAST(sum(discount) AS DOUBLE) AS Discount
FROM anchors JOIN activity_orders o USING (user_id) JOIN payment_rows USING (order_id) GROUP BY ALL"""
