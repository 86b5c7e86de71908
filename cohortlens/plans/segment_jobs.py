"""Segment jobs: saved lists, profile cohorts, bundled users and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import CohortConfig
from cohortlens.functions.expressions import month_label
from cohortlens.operators import cohorts as C
from cohortlens.operators import segments as S
from cohortlens.operators.bundles import product_sets
from cohortlens.plans.cohort_jobs import _finish_activity, first_order_sizes
from cohortlens.plans.reference_sql import (
    ACTIVITY_ORDERS, ANCHOR_ORDERS, ELIGIBLE, FIRST_ORDER_ANCHORS, with_ctes,
)
from cohortlens.sources.profile_export import read_profile_export
from cohortlens.sources.segment_files import read_segment_csv, write_segment_csv
from cohortlens.sources.storage import run_folder
from cohortlens.sources.tables import Tables

DEFAULT = CohortConfig()


def saved_segment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.flag_known(S.saved_segment_ids(t.saved_segment), t.app_users)


def segment_csv_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the saved list as a headed CSV folder and read it back."""
    path = path or run_folder(spark, "segment_csv")
    write_segment_csv(Tables(spark, tables_dir).saved_segment, path)
    return read_segment_csv(spark, path)


def _landed(profiles: DataFrame, users: DataFrame) -> DataFrame:
    return S.flag_known(S.latest_profiles(profiles), users, "distinct_id", "identified").select(
        "distinct_id", "merchant", "city", "os", "plan", "cohort_ids", "last_seen", "identified")


def profile_export_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _landed(t.user_profiles, t.app_users)


def land_profile_export(spark: SparkSession, export: str, users: DataFrame, profiles_path: str, rejects_path: str) -> None:
    """Land a JSON profile export: clean profiles in one table, damaged lines
    with their text and the reason in another."""
    profiles, rejects = read_profile_export(spark, export)
    _landed(profiles, users).write.parquet(profiles_path)
    rejects.write.parquet(rejects_path)


def profile_segment(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return S.profile_segment(Tables(spark, tables_dir).user_profiles, cfg.merchant, cfg.profile_cohort_id)


def segment_cohort_size(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    sizes = first_order_sizes(t, cfg, S.saved_segment_ids(t.saved_segment))
    return sizes.select("cohort_month", month_label("cohort_month").alias("FirstOrder"), "UserCount").orderBy("cohort_month")


def bundle_domain_orders(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return S.bundle_domain_orders(Tables(spark, tables_dir).order_log, cfg)


def product_adoption_paths(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    """In which order users take up product groups, and how long each step takes."""
    return S.adoption_steps(Tables(spark, tables_dir).order_log, cfg)


def subdomain_usage(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return S.subdomain_usage(S.bundle_domain_orders(Tables(spark, tables_dir).order_log, cfg))


def subdomain_breadth(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return S.subdomain_breadth(S.subdomain_usage(S.bundle_domain_orders(Tables(spark, tables_dir).order_log, cfg)))


def bundled_segment(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return S.bundled_users(Tables(spark, tables_dir).order_log, cfg)


def named_segments(t: Tables, cfg: CohortConfig) -> dict[str, DataFrame]:
    """The saved list, the bundled users and one profile cohort, as id sets."""
    return {
        "special": S.saved_segment_ids(t.saved_segment),
        "bundled": S.bundled_segment_ids(t.order_log, cfg),
        "profile": S.profile_segment(t.user_profiles, cfg.merchant, cfg.profile_cohort_id)
                    .select(F.col("distinct_id").alias("user_id")),
    }


def multi_segment_activity(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    """First-order activity of several segments in one pass, keyed by segment."""
    t = Tables(spark, tables_dir)
    users = S.segment_memberships(named_segments(t, cfg), C.eligible_users(t.app_users, cfg.merchant))
    act = C.first_order_activity(users, t.order_log, t.payment_rows, cfg, keys=["segment"])
    return _finish_activity(act, "FirstOrder", ["segment"])


def segment_overlap(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    segs = named_segments(t, cfg)
    out = S.segment_overlap({"saved": segs["special"], "bundled": segs["bundled"], "profile": segs["profile"]},
                            t.app_users)
    return out.select("in_saved", "in_bundled", "in_profile", "users").orderBy("in_saved", "in_bundled", "in_profile")


def profile_cohort_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.cohort_membership(t.user_profiles, t.profile_cohorts, t.app_users).orderBy("cohort_id")


def product_bundles(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT, least_share: float = 0.01) -> DataFrame:
    """Which utility and recharge products the same users pay for, to decide what to bundle."""
    return product_sets(spark, S.subdomain_usage(S.bundle_domain_orders(Tables(spark, tables_dir).order_log, cfg)), least_share)


# --- DuckDB reference SQL --------------------------------------------------

SAVED_SEGMENT_IDS_SQL = """
SELECT s.user_id, EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = s.user_id) AS known
FROM (SELECT DISTINCT distinct_id AS user_id FROM saved_segment) s"""

SEGMENT_CSV_ROUND_TRIP_SQL = "SELECT row_idx, distinct_id FROM saved_segment"

PROFILE_EXPORT_LANDING_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY distinct_id
           ORDER BY last_seen DESC NULLS LAST, properties['SdkMerchant'] DESC NULLS LAST,
                    properties['$city'] DESC NULLS LAST, properties['$os'] DESC NULLS LAST,
                    properties['plan'] DESC NULLS LAST,
                    list_sort(list_distinct(coalesce(cohort_ids, []::BIGINT[]))) DESC) AS rn
  FROM user_profiles)
SELECT distinct_id, properties['SdkMerchant'] AS merchant, properties['$city'] AS city,
       properties['$os'] AS os, properties['plan'] AS plan,
       list_sort(list_distinct(coalesce(cohort_ids, []::BIGINT[]))) AS cohort_ids, last_seen,
       EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = ranked.distinct_id) AS identified
FROM ranked WHERE rn = 1"""

PROFILE_SEGMENT_SQL = """
SELECT DISTINCT distinct_id FROM user_profiles
WHERE properties['SdkMerchant'] = 'main' AND list_contains(cohort_ids, 510003)"""

SEGMENT_COHORT_SIZE_SQL = with_ctes(
    ELIGIBLE.replace("AND NOT is_high_frequency)",
                     "AND NOT is_high_frequency AND user_id IN (SELECT distinct_id FROM saved_segment))"),
    ANCHOR_ORDERS, FIRST_ORDER_ANCHORS) + """
SELECT cohort_month, strftime(cohort_month, '%B-%Y') AS FirstOrder, count(DISTINCT user_id) AS UserCount
FROM anchors GROUP BY cohort_month ORDER BY cohort_month"""

_BUNDLE_ORDERS = """bundle_orders AS (
  SELECT order_id, user_id, domain, sub_domain, status FROM order_log
  WHERE order_creation_date > TIMESTAMP '2017-04-01 00:00:00'
    AND lower(rtrim(domain)) IN ('utilities', 'recharge')
    AND lower(rtrim(status)) IN ('success', 'successful'))"""

_USAGE = """usage AS (
  SELECT user_id, lower(rtrim(sub_domain)) AS sub_domain, count(*) AS utility_count
  FROM bundle_orders GROUP BY ALL)"""

_BREADTH = """breadth AS (SELECT user_id, count(*) AS distinct_count FROM usage GROUP BY user_id)"""

BUNDLE_DOMAIN_ORDERS_SQL = with_ctes(_BUNDLE_ORDERS) + "SELECT * FROM bundle_orders"

SUBDOMAIN_USAGE_SQL = with_ctes(_BUNDLE_ORDERS, _USAGE) + "SELECT * FROM usage"

SUBDOMAIN_BREADTH_SQL = with_ctes(_BUNDLE_ORDERS, _USAGE, _BREADTH) + "SELECT * FROM breadth"

BUNDLED_SEGMENT_SQL = with_ctes(_BUNDLE_ORDERS, _USAGE, _BREADTH) + \
    "SELECT user_id AS UserId FROM breadth WHERE distinct_count >= 2"

_SEGMENTS = (_BUNDLE_ORDERS, _USAGE, _BREADTH, """segments AS (
  SELECT DISTINCT distinct_id AS user_id, 'special' AS segment FROM saved_segment
  UNION ALL SELECT user_id, 'bundled' FROM breadth WHERE distinct_count >= 2 AND user_id IS NOT NULL
  UNION ALL SELECT DISTINCT distinct_id, 'profile' FROM user_profiles
            WHERE properties['SdkMerchant'] = 'main' AND list_contains(cohort_ids, 510003))""")

MULTI_SEGMENT_ACTIVITY_SQL = with_ctes(*_SEGMENTS, ELIGIBLE, ANCHOR_ORDERS, ACTIVITY_ORDERS, """anchors AS (
  SELECT g.segment, e.user_id, CAST(date_trunc('month', min(o.order_creation_date)) AS DATE) AS cohort_month
  FROM eligible e JOIN segments g ON g.user_id = e.user_id
  JOIN anchor_orders o ON o.user_id = e.user_id GROUP BY g.segment, e.user_id)""", """pairs AS (
  SELECT a.segment, a.cohort_month, o.user_id,
         CAST(12 * (year(o.order_creation_date) - year(a.cohort_month))
              + month(o.order_creation_date) - month(a.cohort_month) AS INTEGER) AS MonFromFirst,
         p.payAmt, p.discount
  FROM anchors a JOIN activity_orders o ON o.user_id = a.user_id
  JOIN payment_rows p ON p.order_id = o.order_id)""") + """
SELECT segment, cohort_month, strftime(cohort_month, '%B-%Y') AS FirstOrder, count(DISTINCT user_id) AS UserCount,
       MonFromFirst, count(*) AS TxnCount, CAST(sum(payAmt) AS DOUBLE) AS Amount,
       CAST(sum(discount) AS DOUBLE) AS Discount
FROM pairs GROUP BY segment, cohort_month, MonFromFirst ORDER BY 1, 2, 5"""

SEGMENT_OVERLAP_SQL = with_ctes(*_SEGMENTS) + """
SELECT in_saved, in_bundled, in_profile, count(*) AS users FROM (
  SELECT user_id, bool_or(segment = 'special') AS in_saved, bool_or(segment = 'bundled') AS in_bundled,
         bool_or(segment = 'profile') AS in_profile
  FROM segments WHERE user_id IN (SELECT user_id FROM app_users) GROUP BY user_id)
GROUP BY ALL"""

PROFILE_COHORT_MEMBERSHIP_SQL = """
WITH members AS (
  SELECT DISTINCT unnest(cohort_ids) AS cohort_id, distinct_id FROM user_profiles)
SELECT c.cohort_id, c.cohort_name, count(m.distinct_id) AS profiles,
       count(u.user_id) AS known_users
FROM profile_cohorts c LEFT JOIN members m ON m.cohort_id = c.cohort_id
LEFT JOIN app_users u ON u.user_id = m.distinct_id
GROUP BY c.cohort_id, c.cohort_name ORDER BY c.cohort_id"""


PRODUCT_ADOPTION_PATHS_SQL = """
WITH taken AS (
  SELECT user_id, lower(rtrim(sub_domain)) AS g, min(order_creation_date) AS t FROM order_log
  WHERE order_creation_date > TIMESTAMP '2017-04-01 00:00:00' AND user_id IS NOT NULL
    AND lower(rtrim(domain)) IN ('utilities', 'recharge') AND lower(rtrim(status)) IN ('success', 'successful')
  GROUP BY ALL),
steps AS (SELECT lag(g) OVER w AS from_group, g AS to_group, row_number() OVER w AS n,
                 epoch_us(t) - lag(epoch_us(t)) OVER w AS us
          FROM taken WINDOW w AS (PARTITION BY user_id ORDER BY t, g NULLS FIRST))
SELECT from_group, to_group, count(*) AS users, avg(us) / 86400000000 AS avg_days
FROM steps WHERE n > 1 GROUP BY from_group, to_group"""
