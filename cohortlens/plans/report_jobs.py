"""The monthly cohort report: four cohort-by-offset tables per anchor and segment.

One run computes every requested (anchor, segment) combination in a single
plan: users are tagged with each segment they belong to, anchors and
activity are grouped by that tag, and the long report is keyed by
(anchor, segment). Each combination keeps its own offset columns. The long
result is checkpointed once, then its four wide tables per combination are
written under the run date, anchor and segment.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import CohortConfig
from cohortlens.operators import cohorts as C
from cohortlens.operators import segments as S
from cohortlens.operators.matrix import REPORT_COLUMNS, report_long, report_offsets as offsets_of
from cohortlens.plans.cohort_jobs import first_order_activity_frame
from cohortlens.plans.reference_sql import (
    ACTIVITY_ORDERS, ANCHOR_ORDERS, ELIGIBLE, FIRST_ORDER_ANCHORS, with_ctes,
)
from cohortlens.sources.report_tables import read_report, write_reports
from cohortlens.sources.segment_files import segment_ids_from_csv, with_row_index, write_segment_csv
from cohortlens.sources.storage import cut_lineage, run_folder
from cohortlens.sources.tables import Tables

DEFAULT = CohortConfig()
DEFAULT_AS_OF = date(2019, 3, 1)
ANCHORS = ("FirstOrder", "SignUp")
SEGMENTS = ("None", "special", "bundled")
ALL_COMBINATIONS = [(a, s) for a in ANCHORS for s in SEGMENTS]


def check_combinations(pairs) -> list[tuple[str, str]]:
    """Reject unknown anchor or segment names instead of reporting everyone."""
    pairs = [tuple(p) for p in pairs]
    for anchor, segment in pairs:
        if anchor not in ANCHORS:
            raise ValueError(f"unknown anchor {anchor!r}; expected one of {ANCHORS}")
        if segment not in SEGMENTS:
            raise ValueError(f"unknown segment {segment!r}; expected one of {SEGMENTS}")
    return pairs


def segment_ids(t: Tables, name: str, cfg: CohortConfig) -> DataFrame | None:
    if name == "None":
        return None
    if name == "special":
        return S.saved_segment_ids(t.saved_segment)
    if name == "bundled":
        return S.bundled_segment_ids(t.order_log, cfg)
    raise ValueError(f"unknown segment {name!r}")


def cohort_report(users: DataFrame, orders: DataFrame, payments: DataFrame,
                  segments: dict[str, DataFrame | None], pairs: list[tuple[str, str]],
                  cfg: CohortConfig = DEFAULT) -> DataFrame:
    """Long report rows for the requested (anchor, segment) pairs.

    ``segments`` maps each segment name to its ids (``None`` for everyone).
    Columns: anchor, segment, report, cohort_month, cohort_label,
    user_count, MonFromFirst, value.
    """
    eligible = C.eligible_users(users, cfg.merchant)
    tagged = S.segment_memberships(segments, eligible)
    spend = C.user_month_spend(C.activity_orders(orders, cfg), payments)
    keys = ["segment"]
    parts = []
    for anchor in ANCHORS:
        if not any(a == anchor for a, _ in pairs):
            continue
        if anchor == "FirstOrder":
            anchors = C.first_order_anchors(tagged, C.anchor_orders(orders, cfg), keys)
            sizes = C.cohort_sizes(anchors, keys)
        else:
            sizes = C.cohort_sizes(C.signup_anchors(tagged, keys), keys)
            anchors = C.signup_cohort_users(tagged, cfg, keys)
        activity = C.cohort_activity(anchors, spend, keys)
        tag = F.lit(anchor).alias("anchor")
        parts.append(report_long(sizes.select(tag, "*"), activity.select(tag, "*"), ["anchor", *keys]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    wanted = F.lit(False)
    for anchor, segment in pairs:
        wanted = wanted | ((F.col("anchor") == anchor) & (F.col("segment") == segment))
    return out.where(wanted)


def run_reports(spark: SparkSession, tables_dir: str, pairs=ALL_COMBINATIONS, as_of: date = DEFAULT_AS_OF,
                out_root: str | None = None, cfg: CohortConfig = DEFAULT,
                segments: dict[str, DataFrame | None] | None = None) -> tuple[DataFrame, str]:
    """Compute, materialise and write the requested reports.

    Returns the long rows (anchor, segment and the report columns) and the
    root folder the tables were written under.
    """
    pairs = check_combinations(pairs)
    t = Tables(spark, tables_dir)
    if segments is None:
        segments = {s: segment_ids(t, s, cfg) for s in dict.fromkeys(s for _, s in pairs)}
    long = cut_lineage(spark, cohort_report(t.app_users, t.order_log, t.payment_rows, segments, pairs, cfg),
                       "report_rows")
    root = out_root or run_folder(spark, "reports")
    write_reports(long, root, as_of, pairs)
    return long, root


def _one(spark, tables_dir, anchor, segment, as_of, out_root, cfg, segments=None) -> DataFrame:
    long, _ = run_reports(spark, tables_dir, [(anchor, segment)], as_of, out_root, cfg, segments)
    return long.select(*REPORT_COLUMNS).orderBy("report", "cohort_month", "MonFromFirst")


def first_order_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                       out_root: str | None = None, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _one(spark, tables_dir, "FirstOrder", "None", as_of, out_root, cfg)


def signup_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                  out_root: str | None = None, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _one(spark, tables_dir, "SignUp", "None", as_of, out_root, cfg)


def saved_segment_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                         out_root: str | None = None, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _one(spark, tables_dir, "FirstOrder", "special", as_of, out_root, cfg)


def signup_saved_segment_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                                out_root: str | None = None, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _one(spark, tables_dir, "SignUp", "special", as_of, out_root, cfg)


def bundled_segment_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                           out_root: str | None = None, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _one(spark, tables_dir, "FirstOrder", "bundled", as_of, out_root, cfg)


def signup_bundled_segment_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                                  out_root: str | None = None, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _one(spark, tables_dir, "SignUp", "bundled", as_of, out_root, cfg)


def profile_segment_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                           out_root: str | None = None, cfg: CohortConfig = DEFAULT,
                           saved_list: str | None = None) -> DataFrame:
    """First-order report for one saved profile cohort. The selected ids are
    kept as a saved list (headed CSV) and the report reads them back from it."""
    t = Tables(spark, tables_dir)
    ids = S.profile_segment(t.user_profiles, cfg.merchant, cfg.profile_cohort_id)
    saved_list = saved_list or run_folder(spark, "profile_segment_list")
    write_segment_csv(with_row_index(ids, "distinct_id"), saved_list)
    segments = {"special": segment_ids_from_csv(spark, saved_list)}
    return _one(spark, tables_dir, "FirstOrder", "special", as_of, out_root, cfg, segments)


def report_combinations(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                        pairs=ALL_COMBINATIONS, out_root: str | None = None,
                        cfg: CohortConfig = DEFAULT) -> DataFrame:
    """Entry point of a report run: every (anchor, segment) pair, tagged."""
    long, _ = run_reports(spark, tables_dir, pairs, as_of, out_root, cfg)
    return long.select("anchor", "segment", *REPORT_COLUMNS).orderBy(
        "anchor", "segment", "report", "cohort_month", "MonFromFirst")


def report_round_trip(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                      out_root: str | None = None, cfg: CohortConfig = DEFAULT) -> DataFrame:
    """Write the first-order report's tables and read them back by partition."""
    _, root = run_reports(spark, tables_dir, [("FirstOrder", "None")], as_of, out_root, cfg)
    back = read_report(spark, root, as_of, "FirstOrder", "None")
    return back.select("as_of", *REPORT_COLUMNS)


def segment_report_delta(spark: SparkSession, tables_dir: str, segment: str = "special",
                         anchor: str = "FirstOrder", cfg: CohortConfig = DEFAULT) -> DataFrame:
    """Every cell of the all-users report beside the same cell of a
    segment's report, and the segment's share of it.

    A segment's users are eligible users and keep their anchors, so its
    cohorts and offsets are among everyone's; its cells are NULL where it
    has no such cohort or offset. Both reports come out of one plan, and
    one aggregation over their few long rows puts them side by side
    without a self-join that would compute the report twice.
    """
    if segment == "None":
        raise ValueError("segment_report_delta compares a segment with everyone; pick a segment")
    pairs = check_combinations([(anchor, "None"), (anchor, segment)])
    t = Tables(spark, tables_dir)
    segments = {"None": None, segment: segment_ids(t, segment, cfg)}
    long = cohort_report(t.app_users, t.order_log, t.payment_rows, segments, pairs, cfg)
    everyone = F.col("segment") == "None"

    def pick(name: str, of_everyone: bool):
        return F.max(F.when(everyone if of_everyone else ~everyone, F.col(name)))

    side = (long.groupBy("report", "cohort_month", "cohort_label", "MonFromFirst")
            .agg(pick("user_count", True).alias("all_users"), pick("value", True).alias("all_value"),
                 pick("user_count", False).alias("segment_users"), pick("value", False).alias("segment_value"))
            .where(F.col("all_users").isNotNull()))
    share = F.when(F.col("all_value") != 0, F.col("segment_value") / F.col("all_value"))
    return (side.select("report", "cohort_month", "cohort_label", "MonFromFirst", "all_users", "all_value",
                        "segment_users", "segment_value", share.alias("segment_share"))
            .orderBy("report", "cohort_month", "MonFromFirst"))


def _first_order_matrix(spark, tables_dir, report: str, cfg: CohortConfig) -> DataFrame:
    t = Tables(spark, tables_dir)
    long = cohort_report(t.app_users, t.order_log, t.payment_rows, {"None": None}, [("FirstOrder", "None")], cfg)
    return (long.where(F.col("report") == report)
            .select("cohort_month", F.col("cohort_label").alias("FirstOrder"), "user_count", "MonFromFirst", "value")
            .orderBy("cohort_month", "MonFromFirst"))


def report_txn_count(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _first_order_matrix(spark, tables_dir, "TxnCount", cfg)


def report_gmv(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _first_order_matrix(spark, tables_dir, "GMV", cfg)


def report_discount(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _first_order_matrix(spark, tables_dir, "Discount", cfg)


def report_active_users(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return _first_order_matrix(spark, tables_dir, "UniqTxnCount", cfg)


def report_offsets(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    return offsets_of(first_order_activity_frame(Tables(spark, tables_dir), cfg)).orderBy("MonFromFirst")


def report_gmv_reconciliation(spark: SparkSession, tables_dir: str, cfg: CohortConfig = DEFAULT) -> DataFrame:
    """Why the first-order report shows less money than the payments table."""
    t = Tables(spark, tables_dir)
    return C.payment_outcomes(t.app_users, t.order_log, t.payment_rows, cfg)


# --- DuckDB reference SQL --------------------------------------------------

_SEGMENT_IDS_SQL = {
    "None": None,
    "special": "SELECT distinct_id FROM saved_segment",
    "bundled": """SELECT user_id FROM (
        SELECT user_id, count(*) AS groups FROM (
          SELECT DISTINCT user_id, lower(rtrim(sub_domain)) AS g FROM order_log
          WHERE order_creation_date > TIMESTAMP '2017-04-01 00:00:00'
            AND lower(rtrim(domain)) IN ('utilities', 'recharge')
            AND lower(rtrim(status)) IN ('success', 'successful'))
        GROUP BY user_id) WHERE groups >= 2 AND user_id IS NOT NULL""",
    "profile": """SELECT distinct_id FROM user_profiles
        WHERE properties['SdkMerchant'] = 'main' AND list_contains(cohort_ids, 510003)""",
}


def report_cells_sql(anchor: str, segment: str) -> str:
    """CTEs ending in ``cells``: every cohort of the size table with every
    observed offset, the activity there, and whether the cohort is active."""
    members = ELIGIBLE
    if _SEGMENT_IDS_SQL[segment]:
        members = ELIGIBLE.replace("AND NOT is_high_frequency)",
                                   f"AND NOT is_high_frequency AND user_id IN ({_SEGMENT_IDS_SQL[segment]}))")
    if anchor == "FirstOrder":
        cohorts = [ANCHOR_ORDERS, FIRST_ORDER_ANCHORS,
                   """followed AS (SELECT user_id, cohort_month, cohort_month AS start_month FROM anchors)"""]
    else:
        cohorts = ["""anchors AS (
  SELECT user_id, CAST(date_trunc('month', sign_up_date) AS DATE) AS cohort_month
  FROM eligible WHERE sign_up_date IS NOT NULL)""", """followed AS (
  SELECT user_id, CAST(date_trunc('month', sign_up_date) AS DATE) AS cohort_month,
         CAST(date_trunc('month', sign_up_date) AS DATE) AS start_month
  FROM eligible WHERE sign_up_date > TIMESTAMP '2017-04-01 00:00:00')"""]
    return with_ctes(members, ACTIVITY_ORDERS, *cohorts, """pairs AS (
  SELECT f.cohort_month, o.user_id,
         CAST(12 * (year(o.order_creation_date) - year(f.start_month))
              + month(o.order_creation_date) - month(f.start_month) AS INTEGER) AS MonFromFirst,
         p.payAmt, p.discount
  FROM followed f JOIN activity_orders o ON o.user_id = f.user_id
  JOIN payment_rows p ON p.order_id = o.order_id)""", """activity AS (
  SELECT cohort_month, MonFromFirst, count(DISTINCT user_id) AS UserCount, count(*) AS TxnCount,
         sum(payAmt) AS Amount, sum(discount) AS Discount FROM pairs GROUP BY ALL)""", """sizes AS (
  SELECT cohort_month, count(DISTINCT user_id) AS user_count FROM anchors GROUP BY cohort_month)""", """cells AS (
  SELECT z.cohort_month, z.user_count, o.MonFromFirst,
         z.cohort_month IN (SELECT cohort_month FROM activity) AS active,
         a.TxnCount, a.UserCount, a.Amount, a.Discount
  FROM sizes z CROSS JOIN (SELECT DISTINCT MonFromFirst FROM activity) o
  LEFT JOIN activity a ON a.cohort_month = z.cohort_month AND a.MonFromFirst = o.MonFromFirst)""")


def report_sql(anchor: str, segment: str, tags: bool = False) -> str:
    """All four tables of one report in long form."""
    tag = f"'{anchor}' AS anchor, '{segment if segment != 'profile' else 'special'}' AS segment, " if tags else ""
    return report_cells_sql(anchor, segment) + f"""
SELECT {tag}r.report, c.cohort_month, strftime(c.cohort_month, '%B-%Y') AS cohort_label, c.user_count,
       c.MonFromFirst,
       CASE WHEN c.active THEN coalesce(CAST(CASE r.report WHEN 'TxnCount' THEN c.TxnCount
                                                       WHEN 'UniqTxnCount' THEN c.UserCount
                                                       WHEN 'GMV' THEN c.Amount
                                                       ELSE c.Discount END AS DOUBLE), 0) END AS value
FROM cells c CROSS JOIN (VALUES ('TxnCount'), ('UniqTxnCount'), ('GMV'), ('Discount')) r(report)"""


_MATRIX_SELECT = """
SELECT cohort_month, strftime(cohort_month, '%B-%Y') AS FirstOrder, user_count, MonFromFirst,
       CASE WHEN active THEN coalesce(CAST({measure} AS DOUBLE), 0) END AS value
FROM cells ORDER BY cohort_month, MonFromFirst"""

_FIRST_ORDER_CELLS = report_cells_sql("FirstOrder", "None")

REPORT_TXN_COUNT_SQL = _FIRST_ORDER_CELLS + _MATRIX_SELECT.format(measure="TxnCount")
REPORT_GMV_SQL = _FIRST_ORDER_CELLS + _MATRIX_SELECT.format(measure="Amount")
REPORT_DISCOUNT_SQL = _FIRST_ORDER_CELLS + _MATRIX_SELECT.format(measure="Discount")
REPORT_ACTIVE_USERS_SQL = _FIRST_ORDER_CELLS + _MATRIX_SELECT.format(measure="UserCount")

FIRST_ORDER_REPORT_SQL = report_sql("FirstOrder", "None")
SIGNUP_REPORT_SQL = report_sql("SignUp", "None")
SAVED_SEGMENT_REPORT_SQL = report_sql("FirstOrder", "special")
SIGNUP_SAVED_SEGMENT_REPORT_SQL = report_sql("SignUp", "special")
BUNDLED_SEGMENT_REPORT_SQL = report_sql("FirstOrder", "bundled")
SIGNUP_BUNDLED_SEGMENT_REPORT_SQL = report_sql("SignUp", "bundled")
PROFILE_SEGMENT_REPORT_SQL = report_sql("FirstOrder", "profile")

REPORT_COMBINATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({report_sql(a, s, tags=True)})" for a, s in ALL_COMBINATIONS)

REPORT_ROUND_TRIP_SQL = "SELECT '2019-03-01' AS as_of, * FROM (" + FIRST_ORDER_REPORT_SQL + ")"

REPORT_OFFSETS_SQL = _FIRST_ORDER_CELLS + """
SELECT MonFromFirst, count(*) AS cohorts FROM activity GROUP BY MonFromFirst ORDER BY MonFromFirst"""

SEGMENT_REPORT_DELTA_SQL = f"""
WITH a AS ({report_sql("FirstOrder", "None")}),
     s AS ({report_sql("FirstOrder", "special")})
SELECT a.report, a.cohort_month, a.cohort_label, a.MonFromFirst, a.user_count AS all_users, a.value AS all_value,
       s.user_count AS segment_users, s.value AS segment_value,
       CASE WHEN a.value <> 0 THEN s.value / a.value END AS segment_share
FROM a LEFT JOIN s ON s.report = a.report AND s.cohort_month = a.cohort_month AND s.MonFromFirst = a.MonFromFirst"""

REPORT_GMV_RECONCILIATION_SQL = with_ctes(ELIGIBLE, ANCHOR_ORDERS, ACTIVITY_ORDERS, FIRST_ORDER_ANCHORS, """judged AS (
  SELECT p.payAmt, p.discount, CASE
    WHEN o.order_id IS NULL THEN 'no_order' WHEN NOT coalesce(regexp_matches(o.status, 'succ|comp|conf', 'i'), false) THEN 'status'
    WHEN p.order_id NOT IN (SELECT order_id FROM activity_orders) THEN 'before_start' WHEN u.user_id IS NULL THEN 'unknown_user'
    WHEN lower(rtrim(u.sdk_merchant)) IS DISTINCT FROM 'main' THEN 'other_merchant'
    WHEN coalesce(u.is_high_frequency, true) THEN 'high_frequency'
    WHEN u.user_id NOT IN (SELECT user_id FROM anchors) THEN 'no_first_order' ELSE 'reported' END AS outcome
  FROM payment_rows p LEFT JOIN order_log o USING (order_id) LEFT JOIN app_users u ON u.user_id = o.user_id)""") + """
SELECT outcome, count(j.outcome) AS payments, CAST(coalesce(sum(payAmt), 0) AS DECIMAL(28,4)) AS amount,
       CAST(coalesce(sum(discount), 0) AS DECIMAL(28,4)) AS discount
FROM (VALUES ('no_order'), ('status'), ('before_start'), ('unknown_user'), ('other_merchant'), ('high_frequency'), ('no_first_order'),
             ('reported')) o(outcome) LEFT JOIN judged j USING (outcome) GROUP BY outcome"""
