"""Cohort sizes, conversion and activity on the hand-made rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

import handmade as H
from cohortlens.config import CohortConfig
from cohortlens.functions.expressions import as_double, month_label
from cohortlens.operators import cohorts as C
from cohortlens.operators import matrix as MX
from cohortlens.operators import segments as S
from cohortlens.sources.report_tables import report_wide

CFG = CohortConfig()


def labelled(df, label):
    return df.withColumn(label, month_label("cohort_month"))


def money_as_double(df, *names):
    return df.withColumns({c: as_double(c) for c in names})


@pytest.fixture(scope="module")
def tables(spark):
    return H.users(spark), H.orders(spark), H.payments(spark)


def labelled_rows(df, label, cols):
    return sorted(tuple(r) for r in labelled(df, label).select(label, *cols).collect())


def test_first_order_cohort_size(tables):
    users, orders, _ = tables
    sizes = C.cohort_sizes(C.first_order_anchors(C.eligible_users(users), C.anchor_orders(orders, CFG)))
    got = [tuple(r) for r in labelled(sizes, "FirstOrder").orderBy("cohort_month").select("FirstOrder", "UserCount").collect()]
    assert got == [("April-2017", 1), ("May-2017", 2), ("June-2017", 1), ("November-2017", 1)]


def test_first_order_activity_rules(tables):
    users, orders, payments = tables
    act = money_as_double(C.first_order_activity(C.eligible_users(users), orders, payments, CFG), "Amount", "Discount")
    got = labelled_rows(act, "FirstOrder", ["UserCount", "MonFromFirst", "TxnCount", "Amount", "Discount"])
    assert got == sorted([
        ("April-2017", 1, 0, 2, 100.0, 5.0),
        ("April-2017", 1, 1, 1, 50.0, None),
        ("April-2017", 1, 4, 1, 30.0, 3.0),
        ("May-2017", 1, -1, 1, 10.0, 10.0),
        ("May-2017", 2, 0, 2, 270.0, 27.0),
        ("November-2017", 1, 0, 1, 25.0, 0.0),
        ("November-2017", 1, 2, 1, 35.0, 1.5),
    ], key=repr)


def test_report_gmv_wide(tables):
    users, orders, payments = tables
    eligible = C.eligible_users(users).withColumn("segment", F.lit("None"))
    anchors = C.first_order_anchors(eligible, C.anchor_orders(orders, CFG), ["segment"])
    spend = C.user_month_spend(C.activity_orders(orders, CFG), payments)
    tag = F.lit("FirstOrder").alias("anchor")
    long = MX.report_long(C.cohort_sizes(anchors, ["segment"]).select(tag, "*"),
                          C.cohort_activity(anchors, spend, ["segment"]).select(tag, "*"), ["anchor", "segment"])
    wide = report_wide(long.where(F.col("report") == "GMV"), [-1, 0, 1, 2, 4], "FirstOrder")
    assert wide.columns == ["FirstOrder", "UserCount", "-1", "0", "1", "2", "4"]
    assert [tuple(r) for r in wide.collect()] == [
        ("April-2017", 1, 0.0, 100.0, 50.0, 0.0, 30.0),
        ("May-2017", 2, 10.0, 270.0, 0.0, 0.0, 0.0),
        ("June-2017", 1, None, None, None, None, None),
        ("November-2017", 1, 0.0, 25.0, 0.0, 35.0, 0.0),
    ]


def test_signup_sizes_conversion_and_activity(tables):
    users, orders, payments = tables
    eligible = C.eligible_users(users)
    sizes = labelled_rows(C.cohort_sizes(C.signup_anchors(eligible)), "SignUp", ["UserCount"])
    assert sizes == sorted([("March-2017", 1), ("April-2017", 3), ("June-2017", 1), ("December-2017", 1)])
    conv = labelled_rows(C.signup_conversion(eligible, orders, CFG), "SignUp", ["AtleastOnce"])
    assert conv == sorted([("March-2017", 1), ("April-2017", 2), ("June-2017", 1), ("December-2017", 1)])
    act = money_as_double(C.signup_activity(eligible, orders, payments, CFG), "Amount", "Discount")
    got = labelled_rows(act, "SignUp", ["UserCount", "MonFromFirst", "TxnCount", "Amount", "Discount"])
    assert got == sorted([
        ("April-2017", 2, 0, 3, 110.0, 15.0),
        ("April-2017", 2, 1, 2, 250.0, 20.0),
        ("April-2017", 1, 4, 1, 30.0, 3.0),
        ("December-2017", 1, -1, 1, 25.0, 0.0),
        ("December-2017", 1, 1, 1, 35.0, 1.5),
    ], key=repr)


def test_bundled_users_count_null_subdomain_and_merge_domains(tables):
    _, orders, _ = tables
    got = sorted(r.UserId for r in S.bundled_users(orders, CFG).collect())
    assert got == ["u1", "u4"]


def test_segment_restricts_before_anchoring(tables, spark):
    users, orders, _ = tables
    ids = S.saved_segment_ids(H.segment(spark))
    sizes = C.cohort_sizes(C.first_order_anchors(C.restrict_to(C.eligible_users(users), ids),
                                                  C.anchor_orders(orders, CFG)))
    assert labelled_rows(sizes, "FirstOrder", ["UserCount"]) == sorted([("April-2017", 1), ("May-2017", 1)])


def test_empty_segment_keeps_nobody(tables, spark):
    users, _, _ = tables
    empty = spark.createDataFrame([], "user_id string")
    assert C.restrict_to(C.eligible_users(users), empty).count() == 0
    assert C.restrict_to(C.eligible_users(users), None).count() == 6


def test_end_date_bounds_history(tables):
    _, orders, _ = tables
    cfg = CohortConfig(end_date=date(2017, 5, 1))
    ids = sorted(r.order_id for r in C.anchor_orders(orders, cfg).collect())
    assert ids == [1, 2, 11, 12, 13, 14]


def test_merchant_match_ignores_case_and_trailing_spaces(spark):
    from cohortlens.sources import schemas
    rows = [("a", None, "Main ", False), ("b", None, " main", False), ("c", None, "MAIN", False), ("d", None, None, False)]
    users = spark.createDataFrame(rows, schemas.APP_USERS)
    assert sorted(r.user_id for r in C.eligible_users(users, "main").collect()) == ["a", "c"]
    keyed = {r.user_id: r.merchant for r in C.eligible_users_by_merchant(users).collect()}
    assert keyed == {"a": "main", "b": " main", "c": "main"}
