"""Declared schemas of the inputs the jobs read.

Ids that look numeric (user ids, profile ids) are text, so leading zeros
survive. Times are zone-less wall-clock values. Money is decimal, so sums do
not depend on how rows are partitioned.
"""

from pyspark.sql import types as T

APP_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("sign_up_date", T.TimestampNTZType()),
    T.StructField("sdk_merchant", T.StringType()),
    T.StructField("is_high_frequency", T.BooleanType()),
])

ORDER_LOG = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("order_creation_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("sub_domain", T.StringType()),
])

PAYMENT_ROWS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("payAmt", T.DecimalType(18, 4)),
    T.StructField("discount", T.DecimalType(18, 4)),
    T.StructField("paid_at", T.TimestampNTZType()),
])

UNIT_TXNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DecimalType(18, 2)),
    T.StructField("user_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

USER_PROFILES = T.StructType([
    T.StructField("distinct_id", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("cohort_ids", T.ArrayType(T.LongType())),
    T.StructField("last_seen", T.TimestampNTZType()),
])

SAVED_SEGMENT = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("distinct_id", T.StringType()),
])

PROFILE_COHORTS = T.StructType([
    T.StructField("cohort_id", T.LongType()),
    T.StructField("cohort_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

TXN_CAMPAIGNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("starts_at", T.TimestampNTZType()),
    T.StructField("ends_at", T.TimestampNTZType()),
])

TABLES = {
    "app_users": APP_USERS,
    "order_log": ORDER_LOG,
    "payment_rows": PAYMENT_ROWS,
    "unit_txns": UNIT_TXNS,
    "user_profiles": USER_PROFILES,
    "saved_segment": SAVED_SEGMENT,
    "profile_cohorts": PROFILE_COHORTS,
    "txn_campaigns": TXN_CAMPAIGNS,
    "campaigns": CAMPAIGNS,
}

# Saved thresholds as written to CSV and read back.
THRESHOLDS_CSV = T.StructType([
    T.StructField("HalfOfMonth", T.StringType()),
    T.StructField("Hour", T.IntegerType()),
    T.StructField("Metric", T.StringType()),
    T.StructField("Threshold", T.DecimalType(18, 2)),
])

# A saved segment as CSV: the row index first, then the ids.
SEGMENT_CSV = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("$distinct_id", T.StringType()),
])
