"""Which marketing campaigns stand behind an overage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import hour_start


def overage_campaigns(counted: DataFrame, overages: DataFrame, txn_campaigns: DataFrame, campaigns: DataFrame) -> DataFrame:
    """What each campaign, and transactions outside any, added to each breaching hour.

    Only rows of breaching hours meet the campaign credits. An overage is
    decided by a campaign if the hour would have stayed at or under its
    threshold without it.
    """
    rows = counted.withColumn("hour_start", hour_start("ts")).join(
        overages.select("hour_start", "Metric", "total", "Threshold"), ["hour_start", "Metric"])
    credited = rows.join(txn_campaigns, "txn_id", "left").join(
        campaigns.select("campaign_id", "campaign_name", "starts_at", "ends_at"), "campaign_id", "left")
    outside = (F.col("ts") < F.col("starts_at")) | F.coalesce(F.col("ts") >= F.col("ends_at"), F.lit(False))
    sums = credited.groupBy("hour_start", "Metric", "total", "Threshold", "campaign_id", "campaign_name").agg(
        F.sum("value").alias("campaign_total"), F.count("*").alias("row_count"),
        # A known campaign always has a start, so without one there is nothing to be outside of.
        F.sum(F.when(F.col("starts_at").isNotNull(), outside.cast("long"))).alias("outside_rows"))
    return sums.select(
        "hour_start", "Metric", "campaign_id", "campaign_name", "campaign_total", "row_count",
        (F.col("campaign_total") / F.nullif(F.col("total"), F.lit(0))).alias("share"),
        (F.col("total") - F.col("campaign_total") <= F.col("Threshold")).alias("decisive"), "outside_rows")
