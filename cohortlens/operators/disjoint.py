"""Add up finished cohort results of user sets that share nobody, without reading orders again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_results(path: str, users: DataFrame, sizes: DataFrame, activity: DataFrame) -> None:
    """Append the results of one or more sets, told apart by ``user_set``.

    ``users`` has every counted user_id, ``sizes`` UserCount per cohort_month,
    and ``activity`` the measures per cohort_month and MonFromFirst.
    """
    for name, rows in (("users", users.select("user_set", "user_id").distinct()), ("sizes", sizes), ("activity", activity)):
        rows.write.mode("append").parquet(f"{path}/{name}")


def combined_results(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Cohort sizes and activity of all saved sets together.

    Distinct users add up only if no user is in two sets: if one is, or a set
    was saved twice, this raises ``ValueError``.
    """
    shared = spark.read.parquet(f"{path}/users").groupBy("user_id").count().where("count > 1").first()
    if shared:
        raise ValueError(f"user {shared.user_id} is in more than one of the sets, so their users can't be added up")
    sizes = spark.read.parquet(f"{path}/sizes").groupBy("cohort_month").agg(F.sum("UserCount").alias("UserCount"))
    activity = spark.read.parquet(f"{path}/activity").groupBy("cohort_month", "MonFromFirst").agg(
        *(F.sum(c).alias(c) for c in ("UserCount", "TxnCount", "Amount", "Discount")))
    return sizes, activity
