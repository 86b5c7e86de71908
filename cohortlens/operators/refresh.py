"""Keep cohort activity up to date month by month without rereading history.

What a batch of orders and payments adds is saved per user and month in a
partition of its own. The activity table is the sum over all partitions, so
a batch that is merged again replaces itself and changes nothing, and a user who
was active in a month before is still counted once.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import CohortConfig
from cohortlens.operators import cohorts as C

MEASURES = ("UserCount", "TxnCount", "Amount", "Discount")


def merge_batch(path: str, batch: str, new_orders: DataFrame, new_payments: DataFrame, known_orders: DataFrame,
                known_payments: DataFrame, cfg: CohortConfig = CohortConfig()) -> None:
    """Save what new orders and payments add to those known before, as partition ``batch``.

    A payment may come long after its order, or be known before it.
    """
    # Three plain pairs, not a union of payments, so that each side is read and sent once and shared by its pairs.
    added = [C.user_month_spend(C.activity_orders(orders, cfg), payments) for orders, payments in (
        (new_orders, known_payments), (new_orders, new_payments), (known_orders, new_payments))]
    firsts = (C.anchor_orders(new_orders, cfg).where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.min("order_creation_date").alias("order_creation_date")))
    for name, rows in (("spend", reduce(DataFrame.unionByName, added)), ("firsts", firsts)):
        rows.write.mode("overwrite").parquet(f"{path}/{name}/batch={batch}")


def saved_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the batches saved so far. Their folders tell them, so no rows are read."""
    files = spark.read.parquet(f"{path}/spend").inputFiles()
    return sorted({unquote(f.rsplit("/batch=", 1)[1].split("/")[0]) for f in files})


def saved_activity(spark: SparkSession, path: str, users: DataFrame, batches: list[str]) -> DataFrame:
    """Activity per first-order cohort and month offset over the saved ``batches``."""
    spend, firsts = (spark.read.parquet(f"{path}/{name}").where(F.col("batch").cast("string").isin(batches)) for name in ("spend", "firsts"))
    total = spend.groupBy("user_id", "month").agg(*(F.sum(c).alias(c) for c in ("txn_count", "amount", "discount")))
    return C.cohort_activity(C.first_order_anchors(users, firsts), total)


def changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cells of ``after`` that are 'new' or 'changed' against ``before``."""
    keys = ["cohort_month", "MonFromFirst"]
    old = before.select(*keys, F.struct(*MEASURES).alias("old"))
    return (after.join(old, keys, "left").where(~F.struct(*MEASURES).eqNullSafe(F.col("old")))
            .withColumn("change", F.when(F.col("old").isNull(), "new").otherwise("changed")).drop("old"))
