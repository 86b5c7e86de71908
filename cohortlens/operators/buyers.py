"""Estimate which users order again next month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import add_months
from cohortlens.functions.expressions import month_offset

#: Earlier months that the model learns from; each is judged by what came before it.
TRAINING_MONTHS = 4
FEATURES = ("log_orders", "log_recent", "log_latest", "log_idle", "log_rate")


def _described(user_months: DataFrame, users: DataFrame, months: list[date]) -> DataFrame:
    """What each user known before each of ``months`` had done by then, and whether they ordered in it.

    ``user_months``: user_id, month, orders. ``users``: user_id and cohort_month.
    """
    tagged = F.explode(F.array(*map(F.lit, months))).alias("target")
    ago = month_offset("target", "month")
    rows = users.select("user_id", "cohort_month", tagged).where("cohort_month < target").join(user_months, "user_id", "left")
    orders = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("orders"))), F.lit(0))
    sums = rows.groupBy("user_id", "target", "cohort_month").agg(
        orders(ago > 0).alias("all"), orders(ago.between(1, 3)).alias("recent"), orders(ago == 1).alias("latest"),
        F.min(F.when(ago > 0, ago)).alias("idle"), (orders(ago == 0) > 0).alias("active"))
    known = F.greatest(month_offset("target", "cohort_month"), F.lit(1))
    return sums.select(
        "user_id", "target", "active", F.log1p("all").alias("log_orders"), F.log1p("recent").alias("log_recent"),
        F.log1p("latest").alias("log_latest"), F.log1p(F.coalesce("idle", F.lit(24))).alias("log_idle"),
        F.log1p(F.col("all") / known).alias("log_rate"))


def next_month_scores(user_months: DataFrame, users: DataFrame, target: date) -> DataFrame:
    """Chance of each user known before ``target`` to order in that month.

    The model learns from the months before and what had happened by then;
    nothing from the target month on reaches a score.
    """
    past = [add_months(target, -i) for i in range(1, TRAINING_MONTHS + 1)]
    pack = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train = pack.transform(_described(user_months.where(F.col("month") < F.lit(target)), users, past)).select(
        "features", F.col("active").cast("double").alias("label"))
    now = pack.transform(_described(user_months, users, [target]))
    if train.select("label").distinct().count() < 2:  # nothing to tell apart yet
        rate = train.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return now.select("user_id", F.lit(rate).alias("score"), "active")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(train)
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("score"), "active")
