"""How much a campaign changed spending, against comparable users who took no part.

Participants differ from others before a campaign begins, so a plain difference
of means says little. Here each participant is paired with a user who had about
the same chance of taking part and about the same history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.sources.storage import cut_lineage

#: How far a pair may differ, as a step on a logarithmic scale: first closely, then what is left more loosely.
STEPS = (0.05, 0.15)
#: Users of one group that are put in order together.
GROUP_ROWS = 100_000


def participation_chance(users: DataFrame, history: Sequence[str]) -> DataFrame:
    """Add ``chance``, the log-odds of ``took_part`` given the ``history`` columns."""
    logs = users.select("*", *(F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(f"_{c}") for c in history),
                        F.col("took_part").cast("double").alias("_label"))
    packed = VectorAssembler(inputCols=[f"_{c}" for c in history], outputCol="_features").transform(logs)
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1e-3, maxIter=50).fit(packed)
    return model.transform(packed).select(*users.columns, vector_to_array("rawPrediction")[1].alias("chance"))


def matched_users(spark: SparkSession, users: DataFrame, history: Sequence[str]) -> DataFrame:
    """Pairs (user_id, matched_user_id) of a participant and a comparable other user, nobody twice.

    ``users``: user_id, took_part and the numbers in ``history``. Users fall
    into groups of about equal chance and history, where participants and
    others are numbered and equal numbers meet. Very large groups are dealt
    into parts by a hash of the id, so none has to be sorted in one task.
    """
    pairs = spark.createDataFrame([], "user_id string, matched_user_id string")
    if users.select("took_part").distinct().count() < 2:
        return pairs
    left = cut_lineage(spark, participation_chance(users, history), "chances")
    for step in STEPS:
        levels = [F.floor(F.col("chance") / (4 * step)), *(F.floor(F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) / step) for c in history)]
        grouped = left.select("user_id", "took_part", "chance", F.xxhash64(*levels).alias("group"))
        parts = grouped.groupBy("group").agg((F.count("*") / GROUP_ROWS + 1).cast("int").alias("parts"))
        dealt = grouped.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("user_id"), "parts"))
        number = F.row_number().over(Window.partitionBy("group", "part", "took_part").orderBy(F.xxhash64("user_id", F.lit(1)), "user_id"))
        numbered = dealt.select("user_id", "took_part", "group", "part", number.alias("number"))
        others = numbered.where("not took_part").select(F.col("user_id").alias("matched_user_id"), "group", "part", "number")
        found = cut_lineage(spark, numbered.where("took_part").join(others, ["group", "part", "number"]).select("user_id", "matched_user_id"), "pairs")
        pairs = pairs.union(found)
        taken = found.select(F.explode(F.array("user_id", "matched_user_id")).alias("user_id"))
        left = left.join(taken, "user_id", "left_anti")
    return pairs


def balance(users: DataFrame, pairs: DataFrame, history: Sequence[str]) -> DataFrame:
    """Per measure of ``history`` the means of matched participants and of their matches, and
    their difference in standard deviations of the participants."""
    def means(side: str) -> DataFrame:
        described = F.array(*(F.struct(F.lit(h).alias("measure"), F.avg(h).cast("double").alias("mean"), F.stddev(h).cast("double").alias("spread"))
                              for h in history))
        return pairs.select(F.col(side).alias("user_id")).join(users, "user_id").agg(described.alias("all")).select(F.inline("all"))

    matches = means("matched_user_id").select("measure", F.col("mean").alias("matched_mean"))
    return means("user_id").join(matches, "measure").select("measure", "mean", "matched_mean", (
        (F.col("mean") - F.col("matched_mean")) / F.nullif(F.col("spread"), F.lit(0.0))).alias("difference"))


def mean_lift(lifts: DataFrame) -> DataFrame:
    """The mean of ``lift`` over all pairs, and the margin that it lies within with 95% certainty."""
    return lifts.agg(F.count("lift").alias("pairs"), F.avg("lift").alias("mean_lift"),
                     (1.96 * F.stddev("lift") / F.sqrt(F.count("lift"))).alias("margin"))
