"""Sets of products that the same users pay for."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.storage import cut_lineage


def product_sets(spark: SparkSession, usage: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Every set of two or more products that at least ``least_share`` of the users have.

    ``usage``: user_id and sub_domain, the product; rows where either is null
    don't count. Returns products, users, share and lift: how many times as
    often the products occur together as they would if users chose them
    independently.
    """
    baskets = cut_lineage(spark, usage.where("user_id is not null and sub_domain is not null").groupBy("user_id").agg(
        F.collect_set("sub_domain").alias("products")), "baskets")
    total = baskets.count()
    # The miner rounds its bound up, so it gets a slightly lower one and the exact one follows.
    found = FPGrowth(itemsCol="products", minSupport=least_share * (1 - 1e-6)).fit(baskets).freqItemsets
    found = cut_lineage(spark, found.where(F.col("freq") >= F.lit(str(least_share)).cast("decimal(20,10)") * total), "product_sets")
    single = F.map_from_entries(F.collect_list(F.struct(F.col("items")[0], F.col("freq") / total)))
    alone = found.where(F.size("items") == 1).agg(single).scalar()  # an entry per frequent product
    by_chance = F.aggregate("items", F.lit(1.0), lambda p, item: p * F.element_at("alone", item))
    return found.where(F.size("items") > 1).withColumn("alone", alone).select(F.array_sort("items").alias("products"), F.col("freq").alias("users"), (F.col("freq") / total).alias("share"),
                       (F.col("freq") / total / by_chance).alias("lift"))
