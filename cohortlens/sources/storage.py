"""Where jobs put the tables they write.

Outputs, logs and streaming checkpoints go under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach. Each run
takes a fresh sub-folder, so concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job."""
    return f"{shared_dir(spark)}/cohortlens/{name}-{uuid.uuid4().hex}"


def cut_lineage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh run folder and read it back.

    Used before one result feeds several writes, so that the writes neither
    recompute the plan nor depend on executors that may be lost. (A
    ``checkpoint()`` of an uncached plan would compute it twice.)
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_partitioned_append(df: DataFrame, path: str, columns: tuple[str, ...], order_by: str) -> None:
    """Append ``df`` partitioned by ``columns``. Rebalancing gives each
    partition folder few files however many days a batch spans, splits a
    large day over several tasks, and, unlike range partitioning, runs ``df``
    once. Files are sorted so that row groups cover narrow ranges."""
    (df.hint("rebalance", *columns).sortWithinPartitions(*columns, order_by)
     .write.mode("append").partitionBy(*columns).parquet(path))


def ensure_table(spark: SparkSession, path: str, schema, partition_by: tuple[str, ...] = ()) -> None:
    """Create an empty Parquet table at ``path`` unless one exists."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
