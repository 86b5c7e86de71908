"""Land operational database tables through JDBC, in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    """MIN and MAX of the key, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return 0, 0
    return int(row["lo"]), int(row["hi"])


def key_ranges(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    """Cut the values of a text ``key`` into at most ``ranges`` balanced ranges.

    Range partitioning deals the rows into eight slices per range, with equal keys
    together. Neighbouring slices are then joined until a range has its
    share. Returns range_no, lower_key, upper_key (exclusive) and row_count;
    null bounds are open, and null keys belong to the first range.
    """
    slices = 8 * ranges
    dealt = rows.select(F.col(key).alias("key")).repartitionByRange(slices, F.col("key").asc_nulls_first())
    # One row per slice: small, whatever the table's size.
    counts = (dealt.groupBy(F.spark_partition_id().alias("slice"))
              .agg(F.min("key").alias("lower_key"), F.count("*").alias("n")))
    ordered = Window.orderBy("slice")
    before = F.coalesce(F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.floor(before * ranges / total)
    # A slice of null keys alone has no lower key to start a range with, nor has the one after it.
    keyless = F.col("lower_key").isNull() | F.lag("lower_key").over(ordered).isNull()
    merged = (counts.select("*", F.when(keyless, 0).otherwise(share).alias("range"))
              .groupBy("range").agg(F.min("lower_key").alias("lower_key"), F.sum("n").alias("row_count")))
    by_range = Window.orderBy("range")
    number = F.row_number().over(by_range)
    return merged.select(number.alias("range_no"), F.when(number > 1, F.col("lower_key")).alias("lower_key"),
                         F.lead("lower_key").over(by_range).alias("upper_key"), "row_count")


def range_predicates(ranges: DataFrame, key: str) -> list[str]:
    """A WHERE clause per range of ``key_ranges``; together they select every row once."""
    def text(value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    clauses = []
    for r in sorted(ranges.collect(), key=lambda r: r["range_no"]):
        lower = [f"{key} >= {text(r['lower_key'])}"] if r["lower_key"] is not None else []
        upper = [f"{key} < {text(r['upper_key'])}"] if r["upper_key"] is not None else []
        clause = " AND ".join(lower + upper)
        clauses.append(clause if lower else f"({clause}) OR {key} IS NULL" if clause else "1 = 1")
    return clauses


def read_jdbc_text_ranges(spark: SparkSession, url: str, table: str, schema: T.StructType, predicates: list[str],
                          properties: dict | None = None) -> DataFrame:
    """Read ``table`` as one query per predicate, for tables whose key is
    text. The ranges come from the last landed copy (``key_ranges``); keys
    that are new since then fall into one of them too. The database must
    compare the key byte by byte."""
    df = spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, key: str, schema: T.StructType,
                     num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel range queries on a
    numeric ``key`` and cast to the declared schema.

    Spark's JDBC source turns the bounds into one ``WHERE key >= a AND key <
    b`` query per partition (the first and last ranges are open, so rows
    outside the bounds are still read). A failed range fails its task, which
    Spark retries and then fails the job; no range is silently dropped.
    """
    properties = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, properties)
    df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, num_partitions), properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
