"""Landed copies of database tables that follow new extracts row by row.

The first extract of a table is landed whole, in order of its key. For every
range of keys a digest of its rows is kept. A later extract is first reduced to
digests too: ranges whose digests agree hold the same rows, so only the others
are compared row by row, and only rows that differ are written. Reading puts the
latest version of each row in the place of earlier ones.

A run that stops halfway leaves the digests of the ranges it was at as they
were, so that the next one compares these ranges again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.storage import cut_lineage, ensure_table


CHANGE = T.StructType([T.StructField("change", T.StringType()), T.StructField("batch", T.IntegerType())])


def in_key_order(rows: DataFrame, key: str) -> DataFrame:
    """Rows dealt out by ranges of ``key`` and sorted, so that each file covers a range of its own."""
    return rows.repartitionByRange(F.col(key)).sortWithinPartitions(key)


@dataclass(frozen=True)
class LandedTable:
    """A landed table at ``path`` with a unique, filled ``key``.

    Integer keys are compared in ranges of ``keys_per_range``; text keys by all
    but their last ``varying`` characters.
    """

    path: str
    schema: T.StructType
    key: str
    keys_per_range: int = 50_000
    varying: int = 4

    def _range(self) -> Column:
        if isinstance(self.schema[self.key].dataType, T.StringType):
            return F.expr(f"left({self.key}, length({self.key}) - {self.varying})")
        return F.floor(F.col(self.key) / self.keys_per_range).cast("string")

    def _digests(self, rows: DataFrame) -> DataFrame:
        """Per range of keys its bounds, its number of rows, and their combined hashes, which no order changes."""
        values = [value for c in self.schema.names for value in (F.isnull(c), c)]
        hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *values)).alias(f"hash_{seed}") for seed in (0, 1)]
        return rows.groupBy(self._range().alias("range")).agg(
            F.struct(F.count("*").alias("rows"), *hashes, F.min(self.key).alias("low"), F.max(self.key).alias("high")).alias("digest"))

    def _stored(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        ensure_table(spark, f"{self.path}/{name}", schema)
        return spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _changes(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark, "changes", T.StructType([*self.schema, *CHANGE]))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as the last landed extract had it."""
        changes = self._changes(spark)
        latest = changes.groupBy(self.key).agg(F.max_by(F.struct(*changes.columns), "batch").alias("row")).select("row.*")
        untouched = self._stored(spark, "first", self.schema).join(changes, self.key, "left_anti")
        return untouched.unionByName(latest.where("change <> 'deleted'").drop(*CHANGE.names))

    def land(self, extract: DataFrame) -> DataFrame:
        """Bring the table up to date with ``extract``, which holds all rows of the source.

        Returns the rows that this wrote beside the first extract: those that
        differ, as they are now or, if deleted, as they were last, with
        ``change``: 'new', 'changed' or 'deleted'.
        """
        spark = extract.sparkSession
        extract = extract.select(*(F.col(f.name).cast(f.dataType) for f in self.schema))
        digests = self._digests(extract)
        saved = T.StructType([*digests.schema, CHANGE["batch"]])
        if self._stored(spark, "digests", saved).isEmpty():
            new = self._stored(spark, "first", self.schema).isEmpty()
            if new:
                in_key_order(extract, self.key).write.mode("append").parquet(f"{self.path}/first")
            first = self._digests(self._stored(spark, "first", self.schema))
            first.withColumn("batch", F.lit(0)).write.mode("append").parquet(f"{self.path}/digests")
            if new:  # The copy is the extract, so there is nothing to compare.
                return extract.limit(0).withColumn("change", F.lit(None).cast("string"))

        digests = cut_lineage(spark, digests, "digests")
        known = self._stored(spark, "digests", saved)
        # Changes of a run that stopped have a number too, and no digests yet.
        batch = known.select("batch").union(self._changes(spark).select("batch")).agg(F.coalesce(F.max("batch"), F.lit(0)) + 1).first()[0]
        known = known.groupBy("range").agg(F.max_by("digest", "batch").alias("then"))
        moved = cut_lineage(spark, digests.join(known, "range", "full").where(
            "not digest <=> then and (digest is not null or then.rows > 0)"), "ranges")
        low, high = moved.agg(F.min(F.least("digest.low", "then.low")), F.max(F.greatest("digest.high", "then.high"))).first()

        def compared(rows: DataFrame, name: str) -> DataFrame:
            # The bounds reach the scan, whose files are in key order; the join then picks the single ranges.
            near = rows.where(F.col(self.key).between(low, high)).withColumn("range", self._range())
            return near.join(moved, "range", "left_semi").select(self.key, F.struct(*self.schema.names).alias(name))

        change = F.when(F.col("was").isNull(), "new").when(F.col("row").isNull(), "deleted").otherwise("changed")
        different = compared(self.read(spark), "was").join(compared(extract, "row"), self.key, "full").where("not was <=> row")
        written = different.select(F.coalesce("row", "was").alias("row"), change.alias("change")).select("row.*", "change", F.lit(batch).alias("batch"))
        # Rebalancing gives few files, and unlike ranges of keys it compares the rows only once.
        written.hint("rebalance").sortWithinPartitions(self.key).write.mode("append").parquet(f"{self.path}/changes")
        # A range that lost all its rows is remembered by a count of 0.
        gone = F.struct(F.lit(0).cast("long").alias("rows"), *(F.lit(None).cast(f.dataType).alias(f.name) for f in digests.schema["digest"].dataType[1:]))
        moved.select("range", F.coalesce("digest", gone).alias("digest"), F.lit(batch).alias("batch")).write.mode("append").parquet(f"{self.path}/digests")
        return self._changes(spark).where(F.col("batch") == batch).drop("batch")
