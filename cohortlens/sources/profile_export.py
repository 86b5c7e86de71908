"""The analytics profile export: JSON lines, one profile per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.schemas import USER_PROFILES

CORRUPT = "_corrupt_record"


def read_profile_export(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the export with the declared schema.

    Returns ``(profiles, rejects)``: records that parse, and the others as
    ``raw_record``, the line as the file has it, and ``reason``:
    ``unreadable`` (not JSON), ``wrong_type`` (a value that the schema
    does not allow) or ``no_id`` (the never-null ``distinct_id`` is missing).
    """
    schema = T.StructType(USER_PROFILES.fields + [T.StructField(CORRUPT, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    lines = (spark.read.text(path).where(F.trim("value") != "")
             .withColumn("profile", F.from_json("value", schema, options)))
    damaged = F.col("profile").isNull() | F.col(f"profile.{CORRUPT}").isNotNull()
    reason = (F.when(damaged & F.try_parse_json("value").isNull(), "unreadable").when(damaged, "wrong_type")
              .when(F.col("profile.distinct_id").isNull(), "no_id"))
    judged = lines.withColumn("reason", reason)
    profiles = judged.where("reason is null").select("profile.*").drop(CORRUPT)
    return profiles, judged.where("reason is not null").select(F.col("value").alias("raw_record"), "reason")


def write_profile_export(profiles: DataFrame, path: str) -> None:
    """Write profiles as JSON lines (used to stage exports and in tests)."""
    profiles.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
