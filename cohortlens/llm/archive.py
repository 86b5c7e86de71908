"""A content-addressed WARC archive: each payload is stored once.

``payloads`` maps the SHA-256 digest of a payload to its bytes; ``records``
keeps every record's exact header block with the digest of its payload.
Reading joins the two, so a page that was crawled a thousand times costs one
payload and a thousand short headers.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.sources.storage import run_folder


#: What a revisit record says about itself: its payload has the digest of the one it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _no_bytes() -> Column:
    return F.lit("").cast("binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers write it.

    Ten hex digits are 40 bits, which are eight base32 digits.
    """
    hexed = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(hexed, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, captured: datetime | None = None) -> None:
    """Archive ``pages`` (page_id, url, html), ``captured`` then or, by default, now, in ``folder``.

    Of the pages with equal payloads the one with the largest page_id is the
    ``response`` record and the others are ``revisit`` records that refer to
    it. A null html is an empty payload; a page_id may be null (it comes
    before all others) or repeat, and rows that repeat the largest one are all
    responses. Other columns are not archived.
    """
    body = F.coalesce(F.col("html").cast("binary"), _no_bytes())
    rows = pages.select("page_id", "url", body.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    owners = rows.groupBy("sha256").agg(
        F.max("page_id").alias("owner"), F.first(base32_sha1(F.col("payload"))).alias("sha1"),
        F.first(F.octet_length("payload")).alias("size"))
    is_owner = F.col("page_id").eqNullSafe(F.col("owner"))

    owned = owners.select("sha256", F.col("owner").alias("page_id"))
    rows.alias("r").join(
        owned.alias("o"), (F.col("r.sha256") == F.col("o.sha256")) & F.col("r.page_id").eqNullSafe(F.col("o.page_id")),
        "left_semi",
    ).select("sha256", "payload").write.parquet(f"{folder}/payloads")

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_owner, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), _record_uri(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", " "),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(is_owner, "").otherwise(F.concat(
            F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), _record_uri(F.col("owner")))),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(is_owner, F.col("size")).otherwise(0)).cast("string"), F.lit("\r\n\r\n"), http)
    (rows.select("page_id", "url", "sha256").join(owners, "sha256")
     .select("page_id", "sha256", header.alias("header")).write.parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record with its header and its whole payload.

    Payloads are hashed again as they are read; one that no longer has the
    digest it is stored under fails the read. ``payload_digest`` and
    ``payload_bytes`` come from the bytes read, on the payload's side of the
    join, so a reader who needs only these moves no payload.
    """
    intact = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("sha256")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))))
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        intact.alias("sha256"), "payload", base32_sha1(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes")).dropDuplicates(["sha256"])
    header = F.col("header")
    return spark.read.parquet(f"{folder}/records").join(payloads, "sha256").select(
        "page_id", "header", "payload", "payload_digest", "payload_bytes",
        F.regexp_extract(header, "\r\nWARC-Target-URI: ([^\r]*)", 1).alias("url"),
        F.regexp_extract(header, "\r\nWARC-Type: ([a-z]+)", 1).alias("record_type"),
        F.nullif(F.regexp_extract(header, "\r\nWARC-Refers-To: <urn:page:([^>]*)>", 1), F.lit(""))
        .cast("long").alias("refers_to"))


def warc_bytes() -> Column:
    """A read record as it stands in a WARC file; a revisit carries no payload."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(_no_bytes())
    return F.concat(F.col("header").cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe each record."""
    folder = run_folder(spark, "archive")
    write_archive(read_corpus(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
