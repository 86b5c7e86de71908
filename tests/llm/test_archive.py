"""Archived pages come back byte for byte, and records follow the payload rule."""

import base64
import hashlib
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortlens.llm.archive import read_archive, warc_bytes, write_archive

SCHEMA = "page_id long, url string, html string, header string"
ROWS = [(1, "http://a/1", "same", "x"), (2, "http://a/2", "same", None), (3, None, "déjà vu\r\n", "x"),
        (4, "http://a/4", None, "x"), (5, "http://a/5", "", "x"), (6, "http://a/6", "z" * 300_000, "x"),
        (None, "http://a/7", "same", "x"), (8, "http://a/8", "twice", "x"), (8, "http://a/8", "twice", "x")]


def archived(spark, scratch, rows):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    write_archive(spark.createDataFrame(rows, SCHEMA), folder)
    return folder


def test_round_trip(spark, scratch):
    records = read_archive(spark, archived(spark, scratch, ROWS)).withColumn("warc", warc_bytes()).collect()
    assert len(records) == len(ROWS)
    texts = {(i, html or "") for i, _, html, _ in ROWS}
    assert {(r.page_id, bytes(r.payload).decode()) for r in records} == texts
    for r in records:
        payload = bytes(r.payload)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (payload in bytes(r.warc)) if r.record_type == "response" else bytes(r.warc).endswith(b"\r\n\r\n\r\n\r\n")
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in records}
    assert kinds == {1: ("revisit", 2), 2: ("response", None), None: ("revisit", 2), 3: ("response", None),
                     4: ("revisit", 5), 5: ("response", None), 6: ("response", None), 8: ("response", None)}


def test_records_have_the_headers_that_the_format_requires(spark, scratch):
    write_archive(spark.createDataFrame(ROWS, SCHEMA), f"{scratch}/dated", datetime(2019, 2, 3, 4, 5, 6, tzinfo=timezone(timedelta(hours=1))))
    for r in read_archive(spark, f"{scratch}/dated").collect():
        names = dict(line.split(": ", 1) for line in r.header.split("\r\n\r\n")[0].split("\r\n")[1:])
        assert names.keys() >= {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"} and names["WARC-Date"] == "2019-02-03T03:05:06Z"
        assert ("WARC-Profile" in names) == ("WARC-Refers-To" in names) == (r.record_type == "revisit")


def test_each_payload_is_stored_once(spark, scratch):
    folder = archived(spark, scratch, ROWS[:5])
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_damaged_payload_fails_the_read(spark, scratch):
    folder = archived(spark, scratch, ROWS[:3])
    damaged = spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.lit("other").cast("binary"))
    damaged.write.parquet(f"{scratch}/damaged/payloads")
    spark.read.parquet(f"{folder}/records").write.parquet(f"{scratch}/damaged/records")
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, f"{scratch}/damaged").collect()


def test_no_pages(spark, scratch):
    assert read_archive(spark, archived(spark, scratch, [])).count() == 0
