"""Round trips through CSV, JSON and the partitioned report tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import handmade as H
from cohortlens.plans import report_jobs
from cohortlens.sources import schemas
from cohortlens.sources.profile_export import read_profile_export, write_profile_export
from cohortlens.sources.report_tables import read_report, report_path
from cohortlens.sources.segment_files import read_segment_csv, segment_ids_from_csv, write_segment_csv
from cohortlens.sources.threshold_files import read_thresholds_csv, write_thresholds_csv


def test_segment_csv_keeps_ids_byte_for_byte(spark, scratch):
    # Made-up ids: spaces, lost leading zeros, quotes, commas and an empty id.
    ids = ["001000000123", " 001000000123 ", "1000000123", 'a"b', "x,y", "", "000000000007"]
    rows = spark.createDataFrame(list(enumerate(ids)), schemas.SAVED_SEGMENT)
    write_segment_csv(rows, f"{scratch}/seg")
    back = sorted(tuple(r) for r in read_segment_csv(spark, f"{scratch}/seg").collect())
    assert back == sorted(enumerate(ids))
    write_segment_csv(rows, f"{scratch}/seg")
    assert read_segment_csv(spark, f"{scratch}/seg").count() == len(ids)


def test_segment_csv_with_unnamed_index_header(spark, scratch):
    path = f"{scratch}/legacy.csv"
    with open(path, "w") as fh:
        fh.write(",$distinct_id\n0,u1\n1,u1\n2,u3\n3,u7\n4,nobody\n")
    ids = sorted(r.user_id for r in segment_ids_from_csv(spark, path, check_header=False).collect())
    assert ids == ["nobody", "u1", "u3", "u7"]


def test_thresholds_csv_round_trip_and_rejects(spark, scratch):
    limits = spark.createDataFrame([("FirstHalf", 10, "GMV", Decimal("40.00")), ("SecondHalf", 0, "Credits", Decimal("-1.5"))],
                                   "HalfOfMonth string, Hour int, Metric string, Threshold decimal(28,2)")
    write_thresholds_csv(limits, f"{scratch}/t")
    write_thresholds_csv(limits, f"{scratch}/t")
    back = sorted(tuple(r) for r in read_thresholds_csv(spark, f"{scratch}/t").collect())
    assert back == [("FirstHalf", 10, "GMV", Decimal("40.00")), ("SecondHalf", 0, "Credits", Decimal("-1.50"))]
    with open(f"{scratch}/bad_header.csv", "w") as fh:
        fh.write("Half,Hour,Metric,Threshold\nFirstHalf,10,GMV,1.00\n")
    with pytest.raises(Exception):
        read_thresholds_csv(spark, f"{scratch}/bad_header.csv").collect()
    with open(f"{scratch}/bad_type.csv", "w") as fh:
        fh.write("HalfOfMonth,Hour,Metric,Threshold\nFirstHalf,ten,GMV,1.00\n")
    with pytest.raises(Exception):
        read_thresholds_csv(spark, f"{scratch}/bad_type.csv").collect()


def test_profile_export_sets_aside_bad_records(spark, scratch):
    profiles = spark.createDataFrame(
        [("001", {"SdkMerchant": "main", "$city": "Mirefield"}, [510003, 510003], H.ts("2019-01-01 10:00:00")),
         ("anon-1", {"$os": "ios"}, None, None)], schemas.USER_PROFILES)
    write_profile_export(profiles, f"{scratch}/export")
    with open(f"{scratch}/export/broken.json", "w") as fh:
        fh.write('{"distinct_id": "002", "properties": \n')  # made-up truncated record
    good, bad = read_profile_export(spark, f"{scratch}/export")
    assert sorted(r.distinct_id for r in good.collect()) == ["001", "anon-1"]
    assert [r.raw_record for r in bad.collect()] == ['{"distinct_id": "002", "properties": ']
    row = good.where(F.col("distinct_id") == "001").first()
    assert row.cohort_ids == [510003, 510003] and row.last_seen == H.ts("2019-01-01 10:00:00")


def test_report_tables_rerun_replaces_only_their_run(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    first = report_jobs.first_order_report(spark, tables, date(2019, 3, 1), out_root=scratch)
    report_jobs.first_order_report(spark, tables, date(2019, 4, 1), out_root=scratch)
    report_jobs.first_order_report(spark, tables, date(2019, 3, 1), out_root=scratch)
    back = read_report(spark, scratch, date(2019, 3, 1), "FirstOrder", "None").drop("as_of")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
    wide = spark.read.parquet(report_path(scratch, "GMV", date(2019, 4, 1), "FirstOrder", "None"))
    assert wide.columns[:2] == ["FirstOrder", "UserCount"]
    offsets = [int(c) for c in wide.columns[2:]]
    assert offsets == sorted(offsets)
    labels = [r.FirstOrder for r in wide.collect()]
    assert labels == sorted(labels, key=lambda s: datetime.strptime(s, "%B-%Y"))


def test_unknown_anchor_or_segment_fails():
    with pytest.raises(ValueError):
        report_jobs.check_combinations([("FirstOrder", "everyone")])
    with pytest.raises(ValueError):
        report_jobs.check_combinations([("LastOrder", "None")])
