"""Landed copies that follow new extracts. All rows are made up for the tests."""

import random
from datetime import datetime

import pytest

from cohortlens.sources.landing import LandedTable
from cohortlens.sources.schemas import APP_USERS, ORDER_LOG


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def differences(before, after):
    old, new = ({r[0]: r for r in side} for side in (before, after))
    return sorted([(*new[k], "new") for k in new.keys() - old.keys()] + [(*old[k], "deleted") for k in old.keys() - new.keys()]
                  + [(*new[k], "changed") for k in new.keys() & old.keys() if new[k] != old[k]], key=repr)


def extracts(rng, key):
    """Five extracts; each changes, drops and adds some rows of the one before, and the fourth changes nothing."""
    at = [None, datetime(2019, 1, 1), datetime(2019, 1, 2)]
    row = lambda k: (key(k), rng.choice(at), rng.choice(["a", "A", None]), rng.choice([True, False, None]))
    found = {k: row(k) for k in rng.sample(range(5000), 300)}
    for i in range(5):
        if i != 3:
            for k in rng.sample(sorted(found), 20):
                found[k] = row(k)
            for k in rng.sample(sorted(found), 15):
                del found[k]
            found |= {k: row(k) for k in rng.sample(range(5000), 10)}
        yield [*found.values()]
    yield []


def test_each_extract_lands_only_what_differs(spark, scratch):
    table, before = LandedTable(scratch, APP_USERS, "user_id", varying=2), None
    for after in extracts(random.Random(1), lambda k: f"{k:06d}"):
        written = table.land(spark.createDataFrame(after, APP_USERS))
        assert rows(written) == (differences(before, after) if before else [])
        assert rows(table.read(spark)) == sorted(after, key=repr)
        before = after
    assert table.land(spark.createDataFrame([(None,) * 4], APP_USERS).limit(0)).count() == 0


def test_a_landing_that_stopped_halfway_is_made_up_for(spark, scratch):
    first = [(i, f"u{i}", None, "ok", "d", "s") for i in range(100)]
    later = [(i, f"u{i}", None, "failed" if i % 10 == 0 else "ok", "d", "s") for i in range(5, 110)]
    table = LandedTable(scratch, ORDER_LOG, "order_id", keys_per_range=20)
    table.land(spark.createDataFrame(first, ORDER_LOG))
    saved = spark.read.parquet(f"{scratch}/digests").collect()
    table.land(spark.createDataFrame(later, ORDER_LOG))
    # The digests of that landing are lost, its rows are not.
    stopped = LandedTable(f"{scratch}/copy", ORDER_LOG, "order_id", keys_per_range=20)
    for name in ("first", "changes"):
        spark.read.parquet(f"{scratch}/{name}").write.parquet(f"{stopped.path}/{name}")
    schema = spark.read.parquet(f"{scratch}/digests").schema
    spark.createDataFrame(saved, schema).write.parquet(f"{stopped.path}/digests")
    again = [(*o[:3], "failed again" if o[0] == 10 else o[3], *o[4:]) for o in later]
    assert rows(stopped.land(spark.createDataFrame(again, ORDER_LOG))) == differences(later, again)
    assert rows(stopped.read(spark)) == sorted(again, key=repr)


@pytest.mark.parametrize("changed", [[3], [3, 70]])
def test_ranges_without_a_change_are_not_compared(spark, scratch, changed):
    orders = [(i, f"u{i}", None, "ok", "d", "s") for i in range(100)]
    table = LandedTable(scratch, ORDER_LOG, "order_id", keys_per_range=10)
    table.land(spark.createDataFrame(orders, ORDER_LOG))
    table.land(spark.createDataFrame([(*o[:3], "failed", *o[4:]) if o[0] in changed else o for o in orders], ORDER_LOG))
    later = spark.read.parquet(f"{scratch}/digests").where("batch = 1")
    assert sorted(int(r["range"]) for r in later.collect()) == [k // 10 for k in changed]


def test_each_landing_reads_the_extract_twice(spark, scratch):
    """Once to deal out its rows by key or to find the ranges that differ, once to write or to compare them."""
    reads = spark.sparkContext.accumulator(0)

    def extract(statuses):
        def counted(row):
            reads.add(1)
            return row

        orders = [(i, f"u{i}", None, status, "d", "s") for i, status in enumerate(statuses)]
        return spark.createDataFrame(spark.sparkContext.parallelize(orders, 2).map(counted), ORDER_LOG)

    table, before = LandedTable(scratch, ORDER_LOG, "order_id", keys_per_range=20), 0
    for statuses, changes in ((["ok"] * 100, 0), (["ok"] * 90 + ["failed"] * 10, 10), (["ok"] * 90 + ["failed"] * 10, 0)):
        assert table.land(extract(statuses)).count() == changes
        assert reads.value - before <= 200
        before = reads.value


def test_rows_whose_key_comes_twice_are_landed_as_they_are(spark, scratch):
    order = lambda i, status: (i, f"u{i}", None, status, "d", "s")
    table = LandedTable(scratch, ORDER_LOG, "order_id", keys_per_range=20)
    twice = [order(1, "ok"), order(1, "ok"), order(2, None)]
    assert rows(table.land(spark.createDataFrame(twice, ORDER_LOG))) == []
    assert rows(table.read(spark)) == sorted(twice, key=repr)
    assert rows(table.land(spark.createDataFrame([order(1, "new"), order(2, None)], ORDER_LOG))) == [(*order(1, "new"), "changed")] * 2
    assert rows(table.read(spark)) == sorted([order(1, "new"), order(2, None)], key=repr)
