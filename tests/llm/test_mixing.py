"""Raked weights reach all three targets; drawn copies follow the weights."""

import random

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.mixing import MARGINS, describe, fitted_cells, mixed_documents, mixing_weights, target_report

SCHEMA = "doc_id long, text string, lang string, source string, weight string"


def documents(spark):
    rng = random.Random(4)
    rows = []
    for i in range(4000):
        source = "hot" if i % 3 == 0 else f"s{i % 5}"
        text = rng.choice(["plain words ", "a | b | c | d | ", "under a licence "]) * rng.randint(1, 30)
        rows.append((i, text, rng.choices(["en", "de", None], [8, 2, 1])[0], source, "clash"))
    rows += [(9001, None, "en", "hot", "x"), (9002, "", None, None, "x"), (None, "no id here", "en", "hot", "x"),
             (9003, "long " * 100_000, "fi", "solo", "x"), (9004, "twice here", "en", "hot", "x"), (9004, "twice here", "en", "hot", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_margins_reach_their_targets(spark):
    rows = mixing_weights(spark, describe(documents(spark).where("not source <=> 'solo'"))).cache()
    assert rows.count() == 4005
    for margin in MARGINS:
        sums = [(r.own, r.mixed) for r in rows.where("tokens > 0").groupBy(margin).agg(
            F.sum("tokens").alias("own"), F.sum(F.col("tokens") * F.col("weight")).alias("mixed")).collect()]
        ratios = [mixed / own ** 0.5 for own, mixed in sums]
        assert max(ratios) == pytest.approx(min(ratios), rel=0.02)
    drawn, wanted = rows.agg(F.sum(F.col("tokens") * F.col("copies")), F.sum(F.col("tokens") * F.col("weight"))).first()
    assert drawn == pytest.approx(wanted, rel=0.05)
    assert rows.where("abs(copies - weight) >= 1").count() == 0


def test_given_targets(spark):
    rows = describe(documents(spark).where("not source <=> 'solo'"))
    targets = spark.createDataFrame([("source", "hot", 0.1), ("lang", None, 0.3), ("lang", "de", 0.3), ("lang", "en", 0.3), ("topic", "absent", 0.9)],
                                    "margin string, value string, share double")
    cells = fitted_cells(spark, rows, targets)
    report = {(r.margin, r.value): r for r in target_report(cells).collect()}
    assert not any(r.missed for r in report.values())
    assert report["source", "hot"].reached_share == pytest.approx(0.1, abs=2e-3)
    assert [report["lang", v].target_share for v in (None, "de", "en")] == pytest.approx([1 / 3] * 3)
    assert sum(r.target_share for r in report.values()) == pytest.approx(3)
    mixed = mixing_weights(spark, rows, cells).where("tokens > 0")
    hot, total = mixed.agg(F.sum(F.when(F.col("source") == "hot", F.col("tokens") * F.col("weight"))), F.sum(F.col("tokens") * F.col("weight"))).first()
    assert hot / total == pytest.approx(0.1, abs=2e-3)


def test_contradicting_targets_are_reported(spark):
    rows = describe(spark.createDataFrame([(1, "a b", "fi", "solo"), (2, "a b", "en", "web")], "doc_id long, text string, lang string, source string"))
    targets = spark.createDataFrame([("source", "solo", 0.9), ("lang", "fi", 0.2)], "margin string, value string, share double")
    missed = {(r.margin, r.value) for r in target_report(fitted_cells(spark, rows, targets)).where("missed").collect()}
    assert missed and missed <= {("source", "solo"), ("source", "web"), ("lang", "fi"), ("lang", "en")}


def test_odd_rows(spark):
    found = {r.doc_id: r for r in mixing_weights(spark, describe(documents(spark))).where("doc_id > 9000 or doc_id is null").collect()}
    assert found[9001].weight == found[9002].weight == 1 and found[9001].tokens == 0 and found[9001].topic is None
    assert found[9003].tokens == 100_000 and found[None].weight > 0
    mixed = mixed_documents(spark, documents(spark))
    assert mixed.where("weight in ('clash', 'x')").count() == mixed.count()
    assert mixed.columns == [*SCHEMA.replace(" string", "").replace(" long", "").split(", "), "copies"]
    assert mixed_documents(spark, documents(spark).limit(0)).count() == 0
