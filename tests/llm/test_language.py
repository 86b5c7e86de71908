"""Held-out accuracy on labelled documents, and defined answers for odd rows."""

import os
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.language import document_languages, fit_language_model, identify_language, with_known_language

SCHEMA = "doc_id long, text string, lang string, score string"
EN, DE = "the cat sat on that mat with this hat and then they went home ", "der hund und die katze sind nicht in dem haus oder auf dem dach "


def small(spark):
    rows = [(i, (EN if i % 2 else DE)[i % 17:] * 3, "en" if i % 2 else "de", "x") for i in range(80)]
    rows += [(100, None, "en", "x"), (101, "", "en", "x"), (102, "12345 ... !", "en", "x"), (None, EN, None, "x"),
             (103, DE * 4000, None, "x"), (104, EN, "en", "x"), (104, EN, "en", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder)
    truth = read_corpus(spark, folder, "documents").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out and r.lang]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.97 * len(held)
    assert not any(r.rejected for r in held)


def test_odd_rows(spark):
    documents = small(spark)
    found = identify_language(documents, fit_language_model(documents))
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == documents.count()
    for i in (100, 101, 102):
        assert (rows[i].lang_pred, rows[i].score, rows[i].rejected) == ("und", 0.0, True)
    assert rows[None].lang_pred == "en" and rows[103].lang_pred == "de" and 0 < rows[103].score <= 1


def test_texts_of_a_few_bytes(spark):
    texts = [("abcde"[:n] if n % 2 else "é€"[:n]) for n in range(6)] + ["A."]
    tiny = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)
    model = fit_language_model(small(spark))
    for t in texts:  # alone, so that no longer text shares its slice
        assert model.logits(pa.array([t])).shape == (1, 2)
    for learned in (model, fit_language_model(tiny), fit_language_model(small(spark).union(tiny))):
        found = {r.doc_id: r.lang_pred for r in identify_language(tiny, learned).collect()}
        assert found[0] == "und" and all(lang != "und" for i, lang in found.items() if i)


def test_languages_that_nobody_labelled_are_rejected(spark, data_root):
    documents = read_corpus(spark, os.path.join(data_root, "sf0.01"), "documents")
    texts = ["De kat zat op de mat en ging daarna met de hond naar huis omdat het buiten veel te koud was geworden.",
             "Il gatto dormiva sul tappeto mentre la pioggia cadeva forte e nessuno voleva uscire di casa quella sera.",
             "Kissa istui matolla ja koira nukkui sen vieressä, koska ulkona satoi eikä kukaan halunnut lähteä."]
    others = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert identify_language(others, fit_language_model(documents)).where("not rejected").count() == 0


def test_only_unknown_languages_go(spark):
    documents = small(spark)
    kept = with_known_language(spark, documents)
    assert kept.columns == documents.columns
    assert kept.count() == documents.count() - 3 and kept.where("doc_id = 104").count() == 2


def test_nothing_to_learn_from(spark):
    documents = small(spark)
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert fit_language_model(unlabelled) is None
    assert identify_language(documents, None).where("lang_pred <> 'und' or not rejected").count() == 0
    assert with_known_language(spark, documents.limit(0)).count() == 0
