"""Fingerprint rows against their definition, over id gaps, odd rows and several ranges."""

import hashlib

from cohortlens.llm.fingerprints import fingerprint_stability


def rows():
    texts = ["un deux trois quatre cinq six sept huit " * 4, "a", "", None, "漢字 🙂 é " * 9, "one two three " * 40_000, "b c d"]
    return [(i * i * 7 - 50, t) for i, t in enumerate(texts * 4)]


def test_edits_borrow_from_the_next_document(spark):
    docs = rows()
    found = {r.doc_id: r for r in fingerprint_stability(
        spark, spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, place int")).collect()}
    assert len(found) == len(docs)
    for i, (doc_id, text) in enumerate(docs):
        text, after = text or "", docs[(i + 1) % len(docs)][1] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        r, following = found[doc_id], found[docs[(i + 1) % len(docs)][0]]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_next == 1) == (r.fingerprint == following.fingerprint)
        assert (r.near_edited == 1) == (r.fingerprint == r.edited_fingerprint) and 0 <= r.near_edited <= 1
    by_text = {}
    for doc_id, text in docs:
        assert by_text.setdefault(text or "", found[doc_id].fingerprint) == found[doc_id].fingerprint


def test_single_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    one = fingerprint_stability(spark, spark.createDataFrame([(5, "only one here")], schema)).collect()
    assert len(one) == 1 and one[0].near_next == 1
    repeated = [(None, "x y"), (None, "z"), (1, "same"), (1, "same"), (1, None)]
    assert fingerprint_stability(spark, spark.createDataFrame(repeated, schema)).count() == 5
    assert fingerprint_stability(spark, spark.createDataFrame([], schema)).count() == 0
