"""Credential search against a plain Python search. All credentials here are made up for the test."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.llm.secrets import candidate_spans, document_secrets, find_secrets, redact_secrets

SCHEMA = "doc_id long, text string, source string, n_chars long, leaks string"
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2


def expected(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


PIECES = st.sampled_from(["Token", "api_key", "APIKEY", "=", ": ", '"', "é漢", "AKIA", KEY, HEX, "ab12", "x" * 6, " ", "\n", "🙂"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=14).map("".join), min_size=1, max_size=20))
def test_places_match_a_plain_search(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", candidate_spans(F.col("text")).alias("s")).collect()
    for r in rows:
        assert [tuple(s)[:4] for s in r.s if s.kind != "key"] == expected(r.text)


def documents(spark):
    rows = [(1, f'é token = "{HEX}" end', "a", 1), (2, f"secret: hunter22 {KEY}", "a", 1), (3, None, "a", 0),
            (4, "", None, 0), (5, "plain text", "b", 10), (None, f"{KEY}", "b", 20), (7, f"see {KEY}", "c", 1),
            (7, f"see {KEY}", "c", 1), (8, "x " * 200_000 + f"token={HEX}", "a", 1), (9, "Zz9" * 9, "a", 27)]
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


def test_spread_tells_examples_from_live_keys(spark):
    live = {(r.doc_id, s.kind): s.live for r in find_secrets(spark, documents(spark)).collect() for s in r.secrets}
    assert live[2, "access"] is live[7, "access"] is live[None, "access"] is False  # at three owners
    assert live[1, "hex"] and live[2, "assign"] and live[9, "key"]


def test_a_key_all_over_one_owner_is_live(spark):
    rows = [(i, f"page {i}, footer {KEY}", "a", 1, "one" if i < 30 else "two") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert all(s.live for r in find_secrets(spark, docs).collect() for s in r.secrets)
    assert redact_secrets(spark, docs).where(F.col("text").contains(KEY)).count() == 0
    assert all(s.live for r in find_secrets(spark, docs, repository="leaks").collect() for s in r.secrets)
    assert not any(s.live for r in find_secrets(spark, docs, repository="text").collect() for s in r.secrets)


def test_redaction_keeps_rows_and_examples(spark):
    before = documents(spark)
    after = redact_secrets(spark, before)
    assert after.columns == before.columns and after.count() == before.count()
    texts = {r.doc_id: r for r in after.collect()}
    assert texts[1].text == 'é [SECRET]" end' and texts[1].n_chars == len(texts[1].text)
    assert texts[2].text == f"[SECRET] {KEY}" and texts[7].text == f"see {KEY}"
    assert texts[3].text is None and texts[4].text == "" and texts[5].text == "plain text"
    assert texts[8].text == "x " * 200_000 + "[SECRET]"


def test_many_keys_in_one_text(spark):
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(20_000)]
    gaps = ["\ufeff", " é🙂 ", "\n", " and "]
    text = "".join(gaps[i % 4] + key for i, key in enumerate(keys)) + " end"
    docs = spark.createDataFrame([(1, text, "a", len(text), ""), (2, "\ufeff" + HEX, "a", 33, "")], SCHEMA)
    assert [tuple(s)[:4] for s in docs.where("doc_id = 1").select(candidate_spans(F.col("text")).alias("s")).first().s] == expected(text)
    found = {r.doc_id: r.text for r in redact_secrets(spark, docs).collect()}
    assert found == {1: re.sub("[0-9a-f]{32}", "[SECRET]", text), 2: "\ufeff[SECRET]"}


def test_query_columns(spark, scratch):
    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    rows = document_secrets(spark, scratch).collect()
    assert len(rows) == 9
    texts = {r.doc_id: r.text for r in documents(spark).collect()}
    for r in rows:
        base = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(listed(base).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in base) for k in range(3))
        assert r.spans == ("key:0:27" if r.doc_id == 9 else listed(base))


def test_no_documents(spark):
    assert find_secrets(spark, documents(spark).limit(0)).count() == 0
