"""Each stage's decision takes effect and the columns of documents last to the end. All texts are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, scratch):
    rng = random.Random(9)
    syllables = {"en": ["the", "ing", "and", "wh", "th"], "de": ["sch", "ung", "ein", "der", "ich"]}

    def prose(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))

    rows = [(i, prose(lang := rng.choice(["en", "de"]), 80), lang, f"s{i % 3}", 0) for i in range(200)]
    item = prose("en", 20)
    rows += [(300, rows[0][1] + " extra", "en", "s0", 0), (301, "12345 !!!", "en", "s0", 0), (302, None, None, None, None),
             (303, item + " " + prose("en", 40), "en", "s1", 0), (304, "password = hunter22 " + prose("en", 60), "en", "s1", 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, docs = [], spark.read.parquet(f"{scratch}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.columns[:5] == documents.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = {r[0] for r in rows}
    assert everything - kept[0] == {301, 302}
    assert kept[0] - kept[1] == {300} and kept[1] - kept[2] == {303} and kept[2] == kept[3]
    assert kept[4] <= kept[3]
    redacted = spark.read.parquet(f"{scratch}/3").where("doc_id = 304").first()
    assert redacted.text.startswith("[SECRET] ") and redacted.n_chars == len(redacted.text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()} == kept[4]
