"""Shared passages against a direct search for every window of every item."""

import hashlib
import random
import re

from cohortlens.llm.decontamination import contamination, document_contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(13, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(doc) - size + 1) if w else ():
            if tuple(doc[i:i + size]) in windows:
                hit |= {*range(i, i + size)}
                found |= {str(item_id)} - {"None"}
    return len(doc), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(doc)


def corpus():
    rng = random.Random(5)
    vocabulary = ["a", "the", "Été", "run", "42", "漢字", "of", "x1"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([13, 14, 30, 60, 5, 3, 1, 12, 0, 25])]
    items += [(10, None), (11, items[2][1]), (None, some(20)), (3, items[3][1]), (12, "...")]
    docs = []
    for i in range(120):
        item = words(rng.choice(items)[1])
        cut = rng.randrange(len(item)) if item else 0
        docs.append((i, some(rng.choice([0, 3, 40, 200])) + " -- " + ", ".join(item[cut:cut + rng.randint(1, 40)]).upper()
                     + ". " + some(rng.choice([0, 5, 300]))))
    docs += [(200, None), (201, ""), (202, "... !"), (None, items[3][1]), (203, "a " * 150_000 + items[3][1]),
             (204, items[0][1]), (204, items[0][1]), (204, "other words altogether")]
    return docs, items


def frames(spark):
    docs, items = corpus()
    return (spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, item_id string, n_words int"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_hits_match_a_direct_search(spark):
    docs, items = corpus()
    found = contamination(spark, *frames(spark)).collect()
    wanted = sorted([(i, *expected(t, items)) for i, t in {*docs}], key=repr)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in found], key=repr) == wanted


def test_clean_rows_stay_as_they_are(spark):
    docs, items = corpus()
    before = frames(spark)[0]
    after = without_contaminated(spark, *frames(spark))
    assert after.columns == before.columns
    assert sorted(((r.doc_id, r.text) for r in after.collect()), key=repr) == sorted(
        (d for d in docs if not expected(d[1], items)[3]), key=repr)


def test_query_digest_and_empty_tables(spark, scratch):
    docs, items = frames(spark)
    docs.where("doc_id = 203").write.parquet(f"{scratch}/documents.parquet")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    row = document_contamination(spark, scratch).first()
    ids = expected(docs.where("doc_id = 203").first().text, corpus()[1])[2]
    assert row.n_items == len(ids) and row.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert contamination(spark, docs.limit(0), items).count() == 0
    assert contamination(spark, docs, items.limit(0)).where("n_hit > 0 or contaminated").count() == 0
