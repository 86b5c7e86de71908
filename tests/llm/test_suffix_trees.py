"""Removed words against a direct search for every window of 13 words."""

import random
import re

from cohortlens.llm.suffix_trees import without_repeats

SCHEMA = "doc_id long, text string, document string, spans int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(docs):
    first = {}
    for doc_id, text in docs:
        w = words(text)
        for i in range(len(w) - 12):
            key = tuple(w[i:i + 13])
            first[key] = min(first.get(key, doc_id), doc_id)
    rows = []
    for doc_id, text in docs:
        w, gone = words(text), set()
        for i in range(len(w) - 12):
            if first[tuple(w[i:i + 13])] < doc_id:
                gone |= {*range(i, i + 13)}
        rows.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(rows)


def corpus():
    rng = random.Random(6)
    vocabulary = ["a", "The", "the", "été,", "42", "漢字", "x y", "of"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [some(n) for n in (12, 13, 14, 40, 200)]
    docs = []
    for i in range(150):
        parts = [some(rng.choice([0, 1, 12, 50])), rng.choice(passages), some(rng.choice([0, 3, 30])), rng.choice(passages)[3:]]
        docs.append((rng.randrange(-10**6, 10**6), rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    docs += [(5 * 10**6 + i, docs[i][1]) for i in range(20)]
    docs += [(-7 * 10**6, None), (7 * 10**6, ""), (7 * 10**6 + 1, " \n "), (7 * 10**6 + 2, "again " * 50_000), (7 * 10**6 + 3, "again " * 14)]
    return [*{d[0]: d for d in docs}.values()]


def test_removed_words_match_a_direct_search(spark):
    docs = corpus()
    found = without_repeats(spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == expected(docs)


def test_passages_that_differ_in_one_word_stay(spark):
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(5000)]
    docs = []
    for i in range(0, 600, 2):  # a text, and a copy with single words edited
        text = rng.choices(vocabulary, k=200)
        docs += [(i, " ".join(text)), (i + 1, " ".join(rng.choice(vocabulary) if j % 20 == 10 else w for j, w in enumerate(text)))]
    docs += [(1000 + i, f"{word} " * 30) for i, word in enumerate(vocabulary[:600])]
    found = without_repeats(spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == expected(docs)


def test_odd_ids(spark):
    text = " ".join(map(str, range(20)))
    rows = [(None, text), (3, text), (3, text), (4, text + " more")]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_removed) for r in found), key=repr) == [(3, 20), (3, 20), (4, 20), (None, 0)]
    assert without_repeats(spark.createDataFrame(rows[1:3], "doc_id long, text string")).where("n_removed > 0").count() == 0
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
