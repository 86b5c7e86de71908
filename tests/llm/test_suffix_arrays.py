"""Shared passages against a direct search for every window of 50 words."""

import random

from cohortlens.llm.suffix_arrays import shared_passages

SCHEMA = "doc_id long, text string, start string"


def expected(docs):
    """Each shared window with its first place; neighbours with neighbouring first places are one row."""
    where = {}
    for doc_id, text in docs:
        w = (text or "").lower().split()
        for i in range(len(w) - 49):
            where.setdefault(tuple(w[i:i + 50]), []).append((doc_id, i))
    windows = sorted((doc_id, min(places)[0], min(places)[1] - i, i)
                     for places in where.values() if len({d for d, _ in places}) > 1 for doc_id, i in places)
    rows = []
    for doc_id, first_id, shift, i in windows:
        if rows and rows[-1][:3] == [doc_id, first_id, shift] and rows[-1][4] == i + 49:
            rows[-1][4] += 1
        else:
            rows.append([doc_id, first_id, shift, i, i + 50])
    return sorted((doc_id, start, end, first_id, start + shift) for doc_id, first_id, shift, start, end in rows)


def places(found):
    return sorted((r.doc_id, r.start_word, r.end_word, r.first_id, r.first_start) for r in found)


def linked(found):
    """Pairs of documents whose rows name places of one first document that overlap by 50 words."""
    return {(a.doc_id, b.doc_id) for a in found for b in found if a.doc_id < b.doc_id and a.first_id == b.first_id
            and min(a.first_start + a.n_words, b.first_start + b.n_words) - max(a.first_start, b.first_start) >= 50}


def corpus():
    rng = random.Random(8)
    vocabulary = ["a", "the", "der", "été", "42", "漢字", "of", "run", "x", "y"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages, docs = [some(n) for n in (49, 50, 51, 80, 400)], []
    for i in range(120):
        parts = [some(rng.choice([0, 1, 60])), rng.choice(passages), some(rng.choice([1, 30])), rng.choice(passages)[:rng.randint(30, 90)]]
        docs.append((i, " ".join(w for p in parts for w in p)))
    docs += [(1000 + i, docs[i][1].replace("the", "THE")) for i in range(10)]
    docs += [(2000, None), (2001, ""), (2002, "short"), (2003, " ".join(some(30_000)))]
    return docs


def test_passages_match_a_direct_search(spark):
    docs = corpus()
    found = shared_passages(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA).repartition(6)).collect()
    assert places(found) == expected(docs)
    assert all(r.n_words == r.end_word - r.start_word >= 50 for r in found)
    windows = {d: {tuple(w[i:i + 50]) for i in range(len(w) - 49)} for d, t in docs for w in [(t or "").lower().split()]}
    assert linked(found) == {(a, b) for a in windows for b in windows if a < b and windows[a] & windows[b]}


def test_passages_side_by_side_keep_their_own_links(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "xyz")
    docs = [(0, two), (1, three), (2, f"{two} {one}"), (3, f"{three} {one}")]
    found = shared_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert places(found) == [(0, 0, 60, 0, 0), (1, 0, 60, 1, 0), (2, 0, 60, 0, 0), (2, 60, 120, 2, 60), (3, 0, 60, 1, 0), (3, 60, 120, 2, 60)]
    assert linked(found) == {(0, 2), (1, 3), (2, 3)}


def test_a_core_between_many_openings_and_closings(spark):
    rng = random.Random(9)
    some = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    openings, core, closings = [some(12) for _ in range(20)], some(30), [some(12) for _ in range(20)]
    docs = [(i, " ".join(some(20) + rng.choice(openings) + core + rng.choice(closings) + some(20))) for i in range(1500)]
    found = shared_passages(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA).repartition(6)).collect()
    assert places(found) == expected(docs)


def test_odd_ids(spark):
    text = " ".join(map(str, range(60)))
    rows = [(3, text), (3, text), (4, "repeated " * 70)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert shared_passages(frame(rows)).count() == 0
    found = shared_passages(frame([*rows, (None, text)])).collect()
    assert {(r.doc_id, r.start_word, r.end_word, r.first_id, r.first_start) for r in found} == {(3, 0, 60, None, 0), (None, 0, 60, None, 0)}
    assert shared_passages(frame([])).count() == 0
