"""Dart and permutation signatures estimate similarity; classes match a direct comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import similarity
from cohortlens.llm.darts import dart_signatures, near_duplicates, throw_darts, without_near_duplicates
from cohortlens.llm.fingerprints import signatures, similar_documents
from cohortlens.llm.similarity import connected_components, jaccard

VOCABULARY = [f"w{i}" for i in range(500)]


def sentence(rng, n):
    return [rng.choice(VOCABULARY) for _ in range(n)]


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


def runs(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))}


def test_darts_agree_as_often_as_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 2 ** 63, 400).astype(np.uint64)
    a, b = rng.uniform(0, 5, 400), rng.uniform(0, 5, 400)
    b[:200] = a[:200]
    found = throw_darts(np.concatenate([elements, elements]), np.concatenate([a, b]), np.array([400, 400]), 4000)
    assert (found != 0).all()
    assert (found[0] == found[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


@pytest.mark.parametrize("sign", [signatures, dart_signatures, lambda t: dart_signatures(t, repeats_count=True)])
def test_signatures_estimate_similarity(sign):
    rng = random.Random(2)
    base = [sentence(rng, 300) for _ in range(60)]
    left = pa.array([" ".join(w) for w in base])
    right = pa.array([" ".join(changed(rng, w, i // 3)) for i, w in enumerate(base)])
    error = (sign(left) == sign(right)).mean(axis=1) - jaccard(left, right, 5)
    assert abs(error).max() < 0.2 and abs(error.mean()) < 0.03


def test_jaccard_counts_runs():
    left, right = pa.array(["a b c d e f", "a", None, "x y", "a b " * 9]), pa.array(["a b c d e g", "a", "", "y x", "a b " * 9])
    assert jaccard(left, right, 5).tolist() == [1 / 3, 1, 0, 0, 1]


def corpus():
    rng, rows = random.Random(3), []
    for group in range(25):
        base = sentence(rng, rng.choice([3, 60, 250]))
        for _ in range(rng.choice([1, 2, 3, 12])):
            rows.append(" ".join(changed(rng, base, rng.randrange(len(base) // 40 + 1))))
    rng.shuffle(rows)
    docs = [(i * 3, t) for i, t in enumerate(rows)]
    docs += [(1000, None), (1001, None), (1002, ""), (1003, "... !"), (1004, "... !"), (1005, rows[0].upper() + "!"),
             (None, rows[1]), (None, "only here and without an id"), (1006, "tail " * 100_000), (1007, "tail " * 100_001),
             (1008, "row that comes twice here"), (1008, "row that comes twice here")]
    return docs


def direct_classes(docs):
    sets = [runs((t or "").lower().replace("!", "").replace("...", "")) for _, t in docs]
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            same = docs[i] == docs[j] or (docs[i][1] == docs[j][1] and docs[i][1])
            if same or (sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])):
                parent[root(i)] = root(j)
    ids = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            ids[root(i)] = min(doc_id, ids.get(root(i), doc_id))
    return sorted(((docs[i][0], ids.get(root(i))) for i in range(len(docs))), key=repr)


@pytest.mark.parametrize("operator", [near_duplicates, similar_documents])
def test_classes_match_all_pairs(spark, operator):
    docs = corpus()
    found = operator(spark, spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.class_id) for r in found), key=repr) == direct_classes(docs)


def pages(n, versions):
    """Pages of 60 paragraphs, 46 of them the same on all pages and the others in one of several ``versions``."""
    rng = random.Random(4)
    common, choices = sentence(rng, 46 * 8), [[sentence(rng, 8) for _ in range(versions)] for _ in range(14)]
    return [(i, " ".join(common + [w for paragraphs in choices for w in rng.choice(paragraphs)])) for i in range(n)]


def test_pages_put_together_from_the_same_paragraphs(spark):
    docs = pages(600, 6)
    found = near_duplicates(spark, spark.createDataFrame(docs, "doc_id long, text string")).collect()
    wanted = direct_classes(docs)
    assert len({c for _, c in wanted}) < 600
    assert sorted(((r.doc_id, r.class_id) for r in found), key=repr) == wanted


def rounds_of(spark, monkeypatch, docs):
    """Classes of ``docs`` and how often they were worked out."""
    calls = []
    monkeypatch.setattr(similarity, "connected_components", lambda *a: calls.append(1) or connected_components(*a))
    found = near_duplicates(spark, spark.createDataFrame(docs, "doc_id long, text string")).collect()
    return sorted(((r.doc_id, r.class_id) for r in found), key=repr), len(calls)


def test_few_pairs_left_are_compared_at_once(spark, monkeypatch):
    found, rounds = rounds_of(spark, monkeypatch, pages(150, 4))
    assert found == direct_classes(pages(150, 4))
    assert rounds <= 2


def test_many_pairs_left_meet_leaders_first(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_ROUND", 0)
    found, rounds = rounds_of(spark, monkeypatch, pages(150, 4))
    assert found == direct_classes(pages(150, 4))
    assert rounds > 2


def test_one_of_each_class_stays(spark):
    docs = corpus()
    before = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, count string, content int")
    after = without_near_duplicates(spark, before)
    assert after.columns == before.columns
    assert sorted((r.doc_id for r in after.collect()), key=repr) == sorted({c for _, c in direct_classes(docs)}, key=repr)
    assert without_near_duplicates(spark, before.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199), (199, 200)]
    found = connected_components(spark, spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}


def test_components_of_random_links(spark):
    rng = random.Random(6)
    pairs = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(280)]
    least = {n: n for pair in pairs for n in pair if pair[0] != pair[1]}
    for _ in least:
        for a, b in pairs:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark, spark.createDataFrame(pairs, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(least.items())
