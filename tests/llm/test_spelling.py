"""Variants against a comparison of all words with all words."""

import random
from collections import Counter

from cohortlens.llm import spelling
from cohortlens.llm.spelling import corpus_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(occurrences):
    n = {w: c for w, c in Counter(w for w in occurrences if w and len(w) >= 6).items() if c >= 5}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    best = {w: min(near[w], key=lambda o: (-n[o], o)) for w in n if near[w]}
    form = {w: o for w, o in best.items() if n[o] >= 5 * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(rows)


def variants(spark, occurrences):
    rows = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    return sorted(tuple(r) for r in spelling_variants(spark, rows).collect())


def made_up_words():
    """Invented words with chains of misspellings, each rarer than the one before."""
    rng, letters = random.Random(5), "abzàÿ÷"
    occurrences = [None, "", "short"] * 9
    for _ in range(60):
        word, times = "".join(rng.choices(letters, k=rng.choice([6, 6, 7, 9, 40]))), rng.choice([5, 30, 700])
        while times >= 4 and len(word) > 5:
            occurrences += [word] * times
            at, times = rng.randrange(len(word)), times // rng.choice([1, 5, 6])
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]
    return occurrences


def test_variants_match_a_comparison_of_all_words(spark):
    occurrences = made_up_words()
    found = variants(spark, occurrences)
    assert found == expected(occurrences)
    assert any(root != form for _, form, root, *_ in found if form)  # some forms have forms themselves


def test_filters_that_are_too_small_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FILTER_BYTES", 16)
    occurrences = made_up_words()[:4000]
    assert variants(spark, occurrences) == expected(occurrences)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Letter LETTERS, it's lÉtters×x; un-known", "abcdefłabcdefg h1234567", "", None]
    found = corpus_words(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string"))
    assert [tuple(r) for r in found.collect()] == [(0, w) for w in ("letter", "letters", "lÉtters×x")] + [(1, "abcdef"), (1, "abcdefg")]


def test_no_words(spark):
    assert variants(spark, []) == variants(spark, [None, "rarely", "rarely"]) == []
