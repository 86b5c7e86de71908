"""Fingerprints and classes against direct definitions."""

import random
import re

import numpy as np
import xxhash

from cohortlens.llm import simhash
from cohortlens.llm.simhash import fingerprint, linked_fingerprints, similar_documents
from cohortlens.llm.similarity import connected_components


def by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i:i + 3] for i in range(len(words) - 2)] if len(words) >= 3 else [words] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def least_reachable(ids, prints):
    """Class of every row by comparing all pairs."""
    least = list(ids)
    moved = True
    while moved:
        moved = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and least[j] < least[i]:
                    least[i], moved = least[j], True
    return least


TEXTS = [None, "", " \n ", "One", "one TWO", "Été été ÉTÉ\x0bété", "a b c", "A  b\tC", "x y   z w", "漢字 かな " * 9]


def test_fingerprints_match_their_definition(monkeypatch):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choices(["to", "The", "été", "42,", "\n"], k=n)) for n in (2, 3, 4, 30, 31, 500)]
    assert [fingerprint(t) for t in texts] == [by_definition(t) for t in texts]
    for size in (1, 2, 3, 7):  # texts longer than what is hashed at a time
        monkeypatch.setattr(simhash, "WORDS_AT_ONCE", size)
        assert [fingerprint(t) for t in texts] == [by_definition(t) for t in texts]


def test_the_hash_is_that_of_spark(spark):
    assert spark.sql("select xxhash64('one two three') as h").first().h & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"one two three", 42)


def test_classes_of_fingerprints_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_PER_PACK", 20_000)
    rng = random.Random(2)
    prints = {0, 1, (1 << 64) - 1}
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 6])):  # chains and neighbours at every distance up to five
            prints.add(at)
            for bit in rng.sample(range(64), rng.randrange(6)):
                at ^= 1 << bit
    prints = sorted(prints, key=lambda x: x - (x >> 63 << 64))
    signed = [x - (x >> 63 << 64) for x in prints]
    rows = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    found = {r.node: r.component for r in connected_components(spark, linked_fingerprints(rows, len(prints))).collect()}
    assert [found.get(x, x) for x in signed] == least_reachable(signed, prints)


def test_classes_of_documents(spark):
    rng = random.Random(3)
    long = rng.choices([f"w{i}" for i in range(900)], k=3000)
    copies = [" ".join(w if rng.random() > share else "other" for w in long) for share in (0, 0.0005, 0.001, 0.002, 0.05)]
    rows = [(5 + 3 * i, text) for i, text in enumerate(TEXTS + copies + copies[:2])]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fingerprint string, component_id int")
    found = sorted((r.doc_id, r.fingerprint, r.component_id) for r in similar_documents(spark, frame).collect())
    prints = [by_definition(t) for _, t in rows]
    expected = [(i, f"{p:016x}", c) for (i, _), p, c in zip(rows, prints, least_reachable([i for i, _ in rows], prints))]
    assert found == expected


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (1, "something else entirely here")]
    found = similar_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == [("1", 1), ("2", 2), ("2", 2), ("None", 2)]
    assert similar_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_three_bits_hold_a_flipped_pair():
    flips = {int(f) for f in simhash.FLIPS}
    assert len(flips) == 1057
    for a, b, c in np.random.default_rng(4).integers(0, 64, (500, 3)):
        if len({a, b, c}) == 3:
            assert flips & {1 << int(a) | 1 << int(b), 1 << int(a) | 1 << int(c), 1 << int(b) | 1 << int(c)}
