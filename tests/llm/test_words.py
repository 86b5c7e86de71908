"""The array tokenizer agrees with plain regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.words import (PLAIN_WORDS, SPACED_WORDS, minimum_positions, shingles, split_words, text_slices)

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aB cé9\n-\x0b\xa0漢", max_size=60)), max_size=8)
PATTERNS = [(PLAIN_WORDS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", str.lower), (SPACED_WORDS, r"[^\x20\x09-\x0D]+", str)]


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_match_the_pattern(texts):
    for tokenizer, pattern, case in PATTERNS:
        words = split_words(pa.array(texts, pa.string()), tokenizer)
        fold = lower_ascii if case is str.lower else str
        expected = [re.findall(pattern, fold(t or "")) for t in texts]
        assert words.counts().tolist() == [len(e) for e in expected]
        flat = [w for e in expected for w in e]
        found = [fold(bytes(words.data[a:b]).decode()) for a, b in zip(words.starts, words.ends, strict=True)]
        assert found == flat
        assert len({*zip(words.ids.tolist(), flat, strict=True)}) == len({*flat}) == len({*words.ids.tolist()})


@settings(max_examples=100, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingles_are_runs_of_words(texts, size):
    words = split_words(pa.array(texts, pa.string()), SPACED_WORDS)
    hashes, counts = shingles(words, size)
    runs = []
    for t in texts:
        w = re.findall(PATTERNS[1][1], t or "")
        runs.append([tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1 if w else 0))])
    assert counts.tolist() == [len(r) for r in runs]
    flat = [r for own in runs for r in own]
    assert len({*zip(hashes.tolist(), flat, strict=True)}) == len({*flat}) == len({*hashes.tolist()})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 6), max_size=20), max_size=5), st.integers(1, 7))
def test_every_window_keeps_its_rightmost_minimum(rows, window):
    counts = np.array([len(r) for r in rows], np.int64)
    firsts = np.cumsum(counts) - counts
    found = minimum_positions(np.array([x for r in rows for x in r], np.uint64), firsts, counts, window)
    expected = set()
    for first, row in zip(firsts.tolist(), rows, strict=True):
        for i in range(max(len(row) - window + 1, 1 if row else 0)):
            least = min(row[i:i + window])
            expected.add(first + max(j for j in range(i, min(i + window, len(row))) if row[j] == least))
    assert found.tolist() == sorted(expected)


def test_slices_cover_every_row():
    texts = pa.array(["a" * 10, None, "b" * 100, "", "c"])
    assert list(text_slices(texts, 20)) == [(0, 2), (2, 3), (3, 5)]
