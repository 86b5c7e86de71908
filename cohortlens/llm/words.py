"""Split whole batches of texts into hashed words with array operations.

Operators that compare texts word by word run inside ``mapInArrow`` tasks.
They see a word as a 64-bit hash and a run of words as the hash of its
words, both taken from prefix sums, so the cost per byte is the same for a
run of five words and for one of fifty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes; a longer text is one slice.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            m = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, m, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, m, 1 << 64))])
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD1342543DE82EF95)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass(frozen=True)
class Tokenizer:
    """Which bytes belong to words, and what each byte counts as."""

    in_word: np.ndarray
    values: np.ndarray


def _letters_and_digits() -> Tokenizer:
    code = np.arange(256)
    upper = (code >= 65) & (code <= 90)
    return Tokenizer(((code >= 48) & (code <= 57)) | upper | ((code >= 97) & (code <= 122)) | (code >= 128),
                     _BYTE_VALUES[np.where(upper, code + 32, code)])


#: Runs of ASCII letters and digits and all other characters beyond ASCII; A-Z count as a-z.
PLAIN_WORDS = _letters_and_digits()
#: Runs between ASCII white space, taken unchanged.
SPACED_WORDS = Tokenizer(~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13]), _BYTE_VALUES)


@dataclass(frozen=True)
class Words:
    """The words of several texts, one after another."""

    ids: np.ndarray
    #: Index of each text's first word, and the number of all words at the end.
    first: np.ndarray
    #: Where each word lies in ``data``.
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column into row ranges of about ``limit`` bytes, at least one row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield low, high
        low = high


def split_words(texts: pa.Array, tokenizer: Tokenizer) -> Words:
    """Words of every text; null has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, data)
    inside = tokenizer.in_word[data]
    heads = np.zeros(len(data) + 1, bool)  # a text's first byte starts a word whatever the byte before it is
    heads[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | heads[1:-1]
    closes[:-1] &= ~inside[1:] | heads[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _BYTE_POWERS(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokenizer.values[data] * up[:len(data)])])
    ids = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(ids, np.searchsorted(starts, offsets), starts, ends, data)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of a start and a count, in one array."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def run_hashes(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of words ``ids[start:end]``."""
    up, down = _WORD_POWERS(len(ids) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ids * up[:len(ids)])])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_counts(n_words: np.ndarray, size: int) -> np.ndarray:
    """Windows of ``size`` words in texts of ``n_words``: a shorter text that has words is one window."""
    return np.where(n_words >= size, n_words - size + 1, (n_words > 0).astype(np.int64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has."""
    n = words.counts()
    counts = window_counts(n, size)
    starts = ranges(words.first[:-1], counts)
    return run_hashes(words.ids, starts, np.minimum(starts + size, np.repeat(words.first[1:], counts))), counts


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each start of a whole window, the position of its least value; of equal ones the rightmost."""
    best, reach = np.arange(len(hashes)), 1
    while reach < window:  # best[i]: least of hashes[i : i + reach], doubling as far as the window allows
        step = min(reach, window - reach)
        later = best[step:]
        head = best[:len(later)]
        best = np.where(hashes[later] <= hashes[head], later, head)
        reach += step
    return best


def minimum_positions(hashes: np.ndarray, firsts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Winnowing: positions that hold the least hash of some ``window`` neighbours.

    ``hashes`` holds several texts' values one after another; ``firsts`` and
    ``counts`` say where each lies. A text with fewer values than ``window``
    keeps its least one. Of equal values the rightmost is kept, so the choice
    depends on nothing but the window's own values.
    """
    kept = np.zeros(len(hashes), bool)
    full = ranges(firsts, np.maximum(counts - window + 1, 0))
    if len(full):
        kept[window_minima(hashes, window)[full]] = True
    for i in np.flatnonzero((counts > 0) & (counts < window)):
        own = hashes[firsts[i]:firsts[i] + counts[i]]
        kept[firsts[i] + counts[i] - 1 - int(np.argmin(own[::-1]))] = True
    return np.flatnonzero(kept)
