"""Group the spelling variants of a corpus's words.

Two words are near if one edit of one character turns one into the other. The
vocabulary goes into Bloom filters, one for each word length, which all tasks
receive. Each task makes the edits of its words and looks them up there; only
edits that seem to be words are shuffled to a join with the vocabulary, which
throws out the few that are not. Comparing words with words is never needed.

The filters have a fixed size. A vocabulary too large for it raises the number
of edits that reach the join, and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.words import mix, ranges
from cohortlens.sources.storage import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What words consist of: a to z and the characters from U+00C0 to U+00FF.
LETTERS = np.frombuffer((LOWER + "".join(map(chr, range(0xC0, 0x100)))).encode("latin-1"), np.uint8)
#: A misspelling is this many times rarer than the word it stands for.
DOMINANCE = 5
#: Bits per word in the filters, and the most bytes that all filters take together.
BITS_PER_WORD, FILTER_BYTES = 16, 1 << 27
#: Bits that each word sets in its block of 64.
BITS_SET = 5
WORDS_AT_ONCE = 1 << 11

_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base up to ``n``, and of its inverse."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.array([pow(b, i, 1 << 64) for i in range(n + 1)], np.uint64) for b in (_BASE, inverse))


def corpus_words(documents: DataFrame, least_length: int = 6) -> DataFrame:
    """Every run of letters of at least ``least_length`` characters in ``documents`` (doc_id, text).

    Returns doc_id and word, once for each time it occurs; A to Z become small letters, others stay.
    """
    run = f"[A-Za-zÀ-ÿ]{{{least_length},}}"  # runs are greedy, so a match is a whole run
    words = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(run), F.lit(0))).alias("word"))
    small = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word"))
    return words.select("doc_id", small.alias("word"))


def vocabulary(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """word and n for the words that are long and frequent enough."""
    return words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _hashed(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words one after another, where each word starts, and hashes of their first 0, 1, ... letters."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    first = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    up, _ = _powers(int(np.diff(first).max(initial=0)))
    place = np.arange(len(letters)) - np.repeat(first[:-1], np.diff(first))
    return letters, first, np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[letters] * up[place])])


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the bits it sets there."""
    mixed = mix(hashes)
    bits = mix(mixed)
    mask = np.zeros(len(bits), np.uint64)
    for i in range(BITS_SET):
        mask |= np.uint64(1) << ((bits >> np.uint64(6 * i)) & np.uint64(63))
    return (mixed % np.uint64(blocks)).astype(np.int64), mask


def _masks(batches: Iterator[pa.RecordBatch], blocks: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        _, first, sums = _hashed(words)
        hashes, lengths = sums[first[1:]] - sums[first[:-1]], np.diff(first)
        for length in np.unique(lengths):
            block, mask = _places(hashes[lengths == length], blocks[int(length)])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), length, np.int32)), pa.array(block), pa.array(mask.view(np.int64))],
                                             ["length", "block", "mask"])


def bloom_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length of ``words`` (word), of ``FILTER_BYTES`` at most together."""
    sizes = {r.length: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    bits = min(BITS_PER_WORD, FILTER_BYTES * 8 / max(1, sum(sizes.values())))
    blocks = {length: max(1, int(n * bits / 64)) for length, n in sizes.items()}
    set_bits = (words.select("word").mapInArrow(lambda batches: _masks(batches, blocks), "length int, block bigint, mask bigint")
                .groupBy("length", "block").agg(F.bit_or("mask").alias("mask")).toArrow())
    length, block, mask = (set_bits.column(c).to_numpy() for c in ("length", "block", "mask"))
    filters = {n: np.zeros(size, np.uint64) for n, size in blocks.items()}
    for n, table in filters.items():
        table[block[length == n]] = mask[length == n].view(np.uint64)
    return filters


def _likely(hashes: np.ndarray, table: np.ndarray | None) -> np.ndarray:
    """Which hashes may belong to words of a filter."""
    if table is None:
        return np.empty(0, np.int64)
    block, mask = _places(hashes, len(table))
    return np.flatnonzero(table[block] & mask == mask)


def _edits(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[str, str]]:
    """Each word, all of one length, with its edits that may be words.

    One of two near words is shorter, or has the smaller letter where they
    differ. Only edits in that direction are made, so each pair comes once.
    """
    size = len(words[0])
    letters, first, sums = _hashed(words)
    up, down = _powers(size)
    word, place = np.divmod(np.arange(len(letters)), size)
    start, end = sums[first[word]], sums[first[word + 1]]

    before = sums[:-1] - start
    shorter = before + (end - sums[1:]) * down[1]
    again = (place > 0) & (letters == np.append(np.uint8(0), letters[:-1]))  # of equal neighbours any one gives the same word
    for i in _likely(shorter, filters.get(size - 1)):
        if not again[i]:
            w = words[word[i]]
            yield w, w[:place[i]] + w[place[i] + 1:]

    smaller = np.searchsorted(LETTERS, letters)  # letters are in ascending order
    at, other = np.repeat(np.arange(len(letters)), smaller), ranges(np.zeros(len(letters), np.int64), smaller)
    changed = (end - start)[at] + (_VALUES[LETTERS[other]] - _VALUES[letters[at]]) * up[place[at]]
    for i in _likely(changed, filters.get(size)):
        w, p = words[word[at[i]]], place[at[i]]
        yield w, w[:p] + chr(LETTERS[other[i]]) + w[p + 1:]


def _probed(batches: Iterator[pa.RecordBatch], filters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = batch.column("word").to_pylist(), batch.column("n").to_pylist()
        n = dict(zip(words, counts))
        for length in sorted({len(w) for w in words}):
            same = [w for w in words if len(w) == length]
            for low in range(0, len(same), WORDS_AT_ONCE):
                found = list(_edits(same[low:low + WORDS_AT_ONCE], filters.value))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in found], pa.string()), pa.array([n[w] for w, _ in found], pa.int64()),
                     pa.array([e for _, e in found], pa.string())], ["word", "n", "edit"])


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Every pair of near words of ``words`` (word, n) in both directions, as word, near and near_n."""
    filters = spark.sparkContext.broadcast(bloom_filters(words))
    edits = words.select("word", "n").mapInArrow(lambda batches: _probed(batches, filters), "word string, n bigint, edit string")
    pairs = edits.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")

    def side(word: str, near: str, near_n: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(near_n).alias("near_n"))

    return pairs.select(F.inline(F.array(side("word", "edit", "edit_n"), side("edit", "word", "n"))))


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """The last word that forms (word, form) lead to from each word.

    Every pass doubles the steps taken. Each step multiplies a word's count,
    so there are few.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(spark, roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(spark: SparkSession, words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """The word that each word of ``words`` (word, a row for each time it occurs) is a variant of.

    Words are of the letters that ``corpus_words`` gives, and count from
    ``least_length`` characters and ``least_count`` rows on; null counts as no
    word. ``form`` is the most frequent near word, of equally frequent ones the
    first in character order, if it is ``DOMINANCE`` times as frequent as the
    word, else null. ``root`` follows forms to the last one. ``n``, ``n_near``
    and ``form_n`` count the word's rows, its near words and its form's rows.
    """
    known = cut_lineage(spark, vocabulary(words, least_length, least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(spark, known).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.rank") >= DOMINANCE * F.col("n")
    formed = cut_lineage(spark, known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominant, F.col("best.near")).alias("form"),
        F.when(dominant, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _roots(spark, formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
