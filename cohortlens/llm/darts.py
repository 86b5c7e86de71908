"""Near-duplicate documents by dart throwing (DartMinHash).

Ordinary weighted MinHash draws every entry of a signature from all
elements. Here darts are thrown once: each element owns a strip as wide as
its weight and every unit square of it receives, by hash, one dart on
average. A dart has a height and an entry it belongs to; the lowest dart of each
entry is the signature. Equal elements receive equal darts, so two texts
agree on an entry with a probability equal to their weighted Jaccard
similarity, at a cost of the text's length plus k log k darts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.similarity import duplicate_classes
from cohortlens.llm.words import PLAIN_WORDS, mix, ranges, shingles, split_words
from cohortlens.sources.storage import cut_lineage

SHINGLE, SIMILARITY = 5, 0.8
#: 25 bands of five entries: a pair at similarity 0.8 shares no band once in 20,000 pairs.
ENTRIES, BAND_ROWS = 125, 5

#: Chances of up to 19 darts in a unit square that receives one on average, as 64-bit thresholds.
_POISSON = np.array([sum(math.exp(-1) / math.factorial(j) for j in range(i + 1)) for i in range(20)])
_DART_LIMITS = (_POISSON * 2.0 ** 53).astype(np.uint64) << np.uint64(11)


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to 1."""
    return (x >> np.uint64(11)) * 2.0 ** -53


def throw_darts(elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, entries: int) -> np.ndarray:
    """A signature per set; ``counts`` says how many ``elements`` each has. An empty set's entries are zero.

    Darts are first thrown up to the height at which each entry should have
    one. Sets that still miss an entry throw again, twice as high.
    """
    found = np.zeros((len(counts), entries), np.uint64)
    firsts, owner = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
    total = np.bincount(owner, weights, len(counts))
    waiting = np.flatnonzero(total > 0)
    height = np.zeros(len(counts))
    height[waiting] = entries * (math.log(entries) + 2) / total[waiting]
    while len(waiting):
        at = ranges(firsts[waiting], counts[waiting])
        across = np.ceil(weights[at]).astype(np.int64)
        column, at = ranges(np.zeros(len(at), np.int64), across), np.repeat(at, across)
        up = np.ceil(height[owner[at]]).astype(np.int64)
        row, column, at = ranges(np.zeros(len(at), np.int64), up), np.repeat(column, up), np.repeat(at, up)
        square = mix(elements[at] + mix((column.astype(np.uint64) << np.uint64(32)) + row.astype(np.uint64)))
        n = np.searchsorted(_DART_LIMITS, square, side="right")
        darts = mix(np.repeat(square, n) + ranges(np.ones(len(n), np.int64), n).astype(np.uint64))
        at, row, column = np.repeat(at, n), np.repeat(row, n), np.repeat(column, n)
        level, place = row + _unit(darts), mix(darts)
        hit = (level < height[owner[at]]) & (column + _unit(place) < weights[at])
        darts, level, slot = darts[hit], level[hit], owner[at[hit]] * entries + (place[hit] % np.uint64(entries)).astype(np.int64)
        order = np.argsort(-level)  # of several writes to one slot the last, the lowest dart, stays
        found.ravel()[slot[order]] = darts[order]
        waiting = waiting[(found[waiting] == 0).any(axis=1)]
        height[waiting] *= 2
    return found


def dart_signatures(texts: pa.Array, repeats_count: bool = False) -> np.ndarray:
    """Signatures of the runs of five words of each text.

    A run weighs one, or as often as it occurs with ``repeats_count``.
    """
    hashes, counts = shingles(split_words(texts, PLAIN_WORDS), SHINGLE)
    row = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(hashes))).astype(float)
    weights = times if repeats_count else np.ones(len(first))
    hashes, counts = hashes[first], np.bincount(row[first], minlength=len(texts))
    return throw_darts(hashes, weights, counts, ENTRIES)


def near_duplicates(spark: SparkSession, documents: DataFrame, threshold: float = SIMILARITY,
                    repeats_count: bool = False) -> DataFrame:
    """Class and kept row of every document; see ``duplicate_classes`` for the columns and odd rows."""
    return duplicate_classes(spark, documents, lambda texts: dart_signatures(texts, repeats_count), BAND_ROWS,
                             threshold, SHINGLE, repeats_count)


def without_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the least id, with its columns as they are.

    Of rows that repeat an id and a text any one stays.
    """
    kept = cut_lineage(spark, near_duplicates(spark, documents).where("kept").groupBy(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).count(), "kept")
    same = documents["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(documents["text"]) == kept["kept_key"])
    rows = documents.join(kept, same, "left_semi")
    # Only repeated rows need the shuffle that tells them apart.
    return rows if kept.where("count > 1").isEmpty() else rows.dropDuplicates(["doc_id", "text"])


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(spark, read_corpus(spark, tables_dir, "documents")).drop("text_key")
