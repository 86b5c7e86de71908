"""Find benchmark passages in training documents by winnowed fingerprints.

Of every nine neighbouring runs of five words, winnowing keeps the one with
the least hash. Nine such runs span 13 words, so any 13 words that a document
shares with a benchmark item hold a run kept on both sides. Joining the kept
runs finds all candidates; comparing the words around them gives the exact
shared passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.words import (PLAIN_WORDS, Words, minimum_positions, ranges, run_hashes, split_words, text_slices)
from cohortlens.sources.storage import cut_lineage

#: Words of a shared passage, and of the runs that are hashed to find it.
PASSAGE, GRAM = 13, 5
REACH = PASSAGE - GRAM

#: A text's share of hit words from which it counts as contaminated is 1 / 20.
CLEAN_WORDS_PER_HIT = 20

#: The filter that benchmark fingerprints leave on documents: 65,536 words of 64 bits.
#: Its size never grows; a fuller filter only lets more fingerprints through to the join.
FILTER_WORDS = 1 << 16

MARKS = "array<struct<fingerprint:bigint,place:bigint,gram:bigint,around:array<bigint>>>"
_MARK = pa.struct([("fingerprint", pa.int64()), ("place", pa.int64()), ("gram", pa.int64()),
                   ("around", pa.list_(pa.int64()))])


def _kept_runs(words: Words, short_sizes: list[int], whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and hash of the runs that stand for each text.

    ``short_sizes``: lengths of benchmark items too short to winnow. A whole
    item of that length is one run; a document offers each of its runs.
    """
    n, first = words.counts(), words.first[:-1]
    starts, sizes, hashes = [], [], []
    long_enough = np.where(n >= PASSAGE, n - GRAM + 1, 0)
    at = ranges(first, long_enough)
    grams = run_hashes(words.ids, at, at + GRAM)
    kept = minimum_positions(grams, np.cumsum(long_enough) - long_enough, long_enough, REACH + 1)
    starts.append(at[kept])
    hashes.append(grams[kept])
    sizes.append(np.full(len(kept), GRAM))
    for size in short_sizes:
        at = first[n == size] if whole else ranges(first, np.maximum(n - size + 1, 0))
        starts.append(at)
        hashes.append(run_hashes(words.ids, at, at + size))
        sizes.append(np.full(len(at), size))
    return np.concatenate(starts), np.concatenate(sizes), np.concatenate(hashes)


def _around(words: Words, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, edge: int) -> np.ndarray:
    """The eight words before each run, nearest first, and the eight after it; ``edge`` where the text ends."""
    steps = np.arange(REACH)
    places = np.hstack([starts[:, None] - 1 - steps, (starts + sizes)[:, None] + steps])
    inside = (places >= words.first[text][:, None]) & (places < words.first[text + 1][:, None])
    return np.where(inside, words.ids[np.where(inside, places, 0)], np.uint64(edge))


def _marks(batches: Iterator[pa.RecordBatch], short_sizes: list[int], wanted: np.ndarray | None
           ) -> Iterator[pa.RecordBatch]:
    """Per text its number of words and its kept runs; of documents (``wanted`` given) those that pass the filter."""
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            rows = batch.slice(low, high - low)
            words = split_words(rows.column("text"), PLAIN_WORDS)
            starts, sizes, hashes = _kept_runs(words, short_sizes, whole=wanted is None)
            if wanted is not None:
                passed = (wanted[(hashes >> np.uint64(6)) % np.uint64(len(wanted))] >> (hashes & np.uint64(63))) & np.uint64(1) > 0
                starts, sizes, hashes = starts[passed], sizes[passed], hashes[passed]
            text = np.searchsorted(words.first, starts, side="right") - 1
            order = np.argsort(text, kind="stable")
            starts, sizes, hashes, text = starts[order], sizes[order], hashes[order], text[order]
            if len(starts):
                near = _around(words, text, starts, sizes, edge=1 if wanted is None else 0).view(np.int64)
            else:
                near = np.empty((0, 2 * REACH), np.int64)
            around = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1) * 2 * REACH, pa.int32()), near.ravel())
            marks = pa.StructArray.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(starts - words.first[text]), pa.array(sizes, pa.int64()),
                 around], fields=list(_MARK))
            bounds = pa.array(np.searchsorted(text, np.arange(len(rows) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(i) for i in range(rows.num_columns - 1)), pa.array(words.counts(), pa.int64()),
                 pa.ListArray.from_arrays(bounds, marks)], [*rows.schema.names[:-1], "n_words", "marks"])


def _filter(fingerprints: DataFrame) -> np.ndarray:
    """A bit for each fingerprint, gathered as at most ``FILTER_WORDS`` numbers."""
    slot = F.shiftrightunsigned("fingerprint", 6).bitwiseAND(FILTER_WORDS - 1)
    bit = F.expr("shiftleft(1L, cast(fingerprint & 63 as int))")
    wanted = np.zeros(FILTER_WORDS, np.uint64)
    for slot, bits in fingerprints.groupBy(slot.alias("slot")).agg(F.bit_or(bit)).collect():
        wanted[slot] = bits % (1 << 64)
    return wanted


def _alike(ours: str, theirs: str, offset: int) -> Column:
    """How many words agree on one side of a run before the first that differs."""
    agree = F.zip_with(F.slice(ours, offset + 1, REACH), F.slice(theirs, offset + 1, REACH), lambda a, b: a == b)
    differs = F.array_position(agree, False)
    return F.when(differs == 0, REACH).otherwise(differs - 1)


def contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items occur in each document and how many of its words they hit.

    A passage is 13 words in a row of an item, or all words of a shorter one.
    Returns a row for each distinct pair of doc_id and text: doc_id, text_key,
    n_words, n_hit, ``items`` (ids as sorted strings) and contaminated. Texts
    that are null or without words have no words and no hits; an item without
    words occurs nowhere, one without an id hits words but is not listed.
    """
    item = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, n_words bigint, marks {MARKS}"
    all_sizes = list(range(1, PASSAGE))
    items = cut_lineage(spark, benchmark.select("item_id", "text").distinct().mapInArrow(
        lambda batches: _marks(batches, all_sizes, None), item), "benchmark-marks")
    passages = items.select("item_id", F.least("n_words", F.lit(PASSAGE)).alias("least"),
                            F.inline("marks").alias("fingerprint", "item_place", "item_gram", "item_around"))
    wanted = _filter(passages)
    short = [r.n_words for r in items.where(F.col("n_words").between(1, PASSAGE - 1)).select("n_words").distinct().collect()]

    key = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_key bigint"
    texts = cut_lineage(spark, documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        lambda batches: _marks(batches, short, wanted), f"{key}, n_words bigint, marks {MARKS}"), "document-marks")

    before, after = _alike("around", "item_around", 0), _alike("around", "item_around", REACH)
    shared = (texts.select("doc_id", "text_key", F.inline("marks"))
              .join(passages.drop("item_place"), "fingerprint")
              .where(F.col("gram") == F.col("item_gram"))
              .withColumns({"before": before, "after": after})
              .where(F.col("before") + F.col("gram") + F.col("after") >= F.col("least"))
              .select("doc_id", "text_key", F.col("item_id").cast("string").alias("item"),
                      F.when(F.col("least") < PASSAGE, F.col("place")).otherwise(F.col("place") - F.col("before")).alias("start"),
                      F.when(F.col("least") < PASSAGE, F.col("place") + F.col("gram"))
                      .otherwise(F.col("place") + F.col("gram") + F.col("after")).alias("end")))
    hit = (shared.select("doc_id", "text_key", "item", F.explode(F.sequence("start", F.col("end") - 1)).alias("word"))
           .groupBy("doc_id", "text_key")
           .agg(F.count_distinct("word").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")))
    rows = texts.select("doc_id", "text_key", "n_words").distinct()
    same = rows["doc_id"].eqNullSafe(hit["doc_id"]) & (rows["text_key"] == hit["text_key"])
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(hit, same, "left").select(
        rows["doc_id"], rows["text_key"], "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (CLEAN_WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias("contaminated"))


def without_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that benchmark passages fill to a twentieth or more."""
    bad = (contamination(spark, documents, benchmark).where("contaminated")
           .select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")))
    same = documents["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(documents["text"]) == bad["bad_key"])
    return documents.join(bad, same, "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = contamination(spark, read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
