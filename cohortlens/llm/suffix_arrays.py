"""Find long passages that documents share, with suffix arrays in parts.

A suffix is a text from some word on; it matters here by its first 50 words.
Suffixes go to the part of their minimiser, the least-hashed run of five words
among these 50. Neighbouring suffixes mostly have the same one and travel as a
strip. Suffixes that share 50 words share the minimiser too, so they meet
and are neighbours in their part's sorted array. Every shared window of 50
words is found that way, however many documents have it and whatever is around it.
Each is named by the first place that has it, and neighbouring windows whose
first places are neighbours too extend each other to one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.suffix_trees import GROUP_BYTES, PACK_BYTES, pack_strips
from cohortlens.llm.words import PLAIN_WORDS, mix, ranges, run_hashes, split_words, text_slices, window_minima

#: Words of the shortest passage that is reported, and of the runs that minimisers are chosen from.
PASSAGE, GRAM = 50, 5
#: Stands for a null id on the way.
NO_ID = -(1 << 63)

COLUMNS = ("document", "doc_id", "start", "size", "leader")
STRIPS = "part bigint, document array<bigint>, doc_id array<bigint>, start array<int>, size array<int>, leader array<bigint>, leaves binary"
#: Windows ``start`` to ``stop`` of a document are those of the first document from ``start + shift`` on.
PIECES = ("document", "doc_id", "start", "stop", "first_document", "first_id", "shift")


def _strips(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Cut texts into strips of neighbouring suffixes with one minimiser.

    Of equal strips in the texts packed together, the first in order of
    documents leads. The others travel with a negative size, the leader's key
    and no leaves, so copies of a passage send few suffixes.
    """
    for batch in batches:
        for low, high in text_slices(batch.column("text"), PACK_BYTES):
            rows = batch.slice(low, high - low)
            words = split_words(rows.column("text"), PLAIN_WORDS)
            n = np.maximum(words.counts() - PASSAGE + 1, 0)
            if not n.any():
                continue
            at = np.arange(len(words.ids) - GRAM + 1)
            grams = run_hashes(words.ids, at, at + GRAM)
            suffix, text = ranges(words.first[:-1], n), np.repeat(np.arange(len(rows)), n)
            minimiser = window_minima(grams, PASSAGE - GRAM + 1)[suffix]
            new = np.flatnonzero((np.diff(minimiser, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            word, text = suffix[new], text[new]
            n_leaves = np.diff(np.append(new, len(suffix)))
            size, start = n_leaves + PASSAGE - 1, word - words.first[text]
            document, doc_id = (rows.column(c).to_numpy(zero_copy_only=False)[text] for c in ("document", "doc_id"))

            content = run_hashes(words.ids, word, word + size)
            order = np.lexsort((start, document, doc_id, content))
            leads = np.append(True, content[order][1:] != content[order][:-1])
            leader = np.empty(len(order), np.int64)
            leader[order] = order[leads][np.cumsum(leads) - 1]
            follows = leader != np.arange(len(order))
            keys = mix(document.view(np.uint64) + mix(start.astype(np.uint64))).view(np.int64)
            yield pack_strips(
                (grams[minimiser[new]] % np.uint64(parts)).astype(np.int64),
                [document, doc_id, start.astype(np.int32), np.where(follows, -size, size).astype(np.int32), keys[leader]],
                run_hashes(words.ids, suffix, suffix + PASSAGE), new, np.where(follows, 0, n_leaves), COLUMNS)


def _neighbours(strips: pa.Table) -> pa.Table:
    """Windows of one part that several documents have, each with the first place that has it."""
    document, doc_id, start, size, key = (
        strips.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in COLUMNS)
    leaders = np.flatnonzero(size > 0)
    keys, pick = np.unique(key[leaders], return_index=True)
    led_by = pick[np.searchsorted(keys, key)]  # as an index of ``leaders``
    owner, begin = document[leaders], start[leaders]
    crowd = np.zeros(len(leaders), bool)
    crowd[led_by[document != owner[led_by]]] = True
    rank = np.empty(len(leaders), np.int64)
    rank[np.lexsort((begin, owner, doc_id[leaders]))] = np.arange(len(leaders))

    leaves = np.frombuffer(b"".join(strips.column("leaves").to_pylist()), np.uint64)
    n = size[leaders] - PASSAGE + 1
    strip, place = np.repeat(np.arange(len(n)), n), ranges(begin, n)
    order = np.lexsort((rank[strip], leaves))
    heads = np.flatnonzero(np.append(True, leaves[order][1:] != leaves[order][:-1]))
    sizes = np.diff(np.append(heads, len(order)))
    several = (owner[strip[order[heads]]] != owner[strip[order[heads + sizes - 1]]]) | np.logical_or.reduceat(crowd[strip[order]], heads)
    shared, first = np.empty(len(order), bool), np.empty(len(order), np.int64)
    shared[order], first[order] = np.repeat(several, sizes), np.repeat(order[heads], sizes)

    # Neighbours whose first places are neighbours too extend each other.
    source, shift = strip[first], place[first] - place
    changes = np.append(True, (strip[1:] != strip[:-1]) | ~shared[:-1] | (owner[source[1:]] != owner[source[:-1]]) | (shift[1:] != shift[:-1]))
    opens = np.flatnonzero(shared & changes)
    lengths = np.bincount(np.cumsum(shared & changes)[shared] - 1, minlength=len(opens))
    # Every strip has the pieces of its leader.
    pieces = np.bincount(strip[opens], minlength=len(leaders))
    piece = opens[ranges((np.cumsum(pieces) - pieces)[led_by], pieces[led_by])]
    length = lengths[np.searchsorted(opens, piece)]
    own = np.repeat(np.arange(len(size)), pieces[led_by])
    low = start[own] + place[piece] - begin[strip[piece]]
    columns = (document[own], doc_id[own], low, low + length, owner[source[piece]], doc_id[leaders][source[piece]], place[first[piece]] - low)
    return pa.table(dict(zip(PIECES, columns, strict=True)))


def shared_passages(documents: DataFrame) -> DataFrame:
    """Passages of 50 words or more that texts of ``documents`` (doc_id, text) share with other documents.

    Words are compared without case and signs. Returns a row per passage and
    document that has it: doc_id, start_word, end_word (exclusive), n_words,
    and first_id and first_start, the place of the same words in the first
    document that has them, by doc_id. That document has such a row as well.
    Two documents share a passage exactly where their rows name places of one
    first document that overlap by 50 words, so no link is lost and
    copies are not paired with each other. Where the first document changes, a new
    row starts, and rows of one document may overlap.

    Documents that share nothing have no row; texts that are null or
    short share nothing. Rows that repeat an id and a text are one document;
    a null doc_id comes first and is reported as null.
    """
    rows = documents.select(F.xxhash64("doc_id", "text").alias("document"),
                            F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    parts = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    pieces = rows.mapInArrow(lambda batches: _strips(batches, parts), STRIPS).groupBy("part").applyInArrow(
        _neighbours, ", ".join(f"{c} bigint" for c in PIECES)).distinct()
    same = ("document", "doc_id", "first_document", "first_id", "shift")
    in_order = Window.partitionBy(*same).orderBy("start")
    opens = F.when(F.lag("stop").over(in_order) == F.col("start"), 0).otherwise(1)
    passages = pieces.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(in_order)).groupBy(*same, "passage").agg(
        F.min("start").alias("start_word"), (F.max("stop") + PASSAGE - 1).alias("end_word"))
    known = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return passages.select(known("doc_id"), "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"),
                           known("first_id"), (F.col("start_word") + F.col("shift")).alias("first_start"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long passages that documents share."""
    return shared_passages(read_corpus(spark, tables_dir, "documents"))
