"""Remove passages that an earlier document already has, by partitioned suffix trees.

A suffix is a text from some word on. Suffixes are split into groups by a
prefix of variable length: up to and including the least-hashed run of five
words among the first 13. Suffixes that share 13 words share that prefix, so
each group holds whole subtrees, and groups are sized to fit in memory.
Neighbouring suffixes mostly share their group and travel as one strip, each
as a 64-bit hash of its first 13 words. In a group the sorted suffixes are the
leaves of its subtree; leaves equal in their first 13 words hang below one deep
inner node, which is a repeat. Words below a node that starts in an earlier document are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.words import SPACED_WORDS, ranges, run_hashes, split_words, text_slices, window_minima

#: Words of the shortest repeat, and of the run that ends a suffix's group prefix.
REPEAT, GRAM = 13, 5
#: Text per group, and text whose strips are packed together on their way to the groups.
GROUP_BYTES, PACK_BYTES = 6 << 20, 2 << 20

STRIPS = "part bigint, document array<bigint>, doc_id array<bigint>, start array<int>, size array<int>, leaves binary"
SPANS = "document bigint, start bigint, end bigint"


def pack_strips(part: np.ndarray, columns: list[np.ndarray], leaves: np.ndarray, begin: np.ndarray, sizes: np.ndarray,
                names: tuple[str, ...] = ("document", "doc_id", "start", "size")) -> pa.RecordBatch:
    """One row per group with the strips that go there: lists of ``columns``, and their leaves joined."""
    order = np.argsort(part, kind="stable")
    bounds = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(part))
    joined = leaves[ranges(begin[order], sizes[order])]
    ends = (np.concatenate([[0], np.cumsum(sizes[order])])[bounds] * leaves.itemsize).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(c[order])) for c in columns]
    binary = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(joined)])
    return pa.RecordBatch.from_arrays([pa.array(part[order][bounds[:-1]]), *lists, binary],
                                      ["part", *names, "leaves"])


def _strips(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Cut texts into strips of neighbouring suffixes of one group.

    Of equal strips in the texts packed together, only that of the earliest
    document needs its group's judgement. The others are repeats in any case;
    they travel with a negative size and without leaves.
    """
    for batch in batches:
        for low, high in text_slices(batch.column("text"), PACK_BYTES):
            rows = batch.slice(low, high - low)
            words = split_words(rows.column("text"), SPACED_WORDS)
            n = np.maximum(words.counts() - REPEAT + 1, 0)
            if not n.any():
                continue
            at = np.arange(len(words.ids) - GRAM + 1)
            grams = run_hashes(words.ids, at, at + GRAM)
            suffix, text = ranges(words.first[:-1], n), np.repeat(np.arange(len(rows)), n)
            prefix_end = window_minima(grams, REPEAT - GRAM + 1)[suffix]
            new = np.flatnonzero((np.diff(prefix_end, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            start, text = suffix[new], text[new]
            n_leaves = np.diff(np.append(new, len(suffix)))
            size = n_leaves + REPEAT - 1
            document, doc_id = (rows.column(c).to_numpy(zero_copy_only=False)[text] for c in ("document", "doc_id"))

            content = run_hashes(words.ids, start, start + size).view(np.int64)
            order = np.lexsort((doc_id, content))
            heads = np.flatnonzero(np.append(True, content[order][1:] != content[order][:-1]))
            repeated = np.empty(len(order), bool)
            repeated[order] = doc_id[order] > np.repeat(doc_id[order][heads], np.diff(np.append(heads, len(order))))
            yield pack_strips((grams[prefix_end[new]] % np.uint64(groups)).astype(np.int64),
                        [document, doc_id, *(c.astype(np.int32) for c in (start - words.first[text], np.where(repeated, -size, size)))],
                        run_hashes(words.ids, suffix, suffix + REPEAT), new, np.where(repeated, 0, n_leaves))


def _deep_nodes(strips: pa.Table) -> pa.Table:
    """Spans of words in one group that start in an earlier document too."""
    document, doc_id, start, size = (
        strips.column(c).combine_chunks().flatten().to_numpy() for c in ("document", "doc_id", "start", "size"))
    start, size = start.astype(np.int64), size.astype(np.int64)
    settled = size < 0
    found = [(document[settled], start[settled], start[settled] - size[settled])]
    document, doc_id, start, size = (c[~settled] for c in (document, doc_id, start, size))
    if len(size):
        leaves = np.frombuffer(b"".join(strips.column("leaves").to_pylist()), np.uint64)
        n = size - REPEAT + 1
        strip = np.repeat(np.arange(len(n)), n)
        order = np.argsort(leaves)
        leaves, owner = leaves[order], doc_id[strip][order]
        nodes = np.flatnonzero(np.append(True, leaves[1:] != leaves[:-1]))
        earliest = np.repeat(np.minimum.reduceat(owner, nodes), np.diff(np.append(nodes, len(order))))
        repeated = np.empty(len(order), bool)
        repeated[order] = owner > earliest
        # Neighbouring repeats of a strip are one longer repeat.
        edge = np.append(True, strip[1:] != strip[:-1])
        opens = np.flatnonzero(repeated & (edge | ~np.append(False, repeated[:-1])))
        closes = np.flatnonzero(repeated & (np.append(edge[1:], True) | ~np.append(repeated[1:], False)))
        place = ranges(start, n)
        found.append((document[strip[opens]], place[opens], place[closes] + REPEAT))
    return pa.table({name: np.concatenate(columns) for name, columns in zip(("document", "start", "end"), zip(*found, strict=True), strict=True)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their ``spans``, the others joined by single spaces."""
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            rows = batch.slice(low, high - low)
            words = split_words(rows.column("text"), SPACED_WORDS)
            spans = rows.column("spans")
            base = np.repeat(words.first[:-1], np.diff(spans.offsets.to_numpy()))
            steps = np.zeros(len(words.ids) + 1, np.int64)
            flat = spans.flatten()
            np.add.at(steps, base + flat.field("start").to_numpy(), 1)
            np.add.at(steps, base + flat.field("end").to_numpy(), -1)
            kept = np.cumsum(steps)[:-1] == 0
            text = np.repeat(np.arange(len(rows)), words.counts())[kept]
            sizes = (words.ends - words.starts)[kept] + 1  # each word with a blank after it, but a text's last
            out = np.append(words.data, np.uint8(32))[ranges(words.starts[kept], sizes)]
            stops = np.cumsum(sizes)
            out[stops - 1] = 32
            last = np.append(text[1:] != text[:-1], True)[:len(text)]
            out = np.delete(out, stops[last] - 1)
            lengths = np.bincount(text, sizes, len(rows)).astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum(np.maximum(lengths - 1, 0))])
            n_kept = np.bincount(text, minlength=len(rows))
            texts = pa.Array.from_buffers(pa.large_string(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(out)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(words.counts(), pa.int64()), pa.array(words.counts() - n_kept, pa.int64()),
                 texts.cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every text of ``documents`` (doc_id, text) without passages that a document with a smaller id has.

    Passages are 13 words or longer, judged on the texts as given. Returns
    doc_id, n_words, n_removed and the remaining text. A null text has no words; a null
    doc_id comes before all others, and rows that share an id never repeat
    each other.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    ordered = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id")
    strips = rows.select("document", ordered, "text").mapInArrow(lambda batches: _strips(batches, groups), STRIPS)
    spans = strips.groupBy("part").applyInArrow(_deep_nodes, SPANS).groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return rows.join(spans, "document", "left").select("doc_id", F.coalesce("spans", none).alias("spans"), "text").mapInArrow(
        _cut, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones have, with a digest of what is left."""
    return without_repeats(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
