"""From text signatures to verified classes of near-duplicates.

Signatures are cut into bands; texts that agree on a band meet in a bucket.
Each bucket first compares all its texts with one leader, the text that meets
most others, since the original of many edited copies resembles all of them.
That leaves one large class and few texts outside it. While these still make
many pairs, they are compared with a leader of those that agree on the next band
too, another one in every round, as long as a round spares more comparisons than
it costs. So a group of copies costs its size, not its square.
At last every pair of a bucket that is still in two classes is looked at. Short
bitmaps of the texts' runs of words give a least number of runs in which two
texts differ; only pairs that can be similar by that have their texts compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.words import PLAIN_WORDS, mix, run_hashes, shingles, split_words, text_slices
from cohortlens.sources.storage import cut_lineage, run_folder


#: 64-bit words of the bitmap that stands for a text's runs of words.
BITMAP_WORDS = 16
#: Comparisons of bitmaps that another round has to spare for each text of a bucket to be worth its time.
PAIRS_PER_ROUND = 100


def band_hashes(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` entries of each signature."""
    n, entries = signatures.shape
    bands = mix(signatures[:, :entries // rows * rows].astype(np.uint64).reshape(n, -1, rows) + np.uint64(1))
    mixed = np.zeros(bands.shape[:2], np.uint64)
    for i in range(rows):
        mixed = mix(mixed * np.uint64(3) + bands[:, :, i])
    return mix(mixed + np.arange(bands.shape[1], dtype=np.uint64))


def _sketch(batches: Iterator[pa.RecordBatch], signatures: Callable[[pa.Array], np.ndarray], rows: int
            ) -> Iterator[pa.RecordBatch]:
    """Replace texts by a hash of their words and their band hashes; a text without words gets neither."""
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            part = batch.slice(low, high - low)
            texts = part.column("text")
            words = split_words(texts, PLAIN_WORDS)
            wordless = words.counts() == 0
            content = run_hashes(words.ids, words.first[:-1], words.first[1:]).view(np.int64)
            bands = band_hashes(signatures(texts), rows)
            sizes = np.where(wordless, 0, bands.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(i) for i in range(part.num_columns - 1)), pa.array(content, mask=wordless),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                          bands[~wordless].ravel().view(np.int64))],
                [*part.schema.names[:-1], "content", "bands"])


def jaccard(left: pa.Array, right: pa.Array, size: int, repeats_count: bool = False) -> np.ndarray:
    """Similarity of each pair of texts by their runs of ``size`` words.

    With ``repeats_count`` a run weighs as often as it occurs, else once.
    """
    sides = []
    for texts in (left, right):
        hashes, counts = shingles(split_words(texts, PLAIN_WORDS), size)
        row = np.repeat(np.arange(len(texts)), counts)
        hashed, first, weight = np.unique(hashes + mix(row.astype(np.uint64)), return_index=True, return_counts=True)
        sides.append((hashed, row[first], weight if repeats_count else np.ones_like(weight)))
    (a, row_a, weight_a), (b, row_b, weight_b) = sides
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount(row_a[in_a], np.minimum(weight_a[in_a], weight_b[in_b]), len(left))
    total = np.bincount(row_a, weight_a, len(left)) + np.bincount(row_b, weight_b, len(left))
    return shared / np.maximum(total - shared, 1)


def _bitmaps(batches: Iterator[pa.RecordBatch], size: int, repeats_count: bool) -> Iterator[pa.RecordBatch]:
    """The number of runs of each text and a bitmap in which each run flips one bit.

    Runs that two texts share flip the same bits, so their bitmaps differ in
    no more bits than the texts do in runs.
    """
    bits = 64 * BITMAP_WORDS
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            part = batch.slice(low, high - low)
            hashes, counts = shingles(split_words(part.column("text"), PLAIN_WORDS), size)
            row = np.repeat(np.arange(len(part)), counts)
            if not repeats_count:
                _, first = np.unique(hashes + mix(row.astype(np.uint64)), return_index=True)
                hashes, row = hashes[first], row[first]
            flipped, times = np.unique(row * bits + (hashes % np.uint64(bits)).astype(np.int64), return_counts=True)
            bitmap = np.zeros(len(part) * bits, bool)
            bitmap[flipped[times % 2 == 1]] = True
            yield pa.RecordBatch.from_arrays(
                [part.column("content"), pa.array(np.bincount(row, minlength=len(part)), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * BITMAP_WORDS, pa.int32()), np.packbits(bitmap).view(np.int64))],
                ["content", "runs", "bitmap"])


def _judged(batches: Iterator[pa.RecordBatch], size: int, threshold: float, repeats_count: bool
              ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            part = batch.slice(low, high - low)
            similar = jaccard(part.column("text"), part.column("leader_text"), size, repeats_count)
            yield pa.RecordBatch.from_arrays([part.column("member"), part.column("leader"), pa.array(similar >= threshold - 1e-9)],
                                             ["member", "leader", "similar"])


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Least node reachable from each node of ``links`` (a, b), as (node, component).

    Each pass points every node's neighbours at the least node it knows,
    first the larger ones and then the smaller ones, until each node is
    linked to its component's least node only.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        links = cut_lineage(spark, links, "links")
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"), F.lit(1).alias("up")).union(
            links.select("b", "a", F.lit(0)))
        if not ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").count():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).dropDuplicates(["node"])
        least = ends.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        larger = links.join(least, links["b"] == least["node"]).select("a", F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        links = smaller.select("col.*").where("a <> b").distinct()


def _mixed(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts of buckets with several classes, the bucket's largest class and its number of texts."""
    placed = shared.join(classes, shared["content"] == classes["node"], "left").select(
        "bucket", "narrow", "content", F.coalesce("component", "content").alias("component"))
    sizes = placed.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("count", "component"))["component"].alias("largest"),
                                          F.sum("count").alias("texts"), F.count("*").alias("classes"))
    return placed.join(largest.where("classes > 1").drop("classes"), "bucket")


def _pairs(texts: DataFrame, others: DataFrame, place: str, alike: Column | None = None) -> DataFrame:
    """Pairs of different classes that meet in a ``place``."""
    others = others.select(place, *(F.col(c).alias(f"other_{c}") for c in others.columns if c != place))
    apart = F.col("component") != F.col("other_component")
    return texts.join(others, place).where(apart if alike is None else apart & alike).select(
        F.greatest("content", "other_content").alias("member"), F.least("content", "other_content").alias("leader")).distinct()


def _first_pairs(shared: DataFrame) -> DataFrame:
    """Each text and the leader of each of its buckets."""
    leaders = shared.groupBy("bucket").agg(F.max(F.struct("meets", "content"))["content"].alias("leader"))
    return shared.join(leaders, "bucket").where("content <> leader").select(
        F.greatest("content", "leader").alias("member"), F.least("content", "leader").alias("leader")).distinct()


def _next_pairs(mixed: DataFrame, attempt: int) -> DataFrame:
    """Texts outside their bucket's largest class and a leader of another class that agrees on the next band too."""
    order = F.struct(F.xxhash64("content", "narrow", F.lit(attempt)), "content", "component")
    leaders = mixed.groupBy("narrow").agg(F.min(order).alias("leader")).select("narrow", "leader.content", "leader.component")
    return _pairs(mixed.where("component <> largest").select("narrow", "content", "component"), leaders, "narrow")


def _last_pairs(mixed: DataFrame, bitmaps: DataFrame, threshold: float) -> DataFrame:
    """All pairs of different classes in a bucket that can be as similar as ``threshold``."""
    outside, mixed = (texts.select("bucket", "content", "component").join(bitmaps, "content")
                      for texts in (mixed.where("component <> largest"), mixed))
    differ = sum((F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("other_bitmap")[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    most = (1 - threshold) / (1 + threshold) * (F.col("runs") + F.col("other_runs")) + 0.01
    return _pairs(outside, mixed, "bucket", differ <= most)


def duplicate_classes(spark: SparkSession, documents: DataFrame, signatures: Callable[[pa.Array], np.ndarray],
                      band_rows: int, threshold: float, shingle: int = 5, repeats_count: bool = False) -> DataFrame:
    """The class of near-duplicates of every row of ``documents`` (doc_id, text).

    ``signatures`` gives a row of entries per text; two texts agree on an
    entry with a probability equal to their similarity. Returns doc_id,
    text_key, class_id (the least doc_id of the class) and ``kept``, true for
    one row of each class: the one with that id. Texts with equal words are
    one class; of texts without words only equal ones are, and null or empty
    texts are classes of their own. A row without doc_id is kept only if
    its class has no other, and rows that repeat an id and a text agree.
    """
    documents = documents.select("doc_id", "text")
    key = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_key bigint"
    sketches = cut_lineage(spark, documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        lambda batches: _sketch(batches, signatures, band_rows), f"{key}, content bigint, bands array<bigint>"), "sketches")

    texts = sketches.where("content is not null").groupBy("content").agg(F.first("bands").alias("bands"))
    following = F.concat(F.slice("bands", 2, F.greatest(F.size("bands"), F.lit(1))), F.slice("bands", 1, 1))
    met = texts.select("content", F.explode(F.arrays_zip("bands", following.alias("following"))).alias("band")).select(
        "content", F.col("band.bands").alias("bucket"), F.xxhash64("band").alias("narrow"))
    # A text has one row per band at most, so a window over them stays small.
    meets = F.sum("count").over(Window.partitionBy("content")).alias("meets")
    shared = cut_lineage(spark, met.join(met.groupBy("bucket").count().where("count > 1"), "bucket").select(
        "bucket", "narrow", "content", meets), "buckets")
    members = shared.select("content").distinct()
    owner = sketches.join(members, "content").groupBy("content").agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
    owner = owner.select("content", F.col("row.doc_id").alias("owner_id"), F.col("row.text_key").alias("owner_key"))
    is_owner = documents["doc_id"].eqNullSafe(F.col("owner_id")) & (F.xxhash64(documents["text"]) == F.col("owner_key"))
    bodies = cut_lineage(spark, documents.join(owner, is_owner).select("content", "text").dropDuplicates(["content"]), "texts")

    folder, seen = run_folder(spark, "judged"), "member bigint, leader bigint, similar boolean"

    def similar_pairs(pairs: DataFrame, attempt: int) -> DataFrame:
        """Those of ``pairs`` that are similar by their texts and were not judged in an earlier round."""
        if attempt:
            earlier = spark.read.schema(seen).parquet(*(f"{folder}/{i}" for i in range(attempt)))
            pairs = pairs.join(earlier, ["member", "leader"], "left_anti")
        with_texts = (pairs.join(bodies.withColumnRenamed("content", "member"), "member")
                      .join(bodies.select(F.col("content").alias("leader"), F.col("text").alias("leader_text")), "leader"))
        with_texts.select("member", "leader", "text", "leader_text").mapInArrow(
            lambda batches: _judged(batches, shingle, threshold, repeats_count), seen).write.parquet(f"{folder}/{attempt}")
        return spark.read.schema(seen).parquet(f"{folder}/{attempt}").where("similar").select(
            F.col("member").alias("a"), F.col("leader").alias("b"))

    classes = connected_components(spark, similar_pairs(_first_pairs(shared), 0))
    left = math.inf
    for attempt in count(1):
        # Classes only grow, so a bucket that has become one class needs no further look.
        shared = cut_lineage(spark, _mixed(shared.select("bucket", "narrow", "content"), classes), "mixed")
        before, (rows, left) = left, shared.agg(F.count("*"), F.coalesce(F.sum(F.expr("if(component <> largest, texts, 0)")), F.lit(0))).first()
        if not left:
            break
        last = min(left, before - left) <= PAIRS_PER_ROUND * rows
        if last:
            bitmaps = cut_lineage(spark, bodies.mapInArrow(
                lambda batches: _bitmaps(batches, shingle, repeats_count), "content bigint, runs bigint, bitmap array<bigint>"), "bitmaps")
            pairs = _last_pairs(shared, bitmaps, threshold)
        else:
            pairs = _next_pairs(shared, attempt)
        links = similar_pairs(pairs, attempt)
        if not links.isEmpty():
            classes = connected_components(spark, classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
        if last:
            break

    classed = sketches.join(classes, sketches["content"] == classes["node"], "left").select(
        "doc_id", "text_key", F.coalesce("component", "content").alias("component"))
    # Texts without words have no content hash: equal ones meet by their text, null and empty ones never.
    empty = F.col("text_key").isin(F.xxhash64(F.lit("")), F.xxhash64(F.lit(None).cast("string")))

    def group(kind: int, value: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.expr(value).alias("value"))

    classed = classed.withColumn("class", F.when(F.col("component").isNotNull(), group(0, "component"))
                                 .when(empty, group(1, "xxhash64(doc_id)")).otherwise(group(2, "text_key"))).drop("component")
    first = classed.groupBy("class").agg(F.min(F.struct(F.isnull("doc_id").alias("without"), "doc_id", "text_key")).alias("first"))
    return classed.join(first, "class").select(
        "doc_id", "text_key", F.col("first.doc_id").alias("class_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))).alias("kept"))
