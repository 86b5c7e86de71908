"""MinHash fingerprints of documents, and how stable they are under edits.

A fingerprint keeps, for each of 128 hash permutations, the least hash among
a text's runs of five words. The share of equal entries of two fingerprints
estimates the Jaccard similarity of the two texts' runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.similarity import duplicate_classes
from cohortlens.llm.words import PLAIN_WORDS, mix, shingles, split_words, text_slices

SHINGLE, ENTRIES = 5, 128
#: Bands of five entries: at similarity 0.8 all of the 25 bands differ once in 50,000 pairs.
BAND_ROWS = 5

_SEEDS = mix(np.arange(1, 2 * ENTRIES + 1, dtype=np.uint64))
#: x -> a x + b modulo 2**32 with odd a is a permutation of the 32-bit numbers.
_FACTORS, _SHIFTS = (_SEEDS[:ENTRIES] | np.uint64(1)).astype(np.uint32), _SEEDS[ENTRIES:].astype(np.uint32)


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of 128 16-bit entries per text; texts without words share one of their own."""
    hashes, counts = shingles(split_words(texts, PLAIN_WORDS), SHINGLE)
    least = np.full((ENTRIES, len(texts)), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(counts)
    if len(filled):
        starts, x = (np.cumsum(counts) - counts)[filled], (hashes >> np.uint64(32)).astype(np.uint32)
        for i in range(ENTRIES):
            least[i, filled] = np.minimum.reduceat(x * _FACTORS[i] + _SHIFTS[i], starts)
    return least.T.astype(np.uint16)  # the low half: the high half of a minimum is nearly always zero


def _hex(signature: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in signature.astype(">u2")]


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint rows that come in order, each against the row after it.

    The last row of a range is followed by a guest, the first row of the next
    range, which is there to be compared with and yields no row itself.
    """
    last = None
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            rows = batch.slice(low, high - low)
            ids, places = rows.column("doc_id").to_pylist(), rows.column("place").to_pylist()
            texts = [t or "" for t in rows.column("text").to_pylist()]
            marks = signatures(rows.column("text"))
            if last is not None:
                ids, places, texts = [last[0], *ids], [last[1], *places], [last[2], *texts]
                marks = np.vstack([last[3][None], marks])
            last = ids[-1], places[-1], texts[-1], marks[-1]
            own = [i for i in range(len(ids) - 1)
                   if not places[i]["guest"] and places[i]["range"] == places[i + 1]["range"]]
            if not own:
                continue
            changed = [edited(texts[i], texts[i + 1]) for i in own]
            changed_marks, after = signatures(pa.array(changed, pa.large_string())), [i + 1 for i in own]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[i] for i in own], batch.column("doc_id").type),
                "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
                "fingerprint": _hex(marks[own]), "edited_fingerprint": _hex(changed_marks),
                "near_edited": (marks[own] == changed_marks).mean(axis=1),
                "near_next": (marks[own] == marks[after]).mean(axis=1)})


def fingerprint_stability(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy that borrows from the next document.

    "Next" follows ascending doc_id (null first, rows that share an id by a
    hash of their text) and wraps around. Texts are shuffled once, into id
    ranges; what ranges need of each other is one row each. A null text is
    empty. Returns a row per input row.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = documents.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n)
    id_range = F.size(F.filter(F.array(*map(F.lit, sorted({*bounds}))).cast("array<bigint>"), lambda b: b <= F.col("doc_id")))
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"), id_range.alias("range"))
    firsts = sorted((r.range, r.first) for r in rows.groupBy("range").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).collect())
    # One row per range: the range before it receives its first document as a guest.
    guests = spark.createDataFrame(
        [(first.doc_id, first.text_key, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)],
        "guest_id long, guest_key long, guest_range int")
    is_guest = F.col("doc_id").eqNullSafe(F.col("guest_id")) & (F.col("text_key") == F.col("guest_key"))

    def place(id_range: str, guest: bool):
        return F.struct(F.col(id_range).alias("range"), F.lit(guest).alias("guest"))

    places = F.when(F.col("guest_range").isNull(), F.array(place("range", False))).otherwise(
        F.array(place("range", False), place("guest_range", True)))
    ordered = (rows.join(F.broadcast(guests), is_guest, "left")
               .select("doc_id", "text", "text_key", F.explode(places).alias("place"))
               .repartition(n, "place.range").sortWithinPartitions("place.range", "place.guest", "doc_id", "text_key"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return ordered.select("doc_id", "place", "text").mapInArrow(
        _compare, f"doc_id {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")


def similar_documents(spark: SparkSession, documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Classes of near-duplicates by these fingerprints: signature bands are joined, Jaccard similarity is verified."""
    return duplicate_classes(spark, documents, signatures, BAND_ROWS, threshold)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_stability(spark, read_corpus(spark, tables_dir, "documents"))
