"""Near-duplicate documents by SimHash and ball hashing.

A fingerprint has 64 bits, and those of similar texts differ in few of them. To
find all pairs within three bits, every fingerprint emits the variants within
half that distance: a pair then meets halfway, at a variant of both. Three is
odd, so one side of a pair has to go two bits far. Fingerprints at an odd
distance have different parity, so only those with an odd number of ones do, and
of three bits two always lie in the same half, so only such pairs are flipped:
65 variants for one side and 1,057 for the other.

Variants are shuffled in packs and sorted. At each variant that several
fingerprints reach, one that came no more than a bit far is the centre. It is
within three bits of all others, and so are no two that have no centre between
them, so linking each to the centre keeps every class whole at a cost in
proportion to the variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.similarity import connected_components
from cohortlens.llm.words import mix
from cohortlens.sources.storage import cut_lineage

BITS, DISTANCE, SHINGLE, SEED = 64, 3, 3, 42
#: Words of a text that are hashed at a time, so that memory does not follow a text's length.
WORDS_AT_ONCE = 1 << 16
#: Fingerprints whose variants are made at a time, and variants that one sorting task is to hold.
BALLS_AT_ONCE, VARIANTS_PER_PACK = 1 << 12, 1 << 22

_UPPER_TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _flips() -> np.ndarray:
    """Bits to flip: none, each one, then each pair within the same half."""
    one = [1 << i for i in range(BITS)]
    return np.array([0, *one, *(a | b for half in (one[:BITS // 2], one[BITS // 2:]) for a, b in combinations(half, 2))], np.uint64)


FLIPS = _flips()


def fingerprint(text: str | None) -> int:
    """SimHash of a text: a bit is 1 if more than half of the hashed runs of three words have it.

    A text of fewer words is one run; one without words, or null, has fingerprint 0.
    """
    rest, words = (text or "").encode("utf-8", "surrogatepass").translate(_UPPER_TO_LOWER), []
    ones, n = np.zeros(BITS, np.int64), 0
    while rest:
        more = rest.split(None, WORDS_AT_ONCE)  # white space of ASCII only, as these are bytes
        rest = more.pop() if len(more) > WORDS_AT_ONCE else b""
        words = words[1 - SHINGLE:] + more
        runs = [words] if not (rest or n or len(words) >= SHINGLE) and words else zip(words, words[1:], words[2:])
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def _variants(batches: Iterator[pa.RecordBatch], packs: int) -> Iterator[pa.RecordBatch]:
    """The variants of many fingerprints and the flips that made them, dealt by hash into ``packs``."""
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
        for low in range(0, len(prints), BALLS_AT_ONCE):
            some = prints[low:low + BALLS_AT_ONCE]
            odd = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=1) % 2 == 1
            sides = [(some[~odd], BITS + 1), (some[odd], len(FLIPS))]
            made = np.concatenate([(side[:, None] ^ FLIPS[:reach]).ravel() for side, reach in sides])
            flips = np.concatenate([np.tile(np.arange(reach, dtype=np.uint16), len(side)) for side, reach in sides])
            pack = (mix(made) % np.uint64(packs)).astype(np.int32)
            order = np.argsort(pack, kind="stable")
            made, flips = made[order], flips[order]
            present, first = np.unique(pack[order], return_index=True)
            ends = np.append(first[1:], len(made))
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), pa.array([made[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                 pa.array([flips[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], ["pack", "variants", "flips"])


def _links(pack: pa.Table) -> pa.Table:
    """Link all fingerprints that meet at a variant to one that is at most a bit away from it."""
    made = np.frombuffer(b"".join(pack.column("variants").to_pylist()), np.uint64)
    flips = np.frombuffer(b"".join(pack.column("flips").to_pylist()), np.uint16)
    order = np.lexsort((flips > BITS, made))
    made, flips = made[order], flips[order]
    new = np.append(True, made[1:] != made[:-1])
    centre = np.flatnonzero(new)[np.cumsum(new) - 1]
    met = np.flatnonzero(~new & (flips[centre] <= BITS))
    ends = np.stack([made[met] ^ FLIPS[flips[met]], made[met] ^ FLIPS[flips[centre[met]]]])
    near = np.unpackbits((ends[0] ^ ends[1]).view(np.uint8).reshape(-1, 8), axis=1).sum(axis=1) <= DISTANCE
    a, b = np.unique(ends[:, near], axis=1).view(np.int64)
    return pa.table({"a": a, "b": b})


def linked_fingerprints(prints: DataFrame, count: int) -> DataFrame:
    """Links (a, b) that join all of ``count`` distinct fingerprints within three bits of each other."""
    packs = max(1, -(-count * (BITS + 1 + len(FLIPS)) // (2 * VARIANTS_PER_PACK)))
    # Variants are some 500 times as large as their fingerprints, so both sides get a task for each pack.
    made = prints.select("fingerprint").repartition(packs).mapInArrow(
        lambda batches: _variants(batches, packs), "pack int, variants binary, flips binary")
    return made.repartition(packs, "pack").groupBy("pack").applyInArrow(_links, "a bigint, b bigint")


def similar_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Fingerprint and class of every row of ``documents`` (doc_id, text).

    Fingerprints at three or fewer differing bits are linked, and a class is
    all that links connect; ``component_id`` is its least doc_id. Null, empty
    and blank texts have fingerprint 0 and are linked like any other. Repeated
    rows stay, and a row without doc_id has the class of its fingerprint.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = cut_lineage(spark, documents.select("doc_id", "text").mapInArrow(
        _fingerprinted, f"doc_id {id_type}, fingerprint bigint"), "fingerprints")
    prints = cut_lineage(spark, found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    classes = connected_components(spark, linked_fingerprints(prints, prints.count()))
    classed = prints.join(classes, prints["fingerprint"] == classes["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = classed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = classed.join(first, "component").select("fingerprint", "component_id")
    return found.join(ids, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and class of every document."""
    return similar_documents(spark, read_corpus(spark, tables_dir, "documents"))
