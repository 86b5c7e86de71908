"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed byte runs; a linear
layer turns that into a score per language. Both are trained by stochastic
gradient descent on a bounded sample of labelled texts, in one task. Afterwards each
bucket's embedding and the layer collapse into one score per language, so
that judging a text is a table lookup per byte.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.words import mix, text_slices

BUCKETS, DIMENSION = 1 << 15, 8
#: Lengths in bytes of the subwords; white space, digits and signs count as one kind of gap.
SUBWORDS = (2, 3, 4)
#: The model learns from about this many labelled texts of each language, of about this many bytes
#: together, and from none longer than that. It needs no more, and the sample does not grow with the corpus.
SAMPLE_PER_LANGUAGE, SAMPLE_BYTES, LONGEST_SAMPLE = 1000, 16 << 20, 1 << 17
#: Languages that are learned: those with the most labelled texts.
MOST_LANGUAGES = 200
EPOCHS, BATCH, RATE = 6, 32, 20.0
#: Texts of the sample that are kept out of training to calibrate scores and rejection.
CALIBRATION_SHARE = 5
#: A text is rejected if its lead is less than this part of what all known texts but this share get.
#: The calibrating texts are few and hold none of the oddest, so their lowest leads alone would be too high a bar.
LEAST_LEAD, ODD_SHARE = 1 / 3, 0.002
UNKNOWN = "und"

#: Bytes as subwords see them: small letters, all bytes beyond ASCII, and a blank for the rest.
_CODE = np.arange(256)
_FOLD = np.where((_CODE >= 65) & (_CODE <= 90), _CODE + 32, _CODE)
_FOLD = np.where((_FOLD >= 128) | ((_FOLD >= 97) & (_FOLD <= 122)), _FOLD, 32).astype(np.uint32)


def _subwords(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each text starts, and for each length the bucket of the subword at every byte.

    A subword that would run past its text's end falls into the extra bucket ``BUCKETS``.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _FOLD[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data is not None else np.empty(0, np.uint32)
    offsets = offsets - offsets[0]
    code, found = data.copy(), []
    for size in range(2, SUBWORDS[-1] + 1):
        whole = max(len(code) - size + 1, 0)
        code[:whole] = code[:whole] * np.uint32(256) + data[size - 1:]
        if size in SUBWORDS:
            buckets = ((code * np.uint32(0x9E3779B1) + np.uint32(size)) >> np.uint32(17)).astype(np.int32)
            for back in range(1, size):
                buckets[np.maximum(offsets[1:] - back, offsets[:-1])[offsets[1:] > offsets[:-1]]] = BUCKETS
            found.append(buckets)
    return offsets, found


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: For every language the score of every bucket, and 0 for the extra one.
    table: np.ndarray
    bias: np.ndarray
    #: Scores are divided by this before the softmax, so that they are honest chances.
    temperature: float
    #: A text is rejected if its best language leads the next one by less than this.
    least: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        offsets, found = _subwords(texts)
        lengths = np.diff(offsets)
        filled = np.flatnonzero(lengths)
        counts = sum(np.maximum(lengths - size + 1, 0) for size in SUBWORDS)
        sums = np.zeros((len(texts), len(self.languages)))
        for i, scores in enumerate(self.table) if len(filled) else ():
            sums[filled, i] = sum(np.add.reduceat(scores[buckets], offsets[:-1][filled]) for buckets in found)
        return sums / np.maximum(counts, 1)[:, None] + self.bias

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the best language's index, its chance, and whether it is rejected."""
        logits = self.logits(texts)
        return logits.argmax(axis=1), _softmax(logits / self.temperature).max(axis=1), _lead(logits) < self.least


def _lead(logits: np.ndarray) -> np.ndarray:
    """By how much the best language beats the next one; without another one, by any amount.

    A softmax is sure of itself even about a language it has never seen. The
    lead is not: texts in other languages fit two or more about equally well.
    """
    ranked = np.sort(logits, axis=1)
    return ranked[:, -1] - ranked[:, -2] if logits.shape[1] > 1 else np.full(len(logits), np.inf)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_language_model(texts: list[str], labels: list[str]) -> LanguageModel:
    """Train on whole texts. Every fifth one, in an order given by hash, only calibrates."""
    languages = sorted({*labels})
    target = np.searchsorted(languages, labels)
    order = np.argsort(mix(np.arange(len(texts), dtype=np.uint64)))
    held, used = order[::CALIBRATION_SHARE], np.delete(order, np.s_[::CALIBRATION_SHARE])
    used = used if len(used) else held
    rng = np.random.default_rng(0)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSION))
    layer, bias = rng.normal(0, 0.1, (DIMENSION, len(languages))), np.zeros(len(languages))

    bags = []  # each text as its distinct buckets and their shares
    for i in used:
        _, found = _subwords(pa.array([texts[i]], pa.large_string()))
        distinct, times = np.unique(np.concatenate(found), return_counts=True)
        times = times[distinct < BUCKETS]
        bags.append((distinct[distinct < BUCKETS], (times / max(times.sum(), 1)).astype(np.float32)))
    steps, step = EPOCHS * -(-len(used) // BATCH), 0
    for _ in range(EPOCHS):
        shuffled = rng.permutation(len(used))
        for at in range(0, len(used), BATCH):
            chosen = shuffled[at:at + BATCH]
            rows = np.concatenate([bags[i][0] for i in chosen])
            share = np.concatenate([bags[i][1] for i in chosen])
            text = np.repeat(np.arange(len(chosen)), [len(bags[i][0]) for i in chosen])
            weighted = embedding[rows] * share[:, None]
            average = np.stack([np.bincount(text, weighted[:, d], len(chosen)) for d in range(DIMENSION)], 1)
            error = _softmax(average @ layer + bias)
            error[np.arange(len(chosen)), target[used[chosen]]] -= 1
            error *= RATE * (1 - step / steps) / len(chosen)
            back = error @ layer.T
            layer -= average.T @ error
            bias -= error.sum(axis=0) / RATE
            np.subtract.at(embedding, rows, back[text] * share[:, None])
            step += 1
    model = LanguageModel(languages, np.vstack([embedding @ layer, np.zeros(len(languages))]).T.copy(), bias, 1.0, 0.0)

    logits, truth = model.logits(pa.array([texts[i] for i in held], pa.large_string())), target[held]
    rows = np.arange(len(held))
    loss = {t: -np.log(_softmax(logits / t)[rows, truth] + 1e-12).mean() for t in 2.0 ** np.arange(-5, 5, 0.5)}
    temperature = min(loss, key=loss.get)
    least = float(np.quantile(_lead(logits), ODD_SHARE)) * LEAST_LEAD
    return LanguageModel(languages, model.table, bias, temperature, least)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sample = sorted(row for batch in batches for row in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()))
    if sample:
        model = train_language_model([text for text, _ in sample], [lang for _, lang in sample])
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(vars(model))]})


def fit_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Train on a sample of ``labelled`` (doc_id, text, lang), whose bounds are the constants above.

    Rows are drawn by a hash of their id and text, so that a rerun draws the
    same. Null texts and labels are passed over; without any row there is no model.
    """
    size = F.octet_length("text")
    labelled = labelled.where(F.col("lang").isNotNull() & (size <= LONGEST_SAMPLE))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.sum(size).alias("bytes")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect()
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    wanted = F.lit(False)
    for lang, n, total in sizes:
        wanted |= (F.col("lang") == lang) & (draw < min(SAMPLE_PER_LANGUAGE / n, SAMPLE_BYTES / len(sizes) / max(total, 1)))
    trained = labelled.where(wanted).select("lang", "text").repartition(1).mapInArrow(_train, "model binary").first()
    return LanguageModel(**pickle.loads(trained.model)) if trained else None


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _judge(batches: Iterator[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    """Put lang_pred, score and rejected in the place of the text."""
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            rows = batch.slice(low, high - low)
            if model is None:
                best, score, unknown, names = np.zeros(len(rows), int), np.zeros(len(rows)), np.ones(len(rows), bool), np.array([UNKNOWN])
            else:
                (best, score, unknown), names = model.judge(rows.column("text")), np.array(model.languages)
            lettered = rows.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & (model is not None)
            out = {name: rows.column(name) for name in rows.schema.names if name not in ("text", "lettered")}
            yield pa.RecordBatch.from_pydict(out | {
                "lang_pred": pa.array(np.where(lettered, names[best], UNKNOWN).tolist(), pa.string()),
                "score": np.where(lettered, score, 0.0), "rejected": unknown | ~lettered})


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every row, judged by its whole text and nothing else.

    Returns doc_id, text_key, lang_pred, score and rejected. Texts that are
    null or hold no letter are ``und`` with score 0 and rejected. Other texts
    get their best language; they are rejected if it leads the next one by less
    than it does in texts of known languages. Without a model everything is ``und``.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), has_letter(F.col("text")).alias("lettered"), "text").mapInArrow(
        lambda batches: _judge(batches, model),
        f"doc_id {id_type}, text_key bigint, lang_pred string, score double, rejected boolean")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_known_language(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` without those whose text is in no language that the labelled ones teach."""
    model = fit_language_model(documents.where(~is_held_out()))
    bad = identify_language(documents, model).where("rejected").select(
        F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key"))
    same = documents["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(documents["text"]) == bad["bad_key"])
    return documents.join(bad, same, "left_anti")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out quarter marked."""
    documents = read_corpus(spark, tables_dir, "documents")
    model = fit_language_model(documents.where(~is_held_out()))
    return identify_language(documents, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
