"""Turn raw documents into a training mixture, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.darts import without_near_duplicates
from cohortlens.llm.decontamination import without_contaminated
from cohortlens.llm.language import with_known_language
from cohortlens.llm.mixing import mixed_documents
from cohortlens.llm.secrets import redact_secrets
from cohortlens.sources.storage import cut_lineage


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled ones teach, and texts without letters."""
    return with_known_language(spark, docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(spark, docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that passages of the ``benchmark`` table fill to a twentieth or more."""
    return without_contaminated(spark, docs, read_corpus(spark, tables_dir, "benchmark"))


def without_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a marker in the place of live-looking credentials; every document stays."""
    return redact_secrets(spark, docs)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics reach their shares of tokens."""
    return mixed_documents(spark, docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_texts),
    ("decontamination", clean_of_benchmarks),
    ("secrets", without_credentials),
    ("mixture", mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Every stage's result is written to shared storage and read again, so a
    lost executor costs at most the tasks it was running.
    """
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, tables_dir), name)
    return docs
