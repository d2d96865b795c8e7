"""Cleaning and packing a text corpus, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept and the folder of the source tables, and returns a
DataFrame; all but the last return documents with unchanged columns. ``run``
writes each stage's result to the shared checkpoint folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm.bpe import tokenizer_path
from carelake.llm.documents import read_documents, saved
from carelake.llm.exact_dedup import without_exact_duplicates
from carelake.llm.language_id import train, with_known_language
from carelake.llm.packing import pack_documents
from carelake.llm.personal_data import without_personal_data
from carelake.llm.simhash import without_near_duplicates


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops texts that are far from every language of the labelled documents."""
    return with_known_language(docs, train(read_documents(spark, source_dir)))


def exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first of equal texts."""
    return without_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first of each group of texts with nearly equal fingerprints."""
    return without_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Masks personal data in the texts."""
    return without_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Assigns the documents' tokens to training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", exact_copies),
    ("near_dedup", near_copies),
    ("personal_data", personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, source_dir), name)
    return STAGES[-1][1](spark, docs, source_dir)
