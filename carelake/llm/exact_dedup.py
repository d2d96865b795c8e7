"""Exact deduplication of documents by skew-safe combining.

Texts are equal when identical after each run of white space becomes one
space. Copies are merged three times, each time comparing the full content
and not only its digest: within each task (map-side aggregation), within each
digest and salt, where a group of copies that fills many tasks is spread over
``salts`` of them, and finally among the few winners of the salts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.documents import id_or_last, keep_rows, read_documents, text_or_empty, text_tag

SPACES = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per document: the id that stays for its text and the number of copies.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The smallest
    id of equal texts stays; a row without an id stays only if no equal text has
    one. NULL texts equal the empty text. Rows that repeat an id and a text
    are counted and reported each.
    """
    contents = docs.select("doc_id", F.regexp_replace(text_or_empty(), SPACES, " ").alias("content"))
    keyed = contents.withColumns({
        "digest": F.unhex(F.sha2("content", 256)),
        "salt": F.pmod(F.spark_partition_id(), F.lit(salts)),
    })
    salted = keyed.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    winners = salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size")).drop("content")
    # The winners are dealt anew for the join, so that Spark can split a digest with very many copies.
    return keyed.select("doc_id", "digest").join(winners.hint("rebalance"), "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    contents = docs.select(
        id_or_last("doc_id").alias("id"), text_tag().alias("tag"),
        F.regexp_replace(text_or_empty(), SPACES, " ").alias("content"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    keyed = contents.withColumn("digest", F.unhex(F.sha2("content", 256)))
    salted = keyed.groupBy("digest", "salt", "content").agg(F.min(F.struct("id", "tag")).alias("first"))
    kept = salted.groupBy("digest", "content").agg(F.min("first").alias("first")).select("first.id", "first.tag")
    return keep_rows(docs, kept)


def exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact_duplicates(read_documents(spark, source_dir))
