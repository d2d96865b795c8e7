"""Reading documents, identifying their rows, and cutting record batches to size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import checkpoint_dir, run_folder
from carelake.sources.tables import read_table

# Stands for a NULL id: such rows come after all others.
LAST_ID = 2**63 - 1


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def id_or_last(name: str) -> Column:
    """The id column, with NULL ids ordered after every other id."""
    return F.coalesce(F.col(name).cast("long"), F.lit(LAST_ID))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Used for results that are costly to compute and read more than once. The
    files outlive any executor; the owner of the folder removes them.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, kept: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (columns ``id``, ``tag``), all columns unchanged.

    ``tag`` is ``text_tag`` of the row's text, so that two texts under one id
    are told apart. Of rows that repeat both id and text, one stays.
    """
    taken = set(docs.columns)
    id_name, tag_name = (next(n for n in (f"{base}{i}" for i in range(len(taken) + 1)) if n not in taken)
                         for base in ("row_id_", "row_tag_"))
    keyed = docs.withColumns({id_name: id_or_last(id_column), tag_name: text_tag(text_column)})
    chosen = kept.select(F.col("id").alias(id_name), F.col("tag").alias(tag_name))
    return (keyed.join(chosen, [id_name, tag_name], "left_semi")
            .dropDuplicates([id_name, tag_name]).select(*[F.col(f"`{c}`") for c in docs.columns]))


def text_tag(name: str = "text") -> Column:
    return F.xxhash64(text_or_empty(name))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches with at most about ``max_bytes`` of text each (one row at least)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return [t or "" for t in batch.column(column).to_pylist()]
