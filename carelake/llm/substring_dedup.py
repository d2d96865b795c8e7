"""Removing passages that an earlier document already has, by Relative Lempel-Ziv parsing.

Contexts that share an anchor form a reference block. In the order of their
ids, they are factored greedily against an index of what the block holds from
earlier documents: a factor is copied from its source for as long as both
agree. Factors of at least a window become duplicate spans. Windows that cross the end of
a factor may occur elsewhere in the block, so parsing goes on with the first of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.documents import LAST_ID, read_documents, slices, texts_of
from carelake.llm.repeats import Context, Units, covered, repeated_windows

WINDOW = 50
WORDS = Units(words=True)


def parse(contexts: list[Context], window: int) -> list[list[int]]:
    """Windows of each context that a context of a smaller id has. Contexts come sorted by id."""
    index: dict[bytes, tuple[list[bytes], int]] = {}
    found: list[list[int]] = []
    for _, same in groupby(contexts, key=lambda c: c.id):
        new: dict[bytes, tuple[list[bytes], int]] = {}
        for context in same:
            words, windows, at = context.text.split(b" "), [], 0
            starts, ends = context.starts.tolist(), context.ends.tolist()
            while at + window <= len(words):
                text = context.text[starts[at] : ends[at + window - 1]]
                source, place = index.get(text, (None, 0))
                if source is None:
                    new.setdefault(text, (words, at))
                    at += 1
                    continue
                length = window
                while (at + length < len(words) and place + length < len(source)
                       and words[at + length] == source[place + length]):
                    length += 1
                windows += range(at, at + length - window + 1)
                at += length - window + 1
            found.append(windows)
        index |= new
    return found


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` per document.

    Words are runs of other than white space. Each word goes that is covered by
    ``window`` words in a row which also stand in a document with a smaller id; what is kept
    is joined by single spaces. Documents without an id count as the last; a NULL
    text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, removed, kept = [], [], []
            for text, spans in zip(texts_of(batch), batch.column("spans").to_pylist(), strict=True):
                words = text.encode().split()
                gone = covered(spans, len(words), window) if spans else ()
                sizes.append(len(words))
                removed.append(int(sum(gone)) if spans else 0)
                kept.append(b" ".join(w for w, g in zip(words, gone, strict=True) if not g) if spans else b" ".join(words))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("id"), "n_words": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    found = repeated_windows(docs, WORDS, window, parse, earlier_only=True)
    return found.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number of words, of removed ones, and a digest of the rest."""
    found = without_repeated_passages(read_documents(spark, source_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
