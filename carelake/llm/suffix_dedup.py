"""Removing byte strings that occur more than once, by suffix arrays.

Contexts that share an anchor are sorted as one suffix array per group, in two
stages: only suffixes smaller than their successors are sorted directly; each
other one is placed by a scan over the buckets of first bytes, in which its
successor comes before it. Neighbours in the array with a common prefix of a whole
window are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.documents import LAST_ID, read_documents, slices, texts_of
from carelake.llm.repeats import Context, Units, covered, repeated_windows

WINDOW = 400
BYTES = Units(words=False)
END = b"\xff"  # in no UTF-8 text, and larger than all of its bytes


def sorted_suffixes(text: bytes, starts: list[range], depth: int) -> list[int]:
    """The places in ``starts`` by the ``depth`` bytes that follow them.

    Each range must end at a suffix smaller than its successor.
    """
    data = np.frombuffer(text + END, np.uint8).astype(np.int16)
    step = np.sign(np.diff(data))
    change = np.where(step != 0, np.arange(len(step)), len(step) - 1)
    smaller = (step[np.minimum.accumulate(change[::-1])[::-1]] > 0).tolist()
    direct = [p for places in starts for p in places if smaller[p]]
    direct.sort(key=lambda p: text[p : p + depth])
    induced = {p for places in starts for p in places if not smaller[p]}
    buckets: dict[int, tuple[list[int], list[int]]] = {}
    for p in direct:
        buckets.setdefault(text[p], ([], []))[1].append(p)
    for p in induced:
        buckets.setdefault(text[p], ([], []))
    order: list[int] = []
    for byte in sorted(buckets):
        for bucket in buckets[byte]:  # the first grows while it is scanned
            for p in bucket:
                order.append(p)
                if p - 1 in induced:
                    buckets[text[p - 1]][0].append(p - 1)
    return order


def common_windows(contexts: list[Context], window: int) -> list[list[int]]:
    """Windows of each context that occur elsewhere in the group."""
    text = END.join(c.text for c in contexts) + END
    begins = np.cumsum([0, *(len(c.text) + 1 for c in contexts)]).tolist()
    starts, owner = [], {}
    for k, context in enumerate(contexts):
        first, last = begins[k], begins[k] + len(context.text) - window
        owner |= dict.fromkeys(range(first, last + 1), k)
        end = last
        while text[end] >= text[end + 1]:  # up to a suffix that is certainly smaller than the next
            end += 1
        starts.append(range(first, end + 1))
    found: list[list[int]] = [[] for _ in contexts]
    before, repeated = -1, False
    for p in (p for p in sorted_suffixes(text, starts, window) if p in owner):
        if before >= 0 and text[before : before + window] == text[p : p + window]:
            if not repeated:
                found[owner[before]].append(before - begins[owner[before]])
            found[owner[p]].append(p - begins[owner[p]])
            repeated = True
        else:
            repeated = False
        before = p
    return [sorted(f) for f in found]


def without_repeated_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per document.

    Each byte goes that is covered by ``window`` bytes which also start anywhere else,
    in the same text or another one. ``kept`` is binary, as a cut may fall inside a character.
    A NULL text has no bytes; rows that repeat an id and a text are repeats of each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(texts_of(batch), batch.column("spans").to_pylist(), strict=True):
                data = text.encode()
                gone = covered(spans, len(data), window)
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if spans else data)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("id"), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})

    found = repeated_windows(docs, BYTES, window, common_windows, earlier_only=False)
    return found.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def repeated_strings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number of bytes, of removed ones and of removed runs, and a digest of the rest."""
    found = without_repeated_strings(read_documents(spark, source_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
