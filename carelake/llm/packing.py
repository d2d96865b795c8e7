"""Packing token sequences of many lengths into as few fixed-size ones as possible.

The plan works on the number of pieces of each length, not on the pieces, so
it is as small for a large corpus as for a small one. Starting with the longest
length, the gap that a piece leaves is looked up among the single lengths, the
sums of two and the sums of three that are still available; a combination that
fills the gap exactly is used as often as its counts allow. What has no exact
complement is filled up best-fit: with the longest piece that fits, again and
again. The pieces are then numbered within their length, in parallel, and take
the places that the plan holds for these numbers.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.bpe import encoder, tokenizer_path
from carelake.llm.documents import read_documents, saved, slices

CAPACITY = 1024
END_OF_TEXT = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """Each text's token ids and ``end_id``, cut into pieces of at most ``capacity`` tokens.

    Only longer documents are cut; their first piece takes the remainder, so that
    the others are full. One row per piece with its place in the document and the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file)
        for batch in slices(batches, "text", 8 << 20):
            ids, bounds = own.encode_all(batch.column("text"))
            ends = bounds[1:] + np.arange(1, batch.num_rows + 1)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(batch.num_rows), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = sizes[row] - (pieces[row] - 1 - number) * capacity
            start = np.maximum(stop - capacity, 0)
            begin = (ends - sizes)[row]
            data = memoryview(ids).cast("B")
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin + start, begin + stop, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)), "piece": pa.array(number, pa.int32()),
                "start": pa.array(start), "length": pa.array(stop - start), "ids_crc32": pa.array(crc, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences: (lengths side by side, how many sequences are filled so)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            filling = _exact_complement(left, capacity - longest)
            if filling is None:
                filling, gap = (), capacity - longest
                while gap and len(fits := np.flatnonzero(left[1 : gap + 1])):
                    filling, gap = (*filling, int(fits[-1]) + 1), gap - int(fits[-1]) - 1
                    left[filling[-1]] -= 1
                for length in filling:
                    left[length] += 1
            left[longest] += 1
            used = Counter((longest, *filling))
            times = min(int(left[length]) // n for length, n in used.items())
            for length, n in used.items():
                left[length] -= times * n
            plan.append(((longest, *filling), times))
    return plan


def _exact_complement(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths with the sum ``gap``, the longest first."""
    if gap == 0:
        return ()
    if left[gap]:
        return (gap,)
    lengths = np.flatnonzero(left[:gap])[::-1]
    pair = _pair(left, lengths, gap)
    if pair:
        return pair
    for a in lengths[3 * lengths >= gap]:
        left[a] -= 1
        pair = _pair(left, lengths[lengths <= a], gap - int(a))
        left[a] += 1
        if pair:
            return (int(a), *pair)
    return None


def _pair(left: np.ndarray, lengths: np.ndarray, total: int) -> tuple[int, int] | None:
    a = lengths[(2 * lengths >= total) & (lengths < total)]
    found = a[(left[a] > 0) & (left[total - a] > (2 * a == total))]
    return (int(found[0]), total - int(found[0])) if len(found) else None


def pack(pieces: DataFrame, capacity: int = CAPACITY, per_block: int = 50_000) -> DataFrame:
    """``pieces`` with the sequence that each goes to and its offset there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and is read
    several times, so it should be stored. Sequences are filled from offset 0
    without gaps. The driver sees one count for each length only.
    """
    blocks = max(1, -(-pieces.count() // per_block))
    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    sizes = blocked.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # For the k-th piece of a length: which run of equal sequences it falls into, and where.
    taken, runs, first_sequence = Counter(), [], 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            runs.append((length, taken[length], first_sequence, offset))
            taken[length] += times
            offset += length
        first_sequence += times
    runs.sort()
    length, rank, sequence, offset = np.array(runs, np.int64).reshape(-1, 4).T
    largest = max(taken.values(), default=0) + 1

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    ranked = blocked.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "block"])
    ranked = ranked.select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = frame.pop("rank").to_numpy()
            run = np.searchsorted(length * largest + rank, frame["length"].to_numpy() * largest + own, "right") - 1
            yield frame.assign(sequence_id=sequence[run] + own - rank[run], offset=offset[run])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: its tokens' place in the document, its
    sequence and its offset there. A NULL or empty text is the end token alone."""
    return pack(saved(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)


def packed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pack_documents(read_documents(spark, source_dir), tokenizer_path())
