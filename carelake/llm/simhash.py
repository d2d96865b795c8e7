"""Near-duplicate documents by SimHash.

A fingerprint's 64 bits are majority votes over the hashes of the text's
shingles, so similar texts have fingerprints that differ in few bits. Pairs are
found by pigeonhole: of ``BLOCKS`` blocks of bits, a pair with at most ``distance``
differing bits agrees in at least ``BLOCKS - distance`` whole ones. Fingerprints are
therefore grouped by each choice of that many blocks, and compared within the groups.
Crowded groups are split by further blocks in the same way.
Each distinct fingerprint is compared once, however many documents carry it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carelake.llm.documents import id_or_last, keep_rows, read_documents, saved, slices, texts_of
from carelake.operators.graph import connected_components
from carelake.operators.relational import union_all

BLOCKS = 6
CROWD = 4096  # distinct fingerprints that one task compares with each other
SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash over runs of ``shingle`` words, A-Z lower-cased; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxh64_intdigest(b" ".join(words), SEED)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
        hashes = [xxh64_intdigest(run, SEED) for run in runs]
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = np.array(hashes[start : start + (1 << 14)], "<u8")
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes)).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, tag, bits`` per row of ``docs``: the fingerprint as a signed long, and ``text_tag``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits = np.array([fingerprint(t, shingle) for t in texts_of(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "tag": batch.column("tag"), "bits": pa.array(bits)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("tag"))
    return rows.mapInArrow(run, "doc_id long, tag long, bits long")


def close_links(bits: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between distinct fingerprints that connect all those within ``distance`` of another.

    Each fingerprint is compared with all before it, but linked to one of each
    connected set among them only: links grow with the fingerprints, not their pairs.
    """
    member = np.arange(len(bits))
    for i in range(1, len(bits)):
        near = np.flatnonzero(np.bitwise_count(bits[:i] ^ bits[i]) <= distance)
        if len(near):
            sets, first = np.unique(member[near], return_index=True)
            yield np.full(len(sets), bits[i]), bits[near[first]]
            if len(sets) > 1:
                member[:i][np.isin(member[:i], sets)] = sets[0]
            member[i] = sets[0]


def _links(batches: Iterator[pa.RecordBatch], distance: int, crowd: int, small: int = 48) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` within groups of equal ``mask`` and ``agreed``; rows come sorted by these.

    The rows of a group above ``crowd`` are handed back as ``a`` and their ``mask``, to be grouped more finely.
    """

    def rows(a: np.ndarray, b: np.ndarray | None, mask: np.ndarray | None) -> pa.RecordBatch:
        column = lambda x: pa.nulls(len(a), pa.int64()) if x is None else pa.array(x.view(np.int64))
        return pa.RecordBatch.from_pydict({"a": column(a), "b": column(b), "mask": column(mask)})

    def of(key: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(0)]))
        sizes = np.diff(starts, append=len(bits))
        group = np.repeat(np.arange(len(starts)), sizes)
        few = sizes[group] <= small
        left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for step in range(1, int(min(sizes.max(), small))):
            at = np.flatnonzero((group[step:] == group[:-step]) & few[step:])
            at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
            left.append(bits[at])
            right.append(bits[at + step])
        for g in np.flatnonzero((sizes > small) & (sizes <= crowd)):
            for a, b in close_links(bits[starts[g] : starts[g] + sizes[g]], distance):
                left.append(a)
                right.append(b)
        yield rows(np.concatenate(left), np.concatenate(right), None)
        many = sizes[group] > crowd
        yield rows(bits[many], None, key[0, many])

    key, bits, crowded = np.zeros((2, 0), np.int64), np.zeros(0, np.uint64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.concatenate([key, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])], axis=1)
        bits = np.concatenate([bits, batch.column(2).to_numpy().view(np.uint64)])
        if crowded is not None:  # a group already handed back goes on in this batch
            more = int((key == crowded).all(0).sum())
            yield rows(bits[:more], None, key[0, :more])
            key, bits = key[:, more:], bits[more:]
            if not len(bits):
                continue
            crowded = None
        last = np.flatnonzero((key != key[:, -1:]).any(0))  # the last group may go on in the next batch
        done = last[-1] + 1 if len(last) else 0
        if len(bits) - done > crowd:
            done, crowded = len(bits), key[:, -1:]
        if done:
            yield from of(key[:, :done], bits[:done])
            key, bits = key[:, done:], bits[done:]
    if len(bits):
        yield from of(key, bits)


@cache
def finer(mask: int, distance: int) -> list[int]:
    """Masks that add a part of the other bits each; a pair that agrees under ``mask`` and differs
    in at most ``distance`` bits agrees under one of them."""
    free = [b for b in range(64) if not mask >> b & 1]
    cuts = [round(i * len(free) / (distance + 1)) for i in range(distance + 2)]
    return [mask | sum(1 << b for b in free[low:high]) for low, high in pairwise(cuts)]


def _regroup(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """``mask, agreed, bits`` under each finer mask for rows ``bits, mask``."""
    for batch in batches:
        bits, masks = (batch.column(i).to_numpy().view(np.uint64) for i in range(2))
        for mask in np.unique(masks):
            own = bits[masks == mask]
            for part in finer(int(mask), distance):
                chosen = np.full(len(own), part, np.uint64)
                yield pa.RecordBatch.from_pydict({name: pa.array(x.view(np.int64)) for name, x in (
                    ("mask", chosen), ("agreed", own & chosen), ("bits", own))})


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` between the distinct ``bits`` of ``prints``, enough to connect all within ``distance``.

    Groups that are too large for one task are grouped anew with more agreeing bits. Each time fewer
    bits are left to differ in, so that groups of distinct fingerprints end up small.
    """
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(edges)]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - distance)]
    signed = [F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks]
    keys = prints.select("bits", F.inline(F.array(*[
        F.struct(m.alias("mask"), F.col("bits").bitwiseAND(m).alias("agreed")) for m in signed]))).select("mask", "agreed", "bits")
    crowd = max(CROWD, 1 << distance)
    found = []
    while True:
        grouped = keys.repartition("mask", "agreed").sortWithinPartitions("mask", "agreed")
        compared = saved(
            grouped.mapInArrow(lambda batches: _links(batches, distance, crowd), "a long, b long, mask long"), "links")
        found.append(compared.where("mask IS NULL").select("a", "b"))
        crowded = compared.where("mask IS NOT NULL").select("a", "mask")
        if crowded.isEmpty():
            return union_all(found).distinct()
        keys = crowded.mapInArrow(lambda batches: _regroup(batches, distance), "mask long, agreed long, bits long").distinct()


def near_components(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``bits, component, component_id``: the smallest fingerprint that each is linked with,
    directly or through others, and the smallest ``doc_id`` among the documents of all these."""
    first = prints.groupBy("bits").agg(F.min(id_or_last("doc_id")).alias("doc_id"))
    labels = connected_components(near_links(first, distance), "a", "b")
    members = first.join(labels, first["bits"] == labels["node"], "left").select(
        "bits", "doc_id", F.coalesce("component", "bits").alias("component"))
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "component").select("bits", "component", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, tag, bits, component, component_id`` per document.

    Texts without words share the fingerprint 0 and are linked like any others.
    A document without an id comes last in its component.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    return prints.join(near_components(prints, distance), "bits").select("doc_id", "tag", "bits", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with the document of the smallest id of each component, columns unchanged."""
    found = near_duplicates(docs, shingle, distance).withColumn("id", id_or_last("doc_id"))
    # By component, as unrelated texts may share an id or have none.
    kept = found.groupBy("component").agg(F.min(F.struct("id", "tag")).alias("first"))
    return keep_rows(docs, kept.select("first.id", "first.tag"))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id it is connected with."""
    found = near_duplicates(read_documents(spark, source_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
