"""Finding every window of a text that occurs elsewhere in a corpus.

A text is a sequence of units (bytes or words). A window is ``window`` units in a row.
Windows are not compared one by one:

1. Each window points to one *anchor*, a run of units in it with the smallest hash.
   Equal windows have anchors of equal hash, and neighbouring windows mostly share theirs,
   so a corpus has far fewer anchors than windows.
2. The *context* of an anchor is the text that its windows cover. Equal contexts stand for
   each other: of each, only the first place is looked at, and one other place.
3. The contexts that share an anchor are handed to the caller's ``compare``, which finds
   their common windows. What it finds in a context holds wherever that context stands.
   A context that may hold a window twice is handed over even if it stands alone.
4. Where more than ``CROWD`` contexts share an anchor, they are treated like a corpus of their own,
   with longer anchors. These tell apart what only a shorter one had in common, so each context
   is cut into a few parts, and again only where many differ: at the ends of common passages.
   The longest anchors are whole windows, which only equal windows share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from carelake.llm.documents import id_or_last, saved, slices, text_or_empty, text_tag

FACTOR = 0x9E3779B97F4A7C15
WHOLE = 1 << 64
PLACES = 30  # bits of a packed anchor that hold its place
CROWD = 1000


@dataclass(frozen=True)
class Context:
    """Text around an anchor: windows start at units 0 to ``len(starts) - window``."""

    id: int
    asked: bool  # whether its windows are still to be settled
    text: bytes
    starts: np.ndarray  # where units start in ``text``; the end of unit i is ``ends[i]``
    ends: np.ndarray


Compare = Callable[[list[Context], int], list[list[int]]]


def powers(n: int, factor: int = FACTOR) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


@dataclass(frozen=True)
class Units:
    """How a text is read: ``words`` (joined by single spaces) or ``bytes``."""

    words: bool

    def normal(self, text: str | bytes) -> bytes:
        text = text.encode() if isinstance(text, str) else text
        return b" ".join(text.split()) if self.words else text

    def cut(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all units in the joined texts, and how many units precede each text."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        if not self.words:
            at = np.arange(bounds[-1])
            return at, at + 1, bounds
        data = np.frombuffer(b"".join(texts), np.uint8)
        space = np.flatnonzero(data == 32)
        first, last = bounds[:-1][sizes > 0], bounds[1:][sizes > 0]
        starts = np.sort(np.concatenate([space + 1, first]))
        return starts, np.sort(np.concatenate([space, last])), np.searchsorted(starts, bounds)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        letters = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        if not self.words:
            return letters[data]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[data] * powers(len(data)))])
        return (sums[ends] - sums[starts]) * powers(len(data), pow(FACTOR, -1, WHOLE))[starts]


def anchors(hashes: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First and last window of each anchor of ``gram`` units, and the anchor's hash."""
    none = np.zeros(0, np.int64)
    count = len(hashes) - window + 1
    if count <= 0:
        return none, none, none
    run, length = hashes, 1
    while length < gram:
        step = min(length, gram - length)
        run = run[:-step] * np.uint64(pow(FACTOR, 3 * length, WHOLE)) + run[step:]
        length += step
    run = (run ^ (run >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    run ^= run >> np.uint64(32)
    span = window - gram + 1
    # Of equal hashes, one at a round place is taken, so that in a text of one letter many windows share it.
    place = np.arange(len(run), dtype=np.uint64)
    uneven = (place & np.uint64((1 << span.bit_length() - 1) - 1)) != 0
    least = run & ~np.uint64((1 << PLACES) - 1) | uneven.astype(np.uint64) << np.uint64(PLACES - 1) | place
    length = 1
    while 2 * length <= span:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    if length < span:
        least = np.minimum(least[: length - span], least[span - length :])
    inside = np.zeros(count + 1, np.int8)  # windows that lie within one text
    long = np.diff(bounds) >= window
    inside[bounds[:-1][long]] += 1
    inside[bounds[1:][long] - window + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    least[~inside] = WHOLE - 1
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], count) - 1
    first, last = first[inside[first]], last[inside[first]]
    return first, last, run[(least[first] & np.uint64((1 << PLACES - 1) - 1)).astype(np.int64)].view(np.int64)


def periodic(text: bytes, begins: np.ndarray, cores: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which contexts may hold a window twice.

    A core is what all windows of a context share: from the start of the last one to the end of
    the first. Between two equal windows the text repeats, so that the core also stands before itself.
    """
    view = memoryview(text)
    return np.fromiter((text.find(view[core:end], begin, end) < core for begin, core, end in
                        zip(begins.tolist(), cores.tolist(), ends.tolist(), strict=True)), bool, len(begins))


ANCHORS = "id long, tag long, key long, context long, first int, last int, periodic boolean"


def _anchor_rows(units: Units, window: int, gram: int, earlier_only: bool):
    """Anchors with their first and last windows; ``context`` and ``key`` together are a digest of 128 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            texts = [units.normal(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            joined = b"".join(texts)
            starts, ends, bounds = units.cut(texts)
            first, last, key = anchors(units.hashes(np.frombuffer(joined, np.uint8), starts, ends), bounds, window, gram)
            row = np.searchsorted(bounds, first, "right") - 1
            view = memoryview(joined)
            digests = np.fromiter((xxh3_64_intdigest(view[a:b]) for a, b in
                                   zip(starts[first].tolist(), ends[last + window - 1].tolist(), strict=True)), np.uint64, len(first))
            again = np.zeros(len(first), bool) if earlier_only else periodic(
                joined, starts[first], starts[last], ends[first + window - 1])
            rows = pa.array(row)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(rows), "tag": batch.column("tag").take(rows), "key": pa.array(key),
                "context": pa.array(digests.view(np.int64)), "first": pa.array((first - bounds[row]).astype(np.int32)),
                "last": pa.array((last - bounds[row]).astype(np.int32)), "periodic": pa.array(again)})

    return run


CONTEXTS = "key long, context long, id long, later boolean, least long, asked boolean, crowd long, text binary"


def _fetch(units: Units, window: int):
    """Texts of the contexts listed for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            out: list[tuple] = []
            for text, id_, wanted in zip(*(batch.column(c).to_pylist() for c in ("text", "id", "wanted")), strict=True):
                normal = units.normal(text)
                starts, ends, _ = units.cut([normal])
                out += [(w["key"], w["context"], id_, w["later"], w["least"], w["asked"], w["crowd"],
                         normal[starts[w["first"]] : ends[w["last"] + window - 1]]) for w in wanted]
                if len(out) > 20_000:
                    yield _rows(out, CONTEXTS)
                    out = []
            yield _rows(out, CONTEXTS)

    return run


TYPES = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, TYPES[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
                                      names=[name for name, _ in fields])


SPANS = "key long, context long, later boolean, least long, first int, last int"


def _compare(units: Units, window: int, compare: Compare):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out: list[tuple] = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            group = list(group)
            contexts = [Context(id_, asked, text, *units.cut([text])[:2]) for _, _, id_, _, _, asked, _, text in group]
            for (key, context, _, later, least, asked, _, _), found in zip(group, compare(contexts, window), strict=True):
                if asked and found:
                    found = np.array(found)
                    breaks = np.flatnonzero(np.diff(found) != 1)
                    out += [(key, context, later, least, a, b) for a, b in
                            zip(found[[0, *(breaks + 1)]].tolist(), found[[*breaks, -1]].tolist(), strict=True)]
            if len(out) > 20_000:
                yield _rows(out, SPANS)
                out = []
        yield _rows(out, SPANS)

    return run


def _repeats(texts: DataFrame, units: Units, window: int, span: int, compare: Compare, earlier_only: bool) -> DataFrame:
    """``id, tag, spans`` of the rows of ``texts`` (``id, tag, text``) with windows that occur again.

    ``span`` is the greatest number of windows that may share an anchor.
    """
    found = saved(texts.mapInArrow(_anchor_rows(units, window, window + 1 - span, earlier_only), ANCHORS), "anchors")
    place = F.struct("id", "tag", "first", "last")
    contexts = found.groupBy("key", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("place"), F.max(place).alias("other"),
        F.bool_or("periodic").alias("periodic"))
    # Where only earlier documents count, the first place of a context may differ from all later ones.
    second = F.expr("other.id > place.id" if earlier_only else "other <> place")
    contexts = contexts.withColumn("second", second)
    shared = contexts.groupBy("key").agg(
        F.sum("n").alias("n"), F.min("place.id").alias("lowest"), F.max("other.id").alias("highest"),
        F.bool_or("periodic").alias("periodic"),
        (F.count(F.lit(1)) + F.count_if("second")).alias("crowd")).where("lowest < highest" if earlier_only else "n > 1 or periodic")
    look = lambda at, later: F.struct(
        "key", "context", F.col(f"{at}.id").alias("id"), F.col(f"{at}.tag").alias("tag"), F.col(f"{at}.first").alias("first"),
        F.col(f"{at}.last").alias("last"), F.lit(later).alias("later"), F.col("place.id").alias("least"),
        F.lit(earlier_only or not later).alias("asked"), "crowd")
    looks = F.when(F.col("second"), F.array(look("place", False), look("other", True))).otherwise(F.array(look("place", False)))
    wanted = contexts.join(shared.select("key", "crowd").hint("rebalance"), "key").select(F.inline(looks))
    wanted = wanted.groupBy("id", "tag").agg(F.collect_list(F.struct(
        "key", "context", "first", "last", "later", "least", "asked", "crowd")).alias("wanted"))
    fetched = saved(texts.join(wanted, ["id", "tag"]).select("id", "text", "wanted").mapInArrow(_fetch(units, window), CONTEXTS),
                    "contexts")

    # Only equal windows share the longest anchors, so those never crowd.
    bounded = F.lit(span == 1) | (F.col("crowd") <= CROWD)
    grouped = fetched.where(bounded).repartition("key").sortWithinPartitions("key", "id", "later", "context")
    spans = grouped.mapInArrow(_compare(units, window, compare), SPANS)
    crowded = fetched.where(~bounded).withColumn("tag", F.xxhash64("key", "context", "later"))
    if not crowded.isEmpty():
        inner = _repeats(crowded.select("id", "tag", "text"), units, window, max(1, span // 8), compare, earlier_only)
        spans = spans.union(crowded.where("asked").join(inner, ["id", "tag"]).select(
            "key", "context", "later", "least", F.inline("spans")))
    spans = spans.groupBy("key", "context").agg(
        F.min("least").alias("least"), F.collect_set(F.struct("later", "first", "last")).alias("parts"))
    # Dealt anew, so that both sides of the join are shuffled for it and Spark can split a crowded key.
    here = found.withColumnRenamed("first", "begin").drop("last").join(spans.hint("rebalance"), ["key", "context"])
    here = here.select("id", "tag", "begin", "least", F.inline("parts")).where(
        "later = (id > least)" if earlier_only else "true")
    return here.groupBy("id", "tag").agg(F.collect_list(F.struct(
        (F.col("begin") + F.col("first")).alias("first"), (F.col("begin") + F.col("last")).alias("last"))).alias("spans"))


def repeated_windows(docs: DataFrame, units: Units, window: int, compare: Compare, earlier_only: bool) -> DataFrame:
    """``id, tag, text, spans`` per row of ``docs``; spans are first and last windows that occur again.

    With ``earlier_only`` an occurrence counts only in a document with a smaller id,
    else anywhere else, in the same text too. Rows without an id come last.
    """
    keyed = docs.select(id_or_last("doc_id").alias("id"), text_tag().alias("tag"), text_or_empty().alias("text"))
    spans = _repeats(keyed, units, window, 1 + 2 * window // 3, compare, earlier_only)
    return keyed.join(spans, ["id", "tag"], "left").select("id", "tag", "text", "spans")


def covered(spans: list[dict] | None, size: int, window: int) -> np.ndarray:
    """Which of ``size`` units lie in a window of the spans."""
    change = np.zeros(size + 1, np.int32)
    for span in spans or ():
        change[span["first"]] += 1
        change[span["last"] + window] -= 1
    return np.cumsum(change[:-1]) > 0
