"""Ranked search of documents for the terms of many items, over K2-treaps.

Each task lays out a grid for its documents: a row per term that is looked for, a column
per document, and in each cell that is not empty the impact of the term in the document. The grid is
halved both ways again and again; every square that is not empty keeps the greatest
impact in it. An item follows the squares of all its rows at once, over ranges of documents: the
sum of their weighted maxima bounds the score of every document in the range. The ranges
of the highest bound are halved first, and those below the last of the best documents so far are left out.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.documents import LAST_ID, id_or_last, read_documents, saved, slices, texts_of
from carelake.sources.tables import read_table

# Letters of ASCII in lower case, digits and all bytes of other characters; anything else parts terms.
TERM_BYTES = bytes(b if b > 127 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
ITEM_BYTES = 32 << 20  # of items' texts that are searched for at a time
GRID_CELLS = 4_000_000
CHILDREN = np.array([bin(mask).count("1") for mask in range(16)])


def terms(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


class Treap:
    """Impacts by row and column, in squares of doubling size. Each level lists the squares
    that are not empty so that the quarters of a square stand together on the level below."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        place = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            place |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        order = np.argsort(place)
        place, peaks = place[order], impacts[order]
        self.peaks, self.quarters, self.first = [peaks], [None], [None]
        for _ in range(self.height):
            first = np.flatnonzero(np.concatenate([[True], place[1:] >> 2 != place[:-1] >> 2]))
            self.quarters.append(np.bitwise_or.reduceat(1 << (place & 3), first))
            self.first.append(first)
            peaks, place = np.maximum.reduceat(peaks, first), place[first] >> 2
            self.peaks.append(peaks)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Score and column of the ``k`` best columns by weighted sum over ``rows``; ties by column."""
        width = max(1, 50_000 // len(rows))
        found: list[tuple[int, int]] = []
        least, number = 1, count()
        # Ranges of one length: the squares of all rows there (-1: empty), and where the range begins.
        ranges = [(-math.inf, 0, self.height, np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64))]
        while ranges and -ranges[0][0] >= least:
            _, _, level, squares, begins = heappop(ranges)
            if level:
                below = rows >> (level - 1) & 1
                quarters = np.where(squares < 0, 0, self.quarters[level][squares])
                parts = []
                for half in (0, 1):
                    quarter = 2 * below + half
                    inside = self.first[level][squares] + CHILDREN[quarters & ((1 << quarter) - 1)]
                    parts.append(np.where(quarters >> quarter & 1, inside, -1))
                squares = np.concatenate(parts)
                begins = np.concatenate([2 * begins, 2 * begins + 1])
                level -= 1
            bounds = np.where(squares < 0, 0, self.peaks[level][squares]) @ weights
            order = np.flatnonzero(bounds >= least)
            order = order[np.argsort(-bounds[order], kind="stable")]
            if level:
                for chosen in filter(len, (order[:width], order[width:])):
                    heappush(ranges, (-int(bounds[chosen[0]]), next(number), level, squares[chosen], begins[chosen]))
                continue
            found += zip((-bounds[order]).tolist(), begins[order].tolist(), strict=True)
            found = sorted(found)[:k]
            if len(found) == k:
                least = -found[-1][0]
        return [(-score, column) for score, column in found]


POSTINGS = "doc_id long, size int, terms array<int>, counts array<int>"


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: how many it has, and which of the terms in ``numbers`` how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, sizes, bounds, found, counts = [], [], [0], [], []
            for doc_id, text in zip(batch.column("id").to_pylist(), texts_of(batch), strict=True):
                words = terms(text)
                if words:
                    tally = Counter(filter(None, map(numbers.get, words)))
                    ids.append(doc_id)
                    sizes.append(len(words))
                    found += tally.keys()
                    counts += tally.values()
                    bounds.append(len(found))
            lists = (pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32())) for values in (found, counts))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), *lists],
                                             names=["doc_id", "size", "terms", "counts"])

    return docs.select(id_or_last("doc_id").alias("id"), "text").mapInArrow(run, POSTINGS)


def _best_of_tasks(items: list[tuple[np.ndarray, np.ndarray]], documents: int, all_terms: int, k: int):
    """The ``k`` best documents of each grid for each item (rows and weights)."""

    def search(grid: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(grid).sort_by("doc_id").combine_chunks()
        ids, sizes = (table.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "size"))
        lengths = table.column("terms").combine_chunks().value_lengths().to_numpy()
        rows, times = (table.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        columns = np.repeat(np.arange(len(ids)), lengths)
        relative = 50 + 50 * sizes * documents // all_terms
        treap = Treap(rows, columns, 1_000_000_000 * times // (1000 * times + 20 * relative[columns]))
        best = [(item, ids[column], score) for item, (wanted, weights) in enumerate(items) if len(rows)
                for score, column in treap.best(wanted, weights, k)]
        columns = zip(*best, strict=True) if best else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid, cells = [], 0
        for batch in batches:
            grid.append(batch)
            cells += len(batch.column("terms").flatten())
            if cells > GRID_CELLS:
                yield search(grid)
                grid, cells = [], 0
        if grid:
            yield search(grid)

    return run


def _search(docs: DataFrame, items: dict[int | None, set[bytes]], k: int) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())), 1)}
    index = saved(postings(docs, numbers), "postings")
    documents, all_terms = index.agg(F.count(F.lit(1)), F.sum("size")).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = {i: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for i, n in holding.items()}
    wanted = [np.array([i for i in sorted(map(numbers.get, words)) if weights.get(i)], np.int64) for words in items.values()]
    asked = [(at, rows) for at, rows in enumerate(wanted) if len(rows)]
    run = _best_of_tasks([(rows, np.array([weights[i] for i in rows.tolist()])) for _, rows in asked], documents, all_terms or 1, k)
    best = index.mapInArrow(run, "item long, doc_id long, score long").withColumn("part", F.pmod(F.hash("doc_id"), F.lit(64)))
    # The best of each part of the documents first, so that no task gets those of all tasks.
    for keys in (("item", "part"), ("item",)):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    ids = list(items)
    names = F.array(*[F.lit(ids[at]).cast("long") for at, _ in asked] or [F.lit(None).cast("long")])
    return best.select(F.get(names, F.col("item").cast("int")).alias("item_id"), "rank",
                       F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents of ``docs`` with the highest scores for each of ``items``.

    Both have a column ``text``; its terms are runs of letters, digits and characters outside ASCII, in lower
    case (of A to Z only). Rare terms weigh more, repeated ones ever less, and more in short documents. Only scores
    above 0 count; equal ones are ranked by ``doc_id``, documents without one last.
    Rows of one ``item_id`` are one item with the terms of all; NULL texts have no terms, and items
    without any term of a document no rows.

    Items are read in portions of bounded size; all documents are searched for each portion.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = size // ITEM_BYTES + 1
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for portion in range(portions):
        texts: dict[int | None, set[bytes]] = defaultdict(set)
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion).toLocalIterator():
            texts[item_id].update(terms(text))
        if texts:
            result = _search(docs, texts, k)
            found = result if portions == 1 else found.union(result)
    return found


def benchmark_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each item of the benchmark."""
    return search(read_documents(spark, source_dir), read_table(spark, source_dir, "benchmark"))
