"""The paged provider directory.

The directory service answers ``SELECT * ... LIMIT n OFFSET m`` requests
with a JSON array of records whose values are all strings or null. Fetched
pages arrive as rows (page_offset, page_size, fetched_at, body); a page may
have been fetched twice with an identical body.

Reading follows the service's paging rules: pages are taken in offset
order, one per offset, starting at offset 0; reading stops when no page
exists at the next offset, at an empty page, after a page shorter than its
requested size, or once ``limit`` records have been read (0 = no limit).
The pages to read are found by joins over their offsets; the bodies are parsed in
parallel, one page per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.session import reliable_checkpoint
from carelake.sources.schemas import PROVIDER_RECORD_FIELDS

_RECORDS = T.ArrayType(T.MapType(T.StringType(), T.StringType(), True))


def unique_pages(pages: DataFrame) -> DataFrame:
    """One page per offset: the latest fetch (bodies of re-fetches are identical)."""
    latest = pages.groupBy("page_offset").agg(
        F.max_by(F.struct("page_size", "body"), "fetched_at").alias("p")
    )
    return latest.select("page_offset", F.col("p.page_size").alias("page_size"), F.col("p.body").alias("body"))


def _with_records(pages: DataFrame) -> DataFrame:
    records = F.from_json(F.col("body"), _RECORDS)
    unreadable = records.isNull() & (F.length(F.trim("body")) > 0)
    failed = F.raise_error(F.concat(F.lit("unreadable provider page at offset "), F.col("page_offset").cast("string")))
    return pages.withColumn("records", F.when(unreadable, failed.cast(_RECORDS)).otherwise(records)).withColumn(
        "n_records", F.coalesce(F.size("records"), F.lit(0))
    )


def _chain(index: DataFrame) -> list[tuple[int, int, int]]:
    """The pages that a reader gets to from offset 0: first and last offset of each run, and its step.

    A run is made of full pages of one size, each at the end of the one before. Its end
    is found by a join, so there is one step here per change of the page size, not per page.
    """
    runs, at = [], 0
    while True:
        page = index.where(F.col("page_offset") == at).first()
        if page is None or page["n_records"] == 0:
            return runs
        size = page["page_size"]
        if size <= 0 or page["n_records"] < size:
            return [*runs, (at, at, 1)]
        full = index.where((F.col("page_size") == size) & (F.col("n_records") >= size) & (F.col("page_offset") >= at)
                           & ((F.col("page_offset") - at) % size == 0)).select("page_offset")
        followed = full.select((F.col("page_offset") - size).alias("page_offset"))
        last = full.join(followed, "page_offset", "left_anti").agg(F.min("page_offset")).first()[0]
        runs.append((at, last, size))
        at = last + size


def readable_pages(pages: DataFrame) -> DataFrame:
    """The pages a sequential reader would consume, with their parsed records.

    Pages that no request of such a reader asks for are left out, whatever they hold. A page
    with a body that is no JSON array fails the reading; only an empty array or body ends it.
    """
    parsed = _with_records(unique_pages(pages))
    reached = F.lit(False)
    for first, last, step in _chain(reliable_checkpoint(parsed.select("page_offset", "page_size", "n_records"))):
        reached |= F.col("page_offset").between(first, last) & ((F.col("page_offset") - first) % step == 0)
    return parsed.where(reached)


def provider_records(
    pages: DataFrame, limit: int = 0, keys: list[str] | None = None, follow_paging: bool = True
) -> DataFrame:
    """One row per record in offset then array order, keys as string columns.

    With ``follow_paging`` only the pages a sequential reader would consume
    are read (see ``readable_pages``); without it, every record of every
    distinct page. Record positions are ``page_offset + position in page``:
    every page before the last read one is full, so this equals the number
    of records before.
    """
    readable = readable_pages(pages) if follow_paging else _with_records(unique_pages(pages))
    records = readable.select(
        "page_offset", F.posexplode("records").alias("pos", "record")
    ).withColumn("record_index", F.col("page_offset") + F.col("pos"))
    if limit:
        records = records.where(F.col("record_index") < F.lit(limit))
    if keys is None:
        keys = record_keys(records)
    return records.select(
        "record_index", *[F.col("record")[k].alias(k) for k in keys]
    )


def record_keys(records: DataFrame) -> list[str]:
    """The union of record keys: the directory's known keys in their usual
    order, then any other key found, sorted."""
    found = {
        r["k"]
        for r in records.select(F.explode(F.map_keys("record")).alias("k")).distinct().collect()
    }
    known = list(PROVIDER_RECORD_FIELDS)
    return known + sorted(found - set(known))
