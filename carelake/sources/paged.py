"""A LIMIT/OFFSET-paged JSON service as a parallel Spark data source.

The provider-directory service answers ``[SELECT * FROM <dataset>][ LIMIT n
OFFSET m]`` with a JSON array of records. Reading it page after page from
one client is serial; this source plans the pages on the driver and lets
each task fetch its own range of pages:

* the end of the data is ``total_rows`` if given, otherwise found with
  one-row requests (doubling, then bisection), which costs O(log n) requests;
* the pages are split into ``partitions`` contiguous ranges, one input
  partition each;
* a page shorter than the page size before the last page, an empty page
  where data was expected, or a failed request raise: the read never
  silently returns a prefix;
* ``limit`` (0 = no limit) truncates the read to the first records;
* every record carries ``record_index``, its position in the service's order, and
  ``other``, a map of its keys that have no column of their own.

The transport is pluggable: ``http`` requests ``<url>?query=<sql>`` with a
timeout; ``files`` answers the same requests from recorded pages
``<path>/<start>.json`` (the page that started at that offset), which is how
recorded responses are replayed.

Register with ``spark.dataSource.register(PagedDirectorySource)`` and read
with ``spark.read.format("paged_directory").options(...).load()``.
"""

from __future__ import annotations

import bisect
import json
import math
import os
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from carelake.sources.schemas import PROVIDER_RECORD


class PageFetchError(RuntimeError):
    """A page request failed or returned something other than a JSON array."""


def page_query(dataset: str, limit: int, offset: int) -> str:
    """The request text of one page."""
    return f"[SELECT * FROM {dataset}][LIMIT {limit} OFFSET {offset}]"


def fetch_page(options: dict, size: int, offset: int) -> list[dict]:
    """Fetch one page of at most ``size`` records starting at ``offset``."""
    transport = options.get("transport", "http")
    if transport == "files":
        records = _replay(options["path"], size, offset)
    elif transport == "http":
        query = page_query(options["dataset"], size, offset)
        url = f"{options['url']}?{urllib.parse.urlencode({'query': query})}"
        timeout = float(options.get("timeout", "30"))
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                records = json.loads(resp.read().decode("utf-8"))
        except Exception as exc:
            raise PageFetchError(f"request at offset {offset} failed: {exc}") from exc
    else:
        raise ValueError(f"unknown transport {transport!r}")
    if not isinstance(records, list):
        raise PageFetchError(f"page at offset {offset} is not a JSON array")
    return records


def _replay(folder: str, size: int, offset: int) -> list[dict]:
    """Answer a LIMIT/OFFSET request from recorded pages ``<folder>/<start>.json``."""
    starts = sorted(int(f[:-5]) for f in os.listdir(folder) if f.endswith(".json"))
    out: list[dict] = []
    position = offset
    i = bisect.bisect_right(starts, position) - 1
    while i >= 0 and i < len(starts) and len(out) < size:
        with open(os.path.join(folder, f"{starts[i]}.json"), encoding="utf-8") as fh:
            page = json.load(fh)
        skip = position - starts[i]
        if skip >= len(page):
            break
        taken = page[skip: skip + size - len(out)]
        out.extend(taken)
        position += len(taken)
        i += 1
        if i < len(starts) and starts[i] != position:
            break
    return out


def _exists(options: dict, index: int) -> bool:
    return len(fetch_page(options, 1, index)) == 1


def find_total_rows(options: dict) -> int:
    """Number of records, found with one-row requests: doubling, then bisection."""
    if not _exists(options, 0):
        return 0
    lo, hi = 0, 1
    while _exists(options, hi):
        lo, hi = hi, hi * 2
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if _exists(options, mid):
            lo = mid
        else:
            hi = mid
    return hi


class PageRange(InputPartition):
    def __init__(self, first_page: int, last_page: int):
        self.first_page = first_page
        self.last_page = last_page


class PagedDirectoryReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.options = dict(options)
        self.page_size = int(self.options.get("page_size", "500"))
        total = self.options.get("total_rows")
        self.total = int(total) if total else find_total_rows(self.options)
        limit = int(self.options.get("limit", "0"))
        self.rows = min(self.total, limit) if limit else self.total

    def partitions(self) -> list[PageRange]:
        pages = math.ceil(self.rows / self.page_size) if self.rows else 0
        if pages == 0:
            return [PageRange(0, -1)]
        parts = max(1, min(int(self.options.get("partitions", "8")), pages))
        step = math.ceil(pages / parts)
        return [PageRange(p, min(p + step, pages) - 1) for p in range(0, pages, step)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        names = self.schema.fieldNames()
        for page in range(partition.first_page, partition.last_page + 1):
            offset = page * self.page_size
            want = min(self.page_size, self.rows - offset)
            records = fetch_page(self.options, self.page_size, offset)
            if len(records) < want:
                raise PageFetchError(
                    f"page at offset {offset} has {len(records)} records, expected {want}"
                )
            for position, record in enumerate(records[:want]):
                text = {k: None if v is None else str(v) for k, v in record.items()}
                own = {"record_index": offset + position, "other": {k: v for k, v in text.items() if k not in names}}
                yield tuple(own[n] if n in own else text.get(n) for n in names)


class PagedDirectorySource(DataSource):
    """Spark data source ``paged_directory`` over a LIMIT/OFFSET-paged service."""

    @classmethod
    def name(cls) -> str:
        return "paged_directory"

    def schema(self) -> StructType:
        return StructType([*PROVIDER_RECORD.fields, StructField("record_index", LongType(), True),
                           StructField("other", MapType(StringType(), StringType(), True), True)])

    def reader(self, schema: StructType) -> PagedDirectoryReader:
        return PagedDirectoryReader(schema, self.options)
