import datetime as dt
import json
import os
import tempfile

import pytest
from carelake.sources.provider import provider_records
from tests.helpers import duck


def _brute_force_records(source_dir, limit=0):
    _, pages = duck(source_dir, "SELECT page_offset, page_size, body FROM provider_pages")
    by_offset = {}
    for off, size, body in pages:
        by_offset[off] = (size, body)
    out, offset = [], 0
    while offset in by_offset:
        size, body = by_offset[offset]
        records = json.loads(body)
        if not records:
            break
        out.extend(records)
        if limit and len(out) >= limit:
            out = out[:limit]
            break
        if len(records) < size:
            break
        offset += size
    return out


def test_provider_reading_follows_the_chain(spark):
    """Made-up pages: two sizes, a page that is never asked for, and one behind a gap."""
    pages = [(0, 2, 2), (1, 2, 1), (2, 2, 2), (4, 3, 3), (7, 3, 1), (20, 2, 2)]
    rows = [(at, size, dt.datetime(2026, 1, 1), json.dumps([{"provider_id": str(at + k)} for k in range(n)])) for at, size, n in pages]
    frame = spark.createDataFrame(rows, "page_offset long, page_size long, fetched_at timestamp_ntz, body string")
    read = lambda df: sorted(int(r.provider_id) for r in provider_records(df).collect())
    assert read(frame) == list(range(8))
    assert read(frame.where("page_offset <> 4")) == [0, 1, 2, 3]
    assert read(frame.where("page_offset > 0")) == []
