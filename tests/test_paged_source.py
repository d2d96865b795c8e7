import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carelake.sources.paged import PagedDirectorySource, PageFetchError, find_total_rows
from carelake.sources.provider import provider_records
from tests.helpers import rows_of


def _record(i):
    # Made-up provider records for the test.
    return {"provider_id": f"{10_000_000 + i}", "provider_name": f"HOME {i} ", "zip_code": "01234",
            "footnote": None}


def _record_pages(folder, n, page=500):
    for start in range(0, n, page):
        with open(os.path.join(folder, f"{start}.json"), "w", encoding="utf-8") as fh:
            json.dump([_record(i) for i in range(start, min(n, start + page))], fh)


@pytest.fixture(scope="module")
def registered(spark):
    spark.dataSource.register(PagedDirectorySource)
    return spark


def _read(spark, folder, **options):
    reader = spark.read.format("paged_directory").option("transport", "files").option("path", folder)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


@pytest.mark.parametrize("n", [0, 1000, 1200])
def test_reads_every_record_in_parallel(registered, scratch, n):
    folder = tempfile.mkdtemp(dir=scratch)
    _record_pages(folder, n)
    assert find_total_rows({"transport": "files", "path": folder}) == n
    df = _read(registered, folder, partitions=3)
    ids = sorted(int(r[0]) for r in df.select("provider_id").collect())
    assert ids == [10_000_000 + i for i in range(n)]


@pytest.mark.parametrize("limit,expected", [(700, 700), (0, 1200)])
def test_limit_truncates_to_the_first_records(registered, scratch, limit, expected):
    folder = tempfile.mkdtemp(dir=scratch)
    _record_pages(folder, 1200)
    df = _read(registered, folder, limit=limit)
    ids = sorted(int(r[0]) for r in df.select("provider_id").collect())
    assert ids == [10_000_000 + i for i in range(expected)]
    assert df.where(F.col("provider_name").endswith(" ")).count() == expected


def test_short_page_before_the_end_fails(registered, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    _record_pages(folder, 1200)
    with pytest.raises(Exception) as info:
        _read(registered, folder, total_rows=1500).collect()
    assert "expected" in str(info.value) or isinstance(info.value, PageFetchError)


def test_replayed_recorded_pages_equal_the_page_reader(registered, scratch, sf01):
    folder = tempfile.mkdtemp(dir=scratch)
    pages = registered.read.parquet(os.path.join(sf01, "provider_pages.parquet"))
    for r in pages.dropDuplicates(["page_offset"]).collect():
        with open(os.path.join(folder, f"{r['page_offset']}.json"), "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    got = _read(registered, folder, page_size=500).drop("other")
    want = provider_records(pages)
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(want.select(*got.columns)), key=repr)
