import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from carelake.sources import catalog
from carelake.streaming import care_gaps as g
from carelake.streaming.jobs import extract_glob
from tests.helpers import assert_same


def land(frame, folder, name, number):
    frame.coalesce(1).write.parquet(os.path.join(folder, f"{name}-{number}.parquet"))


def test_streams_equal_the_batch_answer_for_files_in_any_order(spark, sf001, scratch):
    """Events and admissions arrive in turns, the later ones first, partly twice, with a restart between."""
    landing, progress = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    events, admissions, residents = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("care_events", "admissions", "residents"))
    late = F.col("event_date") >= F.lit("2025-01-01").cast("timestamp_ntz")
    odd = F.pmod("admission_id", F.lit(2)) == 1
    arrivals = [(events.where(late), admissions.where(odd)), (events.where(~late | (F.pmod("care_event_id", F.lit(7)) == 0)), admissions)]
    for number, (some_events, some_admissions) in enumerate(arrivals):
        land(some_events, landing, "care_events", number)
        land(some_admissions, landing, "admissions", number)
        silent = g.silent_residents(spark, extract_glob(landing, "care_events"), residents, table="gold.silences_test", checkpoint=progress)
        cared = g.first_care_after_admission(spark, extract_glob(landing, "admissions"), extract_glob(landing, "care_events"),
                                             "gold.first_care_test", progress)
    assert_same(silent, sf001, g.STREAM_SILENT_RESIDENTS_SQL)
    assert_same(cared, sf001, g.STREAM_FIRST_CARE_SQL)


def test_busy_residents_have_few_events_that_can_border_a_silence(spark):
    """A made-up resident with an event every minute for four days, and one with two events."""
    events = spark.range(4 * 1440).selectExpr("1L AS resident_id", "id AS minute").unionByName(
        spark.createDataFrame([(2, 0), (2, 3000)], "resident_id long, minute long")).selectExpr(
        "resident_id", "timestampadd(MINUTE, minute, TIMESTAMP_NTZ '2026-01-01 06:00:00') AS event_date")
    rows = g._outer_events(events, 24).groupBy("resident_id").agg(
        F.count("*"), F.min("event_date").cast("string"), F.max("event_date").cast("string")).collect()
    assert sorted(map(tuple, rows)) == [(1, 10, "2026-01-01 06:00:00", "2026-01-05 05:59:00"),
                                        (2, 2, "2026-01-01 06:00:00", "2026-01-03 08:00:00")]


def test_a_batch_is_read_twice_however_often_its_events_are_used(spark):
    """Made-up events, one without a resident, one without a date, and one delivered twice."""
    at = lambda day: dt.datetime(2026, 1, day)
    events = [(1, at(1)), (1, at(1)), (1, at(5)), (2, at(2)), (None, at(3)), (3, None)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize(events, 2).map(counted), "resident_id long, event_date timestamp_ntz")
    table = "gold.silences_read_test"
    catalog.ensure_namespace(spark, "gold")
    columns = "resident_id long, since timestamp_ntz, until timestamp_ntz, resident_block long"
    catalog.create_table(spark.createDataFrame([], columns), table, ["resident_block"])
    g._break_silences(batch, table, 24)
    never, still = dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31)
    rows = catalog.current_table(spark, table).select("resident_id", "since", "until").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (1, never, at(1)), (1, at(1), at(5)), (1, at(5), still), (2, never, at(2)), (2, at(2), still),
        (3, never, still), (None, never, still)], key=str)
    assert read.value <= 2 * len(events)
