"""Reports that compare tables with each other, and the retention curve."""

import json
import os
from collections import defaultdict

import pytest

from carelake.plans import integrity, market, retention, staff
from tests.helpers import assert_same, duck, rows_of


@pytest.mark.parametrize("job, sql", [
    (integrity.foreign_key_audit_job, integrity.FOREIGN_KEY_AUDIT_SQL),
    (integrity.admission_reconciliation_job, integrity.ADMISSION_RECONCILIATION_SQL),
    (retention.stay_retention_curve_job, retention.STAY_RETENTION_CURVE_SQL),
])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reports_match_their_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    assert_same(job(spark, folder), folder, sql)


def test_audit_of_empty_tables_lists_every_reference(spark, sf001):
    tables = {t: spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).limit(0)
              for t in ("facilities", "residents", "staff", "admissions", "care_events", "billing")}
    rows = integrity.foreign_key_audit(tables).collect()
    assert len(rows) == 9 and all(tuple(r)[3:] == (0, 0, 0, 0) for r in rows)


def test_double_booking_equals_a_count_minute_by_minute(spark, sf01):
    events = duck(sf01, """SELECT DISTINCT care_event_id, staff_id, epoch_us(event_date), duration_minutes FROM care_events
                           WHERE staff_id IS NOT NULL AND duration_minutes BETWEEN 1 AND 1440""")[1]
    day_us, days = 86_400_000_000, defaultdict(list)
    for _, who, start, minutes in events:
        end = start + minutes * 60_000_000
        while start < end:
            stop = min(end, (start // day_us + 1) * day_us)
            days[who, start // day_us].append((start, stop))
            start = stop
    expected = {}
    for key, runs in days.items():
        edges = sorted({t for run in runs for t in run})
        at_once = [sum(s <= a < e for s, e in runs) for a in edges]
        if max(at_once) > 1:
            covered = sum(b - a for a, b, n in zip(edges, edges[1:], at_once) if n)
            total = sum(e - s for s, e in runs)
            expected[key] = (total / 6e7, (total - covered) / 6e7, max(at_once))
    got = staff.staff_double_booking_job(spark, sf01).selectExpr("staff_id", "unix_date(day)", "recorded_minutes",
                                                                 "double_booked_minutes", "peak_events").collect()
    assert len(got) == len(expected) > 0
    assert {(r[0], r[1]): pytest.approx(tuple(r)[2:]) for r in got} == expected


def test_double_booking_of_events_that_touch_or_pass_midnight(spark):
    rows = [(1, 1, "2026-01-01 10:00:00", 30), (2, 1, "2026-01-01 10:30:00", 30),  # touch only
            (3, 2, "2026-01-01 23:30:00", 60), (4, 2, "2026-01-02 00:10:00", 10), (4, 2, "2026-01-02 00:10:00", 10),
            (5, 2, "2026-01-02 00:10:00", 1441), (6, None, "2026-01-02 00:10:00", 10)]
    events = spark.createDataFrame(rows, "care_event_id long, staff_id long, t string, duration_minutes long").selectExpr(
        "care_event_id", "staff_id", "1L AS resident_id", "CAST(t AS timestamp_ntz) AS event_date", "duration_minutes")
    got = [(r.staff_id, str(r.day), *r[2:]) for r in staff.staff_double_booking(events).collect()]
    assert got == [(2, "2026-01-02", 40.0, 10.0, 2)]


def test_double_booking_is_the_same_with_days_dealt_out_by_hours(spark, sf01):
    events = spark.read.parquet(os.path.join(sf01, "care_events.parquet"))
    whole, dealt = (sorted(rows_of(staff.staff_double_booking(events, n))) for n in (10**9, 1))
    assert whole == dealt and len(whole) > 0


def test_double_booking_shuffles_the_events_once(spark, sf01, capsys):
    staff.staff_double_booking_job(spark, sf01).explain()
    plan = capsys.readouterr().out
    # The events, the counts of each staff member's events, and one row for each day with overlaps.
    assert plan.count(" Exchange hashpartitioning") == 3


def test_market_benchmark_by_hand(spark):
    facilities = spark.createDataFrame([(1, "OH", 10), (2, "OH", 0), (3, "TX", None)], "facility_id long, state string, beds_total long")
    residents = spark.createDataFrame(
        [(1, 1, "2025-01-01", None), (1, 1, "2025-02-01", None), (2, 1, "2025-01-01", "2025-03-01"), (3, 2, "2025-01-01", None)],
        "resident_id long, facility_id long, a string, d string",
    ).selectExpr("resident_id", "facility_id", "CAST(a AS timestamp_ntz) AS admission_date", "CAST(d AS timestamp_ntz) AS discharge_date")
    record = lambda state, beds, used, stars: {
        "state": state, "certified_beds": beds, "average_residents_per_day": used, "overall_rating": stars}
    body = json.dumps([record("OH", "100", " 80.5 ", "4"), record("OH", "NA", "10", "3"), record("OH", "50", "", None),
                       record("oh", "1", "1", "1")])
    pages = spark.createDataFrame([(0, 10, body)], "page_offset long, page_size long, body string").selectExpr(
        "*", "TIMESTAMP_NTZ '2026-01-01' AS fetched_at")
    got = sorted(rows_of(market.market_benchmark(facilities, residents, pages)))
    assert got == [("OH", 10, 1, 0.1, 3, 0.805, 3.5), ("TX", 0, 0, None, 0, None, None)]
