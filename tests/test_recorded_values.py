"""Recorded report values and hand-written edge cases, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators.relational import (
    count_distinct_with_null,
    first_by,
    left_join_null_safe,
    strict_sum,
    worst_status,
)
from carelake.sources.schemas import BILLING, CARE_EVENTS, RESIDENTS

TIME = dt.time(14, 14, 29, 331267)
EVENT_TYPES = ["Medication", "Activity", "Meal", "Assessment", "Hygiene", "Therapy"]


def _ts(day: str | None):
    return None if day is None else dt.datetime.combine(dt.date.fromisoformat(day), TIME)


def _residents(spark, rows):
    """rows: (resident_id, facility_id, first, last, admission day, discharge day)."""
    data = [
        (rid, fac, first, last, 80, "F", _ts(adm), _ts(dis), "Assisted", 4500)
        for rid, fac, first, last, adm, dis in rows
    ]
    return spark.createDataFrame(data, RESIDENTS)


def _events(spark, counts):
    """counts: {(resident_id, facility_id): number of events}, types cycling."""
    data, next_id = [], 1
    for (rid, fac), n in counts.items():
        for i in range(n):
            data.append((next_id, rid, fac, _ts("2025-09-01"), EVENT_TYPES[i % 6], 1, 30, ""))
            next_id += 1
    return spark.createDataFrame(data, CARE_EVENTS)


def _bills(spark, rows):
    """rows: (billing_id, resident_id, total_charge, payment_status)."""
    data = [(b, r, 1, _ts("2025-01-01"), 3500, 0, t, s, None) for b, r, t, s in rows]
    return spark.createDataFrame(data, BILLING)


def test_status_rollups_and_sums(spark):
    bills = _bills(spark, [(1, 5, 100, "Paid"), (2, 5, None, "Overdue"), (3, 5, 50, "Pending")])
    row = bills.groupBy("resident_id").agg(
        worst_status("payment_status").alias("worst"),
        F.max("payment_status").alias("greatest"),
        first_by("payment_status", "billing_id").alias("first"),
        F.sum("total_charge").alias("known"),
        strict_sum("total_charge").alias("strict"),
    ).first()
    assert (row["worst"], row["greatest"], row["first"]) == ("Overdue", "Pending", "Paid")
    assert (row["known"], row["strict"]) == (150, None)


def test_distinct_counts_and_null_safe_join(spark):
    df = spark.createDataFrame([("Meal",), (None,)], "t string")
    row = df.agg(F.count_distinct("t").alias("a"), count_distinct_with_null("t").alias("b")).first()
    assert (row["a"], row["b"]) == (1, 2)
    left = spark.createDataFrame([(None, 1)], "k bigint, x int")
    right = spark.createDataFrame([(None, 2)], "k bigint, y int")
    assert left.join(right, "k", "left").first()["y"] is None
    assert left_join_null_safe(left, right, ["k"]).first()["y"] == 2


def test_assign_staff_by_id_modulo_and_null_without_staff(spark):
    from carelake.plans.staff import assign_staff
    from carelake.sources.schemas import STAFF

    staff = spark.createDataFrame(
        [(9, 1, "s", "x", "RN", None), (5, 1, "s", "y", "CNA", None), (7, 1, "s", "z", "LPN", None),
         (5, 1, "s", "y", "CNA", None)],
        STAFF,
    )
    events = _events(spark, {(1, 1): 6, (1, 2): 2})
    got = {r["care_event_id"]: r["assigned_staff_id"] for r in assign_staff(events, staff).collect()}
    roster = [5, 7, 9]
    for row in events.collect():
        want = roster[row["care_event_id"] % 3] if row["facility_id"] == 1 else None
        assert got[row["care_event_id"]] == want
