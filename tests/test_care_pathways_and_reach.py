from pyspark.sql import functions as F

from carelake.plans import care_history, staff
from carelake.sources.tables import read_table
from tests.helpers import assert_same, duck


def test_care_pathways(spark, sf01):
    assert assert_same(care_history.care_pathways_job(spark, sf01), sf01, care_history.CARE_PATHWAYS_SQL)


def test_care_pathways_count_days_and_repeats(spark):
    rows = [(1, 1, "2025-01-01 08:00", "Meal"), (2, 1, "2025-01-01 09:00", " hygiene"), (3, 1, "2025-01-01 10:00", "meal"),
            (4, 1, "2025-01-01 10:00", "Hygiene"), (4, 1, "2025-01-01 10:00", "Hygiene"), (5, 1, "2025-01-01 08:30", None),
            (6, 1, "2025-01-02 08:00", "Meal"), (7, 2, "2025-01-02 07:00", "Meal"), (8, 2, "2025-01-02 08:00", "Hygiene")]
    events = spark.createDataFrame(rows, "care_event_id long, resident_id long, event_date string, event_type string").withColumn(
        "event_date", F.col("event_date").cast("timestamp_ntz"))
    found = {r.pathway: tuple(r)[1:] for r in care_history.care_pathways(events, longest=3).collect()}
    assert found == {"meal > hygiene": (2, 2, 3, 2 / 3), "hygiene > meal": (2, 1, 1, 1 / 3),
                     "meal > hygiene > meal": (3, 1, 1, 1 / 3), "hygiene > meal > hygiene": (3, 1, 1, 1 / 3)}
    assert care_history.care_pathways(events.limit(0)).count() == 0


def test_staff_reach_from_stored_days(spark, sf01):
    events = read_table(spark, sf01, "care_events")
    late, table = F.col("care_event_id") % 3 == 0, "reach_test.daily"
    for extract in (events.where(~late), events.where(late), events.where(late)):
        staff.add_daily_reach(extract, table)
    found = {r.staff_id: tuple(r)[1:] for r in staff.staff_reach(spark.table(table)).collect()}
    count = "count(DISTINCT resident_id) FILTER (event_date >= DATE '2026-04-01' - {})".format
    _, exact = duck(sf01, f"""SELECT staff_id, {count(30)}, {count(90)}, {count(365)} FROM care_events
        WHERE staff_id IS NOT NULL AND event_date >= DATE '2026-04-01' - 365 AND event_date < DATE '2026-04-01' GROUP BY 1""")
    assert found.keys() == {r[0] for r in exact} and found
    assert all(abs(a - b) <= 0.05 * b for key, *counts in exact for a, b in zip(found[key], counts))
