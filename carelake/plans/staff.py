"""Staffing reports: workload, working sessions, continuity of care, tenure,
staff assignment and care-team components.

A few staff members deliver the care of the busiest resident, so per-staff
sequences (working sessions) use bucketed scans; counts use partial
aggregation before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import date_lit, day_diff, micros_between, month_start
from carelake.operators import ordered
from carelake.operators.graph import bipartite_components
from carelake.operators.relational import distinct_by
from carelake.operators.skew import ROWS_PER_TASK, hot_keys, skew_join
from carelake.session import DEFAULT_AS_OF
from carelake.sources import catalog
from carelake.sources.tables import read_tables


_STAFFED = ["staff_id", "resident_id", "event_date", "duration_minutes"]


def _staffed_events(care_events: DataFrame, columns: Sequence[str] = _STAFFED, **placed: Sequence[str]) -> DataFrame:
    return distinct_by(care_events, "care_event_id", columns, **placed).where(F.col("staff_id").isNotNull())


def staff_workload_daily(care_events: DataFrame) -> DataFrame:
    """Per staff member and day: events, minutes and distinct residents served."""
    per_resident = _staffed_events(care_events).groupBy(
        "staff_id", F.col("event_date").cast("date").alias("work_day"), "resident_id"
    ).agg(F.count(F.lit(1)).alias("__n"), F.sum("duration_minutes").alias("__m"))
    return per_resident.groupBy("staff_id", "work_day").agg(
        F.sum("__n").cast("long").alias("events"),
        F.sum("__m").cast("long").alias("care_minutes"),
        F.count("resident_id").alias("residents"),
    )


def staff_shift_sessions(care_events: DataFrame, gap_hours: float = 4) -> DataFrame:
    """Each staff member's events grouped into sessions separated by idle gaps
    longer than ``gap_hours``."""
    # A staff member's day is put in order once, for dropping copies as well as for the sessions.
    events = _staffed_events(
        care_events.withColumn("work_day", F.col("event_date").cast("date")), [*_STAFFED, "work_day"],
        groups=["staff_id", "work_day"], order=["event_date", "care_event_id"],
    )
    order = [F.col("event_date").asc(), F.col("care_event_id").asc()]
    numbered = ordered.session_number(
        events, ["staff_id"], order, "event_date", F.col("work_day"), gap_hours, "__session", null_keys=False
    )
    per_resident = numbered.groupBy("staff_id", "__session", "resident_id").agg(
        F.min("event_date").alias("__first"),
        F.max("event_date").alias("__last"),
        F.count(F.lit(1)).alias("__n"),
        F.sum("duration_minutes").alias("__m"),
    )
    return per_resident.groupBy("staff_id", "__session").agg(
        F.min("__first").alias("session_start"),
        F.max("__last").alias("session_end"),
        F.sum("__n").cast("long").alias("events"),
        F.sum("__m").cast("long").alias("care_minutes"),
        F.count("resident_id").alias("residents"),
    ).drop("__session")


def staff_continuity(care_events: DataFrame) -> DataFrame:
    """Per resident: events with known staff, distinct staff, the main carer
    (most events, ties to the smallest id) and the main carer's share."""
    pairs = _staffed_events(care_events).groupBy("resident_id", "staff_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_resident = pairs.groupBy("resident_id").agg(
        F.sum("n").alias("events"),
        F.count(F.lit(1)).alias("distinct_staff"),
        F.max_by(F.struct("staff_id", "n"), F.struct(F.col("n"), -F.col("staff_id"))).alias("top"),
    )
    return per_resident.select(
        "resident_id", F.col("events").cast("long").alias("events"), "distinct_staff",
        F.col("top.staff_id").alias("top_staff_id"),
        (F.col("top.n") / F.col("events")).alias("top_staff_share"),
    )


def staff_double_booking(care_events: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Days on which events of a staff member overlap: the minutes recorded, those
    booked more than once, and the most events at one moment.

    Events of 1 to 1440 minutes count, cut at midnight. The starts and ends of a staff member's day are
    added up in order. Those of members with over ``rows_per_task`` events are dealt out by hours. An hour
    does not know how many events run as it begins, but only its lowest level can be idle time.
    """
    day_us, minute_us, hour_us, whole_day = 86_400_000_000, 60_000_000, 3_600_000_000, -1
    crowded = F.broadcast(hot_keys(care_events, "staff_id", rows_per_task))
    day = F.col("event_date").cast("date")
    start = micros_between(day.cast("timestamp_ntz"), "event_date")
    runs = care_events.where(F.col("staff_id").isNotNull() & F.col("duration_minutes").between(1, 1440)).join(
        crowded, "staff_id", "left").select("care_event_id", "staff_id", day.alias("day"), start.alias("s"), (
            start + F.col("duration_minutes") * minute_us).alias("e"), F.col("__salts").isNotNull().alias("crowded"))
    cut = lambda late, s, e: F.struct(F.date_add("day", late).alias("day"), s.alias("s"), e.alias("e"))
    days = F.array(cut(0, F.col("s"), F.least("e", F.lit(day_us))), cut(1, F.lit(0).cast("long"), F.col("e") - day_us))
    hour = lambda at: F.floor(at / hour_us).cast("int")
    hours = F.when(F.col("crowded"), F.array_distinct(F.array(hour(F.col("s")), hour(F.col("e"))))).otherwise(F.array(F.lit(whole_day)))
    group = ["staff_id", "day", "hour"]
    parts = runs.select("care_event_id", "staff_id", "crowded", F.inline(F.filter(days, lambda p: p["e"] > p["s"]))).select(
        "care_event_id", "staff_id", "day", "s", "e", F.explode(hours).alias("hour")).repartition(*group)
    moments = F.array(*[F.struct(F.col(at).alias("at"), F.lit(change).alias("change")) for at, change in (("s", 1), ("e", -1))])
    moments = parts.select(*group, "care_event_id", "s", "e", F.inline(F.filter(
        moments, lambda m: (F.col("hour") == whole_day) | (F.col("hour") == hour(m["at"])))))
    # Copies of an event are neighbours in this order, so one shuffle and one sort serve for all.
    event = ["change", "care_event_id", "s", "e"]
    previous = F.lag(F.struct(*event)).over(Window.partitionBy(*group).orderBy("at", *event))
    moments = moments.withColumn("copy", previous.eqNullSafe(F.struct(*event))).where("NOT copy").select(*group, "at", "change")
    ordered_moments = Window.partitionBy(*group).orderBy("at", "change")  # what ends makes room for what begins
    levels = moments.withColumn("level", F.sum("change").over(ordered_moments.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "us", F.lead("at").over(ordered_moments) - F.col("at"))
    levels = levels.withColumn("low", F.min("level").over(Window.partitionBy(*group)))
    hours = levels.groupBy(*group).agg(
        F.min("low").alias("low"), F.sum(F.when(F.col("level") == F.col("low"), F.col("us"))).alias("low_us"),
        F.max("level").alias("high"), F.min("at").alias("first"), F.max("at").alias("last"), F.sum("change").alias("change"),
        F.sum(-F.col("change") * F.col("at")).alias("recorded"),
    ).where((F.col("hour") != whole_day) | (F.col("high") > 1))
    by_hour = Window.partitionBy("staff_id", "day").orderBy("hour")
    hours = hours.withColumn("after", F.sum("change").over(by_hour)).withColumn("before", F.col("after") - F.col("change")).withColumn(
        "next", F.lead("first").over(by_hour))
    idle = lambda level, us: F.coalesce(F.when(level == 0, us), F.lit(0))
    hours = hours.withColumn("idle", idle(F.col("before") + F.col("low"), F.col("low_us")) + idle(F.col("after"), F.col("next") - F.col("last")))
    covered = F.max("last") - F.min("first") - F.sum("idle")
    return hours.groupBy("staff_id", "day").agg(
        (F.sum("recorded") / minute_us).alias("recorded_minutes"),
        ((F.sum("recorded") - covered) / minute_us).alias("double_booked_minutes"),
        F.max(F.col("before") + F.col("high")).alias("peak_events"),
    ).where(F.col("peak_events") > 1)


def staff_tenure(staff: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenure in calendar days of every staff member at ``as_of``."""
    return distinct_by(staff, "staff_id").select(
        "staff_id", "facility_id", "role", "hire_date",
        day_diff(date_lit(as_of), F.col("hire_date")).alias("tenure_days"),
    )


def assign_staff(care_events: DataFrame, staff: DataFrame) -> DataFrame:
    """Give every care-event row one staff member of its facility.

    The facility's distinct staff ids are numbered 0..m-1 in id order and an
    event gets number ``care_event_id mod m``; NULL when the facility has no
    staff. Events join the whole list of their facility once, spread over as many tasks as
    the facility needs, and take one id from it.
    """
    rosters = staff.groupBy("facility_id").agg(F.array_sort(F.collect_set("staff_id")).alias("roster"))
    events = skew_join(
        care_events.select("care_event_id", "resident_id", "facility_id", "event_date", "event_type"),
        rosters, "facility_id", "left", spread_by=F.col("care_event_id"), measure=care_events,
    )
    number = F.pmod("care_event_id", F.nullif(F.size("roster"), F.lit(0))).cast("int")
    return events.select(
        "care_event_id", "resident_id", "facility_id", "event_date", "event_type",
        F.get("roster", number).alias("assigned_staff_id"),
    )


def care_team_components(care_events: DataFrame) -> DataFrame:
    """Connected groups of residents and staff linked by delivered care: per
    resident, the smallest resident id of its group and the group's sizes."""
    edges = care_events.where(
        F.col("resident_id").isNotNull() & F.col("staff_id").isNotNull()
    ).select("resident_id", "staff_id").distinct()
    labels = bipartite_components(edges, "resident_id", "staff_id")
    residents = labels["left"]
    staff = labels["right"]
    sizes_r = residents.groupBy("component").agg(F.count(F.lit(1)).alias("component_residents"))
    sizes_s = staff.groupBy("component").agg(F.count(F.lit(1)).alias("component_staff"))
    out = residents.join(sizes_r, "component").join(sizes_s, "component", "left")
    return out.select(
        F.col("node").alias("resident_id"),
        F.col("component").alias("component_id"),
        "component_residents",
        F.coalesce(F.col("component_staff"), F.lit(0)).cast("long").alias("component_staff"),
    )


def approx_residents_per_staff_month(care_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct residents per staff member and month from a
    HyperLogLog sketch with relative standard deviation ``rsd``.

    A sketch grows with the residents it has seen, so the many small groups take little memory.
    """
    precision = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return care_events.where(F.col("staff_id").isNotNull()).groupBy(
        "staff_id", month_start("event_date").alias("month")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("resident_id", precision)).alias("approx_residents"))


def daily_reach(care_events: DataFrame, precision: int = 12) -> DataFrame:
    """``staff_id, work_day, residents``: a sketch of the residents that each staff member served that day."""
    return care_events.where(F.col("staff_id").isNotNull()).groupBy(
        "staff_id", F.col("event_date").cast("date").alias("work_day")
    ).agg(F.hll_sketch_agg("resident_id", precision).alias("residents"))


def add_daily_reach(care_events: DataFrame, table: str = "silver.staff_daily_reach") -> None:
    """Add the sketches of an extract to ``table``, creating it if absent.

    Sketches of one day are merged when they are read. Merging one twice changes nothing, so late
    events are simply added, and an extract that is delivered again does no harm.
    """
    spark = care_events.sparkSession
    catalog.ensure_namespace(spark, table.split(".")[0])
    daily = daily_reach(care_events)
    if catalog.table_exists(spark, table):
        daily.select(spark.table(table).columns).write.insertInto(table)
    else:
        catalog.create_table(daily, table)


def staff_reach(daily: DataFrame, as_of=DEFAULT_AS_OF, periods: Sequence[int] = (30, 90, 365)) -> DataFrame:
    """Residents that each staff member served in the last ``periods`` days before ``as_of``, from
    stored daily sketches.

    Columns are named ``residents_<days>d``. With 2^12 registers the standard error of a count is 1.6%;
    the care events are not read again, whatever the periods.
    """
    age = day_diff(date_lit(as_of), "work_day")
    served = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(age <= days, F.col("residents"))))
    return daily.where((age > 0) & (age <= max(periods))).groupBy("staff_id").agg(
        *[F.coalesce(served(days), F.lit(0)).alias(f"residents_{days}d") for days in periods])


# ---------------------------------------------------------------- jobs


def _t(spark: SparkSession, source_dir: str, *names: str):
    return read_tables(spark, source_dir, *names)


def staff_workload_daily_job(spark, source_dir):
    return staff_workload_daily(_t(spark, source_dir, "care_events")["care_events"])


def staff_shift_sessions_job(spark, source_dir):
    return staff_shift_sessions(_t(spark, source_dir, "care_events")["care_events"])


def staff_continuity_job(spark, source_dir):
    return staff_continuity(_t(spark, source_dir, "care_events")["care_events"])


def staff_double_booking_job(spark, source_dir):
    return staff_double_booking(_t(spark, source_dir, "care_events")["care_events"])


def staff_tenure_job(spark, source_dir):
    return staff_tenure(_t(spark, source_dir, "staff")["staff"])


def assign_staff_job(spark, source_dir):
    t = _t(spark, source_dir, "care_events", "staff")
    return assign_staff(t["care_events"], t["staff"])


def care_team_components_job(spark, source_dir):
    return care_team_components(_t(spark, source_dir, "care_events")["care_events"])


def approx_residents_per_staff_month_job(spark, source_dir):
    return approx_residents_per_staff_month(_t(spark, source_dir, "care_events")["care_events"])


def staff_reach_job(spark, source_dir):
    table = "silver.staff_daily_reach"
    add_daily_reach(_t(spark, source_dir, "care_events")["care_events"], table)
    return staff_reach(catalog.current_table(spark, table))


# ------------------------------------------------- reference SQL (DuckDB)

_EV = "(SELECT DISTINCT ON (care_event_id) * FROM care_events WHERE staff_id IS NOT NULL)"

STAFF_WORKLOAD_DAILY_SQL = f"""
SELECT staff_id, CAST(event_date AS DATE) AS work_day, COUNT(*) AS events,
       CAST(SUM(duration_minutes) AS BIGINT) AS care_minutes, COUNT(DISTINCT resident_id) AS residents
FROM {_EV} e GROUP BY 1, 2
"""

STAFF_SHIFT_SESSIONS_SQL = f"""
WITH s AS (
  SELECT *, LAG(event_date) OVER (PARTITION BY staff_id ORDER BY event_date, care_event_id) AS p
  FROM {_EV} e),
f AS (SELECT *, CASE WHEN p IS NULL
                       OR (epoch_us(event_date) - epoch_us(p))::DOUBLE / 3600000000.0 > 4
                     THEN 1 ELSE 0 END AS n FROM s),
g AS (SELECT *, SUM(n) OVER (PARTITION BY staff_id ORDER BY event_date, care_event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess FROM f)
SELECT staff_id, MIN(event_date) AS session_start, MAX(event_date) AS session_end,
       COUNT(*) AS events, CAST(SUM(duration_minutes) AS BIGINT) AS care_minutes,
       COUNT(DISTINCT resident_id) AS residents
FROM g GROUP BY staff_id, sess
"""

STAFF_CONTINUITY_SQL = f"""
WITH p AS (SELECT resident_id, staff_id, COUNT(*) AS n FROM {_EV} e GROUP BY 1, 2)
SELECT resident_id, CAST(SUM(n) AS BIGINT) AS events, COUNT(*) AS distinct_staff,
       arg_max(staff_id, (n, -staff_id)) AS top_staff_id, MAX(n) / SUM(n) AS top_staff_share
FROM p GROUP BY 1
"""

STAFF_TENURE_SQL = """
SELECT staff_id, facility_id, role, hire_date,
       date_diff('day', CAST(hire_date AS DATE), DATE '2026-04-01') AS tenure_days
FROM (SELECT DISTINCT ON (staff_id) * FROM staff) s
"""

ASSIGN_STAFF_SQL = """
WITH r AS (SELECT facility_id, staff_id,
             ROW_NUMBER() OVER (PARTITION BY facility_id ORDER BY staff_id) - 1 AS slot,
             COUNT(*) OVER (PARTITION BY facility_id) AS m
           FROM (SELECT DISTINCT facility_id, staff_id FROM staff) x),
m AS (SELECT DISTINCT facility_id, m FROM r)
SELECT e.care_event_id, e.resident_id, e.facility_id, e.event_date, e.event_type,
       r.staff_id AS assigned_staff_id
FROM care_events e LEFT JOIN m ON e.facility_id = m.facility_id
LEFT JOIN r ON r.facility_id = e.facility_id AND r.slot = ((e.care_event_id % m.m) + m.m) % m.m
"""
