"""Census, occupancy and admission-flow reports.

The daily census counts distinct residents in house per facility and day.
Instead of expanding every stay into its days, each resident's overlapping
rows at a facility are first merged into disjoint intervals; each interval
then contributes +1 on its first day and -1 on its end day, and a running
sum over the facility's days (one row per day, bounded by the reporting
range) gives the census. The work grows with the number of stays, not with
resident-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import date_lit, day_diff, midnight_lit, month_start
from carelake.functions.text import normalized
from carelake.operators.relational import distinct_by
from carelake.session import DEFAULT_AS_OF, DEFAULT_HISTORY_START
from carelake.sources.tables import read_tables


def current_rows(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Residents rows in residence at ``as_of``: admitted before it and not
    discharged before it."""
    at = midnight_lit(as_of)
    return residents.where(
        F.col("resident_id").isNotNull()
        & (F.col("admission_date") < at)
        & (F.col("discharge_date").isNull() | (F.col("discharge_date") >= at))
    )


def merged_stays(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Disjoint day intervals [start_day, end_day) per (resident, facility).

    Rows of one resident at one facility (repeats, conflicting versions) are
    merged where they overlap or touch; a resident has only a handful of
    rows, so the per-resident window is small.
    """
    end = F.coalesce(F.col("discharge_date").cast("date"), date_lit(as_of))
    stays = residents.where(F.col("resident_id").isNotNull()).select(
        "resident_id", "facility_id",
        F.col("admission_date").cast("date").alias("s"), end.alias("e"),
    ).where(F.col("s") < F.col("e"))
    w = Window.partitionBy("resident_id", "facility_id").orderBy("s", "e")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    islands = stays.withColumn("__reach", F.max("e").over(before)).withColumn(
        "__new", F.when(F.col("__reach").isNull() | (F.col("s") > F.col("__reach")), 1).otherwise(0)
    ).withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("resident_id", "facility_id", "__island").agg(
        F.min("s").alias("start_day"), F.max("e").alias("end_day")
    ).drop("__island")


def daily_census(
    residents: DataFrame,
    facilities: DataFrame,
    start=DEFAULT_HISTORY_START,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Residents in house per facility and day from ``start`` through the day
    before ``as_of`` (zero days included), with occupancy against beds."""
    first, stop = date_lit(start), date_lit(as_of)
    stays = merged_stays(residents, as_of).where(F.col("end_day") > first)
    deltas = stays.select(
        "facility_id", F.greatest(F.col("start_day"), first).alias("day"), F.lit(1).alias("d")
    ).union(
        stays.select("facility_id", F.col("end_day").alias("day"), F.lit(-1).alias("d"))
    ).where(F.col("day") < stop).groupBy("facility_id", "day").agg(F.sum("d").alias("delta"))
    sites = distinct_by(facilities, "facility_id").select("facility_id", "beds_total")
    days = sites.select(
        "facility_id", "beds_total",
        F.explode(F.sequence(first, F.date_sub(stop, 1))).alias("census_date"),
    ).where(F.col("census_date") < stop)
    grid = days.join(
        deltas.withColumnRenamed("day", "census_date"), ["facility_id", "census_date"], "left"
    )
    running = Window.partitionBy("facility_id").orderBy("census_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    counted = grid.withColumn(
        "residents_in_house", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("long")
    )
    rate = F.when(
        F.col("beds_total").isNotNull() & (F.col("beds_total") != 0),
        F.col("residents_in_house") / F.col("beds_total"),
    )
    return counted.select(
        "facility_id", "census_date", "residents_in_house", "beds_total", rate.alias("occupancy_rate")
    )


def occupancy_monthly(
    residents: DataFrame, facilities: DataFrame, start=DEFAULT_HISTORY_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per facility and month: days in range, resident-days, mean census and
    occupancy against beds."""
    census = daily_census(residents, facilities, start, as_of)
    monthly = census.groupBy("facility_id", month_start("census_date").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("residents_in_house").cast("long").alias("resident_days"),
        F.first("beds_total").alias("beds_total"),
    )
    avg = F.col("resident_days") / F.col("days")
    rate = F.when(
        F.col("beds_total").isNotNull() & (F.col("beds_total") != 0), avg / F.col("beds_total")
    )
    return monthly.select(
        "facility_id", "month", "days", "resident_days", avg.alias("avg_census"),
        rate.alias("occupancy_rate"),
    )


def revenue_per_resident_day(
    billing: DataFrame,
    residents: DataFrame,
    facilities: DataFrame,
    start=DEFAULT_HISTORY_START,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Billed revenue per occupied resident-day, per facility and month."""
    occupancy = occupancy_monthly(residents, facilities, start, as_of).select(
        "facility_id", "month", "resident_days"
    )
    billed = distinct_by(billing, "billing_id").groupBy(
        "facility_id", F.col("billing_month").cast("date").alias("month")
    ).agg(F.sum("total_charge").alias("billed"))
    joined = occupancy.join(billed, ["facility_id", "month"], "left")
    billed_col = F.coalesce(F.col("billed"), F.lit(0)).cast("long")
    return joined.select(
        "facility_id", "month", billed_col.alias("billed"), "resident_days",
        F.when(F.col("resident_days") != 0, billed_col / F.col("resident_days")).alias(
            "revenue_per_resident_day"
        ),
    )


def admissions_monthly(admissions: DataFrame) -> DataFrame:
    """Admissions per facility, month and admission type (NULL type its own group)."""
    return distinct_by(admissions, "admission_id").groupBy(
        "facility_id", month_start("admission_date").alias("month"), "admission_type"
    ).agg(F.count(F.lit(1)).alias("admissions"))


def discharges(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed discharges: valid rows discharged before ``as_of``."""
    return residents.where(
        F.col("resident_id").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admission_date"))
        & (F.col("discharge_date") < midnight_lit(as_of))
    )


def discharges_monthly(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct completed discharges per facility and discharge month."""
    events = discharges(residents, as_of).select(
        "resident_id", "facility_id", "discharge_date"
    ).distinct()
    return events.groupBy("facility_id", month_start("discharge_date").alias("month")).agg(
        F.count(F.lit(1)).alias("discharges")
    )


def readmission_within_30d(
    residents: DataFrame, admissions: DataFrame, as_of=DEFAULT_AS_OF, window_days: int = 30
) -> DataFrame:
    """Completed discharges followed by the resident's next admission within
    ``window_days`` calendar days."""
    out = discharges(residents, as_of).select("resident_id", "discharge_date").distinct()
    adm = distinct_by(admissions, "admission_id").select(
        "resident_id", "admission_id", "admission_date"
    )
    later = out.join(adm, "resident_id", "inner").where(
        F.col("admission_date") > F.col("discharge_date")
    )
    nxt = later.groupBy("resident_id", "discharge_date").agg(
        F.min_by(F.struct("admission_id", "admission_date"), F.struct("admission_date", "admission_id")).alias("n")
    )
    days = day_diff(F.col("n.admission_date"), F.col("discharge_date"))
    return nxt.select(
        "resident_id", "discharge_date",
        F.col("n.admission_id").alias("readmission_id"),
        F.col("n.admission_date").alias("readmission_date"),
        days.alias("days_to_readmission"),
    ).where(F.col("days_to_readmission") <= window_days)


def care_level_mix(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current residents per facility and care level, with each level's share
    of the facility's current residents."""
    rows = current_rows(residents, as_of)
    levels = rows.groupBy("facility_id", "care_level").agg(
        F.count_distinct("resident_id").alias("residents")
    )
    totals = rows.groupBy("facility_id").agg(F.count_distinct("resident_id").alias("__total"))
    return levels.join(totals, "facility_id").select(
        "facility_id", "care_level", "residents", (F.col("residents") / F.col("__total")).alias("share")
    )


def resident_roster(residents: DataFrame, facilities: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct current residents rows with facility name and days in residence."""
    rows = current_rows(residents.dropDuplicates(), as_of)
    names = distinct_by(facilities, "facility_id").select("facility_id", "facility_name")
    return rows.join(names, "facility_id", "left").select(
        "resident_id", "facility_id", "facility_name", "first_name", "last_name", "care_level",
        "admission_date", day_diff(date_lit(as_of), F.col("admission_date")).alias("days_in_residence"),
    )


def current_by_facility(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return current_rows(residents, as_of).groupBy("facility_id").agg(
        F.count_distinct("resident_id").alias("current_residents")
    )


def capacity_check(residents: DataFrame, facilities: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Facilities whose distinct current residents exceed their licensed beds."""
    sites = facilities.where(F.col("beds_total").isNotNull()).select("facility_id", "beds_total")
    joined = sites.join(current_by_facility(residents, as_of), "facility_id", "left").withColumn(
        "current_residents", F.coalesce(F.col("current_residents"), F.lit(0)).cast("long")
    )
    return joined.where(F.col("current_residents") > F.col("beds_total")).select(
        "facility_id", "beds_total", "current_residents",
        (F.col("current_residents") - F.col("beds_total")).alias("excess"),
    )


DIRECT_CARE_ROLES = ("cna", "rn", "lpn")


def staff_ratio_by_facility(
    staff: DataFrame, residents: DataFrame, facilities: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Current residents per direct-care staff member (CNA, RN, LPN) per facility."""
    care_staff = staff.where(normalized("role").isin(*DIRECT_CARE_ROLES)).groupBy(
        "facility_id"
    ).agg(F.count_distinct("staff_id").alias("care_staff"))
    sites = distinct_by(facilities, "facility_id").select("facility_id")
    joined = sites.join(care_staff, "facility_id", "left").join(
        current_by_facility(residents, as_of), "facility_id", "left"
    )
    cs = F.coalesce(F.col("care_staff"), F.lit(0)).cast("long")
    cr = F.coalesce(F.col("current_residents"), F.lit(0)).cast("long")
    return joined.select(
        "facility_id", cs.alias("care_staff"), cr.alias("current_residents"),
        F.when(cs != 0, cr / cs).alias("residents_per_care_staff"),
    )


def facility_month_scorecard(
    care_events: DataFrame,
    residents: DataFrame,
    billing: DataFrame,
    facilities: DataFrame,
    start=DEFAULT_HISTORY_START,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Per facility and month: occupancy, billed revenue and care delivered,
    each also per occupied resident-day.

    Built from the monthly occupancy, the billed amounts of distinct bills
    and the minutes of distinct care events; every input is reduced to one
    row per facility and month before the joins.
    """
    occupancy = occupancy_monthly(residents, facilities, start, as_of).select(
        "facility_id", "month", "resident_days", "occupancy_rate"
    )
    billed = distinct_by(billing, "billing_id", ["facility_id", "billing_month", "total_charge"]).groupBy(
        "facility_id", F.col("billing_month").cast("date").alias("month")
    ).agg(F.sum("total_charge").alias("billed"))
    care = distinct_by(care_events, "care_event_id", ["facility_id", "event_date", "duration_minutes"]).groupBy(
        "facility_id", month_start("event_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("care_events"),
        F.sum("duration_minutes").alias("care_minutes"),
    )
    joined = occupancy.join(billed, ["facility_id", "month"], "left").join(
        care, ["facility_id", "month"], "left"
    )
    billed0 = F.coalesce(F.col("billed"), F.lit(0)).cast("long")
    events0 = F.coalesce(F.col("care_events"), F.lit(0)).cast("long")
    minutes0 = F.coalesce(F.col("care_minutes"), F.lit(0)).cast("long")
    def per_day(c: F.Column) -> F.Column:
        return F.when(F.col("resident_days") != 0, c / F.col("resident_days"))

    return joined.select(
        "facility_id", "month", "resident_days", "occupancy_rate",
        billed0.alias("billed"), events0.alias("care_events"), minutes0.alias("care_minutes"),
        per_day(billed0).alias("revenue_per_resident_day"),
        per_day(minutes0).alias("care_minutes_per_resident_day"),
    )


# ---------------------------------------------------------------- jobs


def _t(spark: SparkSession, source_dir: str, *names: str):
    return read_tables(spark, source_dir, *names)


def daily_census_job(spark, source_dir):
    t = _t(spark, source_dir, "residents", "facilities")
    return daily_census(t["residents"], t["facilities"])


def occupancy_monthly_job(spark, source_dir):
    t = _t(spark, source_dir, "residents", "facilities")
    return occupancy_monthly(t["residents"], t["facilities"])


def revenue_per_resident_day_job(spark, source_dir):
    t = _t(spark, source_dir, "billing", "residents", "facilities")
    return revenue_per_resident_day(t["billing"], t["residents"], t["facilities"])


def admissions_monthly_job(spark, source_dir):
    return admissions_monthly(_t(spark, source_dir, "admissions")["admissions"])


def discharges_monthly_job(spark, source_dir):
    return discharges_monthly(_t(spark, source_dir, "residents")["residents"])


def readmission_within_30d_job(spark, source_dir):
    t = _t(spark, source_dir, "residents", "admissions")
    return readmission_within_30d(t["residents"], t["admissions"])


def care_level_mix_job(spark, source_dir):
    return care_level_mix(_t(spark, source_dir, "residents")["residents"])


def resident_roster_job(spark, source_dir):
    t = _t(spark, source_dir, "residents", "facilities")
    return resident_roster(t["residents"], t["facilities"])


def capacity_check_job(spark, source_dir):
    t = _t(spark, source_dir, "residents", "facilities")
    return capacity_check(t["residents"], t["facilities"])


def facility_month_scorecard_job(spark, source_dir):
    t = _t(spark, source_dir, "care_events", "residents", "billing", "facilities")
    return facility_month_scorecard(t["care_events"], t["residents"], t["billing"], t["facilities"])


def staff_ratio_by_facility_job(spark, source_dir):
    t = _t(spark, source_dir, "staff", "residents", "facilities")
    return staff_ratio_by_facility(t["staff"], t["residents"], t["facilities"])


# ------------------------------------------------- reference SQL (DuckDB)

_CURRENT = """(SELECT * FROM residents WHERE resident_id IS NOT NULL
  AND admission_date < TIMESTAMP '2026-04-01 00:00:00'
  AND (discharge_date IS NULL OR discharge_date >= TIMESTAMP '2026-04-01 00:00:00'))"""

DAILY_CENSUS_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2023-04-01', DATE '2026-03-31',
                                               INTERVAL 1 DAY)) AS DATE) AS census_date),
f AS (SELECT facility_id, beds_total FROM facilities),
c AS (
  SELECT f.facility_id, d.census_date, f.beds_total,
    (SELECT COUNT(DISTINCT r.resident_id) FROM residents r
     WHERE r.resident_id IS NOT NULL AND r.facility_id = f.facility_id
       AND CAST(r.admission_date AS DATE) <= d.census_date
       AND d.census_date < COALESCE(CAST(r.discharge_date AS DATE), DATE '2026-04-01'))
      AS residents_in_house
  FROM f, d)
SELECT facility_id, census_date, residents_in_house, beds_total,
  CASE WHEN beds_total IS NOT NULL AND beds_total <> 0
       THEN residents_in_house / beds_total END AS occupancy_rate
FROM c
"""

OCCUPANCY_MONTHLY_SQL = f"""
WITH c AS ({DAILY_CENSUS_SQL}),
m AS (SELECT facility_id, CAST(date_trunc('month', census_date) AS DATE) AS month,
        CAST(COUNT(*) AS INTEGER) AS days, CAST(SUM(residents_in_house) AS BIGINT) AS resident_days,
        MAX(beds_total) AS beds_total
      FROM c GROUP BY 1, 2)
SELECT facility_id, month, days, resident_days, resident_days / days AS avg_census,
  CASE WHEN beds_total IS NOT NULL AND beds_total <> 0
       THEN resident_days / days / beds_total END AS occupancy_rate
FROM m
"""

REVENUE_PER_RESIDENT_DAY_SQL = f"""
WITH o AS ({OCCUPANCY_MONTHLY_SQL}),
b AS (SELECT facility_id, CAST(billing_month AS DATE) AS month, SUM(total_charge) AS billed
      FROM (SELECT DISTINCT ON (billing_id) * FROM billing) x GROUP BY 1, 2)
SELECT o.facility_id, o.month, CAST(COALESCE(b.billed, 0) AS BIGINT) AS billed, o.resident_days,
  CASE WHEN o.resident_days <> 0 THEN COALESCE(b.billed, 0) / o.resident_days END
    AS revenue_per_resident_day
FROM o LEFT JOIN b ON o.facility_id = b.facility_id AND o.month = b.month
"""

ADMISSIONS_MONTHLY_SQL = """
SELECT facility_id, CAST(date_trunc('month', admission_date) AS DATE) AS month, admission_type,
       COUNT(DISTINCT admission_id) AS admissions
FROM admissions GROUP BY 1, 2, 3
"""

DISCHARGES_MONTHLY_SQL = """
SELECT facility_id, CAST(date_trunc('month', discharge_date) AS DATE) AS month,
       COUNT(*) AS discharges
FROM (SELECT DISTINCT resident_id, facility_id, discharge_date FROM residents
      WHERE resident_id IS NOT NULL AND discharge_date IS NOT NULL
        AND discharge_date >= admission_date
        AND discharge_date < TIMESTAMP '2026-04-01 00:00:00') d
GROUP BY 1, 2
"""

READMISSION_WITHIN_30D_SQL = """
WITH d AS (SELECT DISTINCT resident_id, discharge_date FROM residents
           WHERE resident_id IS NOT NULL AND discharge_date IS NOT NULL
             AND discharge_date >= admission_date
             AND discharge_date < TIMESTAMP '2026-04-01 00:00:00'),
a AS (SELECT DISTINCT ON (admission_id) * FROM admissions),
n AS (SELECT d.resident_id, d.discharge_date,
        arg_min(a.admission_id, (a.admission_date, a.admission_id)) AS readmission_id,
        MIN(a.admission_date) AS readmission_date
      FROM d JOIN a ON a.resident_id = d.resident_id AND a.admission_date > d.discharge_date
      GROUP BY 1, 2)
SELECT resident_id, discharge_date, readmission_id, readmission_date,
  date_diff('day', CAST(discharge_date AS DATE), CAST(readmission_date AS DATE))
    AS days_to_readmission
FROM n
WHERE date_diff('day', CAST(discharge_date AS DATE), CAST(readmission_date AS DATE)) <= 30
"""

CARE_LEVEL_MIX_SQL = f"""
WITH c AS {_CURRENT},
l AS (SELECT facility_id, care_level, COUNT(DISTINCT resident_id) AS residents FROM c GROUP BY 1, 2),
t AS (SELECT facility_id, COUNT(DISTINCT resident_id) AS total FROM c GROUP BY 1)
SELECT l.facility_id, l.care_level, l.residents, l.residents / t.total AS share
FROM l JOIN t USING (facility_id)
"""

RESIDENT_ROSTER_SQL = """
WITH c AS (SELECT DISTINCT * FROM residents WHERE resident_id IS NOT NULL
  AND admission_date < TIMESTAMP '2026-04-01 00:00:00'
  AND (discharge_date IS NULL OR discharge_date >= TIMESTAMP '2026-04-01 00:00:00'))
SELECT c.resident_id, c.facility_id, f.facility_name, c.first_name, c.last_name, c.care_level,
  c.admission_date,
  date_diff('day', CAST(c.admission_date AS DATE), DATE '2026-04-01') AS days_in_residence
FROM c LEFT JOIN facilities f ON c.facility_id = f.facility_id
"""

CAPACITY_CHECK_SQL = f"""
WITH n AS (SELECT facility_id, COUNT(DISTINCT resident_id) AS current_residents
           FROM {_CURRENT} c GROUP BY 1)
SELECT f.facility_id, f.beds_total, COALESCE(n.current_residents, 0) AS current_residents,
       COALESCE(n.current_residents, 0) - f.beds_total AS excess
FROM facilities f LEFT JOIN n USING (facility_id)
WHERE f.beds_total IS NOT NULL AND COALESCE(n.current_residents, 0) > f.beds_total
"""

STAFF_RATIO_BY_FACILITY_SQL = f"""
WITH s AS (SELECT facility_id, COUNT(DISTINCT staff_id) AS care_staff FROM staff
           WHERE upper(regexp_replace(role, '^\\s+|\\s+$', '', 'g')) IN ('CNA', 'RN', 'LPN')
           GROUP BY 1),
n AS (SELECT facility_id, COUNT(DISTINCT resident_id) AS current_residents
      FROM {_CURRENT} c GROUP BY 1)
SELECT f.facility_id, COALESCE(s.care_staff, 0) AS care_staff,
       COALESCE(n.current_residents, 0) AS current_residents,
       CASE WHEN COALESCE(s.care_staff, 0) <> 0
            THEN COALESCE(n.current_residents, 0) / s.care_staff END AS residents_per_care_staff
FROM facilities f LEFT JOIN s USING (facility_id) LEFT JOIN n USING (facility_id)
"""

FACILITY_MONTH_SCORECARD_SQL = f"""
WITH o AS ({OCCUPANCY_MONTHLY_SQL}),
b AS (SELECT facility_id, CAST(billing_month AS DATE) AS month, SUM(total_charge) AS billed
      FROM (SELECT DISTINCT ON (billing_id) * FROM billing) x GROUP BY 1, 2),
c AS (SELECT facility_id, CAST(date_trunc('month', event_date) AS DATE) AS month,
             COUNT(*) AS care_events, SUM(duration_minutes) AS care_minutes
      FROM (SELECT DISTINCT ON (care_event_id) * FROM care_events) x GROUP BY 1, 2)
SELECT o.facility_id, o.month, o.resident_days, o.occupancy_rate,
  CAST(COALESCE(b.billed, 0) AS BIGINT) AS billed,
  CAST(COALESCE(c.care_events, 0) AS BIGINT) AS care_events,
  CAST(COALESCE(c.care_minutes, 0) AS BIGINT) AS care_minutes,
  CASE WHEN o.resident_days <> 0 THEN COALESCE(b.billed, 0) / o.resident_days END
    AS revenue_per_resident_day,
  CASE WHEN o.resident_days <> 0 THEN COALESCE(c.care_minutes, 0) / o.resident_days END
    AS care_minutes_per_resident_day
FROM o LEFT JOIN b ON o.facility_id = b.facility_id AND o.month = b.month
LEFT JOIN c ON o.facility_id = c.facility_id AND o.month = c.month
"""
