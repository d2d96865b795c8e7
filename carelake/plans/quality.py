"""Data-quality checks on the raw extracts.

These jobs find rows that downstream reports cannot trust (orphan events,
events at the wrong facility, conflicting resident rows, unusable bills),
split care events into a clean table and a quarantine, and profile every
table's NULLs and schema.

Membership tests against the residents table use one row per resident:
its set of facilities and its stays, aggregated before the join. A care
event then joins exactly one small row, so the join neither multiplies the
events nor needs a second aggregation. The joins spread the events of hot
residents and staff members over many tasks (``skew_join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import midnight_lit
from carelake.functions.text import PAYMENT_STATUSES
from carelake.operators.profiling import (
    null_profile_all,
    sparse_columns_of,
    table_profile_all,
)
from carelake.operators.relational import distinct_by
from carelake.operators.skew import skew_join
from carelake.session import DEFAULT_AS_OF
from carelake.sources import catalog
from carelake.sources.provider import provider_records
from carelake.sources.schemas import OPERATIONAL
from carelake.sources.tables import read_table, read_tables


def known_residents(residents: DataFrame) -> DataFrame:
    """One row per non-NULL resident id: its facilities and smallest facility."""
    return residents.where(F.col("resident_id").isNotNull()).groupBy("resident_id").agg(
        F.collect_set("facility_id").alias("facilities"),
        F.min("facility_id").alias("resident_facility_id"),
    )


def _reasons(*rules: tuple[str, F.Column]) -> F.Column:
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )


def flag_care_events(care_events: DataFrame, residents: DataFrame) -> DataFrame:
    """Distinct care events with the array of basic checks each one fails."""
    events = distinct_by(care_events, "care_event_id")
    flagged = skew_join(
        events, known_residents(residents), "resident_id", "left",
        spread_by=F.col("care_event_id"), measure=care_events,
    )
    known = F.col("facilities").isNotNull()
    reasons = _reasons(
        ("unknown_resident", ~known),
        ("facility_mismatch", known & ~F.array_contains("facilities", F.col("facility_id"))),
        ("missing_event_type", F.col("event_type").isNull()),
        ("bad_duration", F.col("duration_minutes").isNull() | (F.col("duration_minutes") <= 0)),
    )
    return flagged.select(*care_events.columns, reasons.alias("reasons"))


def quarantine_care_events(
    care_events: DataFrame,
    residents: DataFrame,
    clean_table: str = "silver.care_events_clean",
    quarantine_table: str = "silver.care_events_quarantine",
) -> DataFrame:
    """Write clean events and the quarantine (one row per event and failed
    rule); every event lands in exactly one of the two. Returns the quarantine."""
    spark = care_events.sparkSession
    for name in {clean_table.split(".")[0], quarantine_table.split(".")[0]}:
        catalog.ensure_namespace(spark, name)
    quarantine = flag_care_events(care_events, residents).select(
        "care_event_id", "resident_id", "facility_id", "event_date", F.explode("reasons").alias("reason"))
    catalog.replace_table(quarantine, quarantine_table)
    # The quarantine is small, so the clean events are all those that it does not name.
    named = spark.table(quarantine_table).select(F.col("care_event_id").alias("named_id"))
    clean = distinct_by(care_events, "care_event_id").join(
        named, F.col("care_event_id").eqNullSafe(F.col("named_id")), "left_anti")
    catalog.replace_table(clean.select(*care_events.columns), clean_table)
    return spark.table(quarantine_table)


def orphan_care_events(care_events: DataFrame, residents: DataFrame) -> DataFrame:
    """Care-event rows (repeats kept) naming no known resident."""
    ids = residents.where(F.col("resident_id").isNotNull()).select("resident_id").distinct()
    return skew_join(care_events, ids, "resident_id", "left_anti").select(*care_events.columns)


def facility_mismatch_events(care_events: DataFrame, residents: DataFrame) -> DataFrame:
    """Distinct events of known residents at a facility none of their rows names."""
    events = distinct_by(care_events, "care_event_id")
    joined = skew_join(
        events, known_residents(residents), "resident_id",
        spread_by=F.col("care_event_id"), measure=care_events,
    )
    return joined.where(~F.array_contains("facilities", F.col("facility_id"))).select(
        "care_event_id", "resident_id", F.col("facility_id").alias("event_facility_id"),
        "resident_facility_id", "event_date",
    )


def staff_facility_mismatch(care_events: DataFrame, staff: DataFrame) -> DataFrame:
    """Distinct events delivered by a known staff member registered elsewhere."""
    events = distinct_by(care_events, "care_event_id").where(F.col("staff_id").isNotNull())
    members = distinct_by(staff, "staff_id").select(
        "staff_id", F.col("facility_id").alias("staff_facility_id")
    )
    joined = skew_join(
        events, members, "staff_id", spread_by=F.col("care_event_id"), measure=care_events
    )
    return joined.where(F.col("facility_id") != F.col("staff_facility_id")).select(
        "care_event_id", "staff_id", F.col("facility_id").alias("event_facility_id"),
        "staff_facility_id", "event_date",
    )


def duplicate_care_events(care_events: DataFrame) -> DataFrame:
    """Care event ids delivered more than once, with their number of copies."""
    return care_events.groupBy("care_event_id").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1
    )


# Layout of the clean care-events table: files are grouped by blocks of
# ids, so that merging a batch of new events reads only the blocks it
# touches (partition pruning on the block column). Blocks are wide enough
# to keep the number of partitions in the thousands at the largest scale.
ID_BLOCK = 100_000_000


def with_id_block(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "id_block", F.floor(F.col("care_event_id") / F.lit(ID_BLOCK)).cast("long")
    )


def care_events_dedup(care_events: DataFrame, table: str = "silver.care_events") -> DataFrame:
    """Write each delivered care event once to ``table``, replacing its contents."""
    spark = care_events.sparkSession
    catalog.ensure_namespace(spark, table.split(".")[0])
    once = with_id_block(distinct_by(care_events, "care_event_id"))
    catalog.replace_table(once, table, partition_by=["id_block"])
    return spark.table(table).select(*care_events.columns)


def resident_key_conflicts(residents: DataFrame) -> DataFrame:
    """Resident ids with at least two distinct rows (all ten columns compared,
    NULL equal to NULL)."""
    rows = residents.where(F.col("resident_id").isNotNull())
    # One group per distinct row (grouping treats NULLs as equal), then per id.
    versions = rows.groupBy(*residents.columns).agg(F.count(F.lit(1)).alias("__n"))
    return versions.groupBy("resident_id").agg(
        F.sum("__n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("version_count")
    ).where(F.col("version_count") >= 2)


def invalid_residents(residents: DataFrame) -> DataFrame:
    """Residents rows unusable as stays, one row per failed rule."""
    reasons = _reasons(
        ("missing_id", F.col("resident_id").isNull()),
        (
            "discharge_before_admission",
            F.col("discharge_date").isNotNull() & (F.col("discharge_date") < F.col("admission_date")),
        ),
    )
    return residents.select(
        "resident_id", "facility_id", "admission_date", "discharge_date",
        F.explode(reasons).alias("reason"),
    )


def billing_anomalies(billing: DataFrame, residents: DataFrame) -> DataFrame:
    """Distinct bills failing a trust rule, one row per bill and rule."""
    bills = distinct_by(billing, "billing_id")
    ids = residents.where(F.col("resident_id").isNotNull()).select(
        "resident_id", F.lit(True).alias("__known")
    ).distinct()
    joined = bills.join(ids, "resident_id", "left")
    reasons = _reasons(
        ("missing_total", F.col("total_charge").isNull()),
        (
            "unknown_status",
            F.col("payment_status").isNull() | ~F.col("payment_status").isin(*PAYMENT_STATUSES),
        ),
        ("paid_before_month", F.col("payment_date") < F.col("billing_month")),
        ("unknown_resident", F.col("__known").isNull()),
    )
    return joined.select(
        "billing_id", "resident_id", "billing_month", F.explode(reasons).alias("reason")
    )


def events_outside_stay(
    care_events: DataFrame, residents: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Distinct events of known residents dated outside every recorded stay.

    Each resident's stays are gathered into one small array, so the events
    join one row per resident and the interval test is a per-row expression.
    """
    events = distinct_by(care_events, "care_event_id")
    end = F.coalesce(F.col("discharge_date"), midnight_lit(as_of))
    stays = residents.where(F.col("resident_id").isNotNull()).groupBy("resident_id").agg(
        F.collect_set(F.struct(F.col("admission_date").alias("a"), end.alias("e"))).alias("stays")
    )
    joined = skew_join(
        events, stays, "resident_id", spread_by=F.col("care_event_id"), measure=care_events
    )
    inside = F.exists(
        "stays", lambda s: (s["a"] <= F.col("event_date")) & (F.col("event_date") < s["e"])
    )
    return joined.where(~inside).select("care_event_id", "resident_id", "facility_id", "event_date")


def payment_status_values(billing: DataFrame) -> DataFrame:
    """Distinct payment status values, compared exactly; NULL once if present."""
    return billing.select("payment_status").distinct()


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return null_profile_all(tables)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return table_profile_all(tables)


def sparse_columns(
    tables: dict[str, DataFrame], provider_pages: DataFrame | None = None, threshold: float = 0.9
) -> DataFrame:
    """Columns whose NULL rate is strictly above ``threshold``, over the
    operational tables and, if given, the provider-directory records (every
    record of every distinct page)."""
    frames = dict(tables)
    if provider_pages is not None:
        frames["provider_records"] = provider_records(
            provider_pages, follow_paging=False
        ).drop("record_index")
    return sparse_columns_of(null_profile_all(frames), threshold)


# ---------------------------------------------------------------- jobs


def _t(spark, source_dir, *names):
    return read_tables(spark, source_dir, *names)


def quarantine_care_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir, "care_events", "residents")
    return quarantine_care_events(t["care_events"], t["residents"])


def orphan_care_events_job(spark, source_dir):
    t = _t(spark, source_dir, "care_events", "residents")
    return orphan_care_events(t["care_events"], t["residents"])


def facility_mismatch_events_job(spark, source_dir):
    t = _t(spark, source_dir, "care_events", "residents")
    return facility_mismatch_events(t["care_events"], t["residents"])


def staff_facility_mismatch_job(spark, source_dir):
    t = _t(spark, source_dir, "care_events", "staff")
    return staff_facility_mismatch(t["care_events"], t["staff"])


def duplicate_care_events_job(spark, source_dir):
    return duplicate_care_events(_t(spark, source_dir, "care_events")["care_events"])


def care_events_dedup_job(spark, source_dir):
    return care_events_dedup(_t(spark, source_dir, "care_events")["care_events"])


def resident_key_conflicts_job(spark, source_dir):
    return resident_key_conflicts(_t(spark, source_dir, "residents")["residents"])


def invalid_residents_job(spark, source_dir):
    return invalid_residents(_t(spark, source_dir, "residents")["residents"])


def billing_anomalies_job(spark, source_dir):
    t = _t(spark, source_dir, "billing", "residents")
    return billing_anomalies(t["billing"], t["residents"])


def events_outside_stay_job(spark, source_dir):
    t = _t(spark, source_dir, "care_events", "residents")
    return events_outside_stay(t["care_events"], t["residents"])


def payment_status_values_job(spark, source_dir):
    return payment_status_values(_t(spark, source_dir, "billing")["billing"])


def null_profile_job(spark, source_dir):
    return null_profile(_t(spark, source_dir, *OPERATIONAL))


def table_profile_job(spark, source_dir):
    return table_profile(_t(spark, source_dir, *OPERATIONAL))


def sparse_columns_job(spark, source_dir):
    return sparse_columns(
        _t(spark, source_dir, *OPERATIONAL), read_table(spark, source_dir, "provider_pages")
    )


# ------------------------------------------------- reference SQL (DuckDB)

_EV = "(SELECT DISTINCT ON (care_event_id) * FROM care_events)"
_KNOWN = "(SELECT DISTINCT resident_id FROM residents WHERE resident_id IS NOT NULL)"

QUARANTINE_CARE_EVENTS_SQL = f"""
WITH e AS {_EV},
f AS (
  SELECT e.*,
    e.resident_id NOT IN (SELECT resident_id FROM {_KNOWN} k) AS unknown,
    NOT EXISTS (SELECT 1 FROM residents r WHERE r.resident_id = e.resident_id
                AND r.facility_id = e.facility_id) AS no_pair
  FROM e)
SELECT care_event_id, resident_id, facility_id, event_date, 'unknown_resident' AS reason
  FROM f WHERE unknown
UNION ALL SELECT care_event_id, resident_id, facility_id, event_date, 'facility_mismatch'
  FROM f WHERE NOT unknown AND no_pair
UNION ALL SELECT care_event_id, resident_id, facility_id, event_date, 'missing_event_type'
  FROM f WHERE event_type IS NULL
UNION ALL SELECT care_event_id, resident_id, facility_id, event_date, 'bad_duration'
  FROM f WHERE duration_minutes IS NULL OR duration_minutes <= 0
"""

ORPHAN_CARE_EVENTS_SQL = f"""
SELECT * FROM care_events WHERE resident_id NOT IN (SELECT resident_id FROM {_KNOWN} k)
"""

FACILITY_MISMATCH_EVENTS_SQL = f"""
WITH e AS {_EV},
r AS (SELECT resident_id, MIN(facility_id) AS resident_facility_id FROM residents
      WHERE resident_id IS NOT NULL GROUP BY 1)
SELECT e.care_event_id, e.resident_id, e.facility_id AS event_facility_id,
       r.resident_facility_id, e.event_date
FROM e JOIN r USING (resident_id)
WHERE NOT EXISTS (SELECT 1 FROM residents x WHERE x.resident_id = e.resident_id
                  AND x.facility_id = e.facility_id)
"""

STAFF_FACILITY_MISMATCH_SQL = f"""
WITH e AS {_EV}, s AS (SELECT DISTINCT ON (staff_id) staff_id, facility_id FROM staff)
SELECT e.care_event_id, e.staff_id, e.facility_id AS event_facility_id,
       s.facility_id AS staff_facility_id, e.event_date
FROM e JOIN s ON e.staff_id = s.staff_id WHERE e.facility_id <> s.facility_id
"""

DUPLICATE_CARE_EVENTS_SQL = """
SELECT care_event_id, COUNT(*) AS copies FROM care_events GROUP BY 1 HAVING COUNT(*) > 1
"""

CARE_EVENTS_DEDUP_SQL = f"SELECT * FROM {_EV} e"

RESIDENT_KEY_CONFLICTS_SQL = """
SELECT resident_id, COUNT(*) AS row_count,
       COUNT(DISTINCT (resident_id, facility_id, first_name, last_name, age, gender,
                       admission_date, discharge_date, care_level, monthly_rate)) AS version_count
FROM residents WHERE resident_id IS NOT NULL GROUP BY 1
HAVING COUNT(DISTINCT (resident_id, facility_id, first_name, last_name, age, gender,
                       admission_date, discharge_date, care_level, monthly_rate)) >= 2
"""

INVALID_RESIDENTS_SQL = """
SELECT resident_id, facility_id, admission_date, discharge_date, 'missing_id' AS reason
FROM residents WHERE resident_id IS NULL
UNION ALL
SELECT resident_id, facility_id, admission_date, discharge_date, 'discharge_before_admission'
FROM residents WHERE discharge_date IS NOT NULL AND discharge_date < admission_date
"""

BILLING_ANOMALIES_SQL = f"""
WITH b AS (SELECT DISTINCT ON (billing_id) * FROM billing)
SELECT billing_id, resident_id, billing_month, 'missing_total' AS reason FROM b
  WHERE total_charge IS NULL
UNION ALL SELECT billing_id, resident_id, billing_month, 'unknown_status' FROM b
  WHERE payment_status IS NULL OR payment_status NOT IN ('Paid', 'Pending', 'Overdue')
UNION ALL SELECT billing_id, resident_id, billing_month, 'paid_before_month' FROM b
  WHERE payment_date < billing_month
UNION ALL SELECT billing_id, resident_id, billing_month, 'unknown_resident' FROM b
  WHERE resident_id NOT IN (SELECT resident_id FROM {_KNOWN} k)
"""

EVENTS_OUTSIDE_STAY_SQL = f"""
WITH e AS {_EV}
SELECT care_event_id, resident_id, facility_id, event_date FROM e
WHERE resident_id IN (SELECT resident_id FROM {_KNOWN} k)
  AND NOT EXISTS (
    SELECT 1 FROM residents r WHERE r.resident_id = e.resident_id
      AND r.admission_date <= e.event_date
      AND e.event_date < COALESCE(r.discharge_date, TIMESTAMP '2026-04-01 00:00:00'))
"""

PAYMENT_STATUS_VALUES_SQL = "SELECT DISTINCT payment_status FROM billing"

_PROFILE_TABLES = ("facilities", "residents", "staff", "admissions", "care_events", "billing")


def _null_profile_sql(columns: dict[str, list[str]]) -> str:
    parts = []
    for t in _PROFILE_TABLES:
        for c in columns[t]:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
                f"COUNT(*) - COUNT({c}) AS null_count, "
                f"CASE WHEN COUNT(*) > 0 THEN (COUNT(*) - COUNT({c})) / COUNT(*) END AS null_rate "
                f"FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql({t: OPERATIONAL[t].names for t in _PROFILE_TABLES})
