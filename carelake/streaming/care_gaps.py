"""Streams that watch for care: residents left without it, and the first care after an admission.

Neither keeps the history of events in memory. What a stream needs to know of the past is a table
that grows with silences or admissions, and a batch changes only the rows it touches.
Late events change earlier results, so the tables always state what all events so far say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import MICROS_PER_HOUR, hours_between, micros_between, midnight_lit, month_start
from carelake.operators.asof import latest_before
from carelake.operators.relational import distinct_by
from carelake.session import reliable_checkpoint
from carelake.sources import catalog
from carelake.sources.schemas import ADMISSIONS, CARE_EVENTS
from carelake.sources.tables import read_table
from carelake.streaming.jobs import append_new, extract_glob, read_stream, run_stream

BLOCK = 1_000_000  # resident ids whose silences are rewritten together

# Before the first and after the last event of a resident.
NEVER, OPEN = "0001-01-01", "9999-12-31"


def _outer_events(events: DataFrame, hours: float) -> DataFrame:
    """Each resident's first and last event in every stretch of ``hours``. No silence fits between the two,
    so those in between can't border one, and a resident has few rows however many events there are."""
    stretch = F.floor(micros_between(midnight_lit(NEVER), "event_date") / int(hours * MICROS_PER_HOUR))
    ends = events.groupBy("resident_id", stretch.alias("stretch")).agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    return ends.select("resident_id", F.explode(F.array_distinct(F.array("first", "last"))).alias("event_date"))


def _break_silences(batch: DataFrame, table: str, hours: float) -> None:
    """Cut the silences that events of the batch fall into.

    An event outside all silences changes nothing: the care around it was close enough already.
    """
    spark = batch.sparkSession
    events = _outer_events(batch.where("resident_id IS NOT NULL"), hours)
    block = F.floor(F.col("resident_id") / BLOCK).cast("long")
    # One row per resident, kept because each use would read the whole batch anew.
    residents = reliable_checkpoint(batch.select("resident_id").distinct())
    blocks = [r[0] for r in residents.select(block).distinct().collect()]
    if not blocks:
        return
    known = catalog.current_table(spark, table).where(F.col("resident_block").isin(blocks))
    unheard = residents.join(known.select("resident_id").distinct(), "resident_id", "left_anti").select(
        "resident_id", midnight_lit(NEVER).alias("since"), midnight_lit(OPEN).alias("until"), block.alias("resident_block"))
    silences = known.unionByName(unheard)
    broken = latest_before(events, silences.select("resident_id", "since", "until"), ["resident_id"], F.col("event_date"),
                           F.col("since"), "silence").where(F.col("event_date") < F.col("silence.until"))
    broken = reliable_checkpoint(broken.select("resident_id", "event_date", "silence.since", "silence.until"))
    cut = broken.select("resident_id", "since", "until").distinct()
    points = broken.select("resident_id", "since", F.col("event_date").alias("until")).unionByName(cut)
    previous = F.lag("until").over(Window.partitionBy("resident_id", "since").orderBy("until"))
    parts = points.select("resident_id", F.coalesce(previous, "since").alias("since"), "until", block.alias("resident_block"))
    silent = parts.where(micros_between("since", "until") > int(hours * MICROS_PER_HOUR))
    rest = silences.join(cut, ["resident_id", "since"], "left_anti")
    catalog.replace_partitions(reliable_checkpoint(rest.unionByName(silent)), table, ["resident_block"])


def silence_alerts(silences: DataFrame, residents: DataFrame, hours: float = 24) -> DataFrame:
    """Silences that have lasted for ``hours`` by the latest event of all, except of residents who left in that time."""
    clock = silences.where(F.col("until") == midnight_lit(OPEN)).agg(F.max("since").alias("clock"))
    alert_at = F.timestamp_add("MICROSECOND", F.lit(int(hours * MICROS_PER_HOUR)), F.col("since"))
    alerts = silences.where(F.col("since") > midnight_lit(NEVER)).withColumn("alert_at", alert_at).join(F.broadcast(clock), F.expr("alert_at <= clock"))
    left = residents.where("discharge_date IS NOT NULL").select(F.col("resident_id").alias("id"), "discharge_date").distinct()
    alerts = alerts.join(left, F.expr("resident_id = id AND discharge_date BETWEEN since AND alert_at"), "left_anti")
    return alerts.select("resident_id", F.col("since").alias("last_care_at"), "alert_at",
                         F.when(F.col("until") < midnight_lit(OPEN), F.col("until")).alias("resumed_at"))


def silent_residents(
    spark: SparkSession, events: str, residents: DataFrame, hours: float = 24, table: str = "gold.resident_silences",
    checkpoint: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming alerts for residents without care for over ``hours``; returns one row per silence.

    The table holds every silence of every resident, from the last event to the next one. A silence
    that still lasts is alerted as soon as other events show that its time is over, and
    an alert that a late event refutes is gone with its silence.
    """
    columns = "resident_id long, since timestamp_ntz, until timestamp_ntz, resident_block long"
    run_stream(read_stream(spark, events, CARE_EVENTS, files_per_batch), f"{events} {hours}",
               lambda batch: _break_silences(batch, table, hours), checkpoint, {table: (columns, ["resident_block"])})
    return silence_alerts(catalog.current_table(spark, table), residents, hours)


def first_care(admissions: DataFrame, events: DataFrame) -> DataFrame:
    """``admissions`` with ``first_care_at``: the first of ``events`` from each one on, before the resident's next."""
    starts = admissions.select("resident_id", "admission_date").distinct()
    given = latest_before(events.select("resident_id", "event_date").distinct(), starts, ["resident_id"], F.col("event_date"),
                          F.col("admission_date"), "stay", inclusive=True)
    first = given.where("stay IS NOT NULL").groupBy("resident_id", F.col("stay.admission_date").alias("admission_date")).agg(
        F.min("event_date").alias("first_care_at"))
    return admissions.join(first, ["resident_id", "admission_date"], "left")


ADMITTED = ["admission_id", "resident_id", "facility_id", "admission_date"]


def _admit(batch: DataFrame, table: str, given: str) -> None:
    """Add new admissions and find the first care for all of their residents' admissions anew."""
    spark = batch.sparkSession
    known = catalog.current_table(spark, table).select(*ADMITTED)
    new = distinct_by(batch, "admission_id", ADMITTED).join(known, "admission_id", "left_anti").select(*ADMITTED)
    residents = new.select("resident_id").distinct()
    admissions = known.join(residents, "resident_id", "left_semi").select(*ADMITTED).unionByName(new)
    events = catalog.current_table(spark, given).join(residents, "resident_id", "left_semi")
    catalog.upsert_by_key(reliable_checkpoint(first_care(admissions, events)), table, "admission_id")


def _care_for(batch: DataFrame, table: str, given: str) -> None:
    """Keep the events, and change the admissions whose first care is among them."""
    events = batch.select("care_event_id", "resident_id", "event_date", month_start("event_date").alias("month"))
    append_new(events, given, "care_event_id", ["month"])
    known = catalog.current_table(batch.sparkSession, table).drop("key_block").withColumnRenamed("first_care_at", "so_far")
    # Only residents of the batch, but with all of their admissions, which part the events.
    earlier = first_care(known.join(events.select("resident_id").distinct(), "resident_id", "left_semi"), events).where(
        "first_care_at < coalesce(so_far, first_care_at + INTERVAL 1 SECOND)").drop("so_far")
    catalog.upsert_by_key(reliable_checkpoint(earlier), table, "admission_id")


def first_care_after_admission(
    spark: SparkSession, admissions: str, events: str, table: str = "gold.first_care", checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The first care after each admission, from a stream of admissions and one of events.

    The streams are read in turns, and either may be behind: admissions look for care among the events
    kept in ``<table>_events``, and events for the admission that they follow.
    """
    given = f"{table}_events"
    tables = {table: ("admission_id long, resident_id long, facility_id long, admission_date timestamp_ntz, "
                      "first_care_at timestamp_ntz, key_block long", ["key_block"]),
              given: ("care_event_id long, resident_id long, event_date timestamp_ntz, month date", ["month"])}
    for source, schema, process in ((admissions, ADMISSIONS, _admit), (events, CARE_EVENTS, _care_for)):
        run_stream(read_stream(spark, source, schema, files_per_batch), source,
                   lambda batch, process=process: process(batch, table, given), checkpoint, tables)
    return catalog.current_table(spark, table).select(
        *ADMITTED, "first_care_at", hours_between("admission_date", "first_care_at").alias("hours_to_care"))


# ---------------------------------------------------------------- jobs


def stream_silent_residents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silent_residents(spark, extract_glob(source_dir, "care_events"), read_table(spark, source_dir, "residents"))


def stream_first_care_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_care_after_admission(spark, extract_glob(source_dir, "admissions"), extract_glob(source_dir, "care_events"))


# ------------------------------------------------- reference SQL (DuckDB)

STREAM_SILENT_RESIDENTS_SQL = """
WITH s AS (SELECT resident_id, event_date AS last_care_at, event_date + INTERVAL 24 HOUR AS alert_at,
                  lead(event_date) OVER (PARTITION BY resident_id ORDER BY event_date) AS resumed_at
           FROM (SELECT DISTINCT resident_id, event_date FROM care_events))
SELECT * FROM s WHERE (resumed_at IS NULL OR resumed_at > alert_at) AND alert_at <= (SELECT max(event_date) FROM care_events)
  AND NOT EXISTS (SELECT 1 FROM residents r WHERE r.resident_id = s.resident_id AND r.discharge_date BETWEEN last_care_at AND alert_at)
"""

STREAM_FIRST_CARE_SQL = """
WITH a AS (SELECT DISTINCT admission_id, resident_id, facility_id, admission_date FROM admissions),
n AS (SELECT *, (SELECT min(b.admission_date) FROM a b WHERE b.resident_id = a.resident_id AND b.admission_date > a.admission_date)
             AS following FROM a),
f AS (SELECT n.admission_id, min(event_date) AS first_care_at FROM n JOIN care_events e
        ON e.resident_id = n.resident_id AND event_date >= admission_date AND (following IS NULL OR event_date < following)
      GROUP BY 1)
SELECT a.*, first_care_at, (epoch_us(first_care_at) - epoch_us(admission_date)) / 3.6e9 AS hours_to_care
FROM a LEFT JOIN f USING (admission_id)
"""
