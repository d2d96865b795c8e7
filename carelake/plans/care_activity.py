"""Care activity reports over the care events.

Care events may be delivered more than once (a redelivery repeats the whole
row with the same id), so these reports count each ``care_event_id`` once:
the copies are dropped with a shuffle on the id, which spreads evenly even
when one resident holds a large share of the events. Aggregates then run
with map-side partial aggregation; per-resident sequences (gaps,
transitions) use bucketed scans so that the busiest resident never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import hours_between, month_start
from carelake.functions.text import normalized
from carelake.operators import ordered
from carelake.operators.relational import distinct_by
from carelake.operators.skew import broadcast_if_small
from carelake.sources.tables import read_tables


def delivered_once(care_events: DataFrame, columns: list[str] | None = None, **placed: list[str]) -> DataFrame:
    """Each delivered care event once, keeping ``columns`` (all when None)."""
    return distinct_by(care_events, "care_event_id", columns, **placed)


def _event_day() -> F.Column:
    return F.col("event_date").cast("date")


def care_minutes_daily(care_events: DataFrame) -> DataFrame:
    """Per resident, facility and calendar day: events, minutes and the number
    of distinct normalised event types."""
    events = delivered_once(
        care_events, ["resident_id", "facility_id", "event_date", "event_type", "duration_minutes"]
    )
    # Two plain aggregates instead of a distinct aggregate: first per type,
    # then per day, counting the non-NULL types.
    per_type = events.groupBy(
        "resident_id", "facility_id", _event_day().alias("event_day"),
        normalized("event_type").alias("__type"),
    ).agg(F.count(F.lit(1)).alias("__n"), F.sum("duration_minutes").alias("__m"))
    return per_type.groupBy("resident_id", "facility_id", "event_day").agg(
        F.sum("__n").cast("long").alias("events"),
        F.sum("__m").cast("long").alias("care_minutes"),
        F.count("__type").alias("event_types"),
    )


def care_minutes_rolling_7d(care_events: DataFrame) -> DataFrame:
    """Per resident and active day: events and minutes over that day and the
    six days before it, all facilities together.

    Events are first reduced to one row per resident-day, so the rolling
    window runs over at most one row per day of history per resident.
    """
    daily = delivered_once(
        care_events, ["resident_id", "event_date", "duration_minutes"]
    ).groupBy(
        "resident_id", _event_day().alias("event_day")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("duration_minutes"), F.lit(0)).alias("minutes"),
    )
    day_number = F.unix_date(F.col("event_day"))
    w = Window.partitionBy("resident_id").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "resident_id",
        "event_day",
        F.sum("events").over(w).cast("long").alias("events_7d"),
        F.sum("minutes").over(w).cast("long").alias("minutes_7d"),
    )


def _resident_sequence(events: DataFrame, carry: list[str], day: F.Column | None = None) -> DataFrame:
    return ordered.with_previous(
        events,
        ["resident_id"],
        [F.col("event_date").asc(), F.col("care_event_id").asc()],
        _event_day() if day is None else day,
        carry,
        null_keys=False,
    )


def care_gaps(care_events: DataFrame, threshold_hours: float = 24) -> DataFrame:
    """Intervals longer than ``threshold_hours`` between consecutive events of a
    resident (all facilities together)."""
    events = delivered_once(care_events, ["resident_id", "event_date"])
    seq = _resident_sequence(events, ["event_date"])
    gap = hours_between(F.col("prev_event_date"), F.col("event_date"))
    return seq.where(F.col("prev_exists") & (gap > F.lit(float(threshold_hours)))).select(
        "resident_id",
        F.col("prev_event_date").alias("gap_start"),
        F.col("event_date").alias("gap_end"),
        gap.alias("gap_hours"),
    )


def event_type_mix_by_facility(care_events: DataFrame) -> DataFrame:
    """Share of each normalised event type among a facility's events."""
    counts = delivered_once(care_events, ["facility_id", "event_type"]).groupBy(
        "facility_id", normalized("event_type").alias("event_type")
    ).agg(F.count(F.lit(1)).alias("events"))
    per_facility = Window.partitionBy("facility_id")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(per_facility))


def event_type_transitions(care_events: DataFrame) -> DataFrame:
    """How often each normalised event type follows another for one resident."""
    # A resident's day is put in order once, for dropping copies as well as for the sequence.
    events = delivered_once(
        care_events.withColumn("event_day", _event_day()), ["resident_id", "event_day", "event_date", "event_type"],
        groups=["resident_id", "event_day"], order=["event_date", "care_event_id"],
    ).withColumn("event_type", normalized("event_type"))
    seq = _resident_sequence(events, ["event_type"], F.col("event_day"))
    return seq.where(F.col("prev_exists")).groupBy(
        F.col("prev_event_type").alias("from_type"), F.col("event_type").alias("to_type")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def duration_outliers(care_events: DataFrame, z: float = 3.0) -> DataFrame:
    """Events whose duration lies more than ``z`` sample standard deviations
    from the mean duration of their normalised event type.

    There are few event types, so joining on the type would put each type's
    events in one task; the per-type statistics are broadcast instead, after
    checking how many types there are.
    """
    events = delivered_once(care_events, ["event_type", "duration_minutes"]).select(
        "care_event_id", normalized("event_type").alias("event_type"), "duration_minutes"
    ).where(F.col("event_type").isNotNull() & F.col("duration_minutes").isNotNull())
    stats = events.groupBy("event_type").agg(
        F.avg("duration_minutes").alias("mean"), F.stddev_samp("duration_minutes").alias("sd")
    ).where(F.col("sd").isNotNull() & (F.col("sd") > 0))
    score = (F.col("duration_minutes") - F.col("mean")) / F.col("sd")
    return events.join(broadcast_if_small(stats), "event_type").select(
        "care_event_id", "event_type", "duration_minutes", score.alias("z_score")
    ).where(F.abs(F.col("z_score")) > F.lit(float(z)))


def resident_care_span(care_events: DataFrame) -> DataFrame:
    """Per resident: first and last event, events, active days and events per
    active day."""
    per_day = delivered_once(care_events, ["resident_id", "event_date"]).groupBy(
        "resident_id", _event_day().alias("__day")
    ).agg(
        F.min("event_date").alias("__first"),
        F.max("event_date").alias("__last"),
        F.count(F.lit(1)).alias("__n"),
    )
    return per_day.groupBy("resident_id").agg(
        F.min("__first").alias("first_event"),
        F.max("__last").alias("last_event"),
        F.sum("__n").cast("long").alias("events"),
        F.count("__day").alias("active_days"),
    ).withColumn("events_per_active_day", F.col("events") / F.col("active_days"))


def care_load_by_facility_month(care_events: DataFrame) -> DataFrame:
    """Per facility and month: events, minutes, residents served and events per
    resident."""
    per_resident = delivered_once(
        care_events, ["facility_id", "event_date", "duration_minutes", "resident_id"]
    ).groupBy(
        "facility_id", month_start("event_date").alias("month"), "resident_id"
    ).agg(F.count(F.lit(1)).alias("__n"), F.sum("duration_minutes").alias("__m"))
    return per_resident.groupBy("facility_id", "month").agg(
        F.sum("__n").cast("long").alias("events"),
        F.sum("__m").cast("long").alias("care_minutes"),
        F.count("resident_id").alias("residents"),
    ).withColumn("events_per_resident", F.col("events") / F.col("residents"))


def late_arrivals(
    care_events: DataFrame, threshold_hours: float = 24, rows_per_bucket: int = 1_000_000
) -> DataFrame:
    """Events that arrived (in id order) more than ``threshold_hours`` after a
    later-dated event had already been received.

    The running maximum of event dates over the arrival order is a global
    scan; it runs over ranges of ids, each ordered in its own task, plus one
    row per range.
    """
    # The ranges are found on the extract itself, which has few more rows than events.
    ranged = ordered.with_id_bucket(care_events, "care_event_id", "id_range", rows_per_bucket)
    events = delivered_once(ranged, ["event_date", "id_range"])
    seen = ordered.exclusive_prefix_max(
        events, [F.col("care_event_id").asc()], F.col("id_range"), "event_date", "seen_before"
    )
    lateness = hours_between(F.col("event_date"), F.col("seen_before"))
    return seen.select(
        "care_event_id", "event_date", "seen_before", lateness.alias("lateness_hours")
    ).where(F.col("lateness_hours") > F.lit(float(threshold_hours)))


def heavy_hitter_residents(care_events: DataFrame, share: float = 0.01) -> DataFrame:
    """Residents holding at least ``share`` of all care-event rows.

    Counts per resident are exact (partial aggregation per task, one row per
    resident after the shuffle), so the reported count has no error at all.
    """
    total = care_events.count()
    counts = care_events.groupBy("resident_id").agg(F.count(F.lit(1)).alias("approx_events"))
    return counts.where(F.col("approx_events") >= F.lit(share * total))


def approx_duration_quantiles(care_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile durations per normalised
    event type, from a mergeable quantile sketch."""
    events = delivered_once(care_events, ["event_type", "duration_minutes"]).select(
        normalized("event_type").alias("event_type"), "duration_minutes"
    ).where(F.col("duration_minutes").isNotNull())
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], accuracy)
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), q.alias("__q")
    ).select(
        "event_type", "events",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    )


# ---------------------------------------------------------------- jobs


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_tables(spark, source_dir, "care_events")["care_events"]


def care_minutes_daily_job(spark, source_dir):
    return care_minutes_daily(_events(spark, source_dir))


def care_minutes_rolling_7d_job(spark, source_dir):
    return care_minutes_rolling_7d(_events(spark, source_dir))


def care_gaps_job(spark, source_dir):
    return care_gaps(_events(spark, source_dir))


def event_type_mix_by_facility_job(spark, source_dir):
    return event_type_mix_by_facility(_events(spark, source_dir))


def event_type_transitions_job(spark, source_dir):
    return event_type_transitions(_events(spark, source_dir))


def duration_outliers_job(spark, source_dir):
    return duration_outliers(_events(spark, source_dir))


def resident_care_span_job(spark, source_dir):
    return resident_care_span(_events(spark, source_dir))


def care_load_by_facility_month_job(spark, source_dir):
    return care_load_by_facility_month(_events(spark, source_dir))


def late_arrivals_job(spark, source_dir):
    return late_arrivals(_events(spark, source_dir))


def heavy_hitter_residents_job(spark, source_dir):
    return heavy_hitter_residents(_events(spark, source_dir))


def approx_duration_quantiles_job(spark, source_dir):
    return approx_duration_quantiles(_events(spark, source_dir))


# ------------------------------------------------- reference SQL (DuckDB)

_NORM_TYPE = "lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g'))"
_DEDUP = "(SELECT DISTINCT ON (care_event_id) * FROM care_events)"

CARE_MINUTES_DAILY_SQL = f"""
SELECT resident_id, facility_id, CAST(event_date AS DATE) AS event_day, COUNT(*) AS events,
       CAST(SUM(duration_minutes) AS BIGINT) AS care_minutes,
       COUNT(DISTINCT {_NORM_TYPE}) AS event_types
FROM {_DEDUP} e GROUP BY 1, 2, 3
"""

CARE_MINUTES_ROLLING_7D_SQL = f"""
WITH d AS (
  SELECT resident_id, CAST(event_date AS DATE) AS event_day, COUNT(*) AS events,
         COALESCE(SUM(duration_minutes), 0) AS minutes
  FROM {_DEDUP} e GROUP BY 1, 2)
SELECT resident_id, event_day,
  CAST(SUM(events) OVER w AS BIGINT) AS events_7d, CAST(SUM(minutes) OVER w AS BIGINT) AS minutes_7d
FROM d
WINDOW w AS (PARTITION BY resident_id ORDER BY event_day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

CARE_GAPS_SQL = f"""
WITH s AS (
  SELECT resident_id, event_date,
         LAG(event_date) OVER (PARTITION BY resident_id ORDER BY event_date, care_event_id) AS prev
  FROM {_DEDUP} e)
SELECT resident_id, prev AS gap_start, event_date AS gap_end,
       (epoch_us(event_date) - epoch_us(prev))::DOUBLE / 3600000000.0::DOUBLE AS gap_hours
FROM s WHERE prev IS NOT NULL
  AND (epoch_us(event_date) - epoch_us(prev))::DOUBLE / 3600000000.0::DOUBLE > 24
"""

EVENT_TYPE_MIX_BY_FACILITY_SQL = f"""
WITH c AS (SELECT facility_id, {_NORM_TYPE} AS event_type, COUNT(*) AS events
           FROM {_DEDUP} e GROUP BY 1, 2)
SELECT facility_id, event_type, events,
       events / SUM(events) OVER (PARTITION BY facility_id) AS share
FROM c
"""

EVENT_TYPE_TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT {_NORM_TYPE} AS t,
         LAG({_NORM_TYPE}) OVER (PARTITION BY resident_id ORDER BY event_date, care_event_id) AS p,
         ROW_NUMBER() OVER (PARTITION BY resident_id ORDER BY event_date, care_event_id) AS rn
  FROM {_DEDUP} e)
SELECT p AS from_type, t AS to_type, COUNT(*) AS transitions FROM s WHERE rn > 1 GROUP BY 1, 2
"""

DURATION_OUTLIERS_SQL = f"""
WITH e AS (SELECT care_event_id, {_NORM_TYPE} AS event_type, duration_minutes FROM {_DEDUP} x
           WHERE event_type IS NOT NULL AND duration_minutes IS NOT NULL),
s AS (SELECT event_type, AVG(duration_minutes) AS m, STDDEV_SAMP(duration_minutes) AS sd
      FROM e GROUP BY 1)
SELECT care_event_id, e.event_type, duration_minutes, (duration_minutes - m) / sd AS z_score
FROM e JOIN s USING (event_type)
WHERE sd IS NOT NULL AND sd > 0 AND abs((duration_minutes - m) / sd) > 3
"""

RESIDENT_CARE_SPAN_SQL = f"""
SELECT resident_id, MIN(event_date) AS first_event, MAX(event_date) AS last_event,
       COUNT(*) AS events, COUNT(DISTINCT CAST(event_date AS DATE)) AS active_days,
       COUNT(*) / COUNT(DISTINCT CAST(event_date AS DATE)) AS events_per_active_day
FROM {_DEDUP} e GROUP BY resident_id
"""

CARE_LOAD_BY_FACILITY_MONTH_SQL = f"""
SELECT facility_id, CAST(date_trunc('month', event_date) AS DATE) AS month, COUNT(*) AS events,
       CAST(SUM(duration_minutes) AS BIGINT) AS care_minutes,
       COUNT(DISTINCT resident_id) AS residents,
       COUNT(*) / COUNT(DISTINCT resident_id) AS events_per_resident
FROM {_DEDUP} e GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = f"""
WITH s AS (
  SELECT care_event_id, event_date,
         MAX(event_date) OVER (ORDER BY care_event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
  FROM {_DEDUP} e)
SELECT care_event_id, event_date, seen_before,
       (epoch_us(seen_before) - epoch_us(event_date))::DOUBLE / 3600000000.0::DOUBLE
         AS lateness_hours
FROM s
WHERE (epoch_us(seen_before) - epoch_us(event_date))::DOUBLE / 3600000000.0::DOUBLE > 24
"""

HEAVY_HITTER_RESIDENTS_SQL = """
SELECT resident_id, COUNT(*) AS approx_events FROM care_events GROUP BY resident_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM care_events)
"""
