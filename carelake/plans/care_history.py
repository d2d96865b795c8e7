"""What the care before an event, and the daily volume of a facility, look like over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import MICROS_PER_HOUR
from carelake.functions.text import normalized
from carelake.operators.relational import distinct_by
from carelake.sources.tables import read_table


def care_before_therapy(care_events: DataFrame, hours: int = 2) -> DataFrame:
    """Number and minutes of the resident's events in the ``hours`` before each therapy session.

    Time is cut into bins of that length. An event can only count for sessions in its own bin
    and the next one, so it is sent to both, and sessions look back within a bin. No event
    meets all others of its resident, and a busy resident is spread over many bins.
    """
    columns = ["care_event_id", "resident_id", "event_date", "event_type", "duration_minutes"]
    span = int(hours * MICROS_PER_HOUR)
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_date"))
    own = F.floor(F.col("at") / span)
    events = distinct_by(care_events, "care_event_id", columns).withColumn("at", at)
    binned = events.withColumn("own", own).withColumn("bin", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    before = Window.partitionBy("resident_id", "bin").orderBy("at").rangeBetween(-span, -1)
    counted = binned.withColumn("events_before", F.count(F.lit(1)).over(before)).withColumn(
        "minutes_before", F.coalesce(F.sum("duration_minutes").over(before), F.lit(0)))
    return counted.where((F.col("bin") == F.col("own")) & (normalized("event_type") == "therapy")).select(
        "care_event_id", "resident_id", "event_date", "events_before", "minutes_before")


def care_pathways(care_events: DataFrame, longest: int = 4, min_share: float = 0.01) -> DataFrame:
    """Runs of two to ``longest`` kinds of care that often follow one another within a resident's day.

    A pathway is listed if at least ``min_share`` of all days of care (of one resident each) hold it.
    Returns ``pathway, steps, resident_days, occurrences, share_of_days``. Events without a type are left
    out. Events are put in order within a resident's day and counted there, so neither a busy resident nor
    a common pathway comes together in one task.
    """
    day = ["resident_id", "event_day"]
    events = distinct_by(care_events, "care_event_id", ["resident_id", "event_date", "event_type"]).select(
        "care_event_id", "resident_id", "event_date", F.col("event_date").cast("date").alias("event_day"),
        normalized("event_type").alias("kind")).where("kind IS NOT NULL")
    in_order = Window.partitionBy(*day).orderBy("event_date", "care_event_id")
    following = [F.lead("kind", i).over(in_order).alias(f"kind_{i}") for i in range(1, longest)]
    steps = ["kind", *(f"kind_{i}" for i in range(1, longest))]
    # The first row of a day stands for the day itself, as an empty pathway.
    first = F.when(F.lag("kind").over(in_order).isNull(), F.lit("")).alias("first")
    runs = [F.when(F.col(steps[n - 1]).isNotNull(), F.concat_ws(" > ", *steps[:n])) for n in range(2, longest + 1)]
    found = events.select(*day, "kind", *following, first).select(
        *day, F.explode(F.array_compact(F.array("first", *runs))).alias("pathway"))
    per_day = found.groupBy(*day, "pathway").agg(F.count(F.lit(1)).alias("n"))
    counted = per_day.groupBy("pathway").agg(F.count(F.lit(1)).alias("resident_days"), F.sum("n").alias("occurrences"))
    days = F.max(F.when(F.col("pathway") == "", F.col("resident_days"))).over(Window.partitionBy())
    return counted.withColumn("share_of_days", F.col("resident_days") / days).where(
        (F.col("pathway") != "") & (F.col("share_of_days") >= min_share)).select(
        "pathway", F.size(F.split("pathway", " > ")).alias("steps"), "resident_days", "occurrences", "share_of_days")


def split_levels(events: np.ndarray, min_days: int, min_change: float) -> Iterator[tuple[int, float, float]]:
    """Days at which the level of ``events`` changes, with the means before and after.

    A series is cut where the squared differences from the means of both sides are smallest, which is
    where ``before² / days before + after² / days after`` is greatest; both sides are then cut in the same way.
    """
    total = np.concatenate([[0], np.cumsum(events)]).tolist()
    parts = [(0, len(events))]
    while parts:
        start, end = parts.pop()
        cuts = np.arange(start + min_days, end - min_days + 1)
        if not len(cuts):
            continue
        sums = np.array(total, float)[cuts]
        gains = (sums - total[start]) ** 2 / (cuts - start) + (total[end] - sums) ** 2 / (end - cuts)
        # Floating point only narrows the choice; equal gains are told from nearly equal ones by whole numbers.
        near = cuts[gains >= gains.max() * (1 - 1e-9)].tolist()
        best, gain = None, (0, 1)
        for cut in near:
            a, b, m, n = total[cut] - total[start], total[end] - total[cut], cut - start, end - cut
            own = a * a * n + b * b * m, m * n
            if best is None or own[0] * gain[1] > gain[0] * own[1]:
                best, gain = cut, own
        before = (total[best] - total[start]) / (best - start)
        after = (total[end] - total[best]) / (end - best)
        if before != after and abs(before - after) >= min_change * max(before, after):
            yield best, before, after
            parts += [(start, best), (best, end)]


def care_level_shift(care_events: DataFrame, min_days: int = 28, min_change: float = 0.25) -> DataFrame:
    """Days from which on a facility's number of events per day was lastingly another one.

    Events are counted per facility and day first; what one task gets of a facility is a number per day.
    """
    days = distinct_by(care_events, "care_event_id", ["care_event_id", "facility_id", "event_date"]).groupBy(
        "facility_id", F.col("event_date").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("events"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        series = rows.set_index(pd.to_datetime(rows["day"]))["events"].sort_index().asfreq("D", fill_value=0)
        found = [(rows["facility_id"].iloc[0], series.index[at].date(), before, after)
                 for at, before, after in split_levels(series.to_numpy(), min_days, min_change)]
        return pd.DataFrame(found, columns=["facility_id", "shift_date", "level_before", "level_after"])

    return days.groupBy("facility_id").applyInPandas(
        shifts, "facility_id long, shift_date date, level_before double, level_after double")


# ---------------------------------------------------------------- jobs


def care_before_therapy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return care_before_therapy(read_table(spark, source_dir, "care_events"))


def care_level_shift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return care_level_shift(read_table(spark, source_dir, "care_events"))


def care_pathways_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return care_pathways(read_table(spark, source_dir, "care_events"))


# ------------------------------------------------- reference SQL (DuckDB)

CARE_PATHWAYS_SQL = """
WITH e AS (SELECT DISTINCT ON (care_event_id) *, CAST(event_date AS DATE) AS event_day,
                  lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS kind
           FROM care_events WHERE event_type IS NOT NULL),
r AS (SELECT resident_id, event_day, kind AS a, lead(kind) OVER w AS b, lead(kind, 2) OVER w AS c, lead(kind, 3) OVER w AS d
      FROM e WINDOW w AS (PARTITION BY resident_id, event_day ORDER BY event_date, care_event_id)),
p AS (SELECT resident_id, event_day, 2 AS steps, a || ' > ' || b AS pathway FROM r WHERE b IS NOT NULL
      UNION ALL SELECT resident_id, event_day, 3, a || ' > ' || b || ' > ' || c FROM r WHERE c IS NOT NULL
      UNION ALL SELECT resident_id, event_day, 4, a || ' > ' || b || ' > ' || c || ' > ' || d FROM r WHERE d IS NOT NULL)
SELECT pathway, steps, count(DISTINCT (resident_id, event_day)) AS resident_days, count(*) AS occurrences,
       resident_days / (SELECT count(DISTINCT (resident_id, event_day)) FROM e) AS share_of_days
FROM p GROUP BY pathway, steps HAVING share_of_days >= 0.01
"""

CARE_BEFORE_THERAPY_SQL = """
WITH e AS (SELECT DISTINCT ON (care_event_id) * FROM care_events)
SELECT t.care_event_id, t.resident_id, t.event_date, count(b.care_event_id) AS events_before,
       CAST(coalesce(sum(b.duration_minutes), 0) AS BIGINT) AS minutes_before
FROM e t LEFT JOIN e b ON b.resident_id = t.resident_id AND b.event_date < t.event_date
                      AND b.event_date >= t.event_date - INTERVAL 2 HOUR
WHERE lower(regexp_replace(t.event_type, '^\\s+|\\s+$', '', 'g')) = 'therapy'
GROUP BY ALL
"""
