"""How long residents stay: the share still in residence after each length of stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import day_diff, midnight_lit
from carelake.session import DEFAULT_AS_OF
from carelake.sources.tables import read_table


def stay_retention_curve(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product-limit (Kaplan-Meier) estimate per facility.

    An open stay counts among those at risk up to its length so far, and never as
    ended, so that recent admissions do not make stays look short. Rows of the same
    resident, facility and admission are one stay with the latest discharge. Stays are
    counted per length before they are put in order: a facility has one row per day at most.
    """
    at = midnight_lit(as_of)
    stays = residents.where(F.col("resident_id").isNotNull() & (F.col("admission_date") < at)).groupBy(
        "resident_id", "facility_id", "admission_date"
    ).agg(F.max("discharge_date").alias("discharge"))
    stays = stays.where(F.col("discharge").isNull() | (F.col("discharge") >= F.col("admission_date")))
    ended = F.coalesce(F.col("discharge") < at, F.lit(False))
    lengths = stays.select(
        "facility_id", ended.alias("over"),
        day_diff(F.when(ended, F.col("discharge")).otherwise(at), "admission_date").alias("stay_days"),
    ).groupBy("facility_id", "stay_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("over").alias("ended"))
    by_length = Window.partitionBy("facility_id").orderBy("stay_days")
    at_risk = lengths.withColumn("at_risk", F.sum("n").over(by_length.rowsBetween(0, Window.unboundedFollowing)))
    survived = F.product(1 - F.col("ended") / F.col("at_risk"))
    return at_risk.withColumn(
        "share_remaining", survived.over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    ).where(F.col("ended") > 0).select("facility_id", "stay_days", "at_risk", "ended", "share_remaining")


def stay_retention_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_retention_curve(read_table(spark, source_dir, "residents"))


# ------------------------------------------------- reference SQL (DuckDB)

STAY_RETENTION_CURVE_SQL = """
WITH stays AS (
  SELECT facility_id, admission_date, MAX(discharge_date) AS d
  FROM residents WHERE resident_id IS NOT NULL AND admission_date < TIMESTAMP '2026-04-01'
  GROUP BY resident_id, facility_id, admission_date
), s AS (
  SELECT facility_id, COALESCE(d < TIMESTAMP '2026-04-01', FALSE) AS over,
         date_diff('day', CAST(admission_date AS DATE),
                   CAST(LEAST(COALESCE(d, TIMESTAMP '2026-04-01'), TIMESTAMP '2026-04-01') AS DATE)) AS len
  FROM stays WHERE d IS NULL OR d >= admission_date
), e AS (
  SELECT facility_id, len, COUNT(*) AS ended FROM s WHERE over GROUP BY ALL
), r AS (
  SELECT e.facility_id, e.len, ANY_VALUE(e.ended) AS ended, COUNT(*) AS at_risk
  FROM e JOIN s ON s.facility_id = e.facility_id AND s.len >= e.len GROUP BY e.facility_id, e.len
)
SELECT a.facility_id, a.len AS stay_days, ANY_VALUE(a.at_risk) AS at_risk, ANY_VALUE(a.ended) AS ended,
       PRODUCT(1 - b.ended / b.at_risk) AS share_remaining
FROM r a JOIN r b ON b.facility_id = a.facility_id AND b.len <= a.len GROUP BY a.facility_id, a.len
"""
