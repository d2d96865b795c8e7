"""Length-of-stay reports: tenure windows, facility summaries and percentiles.

The tenure windows number every residents row in admission order over the
whole table, rank stays within each facility, and accumulate resident-days
per facility. None of these runs as a single-task window: the global
numbering and the per-facility running values use the bucketed scans of
``carelake.operators.ordered`` (buckets are admission days), and the rank is
computed from one count per distinct stay length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import MICROS_PER_DAY, los_days, stay_micros
from carelake.operators import ordered
from carelake.operators.relational import top_k
from carelake.session import DEFAULT_AS_OF
from carelake.sources.tables import read_tables


def admission_sequence() -> list:
    """Admission order of residents rows: admission date, resident id, discharge
    date (NULLs last), then the remaining columns so that the order is total."""
    return [
        F.col("admission_date").asc_nulls_last(),
        F.col("resident_id").asc_nulls_last(),
        F.col("discharge_date").asc_nulls_last(),
        F.col("first_name").asc_nulls_last(),
        F.col("last_name").asc_nulls_last(),
        F.col("age").asc_nulls_last(),
        F.col("gender").asc_nulls_last(),
        F.col("care_level").asc_nulls_last(),
        F.col("monthly_rate").asc_nulls_last(),
    ]


def _admission_day() -> F.Column:
    return F.col("admission_date").cast("date")


def _windows(residents: DataFrame, stay_col: str, average_rank: bool, strict_sum: bool,
             sum_value) -> DataFrame:
    order = admission_sequence()
    numbered = ordered.row_number(residents, [], order, _admission_day(), "admission_order", null_keys=False)
    ranked = ordered.rank_desc(
        numbered, ["facility_id"], stay_col, "longest_stay_rank_by_facility", average=average_rank, null_keys=False
    )
    # The facility scans follow the admission order just computed, so rows
    # that tie on every column are taken in one consistent order throughout.
    by_number = [F.col("admission_order").asc()]
    scanned = ordered.scan(
        ranked, ["facility_id"], by_number, _admission_day(), carry=["admission_date"],
        sums={"cumulative_resident_days": (sum_value, strict_sum)}, null_keys=False,
    )
    return scanned.withColumnRenamed(
        "prev_admission_date", "prev_resident_admission_date"
    ).drop("prev_exists")


def tenure_windows(residents: DataFrame, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` longest stays, with admission order over all rows, rank of the
    stay within its facility (1, 1, 3 on ties), the previous admission in the
    facility and the running resident-days of the facility."""
    stays = residents.withColumn(
        "length_of_stay", los_days("admission_date", "discharge_date", as_of)
    )
    windowed = _windows(stays, "length_of_stay", False, False, F.col("length_of_stay"))
    result = windowed.select(
        "resident_id", "first_name", "last_name", "admission_date", "discharge_date",
        "length_of_stay", "admission_order", "longest_stay_rank_by_facility",
        "prev_resident_admission_date",
        F.col("cumulative_resident_days").cast("long").alias("cumulative_resident_days"),
    )
    order = [
        F.col("length_of_stay").desc_nulls_last(),
        F.col("resident_id").asc_nulls_last(),
        F.col("admission_order").asc(),
    ]
    return top_k(result, order, k)


def tenure_windows_fractional(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All residents rows with fractional-day stays, averaged tie ranks
    (1.5, 1.5, 3) and a running sum that is NULL from the first NULL stay on.

    The running sum adds exact microseconds as decimals and divides once, so
    it does not depend on the order in which partial sums are combined.
    """
    micros = stay_micros("admission_date", "discharge_date", as_of)
    stays = residents.withColumn("__stay_us", micros).withColumn(
        "length_of_stay", F.col("__stay_us") / F.lit(float(MICROS_PER_DAY))
    )
    windowed = _windows(
        stays, "length_of_stay", True, True, F.col("__stay_us").cast("decimal(38,0)")
    )
    return windowed.select(
        "resident_id", "facility_id", "first_name", "last_name", "age", "gender",
        "admission_date", "discharge_date", "care_level", "monthly_rate",
        "length_of_stay", "admission_order",
        F.col("longest_stay_rank_by_facility").cast("double").alias("longest_stay_rank_by_facility"),
        "prev_resident_admission_date",
        (F.col("cumulative_resident_days").cast("double") / F.lit(float(MICROS_PER_DAY))).alias(
            "cumulative_resident_days"
        ),
    )


def facility_summary(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per facility of the residents table: row count, mean and longest stay in
    calendar days (discharged, repeated and id-less rows included)."""
    los = los_days("admission_date", "discharge_date", as_of)
    return residents.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("total_residents"),
        F.avg(los).alias("average_length_of_stay"),
        F.max(los).alias("max_length_of_stay"),
    )


def facility_summary_fractional(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per facility: row count, mean and longest stay in fractional days.

    The mean divides an exact decimal sum of microseconds once.
    """
    micros = stay_micros("admission_date", "discharge_date", as_of)
    day = F.lit(float(MICROS_PER_DAY))
    return residents.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("total_residents"),
        (F.sum(micros.cast("decimal(38,0)")).cast("double") / F.count(micros) / day).alias(
            "average_length_of_stay"
        ),
        (F.max(micros).cast("double") / day).alias("max_length_of_stay"),
    )


def usable_stays(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows with an id whose discharge, if any, is not before the admission,
    with their length of stay in calendar days."""
    valid = residents.where(
        F.col("resident_id").isNotNull()
        & (F.col("discharge_date").isNull() | (F.col("discharge_date") >= F.col("admission_date")))
    )
    return valid.withColumn("los", los_days("admission_date", "discharge_date", as_of))


def los_percentiles(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact median and 90th percentile of stay length per facility, over distinct
    usable rows, interpolated linearly between order statistics.

    Spark's exact percentile keeps one count per distinct stay length, which
    is bounded by the history span however many residents a facility has.
    """
    stays = usable_stays(residents.dropDuplicates(), as_of)
    return stays.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile(F.col("los"), F.lit(0.5)).alias("median_los"),
        F.percentile(F.col("los"), F.lit(0.9)).alias("p90_los"),
    )


def approx_los_percentiles(
    residents: DataFrame, as_of=DEFAULT_AS_OF, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile per facility from a mergeable
    quantile sketch; rank error at most ``1 / accuracy`` of the rows."""
    stays = usable_stays(residents, as_of)
    q = F.percentile_approx(F.col("los"), [0.5, 0.9], accuracy)
    return stays.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("stays"), q.alias("__q")
    ).select(
        "facility_id", "stays",
        F.col("__q")[0].cast("long").alias("median_los"),
        F.col("__q")[1].cast("long").alias("p90_los"),
    )


# ---------------------------------------------------------------- jobs


def _residents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_tables(spark, source_dir, "residents")["residents"]


def tenure_windows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tenure_windows(_residents(spark, source_dir))


def tenure_windows_fractional_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tenure_windows_fractional(_residents(spark, source_dir))


def facility_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return facility_summary(_residents(spark, source_dir))


def facility_summary_fractional_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return facility_summary_fractional(_residents(spark, source_dir))


def los_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return los_percentiles(_residents(spark, source_dir))


def approx_los_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_los_percentiles(_residents(spark, source_dir))


# ------------------------------------------------- reference SQL (DuckDB)

_LOS = (
    "date_diff('day', CAST(admission_date AS DATE), "
    "COALESCE(CAST(discharge_date AS DATE), DATE '2026-04-01'))"
)
_STAY_US = (
    "(epoch_us(COALESCE(discharge_date, TIMESTAMP '2026-04-01 00:00:00')) "
    "- epoch_us(admission_date))"
)
_ORDER = (
    "admission_date, resident_id NULLS LAST, discharge_date NULLS LAST, first_name NULLS LAST, "
    "last_name NULLS LAST, age NULLS LAST, gender NULLS LAST, care_level NULLS LAST, "
    "monthly_rate NULLS LAST"
)

TENURE_WINDOWS_SQL = f"""
WITH s AS (SELECT *, {_LOS} AS length_of_stay,
             ROW_NUMBER() OVER (ORDER BY {_ORDER}) AS admission_order FROM residents),
w AS (
  SELECT resident_id, first_name, last_name, admission_date, discharge_date, length_of_stay,
    admission_order,
    RANK() OVER (PARTITION BY facility_id ORDER BY length_of_stay DESC) AS rank_f,
    LAG(admission_date) OVER (PARTITION BY facility_id ORDER BY admission_order) AS prev_adm,
    SUM(length_of_stay) OVER (PARTITION BY facility_id ORDER BY admission_order
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_days
  FROM s)
SELECT resident_id, first_name, last_name, admission_date, discharge_date, length_of_stay,
  CAST(admission_order AS BIGINT) AS admission_order,
  CAST(rank_f AS BIGINT) AS longest_stay_rank_by_facility,
  prev_adm AS prev_resident_admission_date, CAST(cum_days AS BIGINT) AS cumulative_resident_days
FROM w ORDER BY length_of_stay DESC, resident_id NULLS LAST, admission_order LIMIT 20
"""

TENURE_WINDOWS_FRACTIONAL_SQL = f"""
WITH s AS (SELECT *, {_STAY_US} AS stay_us,
             ROW_NUMBER() OVER (ORDER BY {_ORDER}) AS admission_order FROM residents),
w AS (
  SELECT *, stay_us::DOUBLE / 86400000000.0::DOUBLE AS length_of_stay,
    RANK() OVER (PARTITION BY facility_id ORDER BY stay_us DESC) AS rank_low,
    COUNT(*) OVER (PARTITION BY facility_id, stay_us) AS tied,
    LAG(admission_date) OVER (PARTITION BY facility_id ORDER BY admission_order) AS prev_adm,
    SUM(stay_us::HUGEINT) OVER (PARTITION BY facility_id ORDER BY admission_order
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_us
  FROM s)
SELECT resident_id, facility_id, first_name, last_name, age, gender, admission_date,
  discharge_date, care_level, monthly_rate, length_of_stay,
  CAST(admission_order AS BIGINT) AS admission_order,
  rank_low + (tied - 1) / 2.0 AS longest_stay_rank_by_facility,
  prev_adm AS prev_resident_admission_date,
  cum_us::DOUBLE / 86400000000.0::DOUBLE AS cumulative_resident_days
FROM w
"""

FACILITY_SUMMARY_SQL = f"""
SELECT facility_id, COUNT(*) AS total_residents, AVG({_LOS}) AS average_length_of_stay,
       MAX({_LOS}) AS max_length_of_stay
FROM residents GROUP BY facility_id
"""

FACILITY_SUMMARY_FRACTIONAL_SQL = f"""
SELECT facility_id, COUNT(*) AS total_residents,
       (SUM({_STAY_US}::HUGEINT)::DOUBLE / COUNT({_STAY_US})) / 86400000000.0::DOUBLE
         AS average_length_of_stay,
       MAX({_STAY_US})::DOUBLE / 86400000000.0::DOUBLE AS max_length_of_stay
FROM residents GROUP BY facility_id
"""

LOS_PERCENTILES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM residents),
s AS (SELECT facility_id, {_LOS} AS los FROM d
      WHERE resident_id IS NOT NULL
        AND (discharge_date IS NULL OR discharge_date >= admission_date))
SELECT facility_id, COUNT(*) AS stays,
       quantile_cont(los, 0.5) AS median_los, quantile_cont(los, 0.9) AS p90_los
FROM s GROUP BY facility_id
"""
