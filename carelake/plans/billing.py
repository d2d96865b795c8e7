"""Billing and revenue reports.

Bills are counted once per ``billing_id`` (repeated rows are copies);
statuses are compared after trimming and lower-casing unless a report says
otherwise. The billing schedule expands each stay into 30-day periods with a
generator expression, so the expansion runs in parallel on every resident
row and grows only with the length of stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import (
    MICROS_PER_DAY,
    date_lit,
    day_diff,
    micros_between,
    midnight_lit,
    month_start,
    month_start_keep_time,
)
from carelake.functions.text import status_key
from carelake.operators import ordered
from carelake.operators.relational import distinct_by
from carelake.session import DEFAULT_AS_OF
from carelake.sources.tables import read_tables


def _sum0(c: F.Column) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def monthly_revenue_by_facility(billing: DataFrame) -> DataFrame:
    """Per facility and billing month: bills, billed, collected (paid) and
    outstanding (pending or overdue) amounts."""
    bills = distinct_by(billing, "billing_id").withColumn("__s", status_key("payment_status"))
    total = F.col("total_charge")
    return bills.groupBy("facility_id", F.col("billing_month").cast("date").alias("billing_month")).agg(
        F.count(F.lit(1)).alias("bills"),
        _sum0(total).alias("billed"),
        _sum0(F.when(F.col("__s") == "paid", total)).alias("collected"),
        _sum0(F.when(F.col("__s").isin("pending", "overdue"), total)).alias("outstanding"),
    )


def receivables_aging(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpaid bills per facility in age buckets at ``as_of``."""
    bills = distinct_by(billing, "billing_id")
    unpaid = bills.where(
        status_key("payment_status").isin("pending", "overdue")
        & (F.col("billing_month") < midnight_lit(as_of))
    )
    age = day_diff(date_lit(as_of), F.col("billing_month"))
    bucket = (
        F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("91+")
    )
    return unpaid.groupBy("facility_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("bills"), _sum0(F.col("total_charge")).alias("amount")
    )


def payment_delay_stats(billing: DataFrame) -> DataFrame:
    """Per facility: paid bills with a payment date, mean and longest delay in
    days, and the share paid more than 30 days after the billing month."""
    bills = distinct_by(billing, "billing_id").where(
        (status_key("payment_status") == "paid") & F.col("payment_date").isNotNull()
    )
    delay = day_diff(F.col("payment_date"), F.col("billing_month"))
    return bills.withColumn("__d", delay).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("paid_bills"),
        F.avg("__d").alias("avg_delay_days"),
        F.max("__d").alias("max_delay_days"),
        F.avg((F.col("__d") > 30).cast("double")).alias("late_share"),
    )


def stay_months(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct (resident_id, month) of every stay month: calendar months from
    the admission month whose first day (midnight) precedes the stay's end."""
    rows = residents.where(F.col("resident_id").isNotNull()).dropDuplicates()
    end = F.coalesce(F.col("discharge_date"), midnight_lit(as_of))
    first = month_start("admission_date")
    last = month_start(end)
    months = F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array())
    expanded = rows.select("resident_id", end.alias("__end"), F.explode(months).alias("month"))
    return expanded.where(F.col("month").cast("timestamp_ntz") < F.col("__end")).select(
        "resident_id", "month"
    ).distinct()


def billing_coverage_gaps(residents: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stay months for which the resident has no bill."""
    billed = billing.select("resident_id", month_start("billing_month").alias("month")).distinct()
    return stay_months(residents, as_of).join(billed, ["resident_id", "month"], "left_anti")


def rate_vs_billed(billing: DataFrame, residents: DataFrame) -> DataFrame:
    """Bills whose base charge equals none of the resident's recorded rates."""
    rates = residents.where(
        F.col("resident_id").isNotNull() & F.col("monthly_rate").isNotNull()
    ).groupBy("resident_id").agg(
        F.collect_set("monthly_rate").alias("__rates"), F.min("monthly_rate").alias("monthly_rate")
    )
    bills = distinct_by(billing, "billing_id").join(rates, "resident_id", "inner")
    return bills.where(~F.array_contains("__rates", F.col("base_charge"))).select(
        "billing_id", "resident_id", "billing_month", "base_charge", "monthly_rate",
        (F.col("base_charge") - F.col("monthly_rate")).alias("difference"),
    )


def cumulative_billing_by_resident(billing: DataFrame) -> DataFrame:
    """Running total of known charges per resident in billing-month order."""
    bills = distinct_by(billing, "billing_id").select(
        "billing_id", "resident_id", "billing_month", "total_charge"
    )
    summed = ordered.running_sum(
        bills,
        ["resident_id"],
        [F.col("billing_month").asc(), F.col("billing_id").asc()],
        F.year("billing_month"),
        F.coalesce(F.col("total_charge"), F.lit(0)),
        "cumulative_billing",
        null_keys=False,
    )
    return summed.select(
        "billing_id", "resident_id", "billing_month", "total_charge",
        F.col("cumulative_billing").cast("long").alias("cumulative_billing"),
    )


def revenue_by_care_load_quartile(care_events: DataFrame, billing: DataFrame) -> DataFrame:
    """Average billing of residents in quartiles of care load (quartile 1 is the
    heaviest), over residents with at least one event and one bill.

    Quartiles follow ``ntile(4)``: sizes differ by at most one, larger first.
    Residents are counted per load, the few loads are put in order, and ids decide
    only among residents with the same load, so no task sees all residents.
    """
    load = distinct_by(care_events, "care_event_id", ["resident_id"]).groupBy("resident_id").agg(
        F.count(F.lit(1)).alias("care_events")
    )
    billed = distinct_by(billing, "billing_id", ["resident_id", "total_charge"]).groupBy("resident_id").agg(
        _sum0(F.col("total_charge")).alias("billed")
    )
    both = load.join(billed, "resident_id", "inner")
    heavier = Window.orderBy(F.col("care_events").desc()).rowsBetween(Window.unboundedPreceding, -1)
    loads = both.groupBy("care_events").agg(F.count(F.lit(1)).alias("n"))
    before = loads.select(
        "care_events", F.coalesce(F.sum("n").over(heavier), F.lit(0)).alias("__before"),
        F.sum("n").over(Window.partitionBy()).alias("__all"))
    numbered = ordered.row_number(
        both, ["care_events"], [F.col("resident_id").asc()], F.floor(F.col("resident_id") / F.lit(100_000)), "__pos"
    ).join(before, "care_events").withColumn("__pos", F.col("__pos") + F.col("__before"))
    pos, size, larger = F.col("__pos"), F.floor(F.col("__all") / 4), F.col("__all") % 4
    in_larger = larger * (size + 1)  # residents in the quartiles that have one more than the others
    quartile = F.when(pos <= in_larger, F.ceil(pos / (size + 1))).otherwise(
        larger + F.ceil((pos - in_larger) / F.nullif(size, F.lit(0))))
    return numbered.withColumn("quartile", quartile.cast("int")).groupBy("quartile").agg(
        F.count(F.lit(1)).alias("residents"),
        F.min("care_events").alias("min_events"),
        F.max("care_events").alias("max_events"),
        F.avg("care_events").alias("avg_events"),
        F.avg("billed").alias("avg_billed"),
    )


_PERIOD_MICROS = 30 * MICROS_PER_DAY


def billing_schedule(residents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expand each stay into 30-day billing periods.

    Periods start at the admission moved to day 1 of its month (time kept)
    and step 30 days while strictly before the end of the stay (the
    discharge, or midnight of ``as_of``). Each period is labelled with its
    begin moved to day 1 of its month, so a month may repeat or be skipped;
    the base charge is the monthly rate, not prorated.
    """
    rows = residents.where(F.col("resident_id").isNotNull())
    start = month_start_keep_time("admission_date")
    end = F.coalesce(F.col("discharge_date"), midnight_lit(as_of))
    span = micros_between(start, end)
    periods = F.when(
        F.col("__span") > 0, F.expr(f"CAST((__span + {_PERIOD_MICROS - 1}) DIV {_PERIOD_MICROS} AS BIGINT)")
    ).otherwise(F.lit(0))
    staged = rows.select(
        "resident_id", "facility_id", "monthly_rate", start.alias("__start"), span.alias("__span")
    ).withColumn("__n", periods)
    expanded = staged.where(F.col("__n") > 0).select(
        "resident_id", "facility_id", "monthly_rate", "__start",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("__n") - 1)).alias("period_index"),
    )
    begin = F.timestamp_add("DAY", F.col("period_index") * 30, F.col("__start"))
    return expanded.select(
        "resident_id", "facility_id", "period_index",
        month_start_keep_time(begin).alias("billing_month"),
        F.col("monthly_rate").alias("base_charge"),
    )


# ---------------------------------------------------------------- jobs


def _t(spark: SparkSession, source_dir: str, *names: str):
    return read_tables(spark, source_dir, *names)


def monthly_revenue_by_facility_job(spark, source_dir):
    return monthly_revenue_by_facility(_t(spark, source_dir, "billing")["billing"])


def receivables_aging_job(spark, source_dir):
    return receivables_aging(_t(spark, source_dir, "billing")["billing"])


def payment_delay_stats_job(spark, source_dir):
    return payment_delay_stats(_t(spark, source_dir, "billing")["billing"])


def billing_coverage_gaps_job(spark, source_dir):
    t = _t(spark, source_dir, "residents", "billing")
    return billing_coverage_gaps(t["residents"], t["billing"])


def rate_vs_billed_job(spark, source_dir):
    t = _t(spark, source_dir, "billing", "residents")
    return rate_vs_billed(t["billing"], t["residents"])


def cumulative_billing_by_resident_job(spark, source_dir):
    return cumulative_billing_by_resident(_t(spark, source_dir, "billing")["billing"])


def revenue_by_care_load_quartile_job(spark, source_dir):
    t = _t(spark, source_dir, "care_events", "billing")
    return revenue_by_care_load_quartile(t["care_events"], t["billing"])


def billing_schedule_job(spark, source_dir):
    return billing_schedule(_t(spark, source_dir, "residents")["residents"])


# ------------------------------------------------- reference SQL (DuckDB)

_B = "(SELECT DISTINCT ON (billing_id) *, lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')) AS s FROM billing)"

MONTHLY_REVENUE_BY_FACILITY_SQL = f"""
SELECT facility_id, CAST(billing_month AS DATE) AS billing_month, COUNT(*) AS bills,
  CAST(COALESCE(SUM(total_charge), 0) AS BIGINT) AS billed,
  CAST(COALESCE(SUM(CASE WHEN s = 'paid' THEN total_charge END), 0) AS BIGINT) AS collected,
  CAST(COALESCE(SUM(CASE WHEN s IN ('pending', 'overdue') THEN total_charge END), 0) AS BIGINT)
    AS outstanding
FROM {_B} b GROUP BY 1, 2
"""

RECEIVABLES_AGING_SQL = f"""
WITH u AS (SELECT *, date_diff('day', CAST(billing_month AS DATE), DATE '2026-04-01') AS age
           FROM {_B} b WHERE s IN ('pending', 'overdue')
             AND billing_month < TIMESTAMP '2026-04-01 00:00:00')
SELECT facility_id,
  CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
       ELSE '91+' END AS bucket,
  COUNT(*) AS bills, CAST(COALESCE(SUM(total_charge), 0) AS BIGINT) AS amount
FROM u GROUP BY 1, 2
"""

PAYMENT_DELAY_STATS_SQL = f"""
WITH p AS (SELECT facility_id,
             date_diff('day', CAST(billing_month AS DATE), CAST(payment_date AS DATE)) AS d
           FROM {_B} b WHERE s = 'paid' AND payment_date IS NOT NULL)
SELECT facility_id, COUNT(*) AS paid_bills, AVG(d) AS avg_delay_days,
       MAX(d) AS max_delay_days, AVG(CASE WHEN d > 30 THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM p GROUP BY 1
"""

BILLING_COVERAGE_GAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM residents WHERE resident_id IS NOT NULL),
m AS (
  SELECT DISTINCT resident_id, CAST(mo AS DATE) AS month
  FROM r, LATERAL (SELECT unnest(generate_series(
      date_trunc('month', admission_date),
      date_trunc('month', COALESCE(discharge_date, TIMESTAMP '2026-04-01 00:00:00')),
      INTERVAL 1 MONTH)) AS mo)
  WHERE mo < COALESCE(discharge_date, TIMESTAMP '2026-04-01 00:00:00'))
SELECT resident_id, month FROM m
WHERE NOT EXISTS (SELECT 1 FROM billing b WHERE b.resident_id = m.resident_id
                  AND CAST(date_trunc('month', b.billing_month) AS DATE) = m.month)
"""

RATE_VS_BILLED_SQL = """
WITH b AS (SELECT DISTINCT ON (billing_id) * FROM billing),
r AS (SELECT resident_id, MIN(monthly_rate) AS monthly_rate FROM residents
      WHERE resident_id IS NOT NULL AND monthly_rate IS NOT NULL GROUP BY 1)
SELECT b.billing_id, b.resident_id, b.billing_month, b.base_charge, r.monthly_rate,
       b.base_charge - r.monthly_rate AS difference
FROM b JOIN r USING (resident_id)
WHERE NOT EXISTS (SELECT 1 FROM residents x WHERE x.resident_id = b.resident_id
                  AND x.monthly_rate = b.base_charge)
"""

CUMULATIVE_BILLING_BY_RESIDENT_SQL = """
WITH b AS (SELECT DISTINCT ON (billing_id) * FROM billing)
SELECT billing_id, resident_id, billing_month, total_charge,
  CAST(SUM(COALESCE(total_charge, 0)) OVER (PARTITION BY resident_id
       ORDER BY billing_month, billing_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS BIGINT) AS cumulative_billing
FROM b
"""

REVENUE_BY_CARE_LOAD_QUARTILE_SQL = """
WITH l AS (SELECT resident_id, COUNT(DISTINCT care_event_id) AS care_events
           FROM care_events GROUP BY 1),
b AS (SELECT resident_id, COALESCE(SUM(total_charge), 0) AS billed
      FROM (SELECT DISTINCT ON (billing_id) * FROM billing) x GROUP BY 1),
q AS (SELECT l.resident_id, care_events, billed,
        NTILE(4) OVER (ORDER BY care_events DESC, l.resident_id) AS quartile
      FROM l JOIN b USING (resident_id))
SELECT CAST(quartile AS INTEGER) AS quartile, COUNT(*) AS residents,
       MIN(care_events) AS min_events, MAX(care_events) AS max_events,
       AVG(care_events) AS avg_events, AVG(billed) AS avg_billed
FROM q GROUP BY 1
"""

BILLING_SCHEDULE_SQL = """
WITH r AS (
  SELECT resident_id, facility_id, monthly_rate,
         admission_date - (INTERVAL 1 DAY) * (day(admission_date) - 1) AS st,
         COALESCE(discharge_date, TIMESTAMP '2026-04-01 00:00:00') AS en
  FROM residents WHERE resident_id IS NOT NULL),
p AS (SELECT resident_id, facility_id, monthly_rate, i, st + (INTERVAL 1 DAY) * (30 * i) AS b
      FROM r, LATERAL (SELECT unnest(range(0, 1000)) AS i)
      WHERE st + (INTERVAL 1 DAY) * (30 * i) < en)
SELECT resident_id, facility_id, CAST(i AS BIGINT) AS period_index,
       b - (INTERVAL 1 DAY) * (day(b) - 1) AS billing_month, monthly_rate AS base_charge
FROM p
"""
