"""Revenue reports that set bills beside other tables or other months.

Bills are counted once per ``billing_id``. The roll-up and the roll-forward first
reduce the bills to one row per facility, month and status, so what follows
grows with the calendar and the facilities, not with the bills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import date_lit, midnight_lit, month_start
from carelake.functions.text import status_key
from carelake.operators.asof import latest_before
from carelake.operators.relational import distinct_by
from carelake.session import DEFAULT_AS_OF
from carelake.sources.tables import read_tables


def rate_in_force(billing: DataFrame, residents: DataFrame) -> DataFrame:
    """Every bill with the monthly rate of the resident's stay that was in force.

    That is the stay with the latest admission before the end of the billed month. Rows that repeat an
    admission are one stay with the greatest of their rates. Bills without such a stay keep NULLs.
    """
    bills = distinct_by(billing, "billing_id", ["billing_id", "resident_id", "billing_month", "base_charge"])
    stays = residents.where(F.col("resident_id").isNotNull()).groupBy("resident_id", "admission_date").agg(
        F.max("monthly_rate").alias("monthly_rate"))
    month_end = F.add_months(month_start("billing_month"), 1).cast("timestamp_ntz")
    found = latest_before(bills, stays, ["resident_id"], month_end, F.col("admission_date"), "stay")
    return found.select(
        "billing_id", "resident_id", "billing_month", "base_charge", F.col("stay.admission_date").alias("stay_start"),
        F.col("stay.monthly_rate").alias("monthly_rate"), (F.col("base_charge") - F.col("stay.monthly_rate")).alias("difference"))


def revenue_rollup(billing: DataFrame, facilities: DataFrame) -> DataFrame:
    """Bills and billed amounts by state, facility, month and status, with the subtotals of each level.

    ``level`` is the number of attributes that a row is for, from the left: 4 for all, 0 for the
    total. It tells a subtotal from a group whose attribute is NULL.
    """
    columns = ["billing_id", "facility_id", "billing_month", "payment_status", "total_charge"]
    groups = distinct_by(billing, "billing_id", columns).groupBy(
        "facility_id", F.col("billing_month").cast("date").alias("billing_month"), status_key("payment_status").alias("payment_status")
    ).agg(F.count(F.lit(1)).alias("bills"), F.sum("total_charge").alias("billed"))
    groups = groups.join(facilities.select("facility_id", "state"), "facility_id", "left")
    return groups.rollup("state", "facility_id", "billing_month", "payment_status").agg(
        (4 - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.sum("bills").alias("bills"),
        F.coalesce(F.sum("billed"), F.lit(0)).alias("billed"),
    ).where("bills > 0").select("level", "state", "facility_id", "billing_month", "payment_status", "bills", "billed")


def receivables_rollforward(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per facility and month what was owed before, billed, collected and still owed.

    A bill is collected in the month of its payment, but not before its own month; paid bills
    without a date count in their own. Months run from a facility's first bill through
    the last month that began before ``as_of``, also where nothing moved.
    """
    columns = ["billing_id", "facility_id", "billing_month", "payment_status", "payment_date", "total_charge"]
    bills = distinct_by(billing, "billing_id", columns).where(
        (F.col("billing_month") < midnight_lit(as_of)) & F.col("total_charge").isNotNull())
    month = month_start("billing_month")
    paid = (status_key("payment_status") == "paid") & (
        F.col("payment_date").isNull() | (F.col("payment_date") < midnight_lit(as_of)))
    moves = F.array(
        F.struct(month.alias("month"), F.col("total_charge").alias("billed"), F.lit(0).cast("long").alias("collected")),
        F.when(paid, F.struct(F.greatest(month, month_start("payment_date")).alias("month"), F.lit(0).cast("long").alias("billed"),
                              F.col("total_charge").alias("collected"))))
    moved = bills.select("facility_id", F.inline(F.array_compact(moves))).groupBy("facility_id", "month").agg(
        F.sum("billed").alias("billed"), F.sum("collected").alias("collected"))
    last = F.trunc(F.date_sub(date_lit(as_of), 1), "month")
    months = moved.groupBy("facility_id").agg(F.min("month").alias("first")).select(
        "facility_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    sofar = Window.partitionBy("facility_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = months.join(moved, ["facility_id", "month"], "left").fillna(0, ["billed", "collected"])
    rows = rows.withColumn("closing", F.sum(F.col("billed") - F.col("collected")).over(sofar))
    return rows.select("facility_id", "month", (F.col("closing") - F.col("billed") + F.col("collected")).alias("opening"),
                       "billed", "collected", "closing")


# ---------------------------------------------------------------- jobs


def rate_in_force_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, "billing", "residents")
    return rate_in_force(t["billing"], t["residents"])


def revenue_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, "billing", "facilities")
    return revenue_rollup(t["billing"], t["facilities"])


def receivables_rollforward_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables_rollforward(read_tables(spark, source_dir, "billing")["billing"])


# ------------------------------------------------- reference SQL (DuckDB)

RATE_IN_FORCE_SQL = """
WITH stays AS (SELECT resident_id, admission_date, max(monthly_rate) AS monthly_rate
               FROM residents WHERE resident_id IS NOT NULL GROUP BY ALL),
bills AS (SELECT DISTINCT billing_id, resident_id, billing_month, base_charge FROM billing)
SELECT *, base_charge - monthly_rate AS difference FROM (
  SELECT b.billing_id, b.resident_id, b.billing_month, b.base_charge, max(s.admission_date) AS stay_start,
         arg_max_null(s.monthly_rate, s.admission_date) AS monthly_rate
  FROM bills b LEFT JOIN stays s
    ON s.resident_id = b.resident_id AND s.admission_date < date_trunc('month', b.billing_month) + INTERVAL 1 MONTH
  GROUP BY 1, 2, 3, 4)
"""

REVENUE_ROLLUP_SQL = """
SELECT CAST(4 - bit_count(GROUPING(state, facility_id, month, status)) AS INTEGER) AS level, state, facility_id,
       month AS billing_month, status AS payment_status, count(*) AS bills,
       CAST(coalesce(sum(total_charge), 0) AS BIGINT) AS billed
FROM (SELECT f.state, b.facility_id, CAST(billing_month AS DATE) AS month, total_charge,
             lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')) AS status
      FROM (SELECT DISTINCT ON (billing_id) * FROM billing) b LEFT JOIN facilities f USING (facility_id)) bills
GROUP BY ROLLUP (state, facility_id, month, status)
HAVING count(*) > 0
"""

RECEIVABLES_ROLLFORWARD_SQL = """
WITH bills AS (
  SELECT facility_id, total_charge, CAST(date_trunc('month', billing_month) AS DATE) AS month,
         CASE WHEN lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')) = 'paid'
                   AND (payment_date IS NULL OR payment_date < DATE '2026-04-01')
              THEN CAST(date_trunc('month', greatest(billing_month, coalesce(payment_date, billing_month))) AS DATE) END AS paid
  FROM (SELECT DISTINCT ON (billing_id) * FROM billing) WHERE billing_month < DATE '2026-04-01' AND total_charge IS NOT NULL),
months AS (SELECT facility_id, CAST(unnest(generate_series(min(month), DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
           FROM bills GROUP BY 1)
SELECT m.facility_id, m.month,
       CAST(coalesce(sum(total_charge) FILTER (b.month < m.month), 0) - coalesce(sum(total_charge) FILTER (paid < m.month), 0)
            AS BIGINT) AS opening,
       CAST(coalesce(sum(total_charge) FILTER (b.month = m.month), 0) AS BIGINT) AS billed,
       CAST(coalesce(sum(total_charge) FILTER (paid = m.month), 0) AS BIGINT) AS collected,
       CAST(coalesce(sum(total_charge) FILTER (b.month <= m.month), 0) - coalesce(sum(total_charge) FILTER (paid <= m.month), 0)
            AS BIGINT) AS closing
FROM months m JOIN bills b USING (facility_id) GROUP BY 1, 2
"""
