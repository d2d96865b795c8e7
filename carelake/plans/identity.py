"""Who is who among the residents: probable double registrations, histories, and tables without names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import date_lit, day_diff, month_start
from carelake.functions.text import normalized
from carelake.operators.relational import distinct_by
from carelake.plans.warehouse import current_resident_rows
from carelake.session import DEFAULT_AS_OF, reliable_checkpoint
from carelake.sources import catalog
from carelake.sources.tables import read_table, read_tables

# ---------------------------------------------------------------- double registrations


def _shortened(name: str) -> Column:
    """A name and all names that lack one of its characters. Names one edit apart share one of these."""
    word = F.col(name)
    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.when(F.length(word) > 0, F.concat(F.array(word), without)).otherwise(F.array(word)))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Equal, one character inserted, removed or replaced, or two neighbouring ones swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b) <= 1) | swapped


def resident_identity_links(residents: DataFrame) -> DataFrame:
    """Pairs of ids with a row each that agree in one name, nearly in the other one, in age and in gender.

    Rows are brought together by the equal name, by what the other names have in common when one
    character is left out, and by age. So only probable pairs are compared, letter by letter.
    """
    people = residents.where("resident_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND age IS NOT NULL").select(
        "resident_id", "age", normalized("first_name").alias("first"), normalized("last_name").alias("last"),
        F.lower("gender").alias("gender")).distinct()
    rows = F.array(*[F.struct(F.lit(same == "first").alias("by_first"), F.col(same).alias("same"), F.col(other).alias("other"),
                              _shortened(other).alias("parts")) for same, other in (("first", "last"), ("last", "first"))])
    keyed = people.select("resident_id", "age", "gender", F.inline(rows)).withColumn("part", F.explode("parts")).drop("parts")
    near = keyed.select(F.col("resident_id").alias("other_id"), F.col("gender").alias("other_gender"), "by_first", "same",
                        F.col("other").alias("near"), "part", F.explode(F.array(*[F.col("age") + d for d in (-1, 0, 1)])).alias("age"))
    # A person makes dozens of rows here, which Spark does not foresee: without the hint it would broadcast them all.
    pairs = keyed.join(near.hint("merge"), ["by_first", "same", "part", "age"]).where(
        (F.col("resident_id") < F.col("other_id"))
        & (F.col("gender").isNull() | F.col("other_gender").isNull() | (F.col("gender") == F.col("other_gender")))
        & _one_edit_apart(F.col("other"), F.col("near")))
    edits = F.min((F.col("other") != F.col("near")).cast("int"))
    return pairs.groupBy("resident_id", "other_id").agg(edits.alias("edits"))


# ---------------------------------------------------------------- history


def _versions(months: DataFrame) -> DataFrame:
    """Runs of equal facility and charge over a resident's billed months."""
    ordered = Window.partitionBy("resident_id").orderBy("month")
    values = F.struct("facility_id", "base_charge")
    rows = months.withColumn("changed", F.coalesce((~values.eqNullSafe(F.lag(values).over(ordered))).cast("int"), F.lit(1)))
    rows = rows.withColumn("version", F.sum("changed").over(ordered))
    runs = rows.groupBy("resident_id", "version", "facility_id", "base_charge", "resident_block").agg(
        F.min("month").alias("valid_from"), F.count(F.lit(1)).alias("billed_months"))
    following = F.lead("valid_from").over(Window.partitionBy("resident_id").orderBy("valid_from"))
    return runs.select("resident_id", "valid_from", following.alias("valid_to"), "facility_id", "base_charge", "billed_months",
                       "resident_block")


def resident_history(billing: DataFrame, table: str = "silver.resident_history", block: int = 1_000_000) -> DataFrame:
    """Merge a billing extract into the history of each resident's facility and monthly charge.

    A version lasts until the next one begins; values that return begin a new version. Of
    several bills in a month, that of the greatest id counts. The bills that count are kept
    in ``<table>_months``, so extracts may come in any order and more than once. Only the blocks of
    ``block`` resident ids that the extract names are computed anew.
    """
    spark = billing.sparkSession
    catalog.ensure_namespace(spark, table.split(".")[0])
    bill = F.struct("billing_id", "facility_id", "base_charge")
    months = billing.groupBy("resident_id", month_start("billing_month").alias("month")).agg(F.max(bill).alias("bill")).select(
        "resident_id", "month", "bill.*", F.floor(F.col("resident_id") / block).cast("long").alias("resident_block"))
    kept = f"{table}_months"
    if catalog.table_exists(spark, kept):
        touched = [r[0] for r in months.select("resident_block").distinct().collect()]
        known = catalog.current_table(spark, kept).where(F.col("resident_block").isin(touched))
        months = months.unionByName(known.select(*months.columns)).groupBy("resident_id", "month", "resident_block").agg(
            F.max(bill).alias("bill")).select("resident_id", "month", "bill.*", "resident_block")
        months = reliable_checkpoint(months)
    for name, rows in ((kept, months), (table, _versions(months))):
        if catalog.table_exists(spark, name):
            catalog.replace_partitions(rows, name, ["resident_block"])
        else:
            catalog.create_table(rows, name, ["resident_block"])
    return catalog.current_table(spark, table).drop("resident_block")


# ---------------------------------------------------------------- research


def research_extract(residents: DataFrame, care_events: DataFrame, secret: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Residents and their care without names, ids, places and dates.

    Residents are left out whose decade of age, gender and care level fewer than ``k`` share. The pseudonym is a
    digest keyed with ``secret``: the same in every run with it, and not to be worked out without it.
    """
    keyed = F.sha2(F.concat(F.lit(secret), F.lit("/"), F.col("resident_id").cast("string")), 256)
    groups = ["age_from", "gender", "care_level"]
    people = current_resident_rows(residents).select(
        "resident_id", F.sha2(F.concat(F.lit(secret), keyed), 256).alias("pseudonym"),
        F.when(F.col("age") >= 90, 90).otherwise(F.floor(F.col("age") / 10) * 10).cast("long").alias("age_from"),
        normalized("gender").alias("gender"), normalized("care_level").alias("care_level"),
        day_diff(F.coalesce(F.col("discharge_date").cast("date"), date_lit(as_of)), "admission_date").alias("stay_days"))
    shared = people.groupBy(*groups).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    same = F.lit(True)
    for column in groups:
        same &= people[column].eqNullSafe(shared[column])
    care = distinct_by(care_events, "care_event_id", ["care_event_id", "resident_id", "duration_minutes"]).groupBy("resident_id").agg(
        F.count(F.lit(1)).alias("care_events"), F.sum("duration_minutes").alias("care_minutes"))
    rows = people.join(shared, same, "left_semi").join(care, "resident_id", "left")
    return rows.fillna(0, ["care_events", "care_minutes"]).select("pseudonym", *groups, "stay_days", "care_events", "care_minutes")


# ---------------------------------------------------------------- jobs


def resident_identity_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return resident_identity_links(read_table(spark, source_dir, "residents"))


def resident_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return resident_history(read_table(spark, source_dir, "billing"))


def research_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secret is the session's ``carelake.research.secret``; without it, pseudonyms hold for one run."""
    t = read_tables(spark, source_dir, "residents", "care_events")
    return research_extract(t["residents"], t["care_events"], spark.conf.get("carelake.research.secret", None) or uuid.uuid4().hex)


# ------------------------------------------------- reference SQL (DuckDB)

RESIDENT_IDENTITY_LINKS_SQL = """
WITH p AS (SELECT DISTINCT resident_id, age, lower(gender) AS gender,
                  lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g')) AS f,
                  lower(regexp_replace(last_name, '^\\s+|\\s+$', '', 'g')) AS l
           FROM residents WHERE resident_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND age IS NOT NULL)
SELECT a.resident_id, b.resident_id AS other_id, min(CASE WHEN a.f = b.f AND a.l = b.l THEN 0 ELSE 1 END) AS edits
FROM p a JOIN p b ON a.resident_id < b.resident_id AND abs(a.age - b.age) <= 1
WHERE (a.gender = b.gender OR a.gender IS NULL OR b.gender IS NULL)
  AND ((a.f = b.f AND damerau_levenshtein(a.l, b.l) <= 1) OR (a.l = b.l AND damerau_levenshtein(a.f, b.f) <= 1))
GROUP BY 1, 2
"""

RESIDENT_HISTORY_SQL = """
WITH m AS (SELECT resident_id, CAST(date_trunc('month', billing_month) AS DATE) AS month,
                  arg_max(facility_id, billing_id) AS facility_id, arg_max(base_charge, billing_id) AS base_charge
           FROM billing GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN (facility_id, base_charge) = lag((facility_id, base_charge)) OVER w THEN 0 ELSE 1 END AS changed
      FROM m WINDOW w AS (PARTITION BY resident_id ORDER BY month)),
v AS (SELECT *, sum(changed) OVER (PARTITION BY resident_id ORDER BY month) AS version FROM c),
r AS (SELECT resident_id, min(month) AS valid_from, facility_id, base_charge, count(*) AS billed_months
      FROM v GROUP BY resident_id, version, facility_id, base_charge)
SELECT resident_id, valid_from, lead(valid_from) OVER (PARTITION BY resident_id ORDER BY valid_from) AS valid_to,
       facility_id, base_charge, billed_months FROM r
"""
