"""Do the operational tables agree with each other?

Every reference between the tables is counted per key before it is compared with the
table it refers to, so a resident or a facility with very many rows costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.relational import union_all
from carelake.sources.tables import read_tables

# (child table, its column, table with a column of the same name that lists the known values)
REFERENCES = (
    ("residents", "facility_id", "facilities"),
    ("staff", "facility_id", "facilities"),
    ("admissions", "facility_id", "facilities"),
    ("care_events", "facility_id", "facilities"),
    ("billing", "facility_id", "facilities"),
    ("admissions", "resident_id", "residents"),
    ("care_events", "resident_id", "residents"),
    ("billing", "resident_id", "residents"),
    ("care_events", "staff_id", "staff"),
)


def _audit(tables: Mapping[str, DataFrame], child: str) -> DataFrame:
    """The audit of all references of one table, which is read once."""
    parents = {column: parent for table, column, parent in REFERENCES if table == child}
    value = lambda column: F.struct(F.lit(column).alias("child_column"), F.col(column).alias("value"))
    used = tables[child].select(F.inline(F.array(*map(value, parents)))).groupBy("child_column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    known = union_all([tables[parent].select(value(column).alias("v")).select("v.*").distinct()
                       for column, parent in parents.items()]).withColumn("known", F.lit(True))
    orphan = F.col("value").isNotNull() & F.col("known").isNull()

    def counts(column: str, parent: str) -> Column:
        own = F.col("child_column") == column
        total = lambda rows: F.coalesce(F.sum(F.when(own & rows, F.col("n"))), F.lit(0)).cast("long")
        return F.struct(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
            total(F.lit(True)).alias("row_count"), total(F.col("value").isNull()).alias("null_rows"),
            total(orphan).alias("orphan_rows"), F.count_if(own & orphan).alias("orphan_keys"))

    # One row of totals, also for an empty table, with an entry for each reference.
    return used.join(known, ["child_column", "value"], "left").agg(
        F.array(*[counts(*reference) for reference in parents.items()]).alias("audit")).select(F.inline("audit"))


def foreign_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per reference between the tables: rows, missing references, and
    references to nothing (rows and distinct values)."""
    return union_all([_audit(tables, child) for child in dict.fromkeys(child for child, _, _ in REFERENCES)])


def admission_reconciliation(residents: DataFrame, admissions: DataFrame) -> DataFrame:
    """Stays that only one of the two tables has, by resident, facility and day of
    admission, with the table that lacks them."""
    stay = ["resident_id", "facility_id", F.col("admission_date").cast("date").alias("admission_day")]
    recorded = residents.where(F.col("resident_id").isNotNull()).select(*stay, F.lit("admissions").alias("other"))
    admitted = admissions.select(*stay, F.lit("residents").alias("other"))
    return recorded.union(admitted).groupBy("resident_id", "facility_id", "admission_day").agg(
        F.min("other").alias("missing_from"), F.max("other").alias("last")
    ).where(F.col("missing_from") == F.col("last")).drop("last")


# ---------------------------------------------------------------- jobs


def foreign_key_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    names = {name for child, _, parent in REFERENCES for name in (child, parent)}
    return foreign_key_audit(read_tables(spark, source_dir, *names))


def admission_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, "residents", "admissions")
    return admission_reconciliation(t["residents"], t["admissions"])


# ------------------------------------------------- reference SQL (DuckDB)

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       COUNT(*) AS row_count, COUNT(*) - COUNT({column}) AS null_rows,
       COUNT({column}) FILTER ({column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) AS orphan_keys
FROM {child}"""
    for child, column, parent in REFERENCES
)

ADMISSION_RECONCILIATION_SQL = """
WITH r AS (SELECT resident_id, facility_id, CAST(admission_date AS DATE) AS admission_day
           FROM residents WHERE resident_id IS NOT NULL),
     a AS (SELECT resident_id, facility_id, CAST(admission_date AS DATE) AS admission_day FROM admissions)
SELECT *, 'admissions' AS missing_from FROM (SELECT * FROM r EXCEPT SELECT * FROM a)
UNION ALL
SELECT *, 'residents' AS missing_from FROM (SELECT * FROM a EXCEPT SELECT * FROM r)
"""
