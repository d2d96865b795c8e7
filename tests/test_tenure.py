import math

import pytest
from pyspark.sql import functions as F

from carelake.functions.dates import elapsed_days
from carelake.plans import tenure as q
from carelake.sources.schemas import RESIDENTS
from tests.helpers import assert_same, duck


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (q.tenure_windows_job, q.TENURE_WINDOWS_SQL, True),
        (q.tenure_windows_fractional_job, q.TENURE_WINDOWS_FRACTIONAL_SQL, False),
        (q.facility_summary_job, q.FACILITY_SUMMARY_SQL, False),
        (q.facility_summary_fractional_job, q.FACILITY_SUMMARY_FRACTIONAL_SQL, False),
        (q.los_percentiles_job, q.LOS_PERCENTILES_SQL, False),
    ],
)
def test_matches_reference_sql(spark, sf01, job, sql, ordered):
    assert_same(job(spark, sf01), sf01, sql, ordered=ordered)


def test_approx_percentiles_within_rank_tolerance(spark, sf01):
    got = {r["facility_id"]: r for r in q.approx_los_percentiles_job(spark, sf01).collect()}
    _, rows = duck(sf01, f"""
        SELECT facility_id, list(los ORDER BY los) FROM (
          SELECT facility_id, {q._LOS} AS los FROM residents
          WHERE resident_id IS NOT NULL
            AND (discharge_date IS NULL OR discharge_date >= admission_date)) GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for fac, values in rows:
        n = len(values)
        assert got[fac]["stays"] == n
        for col, p in (("median_los", 0.5), ("p90_los", 0.9)):
            target = math.ceil(p * n)
            v = got[fac][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_rank_ties_and_running_sum_ties(spark):
    # Three stays of 10, 10 and 5 days in one facility; two share an admission.
    rows = [
        (1, 1, "a", "x", 80, "F", "2026-01-01 10:00:00", "2026-01-11 09:00:00", "Assisted", 3500),
        (2, 1, "b", "y", 81, "M", "2026-01-01 10:00:00", "2026-01-11 10:00:00", "Assisted", 3500),
        (3, 1, "c", "z", 82, "F", "2026-02-01 10:00:00", "2026-02-06 10:00:00", "Assisted", 3500),
    ]
    df = spark.createDataFrame(
        [dict(zip(RESIDENTS.names, r)) for r in rows]
    ).selectExpr(
        "CAST(resident_id AS BIGINT) resident_id", "CAST(facility_id AS BIGINT) facility_id",
        "first_name", "last_name", "CAST(age AS BIGINT) age", "gender",
        "CAST(admission_date AS TIMESTAMP_NTZ) admission_date",
        "CAST(discharge_date AS TIMESTAMP_NTZ) discharge_date", "care_level",
        "CAST(monthly_rate AS BIGINT) monthly_rate",
    )
    out = {r["resident_id"]: r for r in q.tenure_windows(df).collect()}
    assert [out[i]["longest_stay_rank_by_facility"] for i in (1, 2, 3)] == [1, 1, 3]
    assert [out[i]["cumulative_resident_days"] for i in (1, 2, 3)] == [10, 20, 25]
    assert out[1]["prev_resident_admission_date"] is None
    frac = {r["resident_id"]: r for r in q.tenure_windows_fractional(df).collect()}
    assert frac[3]["longest_stay_rank_by_facility"] == 3.0
    assert {frac[1]["longest_stay_rank_by_facility"], frac[2]["longest_stay_rank_by_facility"]} <= {1.0, 2.0, 1.5}


def test_elapsed_days_are_floored(spark):
    """Half days and spans that end before they start."""
    rows = spark.sql("""SELECT * FROM VALUES (TIMESTAMP_NTZ '2026-01-01 00:00:00', TIMESTAMP_NTZ '2026-01-02 12:00:00', 1L),
        (TIMESTAMP_NTZ '2026-01-01 12:00:00', TIMESTAMP_NTZ '2026-01-02 11:59:59', 0L),
        (TIMESTAMP_NTZ '2026-01-02 12:00:00', TIMESTAMP_NTZ '2026-01-01 00:00:00', -2L) AS t(a, b, days)""")
    assert rows.where(elapsed_days("a", "b") != F.col("days")).count() == 0
