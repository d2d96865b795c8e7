import pytest

from carelake.plans import billing as b
from carelake.plans import census as c
from carelake.plans import staff as s
from tests.helpers import assert_same, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (b.monthly_revenue_by_facility_job, b.MONTHLY_REVENUE_BY_FACILITY_SQL),
        (b.receivables_aging_job, b.RECEIVABLES_AGING_SQL),
        (b.payment_delay_stats_job, b.PAYMENT_DELAY_STATS_SQL),
        (b.billing_coverage_gaps_job, b.BILLING_COVERAGE_GAPS_SQL),
        (b.rate_vs_billed_job, b.RATE_VS_BILLED_SQL),
        (b.cumulative_billing_by_resident_job, b.CUMULATIVE_BILLING_BY_RESIDENT_SQL),
        (b.revenue_by_care_load_quartile_job, b.REVENUE_BY_CARE_LOAD_QUARTILE_SQL),
        (b.billing_schedule_job, b.BILLING_SCHEDULE_SQL),
        (c.daily_census_job, c.DAILY_CENSUS_SQL),
        (c.occupancy_monthly_job, c.OCCUPANCY_MONTHLY_SQL),
        (c.revenue_per_resident_day_job, c.REVENUE_PER_RESIDENT_DAY_SQL),
        (c.admissions_monthly_job, c.ADMISSIONS_MONTHLY_SQL),
        (c.discharges_monthly_job, c.DISCHARGES_MONTHLY_SQL),
        (c.readmission_within_30d_job, c.READMISSION_WITHIN_30D_SQL),
        (c.care_level_mix_job, c.CARE_LEVEL_MIX_SQL),
        (c.resident_roster_job, c.RESIDENT_ROSTER_SQL),
        (c.capacity_check_job, c.CAPACITY_CHECK_SQL),
        (c.staff_ratio_by_facility_job, c.STAFF_RATIO_BY_FACILITY_SQL),
        (c.facility_month_scorecard_job, c.FACILITY_MONTH_SCORECARD_SQL),
        (s.staff_workload_daily_job, s.STAFF_WORKLOAD_DAILY_SQL),
        (s.staff_shift_sessions_job, s.STAFF_SHIFT_SESSIONS_SQL),
        (s.staff_continuity_job, s.STAFF_CONTINUITY_SQL),
        (s.staff_tenure_job, s.STAFF_TENURE_SQL),
        (s.assign_staff_job, s.ASSIGN_STAFF_SQL),
    ],
)
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_billing_schedule_repeats_and_skips_months(spark):
    df = spark.sql("""
        SELECT CAST(1 AS BIGINT) resident_id, CAST(1 AS BIGINT) facility_id, 'a' first_name,
               'b' last_name, CAST(80 AS BIGINT) age, 'F' gender,
               TIMESTAMP_NTZ'2026-01-15 10:00:00' admission_date,
               TIMESTAMP_NTZ'2026-04-01 10:00:00' discharge_date, 'Assisted' care_level,
               CAST(3500 AS BIGINT) monthly_rate""")
    months = [r["billing_month"].month for r in b.billing_schedule(df).orderBy("period_index").collect()]
    assert months == [1, 1, 3]


def test_care_team_components_match_union_find(spark, sf01):
    got = {r["resident_id"]: tuple(r)[1:] for r in s.care_team_components_job(spark, sf01).collect()}
    _, edges = duck(sf01, """SELECT DISTINCT resident_id, staff_id FROM care_events
                             WHERE resident_id IS NOT NULL AND staff_id IS NOT NULL""")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r, st in edges:
        a, z = find(("r", r)), find(("s", st))
        if a != z:
            parent[a] = z
    groups = {}
    for r, st in edges:
        groups.setdefault(find(("r", r)), set()).update({("r", r), ("s", st)})
    expected = {}
    for members in groups.values():
        res = sorted(v for k, v in members if k == "r")
        staff = {v for k, v in members if k == "s"}
        for r in res:
            expected[r] = (res[0], len(res), len(staff))
    assert got == expected


def test_approx_residents_within_tolerance(spark, sf01):
    got = {(r[0], r[1]): r[2] for r in s.approx_residents_per_staff_month_job(spark, sf01).collect()}
    _, rows = duck(sf01, """SELECT staff_id, CAST(date_trunc('month', event_date) AS DATE),
        COUNT(DISTINCT resident_id) FROM care_events WHERE staff_id IS NOT NULL GROUP BY 1, 2""")
    assert set(got) == {(r[0], r[1]) for r in rows}
    for sid, m, exact in rows:
        assert abs(got[(sid, m)] - exact) <= 0.15 * exact


def test_approx_residents_hold_few_sketches_at_a_time(spark, sf01, capsys):
    """An aggregate over objects sorts its rows when there are many groups; a plain one keeps a full-size sketch for each."""
    s.approx_residents_per_staff_month_job(spark, sf01).explain()
    assert capsys.readouterr().out.count("ObjectHashAggregate") == 2
