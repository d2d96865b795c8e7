import math

import pytest

from carelake.plans import care_activity as q
from tests.helpers import assert_same, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (q.care_minutes_daily_job, q.CARE_MINUTES_DAILY_SQL),
        (q.care_minutes_rolling_7d_job, q.CARE_MINUTES_ROLLING_7D_SQL),
        (q.care_gaps_job, q.CARE_GAPS_SQL),
        (q.event_type_mix_by_facility_job, q.EVENT_TYPE_MIX_BY_FACILITY_SQL),
        (q.event_type_transitions_job, q.EVENT_TYPE_TRANSITIONS_SQL),
        (q.duration_outliers_job, q.DURATION_OUTLIERS_SQL),
        (q.resident_care_span_job, q.RESIDENT_CARE_SPAN_SQL),
        (q.care_load_by_facility_month_job, q.CARE_LOAD_BY_FACILITY_MONTH_SQL),
        (q.late_arrivals_job, q.LATE_ARRIVALS_SQL),
        (q.heavy_hitter_residents_job, q.HEAVY_HITTER_RESIDENTS_SQL),
    ],
)
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_late_arrivals_with_many_id_ranges(spark, sf01):
    # Small ranges force many buckets; the result must not depend on them.
    events = q._events(spark, sf01)
    assert_same(q.late_arrivals(events, rows_per_bucket=997), sf01, q.LATE_ARRIVALS_SQL)


def test_duration_quantiles_within_rank_tolerance(spark, sf01):
    got = {r["event_type"]: r for r in q.approx_duration_quantiles_job(spark, sf01).collect()}
    _, rows = duck(sf01, f"""
        SELECT {q._NORM_TYPE} AS t, list(duration_minutes ORDER BY duration_minutes)
        FROM {q._DEDUP} e WHERE duration_minutes IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for t, values in rows:
        n = len(values)
        assert got[t]["events"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == got[t][col]]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n + 1e-9
