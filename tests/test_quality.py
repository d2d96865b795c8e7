import pytest
from pyspark.sql import functions as F

from carelake.plans import quality as q
from tests.helpers import assert_same, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (q.orphan_care_events_job, q.ORPHAN_CARE_EVENTS_SQL),
        (q.facility_mismatch_events_job, q.FACILITY_MISMATCH_EVENTS_SQL),
        (q.staff_facility_mismatch_job, q.STAFF_FACILITY_MISMATCH_SQL),
        (q.duplicate_care_events_job, q.DUPLICATE_CARE_EVENTS_SQL),
        (q.resident_key_conflicts_job, q.RESIDENT_KEY_CONFLICTS_SQL),
        (q.invalid_residents_job, q.INVALID_RESIDENTS_SQL),
        (q.billing_anomalies_job, q.BILLING_ANOMALIES_SQL),
        (q.events_outside_stay_job, q.EVENTS_OUTSIDE_STAY_SQL),
        (q.payment_status_values_job, q.PAYMENT_STATUS_VALUES_SQL),
        (q.null_profile_job, q.NULL_PROFILE_SQL),
    ],
)
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_bad_event_without_an_id_is_not_clean(spark, sf001):
    events = spark.read.parquet(f"{sf001}/care_events.parquet").limit(1).withColumns(
        {"care_event_id": F.lit(None).cast("long"), "event_type": F.lit(None).cast("string")})
    residents = spark.read.parquet(f"{sf001}/residents.parquet")
    quarantine = q.quarantine_care_events(events, residents, "silver.no_id_clean", "silver.no_id_quarantine")
    assert quarantine.count() > 0 and spark.table("silver.no_id_clean").count() == 0


def test_quarantine_and_clean_partition_the_events(spark, sf01):
    quarantine = q.quarantine_care_events_job(spark, sf01)
    assert_same(quarantine, sf01, q.QUARANTINE_CARE_EVENTS_SQL)
    clean = spark.table("silver.care_events_clean")
    _, total = duck(sf01, "SELECT COUNT(DISTINCT care_event_id) FROM care_events")
    q_ids = quarantine.select("care_event_id").distinct()
    assert clean.count() == clean.select("care_event_id").distinct().count()
    assert clean.join(q_ids, "care_event_id").count() == 0
    assert clean.count() + q_ids.count() == total[0][0]


def test_dedup_writes_each_event_once_and_replaces(spark, sf01):
    first = q.care_events_dedup_job(spark, sf01)
    assert_same(first, sf01, q.CARE_EVENTS_DEDUP_SQL)
    again = q.care_events_dedup_job(spark, sf01)
    assert_same(again, sf01, q.CARE_EVENTS_DEDUP_SQL)


def test_table_profile_shape(spark, sf01):
    rows = q.table_profile_job(spark, sf01).collect()
    residents = [r for r in rows if r["table_name"] == "residents"]
    assert [r["column_name"] for r in sorted(residents, key=lambda r: r["column_position"])][:2] == [
        "resident_id", "facility_id"]
    assert {r["data_type"] for r in rows} == {"bigint", "string", "timestamp_ntz"}
    assert all(r["column_count"] == 10 for r in residents)
    _, n = duck(sf01, "SELECT COUNT(*) FROM residents")
    assert residents[0]["row_count"] == n[0][0]


def test_sparse_columns_threshold_is_strict(spark):
    # 9 of 10 NULL is not flagged, 10 of 10 is.
    df = spark.createDataFrame(
        [(i, None if i < 9 else "x", None) for i in range(10)], "a bigint, b string, c string"
    )
    out = {r["column_name"]: r["null_rate"] for r in q.sparse_columns({"t": df}).collect()}
    assert out == {"c": 1.0}


def test_sparse_columns_job_covers_provider_records(spark, sf01):
    rows = q.sparse_columns_job(spark, sf01).collect()
    assert all(r["null_rate"] > 0.9 for r in rows)
    assert ("provider_records", "footnote") in {(r["table_name"], r["column_name"]) for r in rows}


def test_non_empty_gate(spark):
    from carelake.operators.profiling import EmptyInputError, non_empty_check, require_rows

    empty = spark.createDataFrame([], "a bigint")
    assert non_empty_check(empty).first()["has_rows"] is False
    with pytest.raises(EmptyInputError):
        require_rows(empty, "test input")
    require_rows(spark.createDataFrame([(1,)], "a bigint"), "test input")


def test_sparse_columns_match_brute_force(spark, sf01):
    import json

    from carelake.sources.schemas import OPERATIONAL, PROVIDER_RECORD_FIELDS

    expected = {}
    for table, schema in OPERATIONAL.items():
        for col in schema.names:
            _, rows = duck(sf01, f"SELECT COUNT(*), COUNT(*) - COUNT({col}) FROM {table}")
            n, nulls = rows[0]
            if n and nulls / n > 0.9:
                expected[(table, col)] = nulls / n
    _, pages = duck(sf01, "SELECT DISTINCT ON (page_offset) body FROM provider_pages")
    records = [r for (body,) in pages for r in json.loads(body)]
    for col in PROVIDER_RECORD_FIELDS:
        nulls = sum(1 for r in records if r.get(col) is None)
        if records and nulls / len(records) > 0.9:
            expected[("provider_records", col)] = nulls / len(records)
    got = {(r[0], r[1]): r[2] for r in q.sparse_columns_job(spark, sf01).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)
