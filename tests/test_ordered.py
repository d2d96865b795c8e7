"""The bucketed ordered scans against plain Spark windows on rows built here:
one key holds a third of all rows, values include NULLs, orderings tie."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.operators import ordered
from carelake.operators.relational import distinct_by
from carelake.plans.care_activity import event_type_transitions
from carelake.plans.staff import staff_shift_sessions
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(17)
    data = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rnd.randint(2, 40)
        day = rnd.randint(0, 60)
        value = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        data.append((i, key, day, rnd.randint(0, 3), value))
    return spark.createDataFrame(data, "id bigint, k bigint, day int, minute int, v bigint")


def _order():
    return [F.col("day").asc(), F.col("minute").asc(), F.col("id").asc()]


def test_with_previous_matches_lag(spark, rows):
    got = ordered.with_previous(rows, ["k"], _order(), F.col("day"), ["v", "day"])
    w = Window.partitionBy("k").orderBy(*_order())
    want = rows.select(
        "id", F.lag("v").over(w).alias("pv"), F.lag("day").over(w).alias("pd"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("e"),
    )
    assert sorted(rows_of(got.select("id", "prev_v", "prev_day", "prev_exists"))) == sorted(rows_of(want))


@pytest.mark.parametrize("strict", [False, True])
def test_running_sum_matches_window(spark, rows, strict):
    got = ordered.running_sum(rows, ["k"], _order(), F.col("day"), F.col("v"), "s", strict=strict)
    w = Window.partitionBy("k").orderBy(*_order()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("v").over(w)
    if strict:
        total = F.when(F.count_if(F.col("v").isNull()).over(w) == 0, total)
    want = rows.select("id", total.alias("s"))
    assert sorted(rows_of(got.select("id", "s"))) == sorted(rows_of(want))


def test_global_row_number_matches_window(spark, rows):
    got = ordered.row_number(rows, [], _order(), F.col("day"), "rn")
    want = rows.select("id", F.row_number().over(Window.orderBy(*_order())).alias("rn"))
    assert sorted(rows_of(got.select("id", "rn"))) == sorted(rows_of(want))


@pytest.mark.parametrize("average", [False, True])
def test_rank_matches_window(spark, rows, average):
    got = ordered.rank_desc(rows, ["k"], "v", "r", average=average)
    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last())
    rank = F.rank().over(w)
    if average:
        rank = rank + (F.count(F.lit(1)).over(Window.partitionBy("k", "v")) - 1) / 2.0
    want = rows.select("id", rank.alias("r"))
    assert sorted(rows_of(got.select("id", "r"))) == sorted(rows_of(want))


def test_prefix_max_matches_window(spark, rows):
    ranged = ordered.with_id_bucket(rows, "id", "range", rows_per_bucket=97)
    got = ordered.exclusive_prefix_max(ranged, [F.col("id").asc()], F.col("range"), "v", "m")
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("id", F.max("v").over(w).alias("m"))
    assert sorted(rows_of(got.select("id", "m"))) == sorted(rows_of(want))


def test_results_do_not_depend_on_partitioning(spark, rows):
    a = ordered.running_sum(rows, ["k"], _order(), F.col("day"), F.col("v"), "s")
    b = ordered.running_sum(rows.repartition(13, "id"), ["k"], _order(), F.col("day"), F.col("v"), "s")
    assert sorted(rows_of(a.select("id", "s"))) == sorted(rows_of(b.select("id", "s")))


def test_session_number_matches_two_windows(spark, rows):
    events = rows.withColumn("ts", F.timestamp_add("HOUR", F.col("day") * 3 + F.col("minute"),
                                                   F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")))
    order = [F.col("ts").asc(), F.col("id").asc()]
    got = ordered.session_number(events, ["k"], order, "ts", F.col("ts").cast("date"), 4, "s")
    w = Window.partitionBy("k").orderBy(*order)
    prev = F.lag("ts").over(w)
    flagged = events.withColumn(
        "f", F.when(prev.isNull() | (F.timestamp_diff("HOUR", prev, F.col("ts")) > 4), 1).otherwise(0))
    want = flagged.select("id", F.sum("f").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"))
    assert sorted(rows_of(got.select("id", "s"))) == sorted(rows_of(want))


def test_skew_join_equals_plain_join(spark, rows):
    from carelake.operators.skew import hot_keys, skew_join

    small = spark.createDataFrame([(k, f"n{k}") for k in range(1, 30)], "k bigint, name string")
    sizes = {r["k"]: r["count"] for r in rows.groupBy("k").count().collect() if r["k"] is not None}
    hot = {r[0]: r[1] for r in hot_keys(rows, "k", 50).collect()}
    assert hot == {k: -(-n // 50) for k, n in sizes.items() if n > 50} and hot
    for how in ("inner", "left", "left_anti", "left_semi"):
        got = skew_join(rows, small, "k", how, spread_by=F.col("id"), rows_per_task=50)
        want = rows.join(small, "k", how)
        assert sorted(rows_of(got.select(*want.columns))) == sorted(rows_of(want)), how


def test_id_ranges_stay_even_with_a_few_ids_far_above(spark):
    ids = spark.range(5000).selectExpr("IF(id > 4990, id * 1000000000000, id) AS id").union(spark.sql("SELECT NULL"))
    ranged = ordered.with_id_bucket(ids, "id", "part", rows_per_bucket=500)
    sizes = ranged.groupBy("part").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).orderBy("part").collect()
    assert max(r.n for r in sizes) < 800
    assert sizes[-1].low is None and all(a.high < b.low for a, b in zip(sizes[:-1], sizes[1:-1]))


@pytest.fixture(scope="module")
def deliveries(spark):
    """Made-up care events: one busy day, repeated rows, NULLs in every column but the id, and ids whose rows differ."""
    rnd = random.Random(5)
    some = lambda value: None if rnd.random() < 0.1 else value
    start = dt.datetime(2026, 1, 1)
    data = []
    for i in range(800):
        at = start + dt.timedelta(hours=rnd.choice([30, rnd.randint(0, 400)]), minutes=rnd.choice([0, 30]))
        data.append((i - i % 9 // 8, some(rnd.randint(1, 5)), some(at), some(rnd.randint(1, 4)), some(rnd.choice([5, 60])), some(rnd.choice(["Bath", " bath", "Meal"]))))
    data += rnd.sample(data, 200) + data[:20]
    return spark.createDataFrame(
        data, "care_event_id long, resident_id long, event_date timestamp_ntz, staff_id long, duration_minutes long, event_type string")


def test_copies_next_to_each_other_are_dropped_like_any(deliveries):
    columns = deliveries.columns
    got = distinct_by(deliveries, "care_event_id", columns, groups=["staff_id"], order=["event_date", "care_event_id"])
    assert Counter(map(tuple, got.select(columns).collect())) == Counter(map(tuple, deliveries.distinct().collect()))


def test_sessions_shuffle_each_event_once_before_they_are_numbered(deliveries):
    sessions = staff_shift_sessions(deliveries)
    assert "hashpartitioning(care_event_id" not in sessions._jdf.queryExecution().executedPlan().toString()
    w = Window.partitionBy("staff_id").orderBy("event_date", "care_event_id")
    new = F.lag("event_date").over(w) >= F.col("event_date") - F.expr("INTERVAL 4 HOURS")
    events = deliveries.drop("event_type").distinct().where("staff_id IS NOT NULL AND event_date IS NOT NULL")
    want = events.withColumn("new", F.when(new, 0).otherwise(1)).withColumn("session", F.sum("new").over(w)).groupBy("staff_id", "session").agg(
        F.min("event_date"), F.max("event_date"), F.count("*"), F.sum("duration_minutes"), F.count_distinct("resident_id")).drop("session")
    assert sorted(rows_of(sessions.where("session_start IS NOT NULL")), key=str) == sorted(rows_of(want), key=str)


def test_rows_without_a_key_look_back_within_their_bucket_only(spark, rows):
    rows = rows.selectExpr("id", "nullif(k, 1) AS k", "day", "minute", "v")
    got = ordered.with_previous(rows, ["k"], _order(), F.col("day"), ["v"], null_keys=False)
    w = Window.partitionBy("k", F.when(F.col("k").isNull(), F.col("day"))).orderBy(*_order())
    want = rows.select("id", F.lag("v").over(w), F.lag(F.lit(1)).over(w).isNotNull())
    assert sorted(rows_of(got.select("id", "prev_v", "prev_exists")), key=str) == sorted(rows_of(want), key=str)


def test_transitions_shuffle_events_by_day_only_and_join_nothing_back(deliveries):
    transitions = event_type_transitions(deliveries)
    plan = transitions._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(care_event_id" not in plan and "Join" not in plan
    # Events without a resident follow each other within a day only.
    events = deliveries.select("care_event_id", "resident_id", "event_date", "event_type").distinct()
    alone = F.when(F.col("resident_id").isNull(), F.col("event_date").cast("date"))
    w = Window.partitionBy("resident_id", alone).orderBy("event_date", "care_event_id", "event_type")
    kind = F.lower(F.trim("event_type"))
    pairs = events.select(F.lag(F.lit(1)).over(w).alias("follows"), F.lag(kind).over(w).alias("a"), kind.alias("b")).where("follows = 1")
    assert sorted(rows_of(transitions), key=str) == sorted(rows_of(pairs.groupBy("a", "b").count()), key=str)
