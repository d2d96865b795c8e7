import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.plans import care_history as c
from carelake.plans import identity as i
from carelake.plans import revenue as r
from tests.helpers import assert_same, rows_of


@pytest.mark.parametrize(
    "job,sql",
    [
        (r.rate_in_force_job, r.RATE_IN_FORCE_SQL),
        (r.revenue_rollup_job, r.REVENUE_ROLLUP_SQL),
        (r.receivables_rollforward_job, r.RECEIVABLES_ROLLFORWARD_SQL),
        (c.care_before_therapy_job, c.CARE_BEFORE_THERAPY_SQL),
        (i.resident_identity_links_job, i.RESIDENT_IDENTITY_LINKS_SQL),
    ],
)
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_history_is_the_same_for_extracts_in_any_order(spark, sf01):
    billing = spark.read.parquet(f"{sf01}/billing.parquet")
    parts = [billing.where(F.pmod(F.xxhash64("billing_id"), F.lit(3)) == part) for part in (2, 0, 1)]
    for extract in (*parts, parts[0]):
        found = i.resident_history(extract, "silver.history_in_parts", block=40)
    assert_same(found, sf01, i.RESIDENT_HISTORY_SQL)
    assert_same(i.resident_history(billing, "silver.history_at_once"), sf01, i.RESIDENT_HISTORY_SQL)


def test_planted_misspellings_are_linked(spark):
    """Made-up people, each registered twice with one slip of the pen."""
    draw = random.Random(6)
    name = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyzé", k=draw.randint(5, 9)))
    rows, pairs = [], set()
    for k in range(200):
        first, last, age, at = name(), name(), draw.randint(60, 95), draw.randint(1, 3)
        slip = draw.choice([last[:at] + last[at + 1:], last[:at] + "x" + last[at:], last[:at] + "x" + last[at + 1:],
                            last[:at] + last[at + 1] + last[at] + last[at + 2:]])
        rows += [(2 * k, first, last, age, "F"), (2 * k + 1, f" {first.upper()}", slip, age + draw.randint(-1, 1), draw.choice(["f", None]))]
        pairs.add((2 * k, 2 * k + 1, int(slip != last)))
    people = spark.createDataFrame(rows, "resident_id long, first_name string, last_name string, age long, gender string")
    assert {tuple(p) for p in i.resident_identity_links(people).collect()} == pairs


def test_names_are_compared_without_a_broadcast(spark, sf01, capsys):
    i.resident_identity_links_job(spark, sf01).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_research_extract_hides_small_groups(spark, sf01):
    residents, events = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("residents", "care_events"))
    rows = rows_of(i.research_extract(residents, events, "made up for this test"))
    assert rows == rows_of(i.research_extract(residents, events, "made up for this test")) or sorted(map(str, rows)) == sorted(
        map(str, rows_of(i.research_extract(residents, events, "made up for this test"))))
    other = {row[0] for row in rows_of(i.research_extract(residents, events, "another one"))}
    assert len({row[0] for row in rows}) == len(rows) == len(other) and not other & {row[0] for row in rows}
    assert min(Counter(row[1:4] for row in rows).values()) >= 5
    assert 0 < len(rows) <= residents.where("resident_id IS NOT NULL").select("resident_id").distinct().count()


def best_split(days, least):
    cost = lambda part: float(((part - part.mean()) ** 2).sum())
    return min(range(least, len(days) - least + 1), key=lambda k: round(cost(days[:k]) + cost(days[k:]), 6))


def test_planted_shifts_are_found(spark):
    """Made-up facilities: one whose daily events double and later fall back, one that stays as it is."""
    draw = np.random.default_rng(3)
    levels = {1: np.concatenate([draw.poisson(20, 100), draw.poisson(40, 80), draw.poisson(20, 90)]), 2: draw.poisson(20, 200)}
    rows = [(facility, dt.datetime(2025, 1, 1) + dt.timedelta(days=day, minutes=k))
            for facility, days in levels.items() for day, n in enumerate(days.tolist()) for k in range(n)]
    events = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "care_event_id long, facility_id long, event_date timestamp_ntz")
    found = {(row.facility_id, (row.shift_date - dt.date(2025, 1, 1)).days) for row in c.care_level_shift(events).collect()}
    assert found == {(1, 100), (1, 180)}
    for days in (levels[1], levels[2], np.array([1, 2] * 40), np.array([5] * 30 + [9] * 40)):
        first = next(c.split_levels(days, 28, 0.0), None)
        assert first is None or first[0] == best_split(days, 28)
