"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. When the large side
is care events and the key is a resident or a staff member, one key may hold
a third of all rows. ``skew_join`` counts the rows of each key within the query
itself, spreads a key with more rows than a task should hold over as many
sub-keys as it needs, and replicates only the small-side rows of such keys, once
per sub-key. Other keys join unchanged.

``broadcast_if_small`` broadcasts a side only after counting it, and falls
back to an ordinary shuffled join beyond the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def hot_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``key, __salts``: keys with over ``rows_per_task`` rows, and how many tasks each needs.

    There is at most one such key for every ``rows_per_task`` rows of ``df``.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") > rows_per_task).select(
        key, F.ceil(F.col("__n") / rows_per_task).cast("int").alias("__salts"))


def skew_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    measure: DataFrame | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` spread over several tasks.

    ``how`` is one that keeps the big side on the left: inner, left, left_semi
    or left_anti. ``spread_by`` chooses the sub-key of a hot row (default: all its
    columns). ``measure`` is a cheaper frame with the same key
    distribution to count hot keys on (for example the raw extract that
    ``big`` was deduplicated from).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    # Broadcast: one row at most for every ``rows_per_task`` rows of the big side.
    hot = F.broadcast(hot_keys((measure if measure is not None else big).select(key), key, rows_per_task))
    salts = F.coalesce("__salts", F.lit(1))
    spread = F.xxhash64(*([spread_by] if spread_by is not None else [F.col(c) for c in big.columns]))
    salted_big = big.withColumn("__spread", spread).join(hot, key, "left").withColumn(
        "__salt", F.pmod("__spread", salts).cast("int")).drop("__salts", "__spread")
    salted_small = small.join(hot, key, "left").withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("__salts")
    return salted_big.join(salted_small, [key, "__salt"], how).drop("__salt")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """A broadcast copy of ``df`` when it has at most ``max_rows`` rows, else ``df``.

    The rows are computed once and, when within the bound, become a small
    local table that every task receives whole.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
