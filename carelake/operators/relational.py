"""Relational helpers that add semantics Spark does not spell out directly.

Plain selections, filters, joins and aggregates are written with the
DataFrame API where they are used; only the operations below need care:
joins in which NULL keys match, sums that are NULL when any input is NULL,
the worst-status roll-up of a resident's bills, a deterministic "first"
value, and ordered limits that are stable under ties.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_by(
    df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None,
    groups: Sequence[str] = (), order: Sequence[str] = (),
) -> DataFrame:
    """One row per key value, for tables whose rows sharing a key are copies.

    With ``columns`` (which must include the key) only those columns are
    kept, and since copies agree on every column the rows are deduplicated
    by a hash aggregate over them; otherwise the first row per key is kept.
    Either way the shuffle is on the id, never on a skewed business key.

    Where the rows are next ordered within ``groups`` by ``order`` (both among ``columns``),
    naming these makes copies neighbours in that order: one shuffle and one sort serve for
    both. As with any window, a group lies in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        cols = list(dict.fromkeys([*keys, *columns]))
        if groups:
            within = list(dict.fromkeys([*order, *(c for c in cols if c not in groups)]))
            ordered = Window.partitionBy(*groups).orderBy(*within)
            same = [F.lag(c).over(ordered).eqNullSafe(F.col(c)) for c in within]
            copy = functools.reduce(lambda a, b: a & b, same, F.lag(F.lit(True)).over(ordered).isNotNull())
            return df.select(*cols).withColumn("__copy", copy).where("NOT __copy").drop("__copy")
        return df.select(*cols).distinct()
    return df.dropDuplicates(keys)


def left_join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join in which NULL keys match each other; one copy of each key column."""
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = functools.reduce(
        lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in on]
    )
    return left.join(renamed, cond, "left").drop(*[f"__r_{c}" for c in on])


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL when any input is NULL (and for an empty group)."""
    col = _col(c)
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def count_distinct_with_null(c: Column | str) -> Column:
    """Distinct count in which NULL counts as one value."""
    col = _col(c)
    return F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))


def worst_status(c: Column | str) -> Column:
    """'Overdue' if any status is exactly 'Overdue', else the greatest status.

    With the three clean statuses this ranks Overdue > Pending > Paid; other
    spellings compare by code point. NULL when no status is known.
    """
    col = _col(c)
    return F.when(F.bool_or(col == F.lit("Overdue")), F.lit("Overdue")).otherwise(F.max(col))


def first_by(value: Column | str, order: Column | str, tie: Column | str | None = None) -> Column:
    """The value of the row with the smallest ``order`` (then smallest ``tie``),
    NULL values kept. Deterministic, unlike ``first``."""
    key = _col(order) if tie is None else F.struct(_col(order), _col(tie))
    return F.min_by(F.struct(_col(value).alias("v")), key)["v"]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: a distributed top-k (each task keeps
    its best ``k``, the driver merges ``k`` per task)."""
    return df.orderBy(*order).limit(k)


def page(df: DataFrame, order: Sequence[Column], offset: int, size: int) -> DataFrame:
    """Rows ``offset + 1`` through ``offset + size`` of ``df`` in ``order``."""
    return df.orderBy(*order).offset(offset).limit(size) if offset else df.orderBy(*order).limit(size)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by position, keeping duplicates and the first frame's names."""
    return functools.reduce(DataFrame.union, frames)
