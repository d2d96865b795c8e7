"""Ordered scans that never put a whole key, or a whole table, in one task.

A Spark window ``partitionBy(k).orderBy(o)`` sends every row of a key to one
task, and a window without ``partitionBy`` sends the whole table to one task.
Both break when one resident or one staff member holds a large share of the
care events, or when the ordering is global.

The operators here split each ordered sequence into *buckets*: a coarse,
order-preserving function of the ordering (the calendar day of a timestamp,
or a range of ids). Rows are ordered inside ``(key, bucket)`` by an ordinary
window; one summary row per bucket (its last row, its total) is then scanned
per key, which is small because the number of buckets per key is bounded by
the time span or by a chosen bucket count, not by the number of rows; the
bucket results are joined back on ``(key, bucket)``. Looking back at the
previous row needs no join: only the first row of a bucket looks beyond it.

Every operator here is exact. The bucket column must be non-decreasing along
the ordering: if row a precedes row b then bucket(a) <= bucket(b).
"""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_Cols = Sequence[str]


def _join_back(df: DataFrame, summary: DataFrame, cols: _Cols, null_keys: bool = True) -> DataFrame:
    """Left-join ``summary`` on ``cols``, keeping df's columns.

    NULL keys match. Where there are none, a plain comparison lets Spark join the rows where the
    window before has left them, without another shuffle.
    """
    if not null_keys:
        return df.join(summary, list(cols), "left")
    renamed = summary
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__k_{c}")
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(renamed[f"__k_{c}"])
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("a join back needs at least one column")
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"__k_{c}" for c in cols])


def _look_back(
    df: DataFrame, keys: _Cols, order: Sequence[Column], bucket: Column, carry: _Cols, prefix: str, null_keys: bool
) -> DataFrame:
    """``scan`` without sums. Only the first row of a bucket looks back beyond it, so those rows
    alone are ordered per key, each with its bucket's last values, and nothing is joined back."""
    b, exists = "__bucket", f"{prefix}exists"
    data = df.withColumn(b, bucket)
    local = Window.partitionBy(*keys, b).orderBy(*order)
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_key = Window.partitionBy(*keys).orderBy(b) if keys else Window.orderBy(b)

    inside = data.select(
        "*", F.lag(F.lit(True)).over(local).isNotNull().alias(exists),
        *[F.lag(c).over(local).alias(f"{prefix}{c}") for c in carry],
    ).where(exists)
    first = data.select(
        "*", F.lag(F.lit(True)).over(local).isNull().alias("__is_first"),
        *[F.last(c).over(whole).alias(f"__last_{c}") for c in carry],
    ).where("__is_first")
    # As in a plain join, rows without a key have no earlier buckets unless NULL keys match.
    known = functools.reduce(lambda a, c: a & F.col(c).isNotNull(), () if null_keys else keys, F.lit(True))
    first = first.select(
        *data.columns, F.lag(known, 1, False).over(per_key).alias(exists),
        *[F.lag(F.when(known, F.col(f"__last_{c}"))).over(per_key).alias(f"{prefix}{c}") for c in carry],
    )
    return inside.unionByName(first).drop(b)


def scan(
    df: DataFrame,
    keys: _Cols,
    order: Sequence[Column],
    bucket: Column,
    carry: _Cols = (),
    sums: Mapping[str, tuple[Column, bool]] | None = None,
    prefix: str = "prev_",
    null_keys: bool = True,
) -> DataFrame:
    """One ordered pass within each key (the whole table when ``keys`` is empty).

    Adds, for each row in ``order``:

    * ``<prefix><c>`` for each ``carry`` column: the previous row's value, and
      ``<prefix>exists``, false for the first row of a key;
    * for each ``sums`` entry ``out: (value, strict)``: the inclusive running
      sum of ``value`` (a ROWS frame). NULL values are skipped and a sum over
      only NULLs is NULL; with ``strict`` the sum is NULL from the first NULL.

    One window orders rows inside (key, bucket); the last row of each bucket
    already holds that bucket's totals and its carry values, so those rows
    are the bucket summary; one small window over the summaries per key gives
    each bucket's offsets, which are joined back. ``order`` must be a total
    order within a key for the results to be deterministic. ``null_keys=False``
    states that neither a key nor the bucket is ever NULL, which saves a shuffle.
    """
    keys = list(keys)
    carry = list(carry)
    sums = dict(sums or {})
    if not sums:
        return _look_back(df, keys, order, bucket, carry, prefix, null_keys)
    b = "__bucket"
    data = df.withColumn(b, bucket)
    for name, (value, _strict) in sums.items():
        data = data.withColumn(f"__v_{name}", value)
    local = Window.partitionBy(*keys, b).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("__has_local", F.lag(F.lit(True)).over(local).isNotNull()).withColumn(
        "__is_last", F.lead(F.lit(True)).over(local).isNull()
    )
    for c in carry:
        data = data.withColumn(f"__lag_{c}", F.lag(F.col(c)).over(local))
    for name in sums:
        v = F.col(f"__v_{name}")
        data = (
            data.withColumn(f"__s_{name}", F.sum(v).over(upto))
            .withColumn(f"__n_{name}", F.count(v).over(upto))
            .withColumn(f"__z_{name}", F.count_if(v.isNull()).over(upto))
        )

    last = data.where(F.col("__is_last"))
    per_key = Window.orderBy(b) if not keys else Window.partitionBy(*keys).orderBy(b)
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    summary_cols = [*keys, b]
    if carry:
        carried = F.struct(*[F.col(c).alias(c) for c in carry])
        summary_cols.append(F.lag(carried).over(per_key).alias("__prev_last"))
    for name in sums:
        summary_cols += [
            F.sum(f"__s_{name}").over(before).alias(f"__os_{name}"),
            F.sum(f"__n_{name}").over(before).alias(f"__on_{name}"),
            F.sum(f"__z_{name}").over(before).alias(f"__oz_{name}"),
        ]
    offsets = last.select(*summary_cols)
    out = _join_back(data, offsets, [*keys, b], null_keys)

    helpers = [b, "__has_local", "__is_last"]
    if carry:
        out = out.withColumn(
            f"{prefix}exists", F.col("__has_local") | F.col("__prev_last").isNotNull()
        )
        for c in carry:
            out = out.withColumn(
                f"{prefix}{c}",
                F.when(F.col("__has_local"), F.col(f"__lag_{c}")).otherwise(F.col("__prev_last")[c]),
            )
        helpers += ["__prev_last", *[f"__lag_{c}" for c in carry]]
    for name, (_value, strict) in sums.items():
        n = F.col(f"__n_{name}") + F.coalesce(F.col(f"__on_{name}"), F.lit(0))
        total = F.when(
            n > 0,
            F.coalesce(F.col(f"__s_{name}"), F.lit(0)) + F.coalesce(F.col(f"__os_{name}"), F.lit(0)),
        )
        if strict:
            nulls = F.col(f"__z_{name}") + F.coalesce(F.col(f"__oz_{name}"), F.lit(0))
            total = F.when(nulls == 0, total)
        out = out.withColumn(name, total)
        helpers += [f"__{t}_{name}" for t in ("v", "s", "n", "z", "os", "on", "oz")]
    return out.drop(*helpers)


def with_previous(
    df: DataFrame,
    keys: _Cols,
    order: Sequence[Column],
    bucket: Column,
    carry: _Cols,
    prefix: str = "prev_",
    null_keys: bool = True,
) -> DataFrame:
    """Add the previous row's ``carry`` columns within each key, in ``order``;
    the first row of a key gets NULLs and ``<prefix>exists`` false."""
    return scan(df, keys, order, bucket, carry=carry, prefix=prefix, null_keys=null_keys)


def running_sum(
    df: DataFrame,
    keys: _Cols,
    order: Sequence[Column],
    bucket: Column,
    value: Column,
    out: str,
    strict: bool = False,
    null_keys: bool = True,
) -> DataFrame:
    """Inclusive running sum of ``value`` within each key, in ``order``."""
    return scan(df, keys, order, bucket, sums={out: (value, strict)}, null_keys=null_keys)


def row_number(
    df: DataFrame, keys: _Cols, order: Sequence[Column], bucket: Column, out: str, null_keys: bool = True
) -> DataFrame:
    """1-based row number within each key (or over the whole table when ``keys``
    is empty), in ``order``, without a single-task window."""
    numbered = scan(df, keys, order, bucket, sums={out: (F.lit(1).cast("long"), False)}, null_keys=null_keys)
    return numbered.withColumn(out, F.col(out).cast("long"))


def session_number(
    df: DataFrame,
    keys: _Cols,
    order: Sequence[Column],
    time_col: str,
    bucket: Column,
    gap_hours: float,
    out: str,
    null_keys: bool = True,
) -> DataFrame:
    """Number the sessions of each key: a session starts at the key's first row
    and at every row more than ``gap_hours`` after the previous row.

    One pass: inside (key, bucket) every row but the first knows whether it
    starts a session; the first row's answer needs only the previous bucket's
    last time, which the per-key scan over one summary row per bucket
    supplies together with the number of sessions started before the bucket.
    ``order`` must start with ``time_col`` and be total within a key.
    """
    keys = list(keys)
    b = "__bucket"
    t = F.col(time_col)
    gap_us = F.lit(int(gap_hours * 3_600_000_000))
    data = df.withColumn(b, bucket)
    local = Window.partitionBy(*keys, b).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(t).over(local)
    data = data.withColumn(
        "__f", F.when(prev.isNotNull() & (F.timestamp_diff("MICROSECOND", prev, t) > gap_us), 1).otherwise(0)
    ).withColumn("__is_last", F.lead(F.lit(True)).over(local).isNull())
    data = data.withColumn("__cum", F.sum("__f").over(upto)).withColumn(
        "__first_t", F.first(t).over(upto)
    )
    last = data.where(F.col("__is_last")).select(
        *keys, b, F.col("__first_t").alias("__bf"), t.alias("__bl"), F.col("__cum").alias("__bn")
    )
    per_key = Window.orderBy(b) if not keys else Window.partitionBy(*keys).orderBy(b)
    prev_last = F.lag("__bl").over(per_key)
    starts = last.withColumn(
        "__first_flag",
        F.when(
            prev_last.isNull() | (F.timestamp_diff("MICROSECOND", prev_last, F.col("__bf")) > gap_us), 1
        ).otherwise(0),
    )
    offsets = starts.select(
        *keys, b, "__first_flag",
        F.sum(F.col("__bn") + F.col("__first_flag"))
        .over(per_key.rowsBetween(Window.unboundedPreceding, -1))
        .alias("__off"),
    )
    joined = _join_back(data, offsets, [*keys, b], null_keys)
    numbered = joined.withColumn(
        out,
        (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__first_flag") + F.col("__cum")).cast("long"),
    )
    return numbered.drop(b, "__f", "__is_last", "__cum", "__first_t", "__first_flag", "__off")


def rank_desc(
    df: DataFrame, keys: _Cols, value: str, out: str, average: bool = False, null_keys: bool = True
) -> DataFrame:
    """Rank of ``value`` descending within each key.

    Ties share the lowest rank and the next rank skips (1, 1, 3); with
    ``average`` tied rows share the mean of their positions (1.5, 1.5, 3).
    Computed from one count per distinct value, so a key with many rows but
    few distinct values stays cheap. NULL values rank after all others; ``null_keys=False``
    states that neither a key nor a value is ever NULL.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    before = (
        Window.partitionBy(*keys)
        .orderBy(F.col(value).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = counts.withColumn("__above", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    if average:
        rank = F.col("__above") + (F.col("__n") + 1) / F.lit(2.0)
    else:
        rank = (F.col("__above") + 1).cast("long")
    ranked = ranked.select(*keys, value, rank.alias(out))
    return _join_back(df, ranked, [*keys, value], null_keys)


def with_id_bucket(df: DataFrame, id_col: str, out: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """``df`` with ``out``, the range of ids that the row's id lies in (a NULL id comes last).

    Ranges hold about ``rows_per_bucket`` rows each, as their borders are approximate
    quantiles of the ids: a few ids far above the others don't stretch the ranges.
    """
    buckets = math.ceil(df.count() / rows_per_bucket)
    shares = [i / buckets for i in range(1, buckets)]
    borders = sorted(set(df.approxQuantile(id_col, shares, 0.25 / buckets))) if shares else []
    last = F.lit(float(len(borders) + 1))
    if not borders:
        return df.withColumn(out, F.when(F.col(id_col).isNull(), last).otherwise(0.0))
    number = f"{out}_id"
    ranges = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol=number, outputCol=out, handleInvalid="keep")
    found = ranges.transform(df.withColumn(number, F.col(id_col).cast("double"))).drop(number)
    return found.withColumn(out, F.when(F.col(id_col).isNull(), last).otherwise(F.col(out)))


def exclusive_prefix_max(
    df: DataFrame, order: Sequence[Column], bucket: Column, value: str, out: str
) -> DataFrame:
    """Greatest ``value`` among all rows strictly before each row in ``order``,
    over the whole table (NULL for the first row)."""
    b = "__bucket"
    data = df.withColumn(b, bucket)
    local = Window.partitionBy(b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    data = data.withColumn("__local_max", F.max(value).over(local))
    maxima = data.groupBy(b).agg(F.max(value).alias("__bmax"))
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select(b, F.max("__bmax").over(before).alias("__off"))
    joined = _join_back(data, offsets, [b])
    result = joined.withColumn(out, F.greatest(F.col("__local_max"), F.col("__off")))
    return result.drop(b, "__local_max", "__off")
