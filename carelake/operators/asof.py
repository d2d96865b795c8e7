"""As-of joins: each row with the latest row of another table that lies before it in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.dates import month_start


def latest_before(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_at: Column, right_at: Column, out: str,
    inclusive: bool = False,
) -> DataFrame:
    """``left`` with a struct ``out`` of the columns of the latest ``right`` row of the same keys.

    That row lies before ``left_at``, or at that very time with ``inclusive``. ``out`` is NULL where
    there is none; of rows at the same time, the greatest counts. Every row of ``left`` stays, once.

    Both sides are put in one order and each row looks back, so nothing is multiplied
    by the matches of its key. The order is cut by months, whose last ``right`` rows are
    handed on, so a key with very many rows is spread over tasks. Keys and times are never NULL.
    """
    rows, found = "__row", "__found"
    own = F.struct(*[F.col(c) for c in left.columns])
    other = F.struct(*[F.col(c) for c in right.columns])
    sides = left.select(*keys, left_at.alias("__at"), own.alias(rows)).unionByName(
        right.select(*keys, right_at.alias("__at"), other.alias(found)), allowMissingColumns=True)
    sides = sides.withColumn("__month", month_start("__at"))
    first = F.col(rows).isNotNull() if inclusive else F.col(rows).isNull()
    local = Window.partitionBy(*keys, "__month").orderBy("__at", first, found)
    before = Window.partitionBy(*keys).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.struct(right_at.alias("__at"), other.alias(found)))
    months = left.select(*keys, month_start(left_at).alias("__month")).distinct().join(
        right.groupBy(*keys, month_start(right_at).alias("__month")).agg(latest[found].alias("__last")), [*keys, "__month"], "full")
    months = months.withColumn("__earlier", F.last("__last", ignorenulls=True).over(before)).drop("__last")
    here = sides.withColumn("__here", F.last(found, ignorenulls=True).over(local)).where(F.col(rows).isNotNull())
    joined = here.join(months, [*keys, "__month"])
    return joined.select(f"{rows}.*", F.coalesce("__here", "__earlier").alias(out))
