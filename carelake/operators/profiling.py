"""Data-quality profiles as tables.

Each profile is one aggregate per table (a single scan with partial
aggregation in every task), turned into rows with ``inline``; nothing but
the per-table counts reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.relational import union_all

_FLOATING = (T.FloatType, T.DoubleType)


def _is_missing(df: DataFrame, name: str) -> Column:
    col = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, _FLOATING):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, row_count, null_count,
    null_rate. NaN counts as NULL in floating columns; empty strings do not."""
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"__n{i}") for i, c in enumerate(names)],
    )
    stacked = counts.select(
        F.col("__rows").alias("row_count"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("pos"),
                        F.lit(c).alias("column_name"),
                        F.col(f"__n{i}").alias("null_count"),
                    )
                    for i, c in enumerate(names)
                ]
            )
        ),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"),
        F.when(F.col("row_count") > 0, F.col("null_count") / F.col("row_count")).alias("null_rate"),
    )


def null_profile_all(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([null_profile_of(df, name.lower()) for name, df in tables.items()])


def sparse_columns_of(profile: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Columns whose NULL rate is strictly above ``threshold`` (a warning only)."""
    return profile.where(F.col("null_rate") > F.lit(threshold)).select(
        "table_name", "column_name", "null_rate"
    )


def table_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, name and declared type, with the table's
    row count and column count."""
    fields = df.schema.fields
    spec = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("column_position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        F.inline(spec),
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(len(fields)).alias("column_count"),
    ).select(
        "table_name", "column_position", "column_name", "data_type", "row_count", "column_count"
    )


def table_profile_all(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([table_profile_of(df, name.lower()) for name, df in tables.items()])


class EmptyInputError(ValueError):
    """Raised when a load receives no rows at all."""


def require_rows(df: DataFrame, what: str) -> None:
    """The hard gate of a load: zero rows fails before anything is written."""
    if df.isEmpty():
        raise EmptyInputError(f"{what}: no rows")


def non_empty_check(df: DataFrame) -> DataFrame:
    """The gate as a one-row table: has_rows."""
    return df.agg((F.count(F.lit(1)) > 0).alias("has_rows"))
