"""Reading the extracts with their declared schemas.

Parquet extracts are read with column pruning and filter pushdown left to
Catalyst; the declared schema is applied with a cast so that a file whose
physical types differ (for example ``int`` ids or zoned timestamps) still
yields the declared ``bigint`` and ``timestamp_ntz`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.schemas import ALL_TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types. Fails if one is missing:
    read as NULLs, a renamed column would turn reports into zeros."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"columns missing: {', '.join(missing)}; found: {', '.join(df.columns)}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract ``<source_dir>/<name>.parquet`` with its declared schema."""
    df = spark.read.parquet(table_path(source_dir, name))
    schema = ALL_TABLES.get(name)
    return conform(df, schema) if schema is not None else df


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}
