"""Catalog layer: namespaces for the raw, silver and gold layers and table writes.

Raw tables hold the extracts as delivered, silver tables and views hold
cleaned data, gold tables hold published reports. Tables are Parquet
tables in the session catalog.

A namespace created here gets a fresh folder under the warehouse, so a new
namespace never adopts files left behind by an earlier one; an existing
namespace keeps its own location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import reliable_checkpoint


def namespace_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.databaseExists(name)


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create namespace ``name`` if it is absent."""
    if namespace_exists(spark, name):
        return
    if location is None:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        location = f"{base}/{name}-{uuid.uuid4().hex[:12]}.db"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION '{location}'")


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified)


def _clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of a table partition brought together, so that few tasks write into each."""
    return df.repartitionByRange(*partition_by, next(c for c in df.columns if c not in partition_by))


def create_table(df: DataFrame, qualified: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new table; fails if the table already exists."""
    if partition_by:
        df = _clustered(df, partition_by)
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified)


def replace_table(
    df: DataFrame, qualified: str, partition_by: list[str] | None = None, reads_target: bool = False
) -> None:
    """Replace the whole contents of a table with ``df`` (creating it if absent).

    When ``df`` is computed from the table itself, its lineage is first cut
    with a reliable checkpoint so that the old files can be replaced.
    """
    spark = df.sparkSession
    data = reliable_checkpoint(df) if reads_target and table_exists(spark, qualified) else df
    if partition_by:
        data = _clustered(data, partition_by)
    writer = data.write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified)


def current_table(spark: SparkSession, qualified: str) -> DataFrame:
    """The table with all files that it has now. A session lists a table's files
    once, and streams write to it from sessions of their own."""
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def replace_partitions(df: DataFrame, qualified: str, partition_by: list[str]) -> None:
    """Replace the partitions of a table that ``df`` has rows of; others stay."""
    spark = df.sparkSession
    columns = spark.table(qualified).columns
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        _clustered(df.select(*columns), partition_by).write.insertInto(qualified, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def publish_view(spark: SparkSession, qualified: str, select_sql: str) -> None:
    """Create or replace a permanent view from a SELECT over catalog tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {select_sql}")


def upsert_by_key(
    df: DataFrame, qualified: str, key: str, block: str = "key_block", width: int = 100_000_000
) -> None:
    """Merge ``df`` (one row per ``key``) into a table keyed by ``key``.

    New keys are inserted, present keys replaced by ``df``'s row, other keys
    kept. The table is partitioned by blocks of keys (``key div width``); a
    merge rewrites only the blocks that ``df`` touches, reading them once
    through a reliable checkpoint. Merging the same rows again changes nothing.
    """
    spark = df.sparkSession
    rows = df.withColumn(block, F.floor(F.col(key) / F.lit(width)).cast("long"))
    if not table_exists(spark, qualified):
        create_table(rows, qualified, partition_by=[block])
        return
    columns = spark.table(qualified).columns
    blocks = [r[0] for r in rows.select(block).distinct().collect()]
    if not blocks:
        return
    kept = spark.table(qualified).where(F.col(block).isin(blocks)).join(
        rows.select(key), key, "left_anti"
    )
    merged = reliable_checkpoint(kept.select(*columns).unionByName(rows.select(*columns)))
    replace_partitions(merged, qualified, [block])
