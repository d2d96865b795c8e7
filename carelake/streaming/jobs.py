"""Structured Streaming jobs over arriving extracts.

* ``load_care_events``: append arriving care events to the clean table, each
  event once, across batches and restarts.
* ``facility_hourly_counts``: event counts and minutes per facility in tumbling
  event-time hours. Late events are always counted, whatever their delay.
* ``first_overdue_alerts``: each resident's first overdue bill, emitted once.

What has been seen is kept in partitioned tables, not in a state store that grows for
ever: each micro-batch is compared with the partitions that it touches. A batch
that is replayed after a failure adds nothing twice and completes what was left undone.

Progress lives in a checkpoint folder on shared storage, under a mark that the result tables
carry. A restarted query resumes from its last committed batch as long as it finds the tables
that it had filled. Where one of them is gone (dropped, or known only to the catalog
of an earlier session), the marks differ and the stream is read from its start.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.dates import month_start
from carelake.functions.text import status_key
from carelake.plans.quality import with_id_block
from carelake.session import lasting_folder, reliable_checkpoint
from carelake.sources import catalog
from carelake.sources.schemas import BILLING, CARE_EVENTS


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet extracts at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _mark(spark: SparkSession, table: str, columns: str, partition_by: list[str] | None) -> str:
    """The mark of a result table, which is created empty where it is absent."""
    if not catalog.table_exists(spark, table):
        catalog.ensure_namespace(spark, table.split(".")[0])
        catalog.create_table(spark.createDataFrame([], columns), table, partition_by)
    marks = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if "progress" not in marks:
        marks["progress"] = uuid.uuid4().hex
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('progress' = '{marks['progress']}')")
    return marks["progress"]


def run_stream(
    stream: DataFrame, source: str, process: Callable[[DataFrame], None], checkpoint: str | None,
    tables: dict[str, tuple[str, list[str] | None]],
) -> None:
    """Hand the input that has arrived to ``process``, batch by batch.

    ``tables`` are those that ``process`` fills, with their columns and partitioning.
    ``checkpoint`` is the folder for the progress of all sources, by default in the shared one.
    """
    spark = stream.sparkSession
    marks = "-".join(_mark(spark, table, *layout) for table, layout in tables.items())
    folder = checkpoint or lasting_folder(spark, "progress")
    place = f"{folder.rstrip('/')}/{hashlib.sha256(f'{source} {marks}'.encode()).hexdigest()[:32]}"
    query = (
        stream.writeStream.foreachBatch(lambda batch, _id: process(batch))
        .option("checkpointLocation", place)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def append_new(rows: DataFrame, table: str, key: str, near: list[str]) -> list:
    """Append the rows whose ``key`` is not in the table yet.

    Rows with equal keys are equal in the columns ``near`` too, which tell where to look for
    them; the first of these partitions the table. Returns their values in the given rows.
    """
    rows = rows.dropDuplicates([key])
    places = rows.select(*near).distinct().collect()
    if places:
        known = catalog.current_table(rows.sparkSession, table)
        present = known.select(*near, key)
        for column in near:
            present = present.where(F.col(column).isin({p[column] for p in places}))
        rows.join(present, [*near, key], "left_anti").select(*known.columns).write.insertInto(table)
    return places


def merge_new_events(batch: DataFrame, table: str) -> None:
    """Append the events of ``batch`` whose ids are not yet in ``table``."""
    append_new(with_id_block(batch), table, "care_event_id", ["id_block"])


def load_care_events(
    spark: SparkSession,
    source: str,
    table: str = "silver.care_events",
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the stream load until the available input is consumed; return the table."""
    stream = read_stream(spark, source, CARE_EVENTS, files_per_batch)
    columns = f"{_columns(CARE_EVENTS)}, id_block long"
    run_stream(stream, source, lambda batch: merge_new_events(batch, table), checkpoint, {table: (columns, ["id_block"])})
    return catalog.current_table(spark, table).select(*CARE_EVENTS.names)


def _count_hours(batch: DataFrame, table: str, counted: str) -> None:
    """Add the batch to the events counted so far and count the days anew that it touches."""
    spark = batch.sparkSession
    day = F.col("event_date").cast("date")
    events = batch.select("care_event_id", "facility_id", "event_date", "duration_minutes",
                          month_start("event_date").alias("month"), day.alias("day"))
    places = append_new(events, counted, "care_event_id", ["month", "day"])
    touched = F.col("month").isin({p["month"] for p in places}) & F.col("day").isin({p["day"] for p in places})
    hours = catalog.current_table(spark, counted).where(touched).groupBy(
        "facility_id", F.window("event_date", "1 hour").alias("w"), "month", "day"
    ).agg(F.count(F.lit(1)).alias("events"), F.sum("duration_minutes").alias("care_minutes")).select(
        "facility_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "events", "care_minutes", "month", "day",
    )
    if places:
        # A month is replaced as a whole: the other days of the months keep their counts.
        result = catalog.current_table(spark, table)
        other = result.where(F.col("month").isin({p["month"] for p in places}) & ~touched)
        catalog.replace_partitions(reliable_checkpoint(other.unionByName(hours)), table, ["month"])


def facility_hourly_counts(
    spark: SparkSession,
    source: str,
    table: str = "gold.facility_hourly_care",
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming per-facility hourly counts; returns the result table. The events counted
    so far are kept beside it, in ``<table>_events``."""
    counted = f"{table}_events"
    run_stream(
        read_stream(spark, source, CARE_EVENTS, files_per_batch), source,
        lambda batch: _count_hours(batch, table, counted), checkpoint,
        {table: ("facility_id long, window_start timestamp_ntz, window_end timestamp_ntz, events long, "
                 "care_minutes long, month date, day date", ["month"]),
         counted: ("care_event_id long, facility_id long, event_date timestamp_ntz, duration_minutes long, "
                   "month date, day date", ["month"])},
    )
    return catalog.current_table(spark, table).select(
        "facility_id", "window_start", "window_end", "events", "care_minutes"
    )


def _append_alerts(batch: DataFrame, table: str) -> None:
    """Add the smallest overdue bill of each resident without an alert so far."""
    spark = batch.sparkSession
    bill = F.struct("billing_id", "billing_month", "total_charge")
    alerts = batch.groupBy("resident_id").agg(F.min_by(bill, "billing_id").alias("bill")).select("resident_id", "bill.*")
    alerted = catalog.current_table(spark, table).select("resident_id")
    alerts.join(alerted, "resident_id", "left_anti").write.insertInto(table)


def first_overdue_alerts(
    spark: SparkSession,
    source: str,
    table: str = "gold.overdue_alerts",
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming alert of each resident's first overdue bill; returns the alerts."""
    bills = read_stream(spark, source, BILLING, files_per_batch).where(
        status_key("payment_status") == "overdue"
    ).select("resident_id", "billing_id", "billing_month", "total_charge")
    columns = "resident_id long, billing_id long, billing_month timestamp_ntz, total_charge long"
    run_stream(bills, source, lambda batch: _append_alerts(batch, table), checkpoint, {table: (columns, None)})
    return catalog.current_table(spark, table)


# ---------------------------------------------------------------- jobs


def extract_glob(source_dir: str, name: str) -> str:
    """A path glob matching one extract file (or several arrival files)."""
    return f"{source_dir.rstrip('/')}/{name}*.parquet"


def care_events_stream_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_care_events(spark, extract_glob(source_dir, "care_events"))


def stream_facility_hourly_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return facility_hourly_counts(spark, extract_glob(source_dir, "care_events"))


def first_overdue_alert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_overdue_alerts(spark, extract_glob(source_dir, "billing"))


# ------------------------------------------------- reference SQL (DuckDB)

CARE_EVENTS_STREAM_LOAD_SQL = "SELECT DISTINCT ON (care_event_id) * FROM care_events"

STREAM_FACILITY_HOURLY_COUNTS_SQL = """
SELECT facility_id, date_trunc('hour', event_date) AS window_start,
       date_trunc('hour', event_date) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS events, CAST(SUM(duration_minutes) AS BIGINT) AS care_minutes
FROM (SELECT DISTINCT ON (care_event_id) * FROM care_events) e GROUP BY 1, 2, 3
"""

FIRST_OVERDUE_ALERT_SQL = """
SELECT resident_id, arg_min(billing_id, billing_id) AS billing_id,
       arg_min_null(billing_month, billing_id) AS billing_month,
       arg_min_null(total_charge, billing_id) AS total_charge
FROM billing WHERE lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')) = 'overdue'
GROUP BY resident_id
"""
