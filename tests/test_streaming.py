import os
import subprocess
import sys
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from carelake.streaming import jobs as s
from tests.helpers import assert_same, duck


def _land(df, folder, name, parts, start):
    """Write ``df`` as arrival files ``name-NNN.parquet`` cut by id ranges."""
    rows = df.count()
    for i in range(parts):
        piece = df.where((F.col("__slot") == i))
        piece.drop("__slot").coalesce(1).write.parquet(os.path.join(folder, f"tmp-{start + i}"))
        # Move the single part file into the landing folder under its arrival name.
        src = os.path.join(folder, f"tmp-{start + i}")
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, part), os.path.join(folder, f"{name}-{start + i:03d}.parquet"))
    return rows


def test_stream_load_survives_restart_and_redelivery(spark, sf01, scratch):
    landing = tempfile.mkdtemp(dir=scratch)
    checkpoint = tempfile.mkdtemp(dir=scratch)
    events = spark.read.parquet(os.path.join(sf01, "care_events.parquet"))
    slotted = events.withColumn("__slot", F.pmod(F.col("care_event_id") / 10000, 6).cast("int"))
    _land(slotted.where(F.col("__slot") < 3), landing, "care_events", 3, 0)
    table = "silver.care_events_stream_test"
    s.load_care_events(spark, s.extract_glob(landing, "care_events"), table, checkpoint, 1)
    # More files arrive, including a redelivery of already loaded events.
    _land(slotted.where(F.col("__slot") >= 3).withColumn("__slot", F.col("__slot") - 3),
          landing, "care_events", 3, 3)
    _land(slotted.where(F.col("__slot") == 0), landing, "care_events", 1, 6)
    out = s.load_care_events(spark, s.extract_glob(landing, "care_events"), table, checkpoint, 2)
    assert_same(out, sf01, s.CARE_EVENTS_STREAM_LOAD_SQL)


def test_hourly_counts_equal_batch_counts(spark, sf01, scratch):
    checkpoint = tempfile.mkdtemp(dir=scratch)
    out = s.facility_hourly_counts(
        spark, s.extract_glob(sf01, "care_events"), "gold.hourly_test", checkpoint
    )
    assert_same(out, sf01, s.STREAM_FACILITY_HOURLY_COUNTS_SQL)


def test_first_overdue_alert_once_per_resident(spark, sf01, scratch):
    checkpoint = tempfile.mkdtemp(dir=scratch)
    out = s.first_overdue_alerts(spark, s.extract_glob(sf01, "billing"), "gold.alerts_test", checkpoint)
    assert_same(out, sf01, s.FIRST_OVERDUE_ALERT_SQL)


def test_hourly_counts_survive_restart_and_late_files(spark, sf01, scratch):
    landing = tempfile.mkdtemp(dir=scratch)
    checkpoint = tempfile.mkdtemp(dir=scratch)
    events = spark.read.parquet(os.path.join(sf01, "care_events.parquet"))
    # Arrival files cut by event date, the newest first, so later files carry old hours.
    slotted = events.withColumn("__slot", (F.lit(3) - F.year("event_date") % 4).cast("int") % 4)
    _land(slotted.where(F.col("__slot") < 2), landing, "care_events", 2, 0)
    table = "gold.hourly_restart_test"
    s.facility_hourly_counts(spark, s.extract_glob(landing, "care_events"), table, checkpoint, 1)
    _land(slotted.where(F.col("__slot") >= 2).withColumn("__slot", F.col("__slot") - 2),
          landing, "care_events", 2, 2)
    _land(slotted.where(F.col("__slot") == 1).withColumn("__slot", F.lit(0)), landing, "care_events", 1, 4)
    out = s.facility_hourly_counts(spark, s.extract_glob(landing, "care_events"), table, checkpoint, 1)
    assert_same(out, sf01, s.STREAM_FACILITY_HOURLY_COUNTS_SQL)


def test_results_are_whole_when_read_between_runs(spark, sf01, scratch):
    """A session that has read a table sees what a later run adds to it."""
    bills = spark.read.parquet(os.path.join(sf01, "billing.parquet"))
    events = spark.read.parquet(os.path.join(sf01, "care_events.parquet"))
    runs = (
        (s.load_care_events, events, "care_events", "care_event_id", s.CARE_EVENTS_STREAM_LOAD_SQL),
        (s.facility_hourly_counts, events, "care_events", "care_event_id", s.STREAM_FACILITY_HOURLY_COUNTS_SQL),
        (s.first_overdue_alerts, bills, "billing", "resident_id", None),
    )
    for job, rows, name, key, sql in runs:
        landing = tempfile.mkdtemp(dir=scratch)
        slotted = rows.withColumn("__slot", F.pmod(F.col(key), 2).cast("int"))
        table = f"silver.between_{job.__name__}"
        _land(slotted.where("__slot = 0"), landing, name, 1, 0)
        first = job(spark, s.extract_glob(landing, name), table).count()
        _land(slotted.where("__slot = 1").withColumn("__slot", F.lit(0)), landing, name, 1, 1)
        out = job(spark, s.extract_glob(landing, name), table)
        assert out.count() > first
        assert_same(out, sf01, sql or s.FIRST_OVERDUE_ALERT_SQL)


SESSION = """
import sys
from pyspark.sql import SparkSession
from carelake.streaming import jobs as s

scratch, landing = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.session.timeZone", "UTC").config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
         .config("spark.checkpoint.dir", f"{scratch}/checkpoints").getOrCreate())
for name in ("care_events_stream_load", "stream_facility_hourly_counts", "first_overdue_alert"):
    rows = getattr(s, f"{name}_job")(spark, landing)
    assert rows.count() == getattr(s, f"{name}_job")(spark, landing).count()
    print("rows", name, rows.count())
"""


def test_results_are_whole_in_a_later_session(spark, sf01, scratch):
    """Sessions whose catalog is gone with them, but which share the checkpoint folder."""
    landing, shared = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    tables = {"care_events": "care_event_id", "billing": "billing_id"}
    rows = {name: spark.read.parquet(os.path.join(sf01, f"{name}.parquet")).withColumn(
        "__slot", F.pmod(F.col(key) / 5000, 2).cast("int")) for name, key in tables.items()}
    for start in (0, 1):
        for i, (name, frame) in enumerate(rows.items()):
            _land(frame.where(F.col("__slot") == start).withColumn("__slot", F.lit(0)), landing, name, 1, 2 * start + i)
        out = subprocess.run([sys.executable, "-c", SESSION, shared, landing], capture_output=True, text=True,
                             cwd=Path(__file__).parents[1], check=False)
        assert out.returncode == 0, out.stderr[-3000:]
    found = dict(line.split()[1:] for line in out.stdout.splitlines() if line.startswith("rows"))
    expected = {"care_events_stream_load": s.CARE_EVENTS_STREAM_LOAD_SQL,
                "stream_facility_hourly_counts": s.STREAM_FACILITY_HOURLY_COUNTS_SQL,
                "first_overdue_alert": s.FIRST_OVERDUE_ALERT_SQL}
    assert {name: int(n) for name, n in found.items()} == {name: len(duck(sf01, sql)[1]) for name, sql in expected.items()}
