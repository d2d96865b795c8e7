"""Session-level helpers: reporting date, shared work folders and lineage cuts."""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# The reporting date of the recorded reports; every job takes ``as_of`` explicitly.
DEFAULT_AS_OF = _dt.date(2026, 4, 1)

# First day of the operational history held in the extracts.
DEFAULT_HISTORY_START = _dt.date(2023, 4, 1)


def as_date(value: _dt.date | str | None) -> _dt.date:
    """Normalise a date parameter given as a date, ISO string or None (today)."""
    if value is None:
        return _dt.date.today()
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster names that folder; it must be a shared file system visible to
    every executor. A session that names none gets a folder under its warehouse,
    which is only right where the warehouse is shared or Spark runs on one machine.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a job overwrites a table it also reads, and between iterations
    of iterative jobs. The checkpoint survives the loss of executors, unlike
    a local checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder.

    Jobs that need somewhere to write (exports, stream progress) and were not
    given a path use one of these; the name is never reused, so a run never
    touches another run's files.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, *names: str) -> str:
    """A folder for ``names`` that is the same in every session with the same shared folder.

    Streams keep their progress there, so that a restart resumes, and exports
    replace those of the run before.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return "/".join([base.rstrip("/"), *(re.sub(r"[^A-Za-z0-9._-]+", "_", n) for n in names)])
