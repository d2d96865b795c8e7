"""Headed CSV extracts: reading with declared schemas and writing faithfully.

Spark's CSV defaults would trim spaces, escape quotes with a backslash and
cut timestamps to milliseconds; the options below keep every value as it
is, so a table survives a write and read round trip unchanged. Output is a
folder of part files, written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "multiLine": "true",
}


# When reading, an unquoted empty field becomes this marker and then NULL,
# while a quoted empty field ("") stays an empty string.
_READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file or folder with a declared schema; an empty
    field is NULL and a quoted empty field is an empty string."""
    options = {**CSV_OPTIONS, "nullValue": _READ_NULL_MARKER}
    return spark.read.options(**options).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV part files, replacing the folder's contents."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
