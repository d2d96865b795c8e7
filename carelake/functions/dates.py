"""Date and stay-length expressions.

Three notions of a day difference appear in the reports:

* calendar days (``los_days``): the number of date boundaries crossed, time of
  day ignored; this is the length of stay of the main reports;
* elapsed microseconds (``stay_micros``), which reports divide into fractional days;
* floored elapsed days (``elapsed_days``).

An open stay (NULL discharge) is closed at the reporting date ``as_of``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.session import as_date

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: _dt.date | str | None) -> Column:
    """A date literal; ``None`` means today."""
    return F.lit(as_date(value).isoformat()).cast("date")


def midnight_lit(value: _dt.date | str | None) -> Column:
    """Midnight of a date as a zone-less timestamp."""
    return date_lit(value).cast("timestamp_ntz")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (dates or timestamps) as bigint."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("long")


def los_days(admission: Column | str, discharge: Column | str, as_of) -> Column:
    """Length of stay in calendar days; an open stay ends at ``as_of``.

    Negative when the discharge precedes the admission.
    """
    end = F.coalesce(_col(discharge).cast("date"), date_lit(as_of))
    return day_diff(end, admission)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (timestamps)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def stay_micros(admission: Column | str, discharge: Column | str, as_of) -> Column:
    """Elapsed stay in microseconds, for exact sums of fractional stays."""
    end = F.coalesce(_col(discharge), midnight_lit(as_of))
    return micros_between(admission, end)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days, floored."""
    return F.floor(micros_between(start, end) / F.lit(float(MICROS_PER_DAY))).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def month_start_keep_time(ts: Column | str) -> Column:
    """Move a timestamp to day 1 of its month, keeping its time of day."""
    c = _col(ts)
    return F.timestamp_add("DAY", F.lit(1) - F.dayofmonth(c), c)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")
