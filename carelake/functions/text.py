"""String expressions: names, category normalisation and payment status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment statuses of a bill, as the billing system writes them.
PAYMENT_STATUSES = ("Paid", "Pending", "Overdue")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def normalized(c: Column | str) -> Column:
    """Trim white space (spaces, tabs, line breaks) and lower-case; NULL stays NULL."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def status_key(c: Column | str) -> Column:
    """A payment status compared after trimming and lower-casing."""
    return normalized(c)
