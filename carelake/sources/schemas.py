"""Declared schemas of the operator's extracts.

Ids, counts and money are ``bigint``; every stored date is a zone-less
microsecond timestamp (``timestamp_ntz``). All fields are nullable: the
extracts declare no constraints.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FACILITIES = _schema(
    ("facility_id", _L), ("facility_name", _S), ("city", _S), ("state", _S),
    ("beds_total", _L), ("facility_type", _S),
)

RESIDENTS = _schema(
    ("resident_id", _L), ("facility_id", _L), ("first_name", _S), ("last_name", _S),
    ("age", _L), ("gender", _S), ("admission_date", _TS), ("discharge_date", _TS),
    ("care_level", _S), ("monthly_rate", _L),
)

STAFF = _schema(
    ("staff_id", _L), ("facility_id", _L), ("first_name", _S), ("last_name", _S),
    ("role", _S), ("hire_date", _TS),
)

ADMISSIONS = _schema(
    ("admission_id", _L), ("resident_id", _L), ("facility_id", _L),
    ("admission_date", _TS), ("admission_type", _S), ("primary_reason", _S),
)

CARE_EVENTS = _schema(
    ("care_event_id", _L), ("resident_id", _L), ("facility_id", _L), ("event_date", _TS),
    ("event_type", _S), ("staff_id", _L), ("duration_minutes", _L), ("notes", _S),
)

BILLING = _schema(
    ("billing_id", _L), ("resident_id", _L), ("facility_id", _L), ("billing_month", _TS),
    ("base_charge", _L), ("additional_services", _L), ("total_charge", _L),
    ("payment_status", _S), ("payment_date", _TS),
)

# One fetched page of the provider directory: the request and its JSON body.
PROVIDER_PAGES = _schema(
    ("page_offset", _L), ("page_size", _L), ("fetched_at", _TS), ("body", _S),
)

# Keys of a provider-directory record, in the order the service returns them.
# Every value arrives as a JSON string (or null) and is kept as a string.
PROVIDER_RECORD_FIELDS = (
    "provider_id", "provider_name", "city", "state", "zip_code", "certified_beds",
    "average_residents_per_day", "ownership_type", "overall_rating", "staffing_rating",
    "last_inspection_date", "abuse_icon", "footnote", "legacy_code",
)

PROVIDER_RECORD = _schema(*((name, _S) for name in PROVIDER_RECORD_FIELDS))

# The six operational tables, in load order.
OPERATIONAL = {
    "facilities": FACILITIES,
    "residents": RESIDENTS,
    "staff": STAFF,
    "admissions": ADMISSIONS,
    "care_events": CARE_EVENTS,
    "billing": BILLING,
}

ALL_TABLES = {**OPERATIONAL, "provider_pages": PROVIDER_PAGES}
