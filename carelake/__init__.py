"""carelake: senior-living operations analytics as Spark DataFrame jobs.

The library loads the operator's raw extracts (facilities, residents, staff,
admissions, care events, billing, and a paged provider directory), checks
their quality, publishes cleaned silver and gold tables, and answers
questions about length of stay, care load, care complexity, staffing,
occupancy and revenue.

Every job is a plain function from DataFrames to a DataFrame, built only from
Spark's own relational operators, so Catalyst prunes columns, pushes filters
into the Parquet scan and chooses join strategies. Ordered windows that
would otherwise run in a single task are computed with bucketed scans
(``carelake.operators.ordered``) so that a hot resident or a global ordering
never lands whole in one task.
"""

from carelake.session import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
