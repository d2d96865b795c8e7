"""The operator's facilities beside the public provider directory, by state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.census import current_rows
from carelake.session import DEFAULT_AS_OF
from carelake.sources.provider import provider_records
from carelake.sources.tables import read_tables


def _number(text: str) -> Column:
    """The value of a text of digits, with or without a fraction; NULL for any other."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), trimmed).cast("double")


def market_benchmark(facilities: DataFrame, residents: DataFrame, pages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Own beds, residents and occupancy per state of a facility, with the number,
    occupancy and mean rating of the directory's providers there.

    Facilities without beds count for nothing; providers without both a positive number of
    beds and a number of residents are left out of the occupancy.
    """
    current = current_rows(residents, as_of).select("facility_id", "resident_id").distinct()
    housed = current.groupBy("facility_id").agg(F.count(F.lit(1)).alias("current"))
    open_beds = F.col("beds_total") > 0
    own = facilities.join(housed, "facility_id", "left").groupBy("state").agg(
        F.coalesce(F.sum(F.when(open_beds, F.col("beds_total"))), F.lit(0)).alias("own_beds"),
        F.coalesce(F.sum(F.when(open_beds, F.col("current"))), F.lit(0)).alias("own_residents"),
    )
    fields = ["state", "certified_beds", "average_residents_per_day", "overall_rating"]
    providers = provider_records(pages, keys=fields).select("state", *[_number(f).alias(f) for f in fields[1:]])
    usable = (F.col("certified_beds") > 0) & F.col("average_residents_per_day").isNotNull()
    market = providers.groupBy("state").agg(
        F.count(F.lit(1)).alias("providers"),
        (F.sum(F.when(usable, F.col("average_residents_per_day"))) / F.sum(F.when(usable, F.col("certified_beds")))).alias(
            "provider_occupancy"),
        F.avg("overall_rating").alias("provider_rating"),
    )
    return own.join(market, "state", "left").select(
        "state", "own_beds", "own_residents",
        F.when(F.col("own_beds") > 0, F.col("own_residents") / F.col("own_beds")).alias("own_occupancy"),
        F.coalesce("providers", F.lit(0)).cast("long").alias("providers"), "provider_occupancy", "provider_rating",
    )


def market_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, "facilities", "residents", "provider_pages")
    return market_benchmark(t["facilities"], t["residents"], t["provider_pages"])
