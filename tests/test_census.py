from pyspark.sql import functions as F

from carelake.plans import census
from carelake.sources.tables import read_tables
from tests.helpers import rows_of


def test_late_start_gives_the_same_days(spark, sf01):
    t = read_tables(spark, sf01, "residents", "facilities")
    whole = census.daily_census(t["residents"], t["facilities"]).where(F.col("census_date") >= "2025-06-01")
    late = census.daily_census(t["residents"], t["facilities"], start="2025-06-01")
    assert sorted(rows_of(whole), key=repr) == sorted(rows_of(late), key=repr)
