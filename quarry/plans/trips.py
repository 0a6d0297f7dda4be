"""Trips of the expense ledger that deserve a second look: fares far above the usual, and travellers in two places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import strip_space
from quarry.plans.ledger import EXPENSE_LEDGER_SQL, trip_ledger
from quarry.session import read_table

#: Trips are matched by the weeks they touch.
MATCH_DAYS = 7


def fare_limits(trips: DataFrame) -> DataFrame:
    """(parent_agency, median_fare, upper_limit): the third quarter's fare plus one and a half times the middle spread.

    Trips are counted by fare first, so an agency costs one row for each fare it paid.
    """
    counts = trips.groupBy("parent_agency", "fare").agg(F.count(F.lit(1)).alias("n"))
    agency = Window.partitionBy("parent_agency")
    ranked = counts.select("parent_agency", "fare", F.sum("n").over(agency.orderBy("fare")).alias("upto"), F.sum("n").over(agency).alias("all"))

    def fare_at(percent: int) -> Column:
        """The smallest fare that so many percent of the trips don't exceed."""
        return F.min(F.when(100 * F.col("upto") >= percent * F.col("all"), F.col("fare")))

    quarters = ranked.groupBy("parent_agency").agg(fare_at(25).alias("low"), fare_at(50).alias("median_fare"), fare_at(75).alias("high"))
    limit = F.col("high") + (F.col("high") - F.col("low")) * F.lit("1.5").cast("decimal(2,1)")
    return quarters.select("parent_agency", "median_fare", limit.cast("decimal(20,3)").alias("upper_limit"))


def fares_above_limit(ledger: DataFrame) -> DataFrame:
    """(trip_id, parent_agency, fare, median_fare, upper_limit) of trips above their agency's limit; fares of 0 or less don't count."""
    trips = ledger.where("fare > 0").select("trip_id", "parent_agency", "fare")
    limits = fare_limits(trips).withColumnRenamed("parent_agency", "_agency")
    return trips.join(limits, F.col("parent_agency").eqNullSafe(F.col("_agency"))).where("fare > upper_limit").select(
        "trip_id", "parent_agency", "fare", "median_fare", "upper_limit")


def trips_at_once(ledger: DataFrame) -> DataFrame:
    """(traveler_name, trip_a, trip_b, shared_from, shared_to, shared_days): two trips of one traveller that share a day.

    Each trip is sent to the weeks it touches and meets only the traveller's
    other trips there; a pair is reported by the week in which its shared days begin.
    """
    named = (strip_space(F.col("traveler_name")) != "") & (F.col("traveler_name") != "(withheld)")
    week = [F.floor(F.unix_date(c) / MATCH_DAYS) for c in ("start_date", "end_date")]
    trips = ledger.where(named & (F.col("end_date") >= F.col("start_date"))).select(
        "traveler_name", "trip_id", "start_date", "end_date", F.explode(F.sequence(*week)).alias("week"))
    a, b = trips.alias("a"), trips.alias("b")
    first, last = F.greatest("a.start_date", "b.start_date"), F.least("a.end_date", "b.end_date")
    same = (F.col("a.traveler_name") == F.col("b.traveler_name")) & (F.col("a.week") == F.col("b.week"))
    pairs = a.join(b, same & (F.col("a.trip_id") < F.col("b.trip_id")) & (first <= last))
    return pairs.where(F.col("a.week") == F.floor(F.unix_date(first) / MATCH_DAYS)).select(
        F.col("a.traveler_name"), F.col("a.trip_id").alias("trip_a"), F.col("b.trip_id").alias("trip_b"),
        first.alias("shared_from"), last.alias("shared_to"), (F.datediff(last, first) + 1).alias("shared_days"))


def unusual_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that cost far more than their agency usually pays."""
    return fares_above_limit(trip_ledger(read_table(spark, data_dir, "travel_expenses")))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travellers who are on record for two trips at the same time."""
    return trips_at_once(trip_ledger(read_table(spark, data_dir, "travel_expenses")))


UNUSUAL_FARES_SQL = f"""
WITH t AS (SELECT * FROM ({EXPENSE_LEDGER_SQL}) WHERE fare > 0),
q AS (SELECT parent_agency, quantile_disc(fare, 0.25) AS l, quantile_disc(fare, 0.5) AS m, quantile_disc(fare, 0.75) AS h FROM t GROUP BY parent_agency),
u AS (SELECT parent_agency, m, CAST(h + 1.5 * (h - l) AS DECIMAL(20,3)) AS upper_limit FROM q)
SELECT trip_id, t.parent_agency, fare, m AS median_fare, upper_limit
FROM t JOIN u ON t.parent_agency IS NOT DISTINCT FROM u.parent_agency WHERE fare > upper_limit
"""
OVERLAPPING_TRIPS_SQL = f"""
WITH t AS (SELECT * FROM ({EXPENSE_LEDGER_SQL}) WHERE end_date >= start_date AND trim(traveler_name) <> '' AND traveler_name <> '(withheld)')
SELECT a.traveler_name, a.trip_id AS trip_a, b.trip_id AS trip_b, greatest(a.start_date, b.start_date) AS shared_from,
       least(a.end_date, b.end_date) AS shared_to,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS shared_days
FROM t a JOIN t b ON a.traveler_name = b.traveler_name AND a.trip_id < b.trip_id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""
