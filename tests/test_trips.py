"""Unusual fares and overlapping trips over small, made-up ledgers."""

import datetime as dt
from decimal import Decimal

from quarry.plans.trips import OVERLAPPING_TRIPS_SQL, fares_above_limit, overlapping_trips, trips_at_once
from tests.compare import assert_same_bag, duck_over, duck_rows, spark_rows
from tests.conftest import data_dir


def test_limits_come_from_the_quarters_of_an_agency(spark):
    fares = [(i, "A", Decimal(f)) for i, f in enumerate([1, 2, 3, 4, 100])] + [(10, "B", Decimal(5)), (11, None, Decimal(7)), (12, "A", Decimal(-900))]
    fares += [(20 + i, "C", Decimal(f)) for i, f in enumerate([2, 2, 4, 4, 7])]  # the limit itself, 4 + 1.5 * 2, isn't above it
    ledger = spark.createDataFrame(fares, "trip_id bigint, parent_agency string, fare decimal(18,2)")
    assert [tuple(r) for r in fares_above_limit(ledger).collect()] == [(4, "A", Decimal(100), Decimal(3), Decimal(7))]


def test_each_pair_of_trips_once(spark):
    def day(n):
        return dt.date(2025, 3, 1) + dt.timedelta(days=n)

    trips = [("1", "Ana", 0, 4), ("2", "Ana", 4, 8), ("3", "Ana", 9, 9), ("4", "Ana", 0, 60), ("5", "Bia", 0, 60), ("6", "(withheld)", 0, 9),
             ("7", "(withheld)", 0, 9), ("8", " ", 0, 9), ("9", " ", 0, 9), ("10", None, 0, 9), ("11", "Ana", 5, 4), ("12", "ana", 0, 9)]
    ledger = spark.createDataFrame([(t, n, day(a), day(b)) for t, n, a, b in trips],
                                   "trip_id string, traveler_name string, start_date date, end_date date")
    assert sorted(map(tuple, trips_at_once(ledger).collect())) == [
        ("Ana", "1", "2", day(4), day(4), 1), ("Ana", "1", "4", day(0), day(4), 5), ("Ana", "2", "4", day(4), day(8), 5),
        ("Ana", "3", "4", day(9), day(9), 1)]


def test_overlaps_of_a_larger_ledger(spark):
    got = spark_rows(overlapping_trips(spark, data_dir("sf0.1")))
    assert got
    assert_same_bag(got, duck_rows(duck_over(data_dir("sf0.1")), OVERLAPPING_TRIPS_SQL)[1])
