"""Merges of deliveries into the stored ratings."""

import datetime as dt
import os

from quarry.plans.current_ratings import SCHEMA, RatingStore


def test_deliveries_in_any_order_and_twice(spark, scratch):
    def at(day):
        return dt.datetime(2025, 1, day)

    january = [(1, 1, 3.0, at(1)), (1, 1, 5.0, at(2)), (1, 1, 4.0, at(2)), (1, 2, None, at(3)), (2, 1, 1.0, at(4))]
    february = [(1, 1, None, at(30)), (2, 1, 2.0, at(29)), (3, 9, 2.0, at(28))]
    want = sorted([(1, 1, 5.0, at(2)), (2, 1, 2.0, at(29)), (3, 9, 2.0, at(28))])
    for i, order in enumerate([[january, february], [february, january], [january, february, january, february], [january + february]]):
        store = RatingStore(spark, f"{scratch}/{i}")
        assert store.read().count() == 0
        for delivery in order:
            store.merge(spark.createDataFrame(delivery, SCHEMA))
        assert sorted(map(tuple, store.read().collect())) == want


def test_a_merge_that_died_leaves_the_table_as_it_was(spark, scratch):
    store = RatingStore(spark, scratch)
    store.merge(spark.createDataFrame([(1, 1, 3.0, dt.datetime(2025, 1, 1))], SCHEMA))
    os.makedirs(f"{scratch}/version=2")  # as left by a merge that never finished
    assert store.read().count() == 1
    store.merge(spark.createDataFrame([(1, 2, 3.0, dt.datetime(2025, 1, 1))], SCHEMA))
    assert store.read().count() == 2
    assert not os.listdir(f"{scratch}/version=2")
