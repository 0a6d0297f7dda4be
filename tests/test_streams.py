"""Window streams over several micro-batches equal the batch answer."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.plans.streams import COUNT_SCHEMA, finish_trending, read_sink
from quarry.streaming.messages import (
    MESSAGE_SCHEMA,
    flush_open_windows,
    last_closed_window_end,
    message_table,
    rank_windows,
    run_trending,
    run_window_counts,
)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _messages(spark, folder):
    # Made-up posts; the third file holds a post 50 minutes late, within the allowance.
    t0 = dt.datetime(2025, 3, 1, 12, 0, 0)

    def post(i, sec, text, late=0):
        at = t0 + dt.timedelta(seconds=sec)
        return (i, "@u", at, at + dt.timedelta(seconds=late), "en", text)

    _land(spark, folder, [post(1, 0, "#a #b"), post(2, 10, "#a x"), post(3, 250, "#A #a!")])
    _land(spark, folder, [post(4, 4000, "#a"), post(5, 4100, "#b #b")])
    _land(spark, folder, [post(6, 1200, "#a late", late=3000), post(7, 9000, "#c")])


def test_window_counts_over_several_batches(spark, scratch):
    source = os.path.join(scratch, "landing")
    _messages(spark, source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    query = run_window_counts(spark, source, out, ckpt, files_per_trigger=1)
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
    closed = read_sink(spark, out, COUNT_SCHEMA)
    assert closed.count() > 0
    streamed = closed.unionByName(flush_open_windows(message_table(spark, source), last_closed_window_end(closed)))
    expected = flush_open_windows(message_table(spark, source), None)
    got = sorted(tuple(r) for r in streamed.collect())
    assert got == sorted(tuple(r) for r in expected.collect())
    assert len(got) == len(set((r[0], r[2]) for r in got))


def test_trending_over_several_batches(spark, scratch):
    source = os.path.join(scratch, "landing")
    _messages(spark, source)
    out, ckpt = os.path.join(scratch, "ranks"), os.path.join(scratch, "ckpt")
    run_trending(spark, source, out, ckpt, trigger=None, files_per_trigger=1, k=1)
    got = sorted(tuple(r) for r in finish_trending(spark, source, out, k=1).collect())
    expected = rank_windows(flush_open_windows(message_table(spark, source), None), 1)
    assert got == sorted(tuple(r) for r in expected.collect())
    assert all(r[3] == 1 for r in got)
