"""Sliding window counts from counts per second.

A five-minute window that slides every second holds each occurrence 300 times.
So Spark's streaming aggregation counts tags per second only, and windows are
built from the seconds that are final. A window's count changes only where a
second enters or leaves it. Between two such places it is the same for a run of
windows, and only runs are shuffled: they are cut at the borders of stretches of
time, dealt by stretch, and become single windows in the task that uses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND_SCHEMA = "second bigint, tag string, n bigint"
#: Windows that start in the same stretch of so many seconds are finished in one task.
STRETCH = 600


def count_seconds(tags: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """(second, tag, n) of a stream of (ts, tag), each second once the watermark has passed it."""
    counted = tags.withWatermark("ts", f"{lateness_seconds} seconds").groupBy(F.window("ts", "1 second"), "tag").agg(
        F.count(F.lit(1)).alias("n"))
    return counted.select(F.unix_seconds("window.start").alias("second"), "tag", "n")


def window_runs(seconds: DataFrame, length: int, after: Column, until: Column) -> DataFrame:
    """(tag, first, last, n): runs of window starts s with after < s <= until whose windows hold the tag ``n`` > 0 times.

    A second counts for the windows that start in the ``length`` seconds up to
    it. One tag's rows are put in order together: at most two for each second.
    """
    steps = F.array(F.struct((F.col("second") - (length - 1)).alias("first"), F.col("n").alias("step")),
                    F.struct((F.col("second") + 1).alias("first"), (-F.col("n")).alias("step")))
    changes = seconds.select("tag", F.inline(steps)).groupBy("tag", "first").agg(F.sum("step").alias("step"))
    in_order = Window.partitionBy("tag").orderBy("first")
    runs = changes.select(
        "tag", F.greatest("first", after + 1).alias("first"), F.least(F.lead("first").over(in_order) - 1, until).alias("last"),
        F.sum("step").over(in_order).alias("n"))
    return runs.where("n > 0 and first <= last")


def single_windows(runs: DataFrame) -> DataFrame:
    """(stretch, start, tag, n): one row for each window of the runs, with all windows of a stretch in one partition.

    The number of partitions is set, since adaptive execution would choose it by the size of the runs, not of the windows.
    """
    parts = max(2 * runs.sparkSession.sparkContext.defaultParallelism, int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    stretches = F.explode(F.sequence(F.floor(F.col("first") / STRETCH), F.floor(F.col("last") / STRETCH)))
    dealt = runs.withColumn("stretch", stretches).repartition(parts, "stretch")
    starts = F.sequence(F.greatest("first", F.col("stretch") * STRETCH), F.least("last", (F.col("stretch") + 1) * STRETCH - 1))
    return dealt.select("stretch", F.explode(starts).alias("start"), "tag", "n")


def window_counts(runs: DataFrame, length: int) -> DataFrame:
    """(window_start, window_end, tag, n) for each window of the runs."""
    return single_windows(runs).select(
        F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + length).alias("window_end"),
        "tag", "n")


def window_ranks(runs: DataFrame, length: int, k: int) -> DataFrame:
    """(window_end, tag, n, rank): the ``k`` commonest tags of each window, ties by tag."""
    order = Window.partitionBy("stretch", "start").orderBy(F.desc("n"), "tag")
    ranked = single_windows(runs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.timestamp_seconds(F.col("start") + length).alias("window_end"), "tag", "n", "rank")
