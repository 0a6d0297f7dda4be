"""Row positions in a total order, without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition. Here the rows are range-partitioned by the sort instead: Spark
samples the sort keys, so a key that holds a third of the rows is still spread
over many partitions. Each partition then knows its rows' local index; the
offsets of the partitions come from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

_PART = "_q_part"
_MID = "_q_mid"


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         total: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Rows that tie on ``order`` get consecutive positions in an unspecified
    order. With ``total`` the row count is added as another column.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    # The positions are read twice (partition sizes, then rows); a reliable
    # checkpoint pins one evaluation of the sort.
    ordered = reliable_checkpoint(ordered)
    sizes = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_q_size"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("_q_size").over(earlier), F.lit(0)).alias("_q_offset"),
        F.sum("_q_size").over(every).alias("_q_total"),
    )
    # One row per partition: a bounded broadcast.
    joined = ordered.join(F.broadcast(offsets), on=_PART)
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    extra = [(F.col("_q_offset") + local + 1).alias(name)]
    if total:
        extra.append(F.col("_q_total").alias(total))
    return joined.select(*[F.col(c) for c in df.columns], *extra)


def with_group_position(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                        name: str = "number") -> DataFrame:
    """Add ``name``: the 1-based row number within each group under ``order``.

    The group keys must be non-null. A group may be arbitrarily large: its rows
    are split over partitions by the global sort, and the join with the
    per-group start positions is split further by adaptive skew handling.
    """
    positioned = with_global_position(df, [*(F.col(g) for g in group), *order], name="_q_pos")
    starts = positioned.groupBy(*group).agg(F.min("_q_pos").alias("_q_start"))
    return positioned.join(starts, on=list(group)).select(
        *[F.col(c) for c in df.columns], (F.col("_q_pos") - F.col("_q_start") + 1).alias(name)
    )
