"""Keyed aggregates, name lookups, top-k and set operators.

All aggregates are built-in Spark aggregate functions, so Spark combines
partial results on the map side before the shuffle; a key that holds a large
share of the rows costs one pre-aggregated row per input partition.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import strip_space



def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key; a null key is a group of its own."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: str | Sequence[str], col: str, name: str = "total") -> DataFrame:
    """Sum of non-null values per key (null when all are null)."""
    return df.groupBy(*_cols(keys)).agg(F.sum(col).alias(name))


def min_by_key(df: DataFrame, keys: str | Sequence[str], col: str, name: str = "minimum") -> DataFrame:
    return df.groupBy(*_cols(keys)).agg(F.min(col).alias(name))


def max_by_key(df: DataFrame, keys: str | Sequence[str], col: str, name: str = "maximum") -> DataFrame:
    return df.groupBy(*_cols(keys)).agg(F.max(col).alias(name))


def integer_mean_by_key(df: DataFrame, key: str, col: str, name: str = "mean") -> DataFrame:
    """sum / count in integer division truncating toward zero, over non-null values."""
    return df.groupBy(key).agg(
        F.expr(f"sum(`{col}`) div count(`{col}`)").cast("bigint").alias(name)
    )


def amount_summary(df: DataFrame, keys: str | Sequence[str], col: str) -> DataFrame:
    """maximum, total, n and mean of the non-null values of ``col`` per key.

    For a decimal(p, s) column the mean is decimal(p + 4, s + 4), rounded half-up.
    """
    c = F.col(col)
    return df.groupBy(*_cols(keys)).agg(
        F.max(c).alias("maximum"),
        F.sum(c).alias("total"),
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
    )


def count_distinct_values(df: DataFrame, cols: str | Sequence[str], name: str = "n") -> DataFrame:
    """Exact number of distinct value combinations; null is a value of its own."""
    return df.select(*_cols(cols)).distinct().agg(F.count(F.lit(1)).alias(name))


def arg_max(df: DataFrame, measure: str, id_col: str) -> DataFrame:
    """The single row with the largest ``measure``; a tie goes to the larger id."""
    best = F.max(F.struct(F.col(measure), F.col(id_col))).alias("best")
    return df.agg(best).select(F.col(f"best.{id_col}").alias(id_col), F.col(f"best.{measure}").alias(measure)).where(
        F.col(id_col).isNotNull()
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (planned as a bounded top-k per partition)."""
    return df.orderBy(*order).limit(k)


def greatest_name(names: DataFrame, key: str, name_col: str, *, trim: bool = False,
                  out_key: str | None = None, out_name: str = "name") -> DataFrame:
    """Id-to-name dictionary: one row per id with its greatest non-null name.

    Names compare in binary order. With ``trim`` surrounding spaces are removed
    first and names that become empty are ignored.
    """
    value = F.col(name_col)
    if trim:
        value = strip_space(value)
        keep = value.isNotNull() & (value != "")
    else:
        keep = value.isNotNull()
    return (
        names.select(F.col(key).alias(out_key or key), value.alias(out_name))
        .where(keep)
        .groupBy(out_key or key)
        .agg(F.max(out_name).alias(out_name))
    )


def attach_names(df: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """Left join of a one-row-per-id dictionary; ids without a name get null.

    Spark picks the join strategy from the sizes it measures (AQE turns the
    join into a broadcast when the dictionary side turns out small).
    """
    return df.join(names, on=key, how="left")


def attach_names_to_few(few: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """Name lookup for the few rows of a top-k result.

    The small side cuts the dictionary down to its ids before the lookup; Spark
    broadcasts it if it measures it as small. Both uses of the small
    side share its upstream shuffle (Spark reuses the identical exchange), so
    its input is read once.
    """
    wanted = names.join(few.select(key), on=key, how="left_semi")
    return few.join(wanted, on=key, how="left")


def collect_sorted_by_key(df: DataFrame, key: str, col: str, name: str, distinct: bool = False,
                          weight: str | None = None) -> DataFrame:
    """Sorted list of the values of ``col`` per key, repeats kept unless ``distinct``.

    Values are counted per (key, value) first (or their ``weight`` summed), so
    the shuffle carries one row per distinct pair and a key with many rows is
    pre-aggregated on the map side; the list is then rebuilt from the sorted
    (value, count) pairs.
    """
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    pairs = df.where(F.col(col).isNotNull()).groupBy(key, col).agg(amount.alias("_n"))
    if distinct:
        return pairs.groupBy(key).agg(F.sort_array(F.collect_list(col)).alias(name))
    counted = pairs.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(col, "_n"))).alias("_vc"))
    return counted.select(
        key,
        F.flatten(F.transform("_vc", lambda s: F.array_repeat(s[col], s["_n"].cast("int")))).alias(name),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns, matched by name."""
    return functools.reduce(lambda a, b: a.unionByName(b), dfs)


def sql_over_view(df: DataFrame, view: str, query: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as a session view named ``view`` and run a parameterized query."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query, args=args or {})
