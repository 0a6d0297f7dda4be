"""Train/test splits: contiguous folds, per-user hold-outs and hash halves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.positions import with_global_position, with_group_position


def kfold_split(df: DataFrame, order: Sequence[Column], k: int = 5, name: str = "fold") -> DataFrame:
    """Assign rows to ``k`` contiguous folds of the total order ``order``.

    fold = floor((position - 1) * k / n) + 1, so fold sizes differ by at most one.
    """
    positioned = with_global_position(df, order, name="_q_p", total="_q_n")
    fold = (F.floor((F.col("_q_p") - 1) * k / F.col("_q_n")) + 1).cast("int")
    return positioned.select(*[F.col(c) for c in df.columns], fold.alias(name))


def per_group_holdout(df: DataFrame, group: str, order: Sequence[Column], start: int = 1,
                      stop: int = 10, max_test: int = 0, name: str = "is_test") -> DataFrame:
    """Mark rows numbered ``start``..``stop`` within each group as test rows.

    With ``max_test > 0`` only the first ``max_test`` candidates in
    (group, number) order stay test rows.
    """
    numbered = with_group_position(df, [group], order, name="_q_num")
    candidate = F.col("_q_num").between(start, stop)
    if max_test <= 0:
        return numbered.select(*[F.col(c) for c in df.columns], candidate.alias(name))
    ranked = with_global_position(
        numbered.where(candidate).select(group, "_q_num"), [F.col(group), F.col("_q_num")], name="_q_c"
    ).where(F.col("_q_c") <= max_test).select(group, "_q_num", F.lit(True).alias("_q_keep"))
    return numbered.join(ranked, on=[group, "_q_num"], how="left").select(
        *[F.col(c) for c in df.columns], F.coalesce(F.col("_q_keep"), F.lit(False)).alias(name)
    )


def hash_half(key: Column) -> Column:
    """True for about half of the keys: the first byte of md5(key text) is below 128.

    Depends only on the key, never on partitioning or the run.
    """
    return F.substring(F.md5(key.cast("string")), 1, 1) < F.lit("8")


def random_split_column(df: DataFrame, weights: Sequence[float], seed: int, name: str = "split") -> DataFrame:
    """Tag rows with the index of a seeded random part (per-row, partition dependent)."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    r = F.rand(seed)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(r < bounds[i], F.lit(i)).otherwise(expr)
    return df.withColumn(name, expr)
