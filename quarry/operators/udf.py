"""Entry points for a caller's own Python logic.

These are the only operators that run Python per value. All of them move data
as Arrow batches: a scalar function receives pandas Series, a row expansion
receives an iterator of pandas frames per partition, and a grouped fold
receives one pandas frame per key. Prefer built-in functions where they can
express the logic; these keep the rest vectorized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_scalar_udf(df: DataFrame, fn: Callable[..., pd.Series], return_type: str,
                     cols: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = ``fn(*series)`` computed on Arrow batches of ``cols``.

    ``fn`` takes one pandas Series per column and returns a Series of the
    same length; ``return_type`` is required (a DDL type string).
    """
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def expand_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row: ``fn`` maps each pandas batch of
    a partition to a frame with ``schema``; rows never leave their partition."""

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(per_partition, schema)


def aggregate_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: str) -> DataFrame:
    """Fold all rows of each key with ``fn`` (a pandas frame in, a frame out).

    Each group is handed to Python whole, so a group must fit in one task's
    memory; use built-in aggregates (which combine partial results) for keys
    that can hold a large share of the rows.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)
