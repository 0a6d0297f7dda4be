"""Per-row array facts, computed with higher-order functions inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def head(arr: Column) -> Column:
    """First element, null for an empty array."""
    return F.get(arr, 0)


def tail(arr: Column) -> Column:
    """The array without its first element (empty stays empty)."""
    return F.slice(arr, 2, F.size(arr))


def distinct_sorted(arr: Column) -> Column:
    return F.sort_array(F.array_distinct(arr))


def array_sum(arr: Column) -> Column:
    """Fold of the elements with +, as bigint (0 for an empty array)."""
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def reversed_strings(arr: Column) -> Column:
    """Each string element reversed."""
    return F.transform(arr, lambda s: F.reverse(s))


def without(arr: Column, value: str) -> Column:
    """The elements other than ``value``; null elements stay."""
    return F.filter(arr, lambda x: x.isNull() | (x != value))


def appended(arr: Column, value: str) -> Column:
    """The array with ``value`` after its last element (null stays null)."""
    return F.array_append(arr, F.lit(value))


def total_length(arr: Column) -> Column:
    """The number of characters of all elements together; null elements have none."""
    return F.aggregate(arr, F.lit(0), lambda total, x: total + F.coalesce(F.char_length(x), F.lit(0)))


def other_of_pair(a: Column, b: Column, item: Column) -> Column:
    """The member of the pair (a, b) that is not ``item``."""
    return F.when(a == item, b).otherwise(a)
