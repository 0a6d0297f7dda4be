"""Recoding values through a small literal mapping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the weather reading kinds; any other kind is 'other'.
READING_KIND_LABELS = {
    "TMAX": "maximum temperature",
    "TMIN": "minimum temperature",
    "PRCP": "precipitation",
}


def mapping_literal(mapping: Mapping[str, str]) -> Column:
    """A map column built from a Python mapping (exact, case-sensitive keys)."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def recode(col: Column, mapping: Mapping[str, str], default: str) -> tuple[Column, Column]:
    """(label, known): the mapped value or ``default``, and whether the key is mapped."""
    m = mapping_literal(mapping)
    known = F.coalesce(F.map_contains_key(m, col), F.lit(False))
    label = F.coalesce(F.try_element_at(m, col), F.lit(default))
    return label, known
