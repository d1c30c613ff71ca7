"""Address-list expressions for stored ';'-joined cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailgraph.functions.text import strip_ws


def address_items(col: Column) -> Column:
    """Split a ';'-joined cell into trimmed, non-empty addresses, case kept.

    A null or empty cell gives an empty array, never a phantom address.
    """
    parts = F.split(F.coalesce(col, F.lit("")), ";")
    trimmed = F.transform(parts, lambda a: strip_ws(a))
    return F.filter(trimmed, lambda a: a != F.lit(""))


def normalized_address_array(col: Column) -> Column:
    """Lower-cased, distinct addresses sorted by code point."""
    lowered = F.transform(address_items(col), lambda a: F.lower(a))
    return F.array_sort(F.array_distinct(lowered))
