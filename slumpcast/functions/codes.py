"""Expressions for 0/1 indicator flags and code-to-label lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from slumpcast.functions.columns import ColumnOrName, column


def flag_where(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def flag_above(value: ColumnOrName, threshold: float) -> Column:
    """Return 1 if ``value`` exceeds ``threshold``, else 0. NaN, which Spark sorts last, gives 0."""
    value_col = column(value)
    return flag_where((value_col > threshold) & ~F.isnan(value_col))


def flag_equals(value: ColumnOrName, expected: str | int) -> Column:
    """Return 1 if ``value`` equals ``expected``, else 0."""
    return flag_where(column(value) == expected)


def map_codes(
    code: ColumnOrName, mapping: Mapping, data_type: str = "string"
) -> Column:
    """Look up each code in a small mapping, returning null for null or unmapped codes."""
    if not mapping:
        return F.lit(None).cast(data_type)
    lookup = F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))
    return F.try_element_at(lookup, column(code)).cast(data_type)
