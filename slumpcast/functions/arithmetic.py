"""Arithmetic expressions that return null when the result is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slumpcast.functions.columns import ColumnOrName, column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(column(numerator), column(denominator))


def absolute_error(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the absolute error, or null if either input is null."""
    return F.abs(column(predicted) - column(actual))
