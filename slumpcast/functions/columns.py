"""Helpers for referencing columns and avoiding re-evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column, quoting names so dots and other punctuation are literal."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def evaluated_once(value: Column) -> Column:
    """Wrap ``value`` for use in ``withColumn`` so that it is evaluated only once.

    Spark inlines an ordinary expression into each downstream filter on it and pushes that filter
    down to the scan, even past an aggregation. A generator blocks both inlining and pushdown.
    """
    return F.explode(F.array(value))
