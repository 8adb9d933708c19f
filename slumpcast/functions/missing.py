"""Helpers for missing values, which are always represented as null, never NaN or a sentinel."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from slumpcast.functions.columns import ColumnOrName, column

# Sentinel strings that represent missing values in text files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "nan")


def null_if_token(text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace exact matches of ``tokens`` with null, leaving other values unchanged."""
    value = column(text)
    return F.when(~value.isin(*tokens), value) if tokens else value


def all_present(columns: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return reduce(
        operator.and_, (column(name).isNotNull() for name in columns), F.lit(True)
    )


def any_missing(columns: Iterable[str]) -> Column:
    """Return true where any of the columns is null."""
    return ~all_present(columns)
