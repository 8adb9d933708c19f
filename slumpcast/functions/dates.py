"""Date expressions that are independent of the session time zone.

Dates are parsed arithmetically, which is many times faster than a format pattern and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slumpcast.functions.columns import ColumnOrName, column


def date_digits(identifier: ColumnOrName, start: int = 4) -> Column:
    """Extract eight characters of an id as an integer, beginning at ``start`` (1-based).

    The result is null or negative unless all eight are ASCII digits.
    """
    # Pad both ends with a digit so the cast rejects signs and spaces and short input is detectable.
    padded = F.concat(
        F.lit("1"), column(identifier).substr(start, 8), F.lit("0")
    ).try_cast("int")
    return ((padded - 1_000_000_000) / 10).cast("int")


def date_from_digits(digits: ColumnOrName) -> Column:
    """Convert a ``yyyyMMdd`` integer to a date, or null if the date is invalid."""
    number = column(digits)
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    # Unlike a direct make_date, this cannot raise: an invalid day rolls over into another month.
    date = F.date_add(F.make_date(year, F.pmod(month - 1, 12) + 1, F.lit(1)), day - 1)
    return F.when((year > 0) & (F.month(date) == month), date)


def date_from_id(identifier: ColumnOrName, start: int = 4) -> Column:
    """Parse the ``yyyyMMdd`` date in an id; null unless eight ASCII digits form a valid date."""
    return date_from_digits(date_digits(identifier, start))


def period_of(date: ColumnOrName) -> Column:
    """Return the calendar year of a date."""
    return F.year(column(date))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(column(date), "week")
