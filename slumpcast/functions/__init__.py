"""Column expressions that use only Spark built-in functions and run in the JVM."""

from slumpcast.functions.arithmetic import absolute_error, ratio
from slumpcast.functions.codes import flag_above, flag_equals, flag_where, map_codes
from slumpcast.functions.columns import ColumnOrName, column, evaluated_once
from slumpcast.functions.dates import (
    date_digits,
    date_from_digits,
    date_from_id,
    period_of,
    week_start,
)
from slumpcast.functions.missing import (
    MISSING_TOKENS,
    all_present,
    any_missing,
    null_if_token,
)

__all__ = [
    "MISSING_TOKENS",
    "ColumnOrName",
    "absolute_error",
    "all_present",
    "any_missing",
    "column",
    "date_digits",
    "date_from_digits",
    "date_from_id",
    "evaluated_once",
    "flag_above",
    "flag_equals",
    "flag_where",
    "map_codes",
    "null_if_token",
    "period_of",
    "ratio",
    "week_start",
]
