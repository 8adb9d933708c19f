"""Parse headerless CSV lines into typed plays, with a rejection reason for each invalid line.

Spark's CSV reader validates the field count only when every column is selected, and it tolerates
stray quotes. Lines are therefore read as text and validated in full before Spark splits them.
All transformations here are row-level, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.errors import DeliveryError
from slumpcast.functions import column, evaluated_once, null_if_token
from slumpcast.panels.baseball import with_game_date
from slumpcast.sources.tables import CSV_DIALECT

LINE = "line_text"
REASON = "reason"

# Play fields parsed as 32-bit integers. All other listed fields are strings.
INTEGER_FIELDS = ("event_number", "fielded_by", "event_type", "hit_value", "inning")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'(?:"[^"]*+")++'
_FIELD = rf'(?>{_QUOTED}|[^",]*+)'
_INTEGER = r"\A-?[0-9]++\z"

# Fast-path patterns for always-valid values: up to nine digits, and an id dated on day 1-28.
_PLAIN_INTEGER = r"[0-9]{0,9}+"
_PLAIN_ID = r"\w{3}[12][0-9]{3}(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])\w*+"


def count_fields(line: Column) -> Column:
    """Count the fields on a line as the number of unquoted commas plus one."""
    return F.regexp_count(F.regexp_replace(line, _QUOTED, ""), F.lit(",")) + 1


def split_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add each line's fields as string columns, converting missing values to null.

    ``reason`` is ``'empty'`` for an empty line and ``'width'`` for one that is malformed or has
    the wrong number of fields. The fields of such lines are null.
    """
    line = F.col(LINE)
    is_well_formed = line.rlike(
        rf"\A{_FIELD}(?:,{_FIELD}){{{len(field_names) - 1}}}+\z"
    )
    schema = ", ".join(f"_{i} string" for i in range(len(field_names)))
    record = F.when(is_well_formed, F.from_csv(line, schema, CSV_DIALECT))

    fields = F.col("_fields")
    return lines.withColumn("_fields", evaluated_once(record)).select(
        *lines.columns,
        F.when(line == "", "empty").when(fields.isNull(), "width").alias(REASON),
        *(
            null_if_token(fields[f"_{i}"]).alias(name)
            for i, name in enumerate(field_names)
        ),
    )


def parse_plays(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add each line's typed fields, date and season. ``reason`` is null for a valid line.

    In addition to the reasons from :func:`split_fields`, it is ``'integer'`` if an integer field
    fails to parse, and otherwise ``'date'`` if the game id has no valid date.
    """
    if "game_id" not in field_names:
        raise DeliveryError(f"the listing has no game_id field: {list(field_names)}")
    int_casts = {
        name: column(name).try_cast("int")
        for name in field_names
        if name in INTEGER_FIELDS
    }
    invalid_int_conditions = (
        column(name).isNotNull() & (value.isNull() | ~column(name).rlike(_INTEGER))
        for name, value in int_casts.items()
    )
    reason = F.coalesce(
        REASON,
        F.when(reduce(operator.or_, invalid_int_conditions, F.lit(False)), "integer"),
        F.when(F.col("game_date").isNull(), "date"),
    )
    return with_game_date(split_fields(lines, field_names)).withColumns(
        {REASON: reason, **int_casts}
    )


def parse_valid_lines(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return the valid lines, replacing the raw text with typed fields, date and season."""
    return (
        parse_plays(lines, field_names)
        .filter(F.col(REASON).isNull())
        .drop(LINE, REASON)
    )


def is_invalid() -> Column:
    """Return a predicate matching non-empty parsed lines that failed validation."""
    return F.col(REASON) != "empty"


def _passes_fast_validation(field_names: Sequence[str]) -> Column:
    """Return a cheap regex check that accepts most valid lines and no invalid ones."""
    patterns = dict.fromkeys(INTEGER_FIELDS, _PLAIN_INTEGER)
    patterns["game_id"] = f'(?:"{_PLAIN_ID}"|{_PLAIN_ID})'
    record_pattern = ",".join(patterns.get(name, _FIELD) for name in field_names)
    return F.col(LINE).rlike(rf"\A{record_pattern}\z")


def find_invalid_lines(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return the non-empty invalid lines, with a ``reason`` column before the raw text.

    Only the few lines that fail fast validation are fully parsed.
    """
    candidates = parse_plays(
        lines.filter(~_passes_fast_validation(field_names)), field_names
    )
    return candidates.filter(is_invalid()).select(
        *lines.drop(LINE).columns, REASON, LINE
    )
