"""Column expressions for words, sliding windows and spans, plus row-level join keys."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import column

# Character classes match much faster when they list each character instead of using ranges.
WHITESPACE = r"[\x20\x09\x0A\x0B\x0C\x0D]+"
NON_ALPHANUMERIC = (
    "[" + "".join(rf"\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
)

ROW_KEY = ["id_hash", "content_hash"]


def row_key(*content_cols: str) -> list[Column]:
    """Build a null-safe join key from a hash of ``doc_id`` and a hash of ``content_cols``."""

    def hash_columns(*names: str) -> Column:
        return F.xxhash64(*(part for name in names for part in (name, F.isnull(name))))

    return [
        hash_columns("doc_id").alias("id_hash"),
        hash_columns(*content_cols).alias("content_hash"),
    ]


def to_keyed_rows(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Select ``ROW_KEY`` and nest all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(
        *row_key(*content_cols), F.struct(*map(column, docs.columns)).alias("row")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text_col, F.lit(""))


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast the text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text_col).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separator_pattern: str) -> Column:
    """Split text on a regex and drop empty tokens."""
    return F.array_remove(F.split(text, separator_pattern), "")


def reduce_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` array elements to a single value.

    Each pass combines two windows into one up to twice as wide. The two may overlap, which is safe
    for a hash or a minimum. Calling ``slice`` per element would copy the whole array each time.
    """

    def widen_windows(array: Column, step: int) -> Column:
        shifted = F.slice(array, step + 1, F.size(array))
        return F.transform(shifted, lambda value, i: combine(array[i], value))

    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = let(values, lambda array, step=step: widen_windows(array, step))
        current_width += step
    return values


def find_span_gaps(starts: Column, ends: Column, size: Column) -> Column:
    """Return the intervals of ``0..size`` not covered by any span, as ``start``/``end`` structs.

    Spans may overlap or nest. Once starts and ends are sorted independently, any gap runs from
    the n-th end to the (n+1)-th start.
    """
    gap_starts = F.concat(F.array(F.lit(0).cast("long")), F.sort_array(ends))
    gap_ends = F.concat(F.sort_array(starts), F.array(size.cast("long")))
    gaps = F.zip_with(
        gap_starts, gap_ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap["end"] > gap["start"])


def merge_spans(starts: Column, ends: Column, size: Column) -> Column:
    """Merge overlapping or adjacent spans within ``0..size`` and return them sorted."""
    gaps = find_span_gaps(starts, ends, size)
    return let(gaps, lambda gap: find_span_gaps(gap["start"], gap["end"], size))


def merge_spans_by_row(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Group ``start``/``end`` rows by ``ROW_KEY`` and merge them into a ``spans`` array."""
    distinct_spans = F.collect_set(F.struct("start", "end")).alias("spans")
    starts = F.col("spans.start")
    ends = F.col("spans.end")
    grouped = spans.groupBy(*ROW_KEY).agg(distinct_spans, *aggregates)
    return grouped.withColumn("spans", merge_spans(starts, ends, F.array_max(ends)))


def sum_span_lengths(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
