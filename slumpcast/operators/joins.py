"""Lookups, left joins that preserve the row count, and merges by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.errors import FanOutError
from slumpcast.functions import column, map_codes
from slumpcast.operators.shape import move_columns_to_front, project, union_by_name
from slumpcast.operators.skew import fits_broadcast, skew_join, bloom_filter_join
from slumpcast.workspace import materialize

MAX_INLINE_ENTRIES = 128
MAX_KEYS_IN_ERROR = 10


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest full row per key according to ``order_by``, preserving its nulls.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [column(name) for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*")


def get_latest_labels(glossary: DataFrame) -> DataFrame:
    """Deduplicate a glossary to one ``(code, event)`` row per code, by highest ``entry_no``."""
    entries = glossary.filter(F.col("code").isNotNull())
    return get_latest_per_key(entries, ["code"], ["entry_no"]).select("code", "event")


def decode(df: DataFrame, code_col: str, glossary: DataFrame, into: str) -> DataFrame:
    """Add each code's latest label from a glossary of ``entry_no``, ``code`` and ``event``.

    Null and unknown codes map to null. A small glossary is inlined as an expression to avoid a
    join; a larger one is joined.
    """
    entries = glossary.filter(F.col("code").isNotNull()).select(
        "code", "event", "entry_no"
    )
    first_entries = entries.orderBy("entry_no").take(MAX_INLINE_ENTRIES + 1)
    if len(first_entries) <= MAX_INLINE_ENTRIES:
        return df.withColumn(
            into,
            map_codes(code_col, {entry.code: entry.event for entry in first_entries}),
        )
    labelled = skew_join(
        df, get_latest_labels(glossary).toDF(code_col, "_label"), [code_col]
    )
    return (
        move_columns_to_front(labelled, df.columns)
        .withColumn(into, F.col("_label"))
        .drop("_label")
    )


def find_fanout_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the join keys that would fan out in a left join, with their number of ``matches``.

    Duplicate keys in ``right`` are ignored if they do not appear in ``left``.
    """
    duplicate_keys = (
        right.groupBy(*on)
        .agg(F.count("*").alias("matches"))
        .filter(F.col("matches") > 1)
    )
    return duplicate_keys.join(left.select(*on).distinct(), list(on), "left_semi")


def left_join_without_fanout(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join while preserving the row count. ``left`` is read more than once.

    Raises:
        FanOutError: if :func:`find_fanout_keys` returns any keys. The message lists the first few.
    """
    right = materialize(right)
    fanout_keys = (
        find_fanout_keys(left, right, on)
        .select(*on)
        .orderBy(*on)
        .take(MAX_KEYS_IN_ERROR)
    )
    if fanout_keys:
        formatted_keys = ", ".join(str(key.asDict()) for key in fanout_keys)
        raise FanOutError(f"left join would add rows for keys such as {formatted_keys}")
    return move_columns_to_front(
        skew_join(left, right, on, small=fits_broadcast(right)), left.columns
    )


def fail_on_fanout(is_duplicate: Column, keys: Sequence[str]) -> Column:
    """Return a predicate that raises with the key where ``is_duplicate``, and is otherwise true.

    Use it when a window already detects duplicates, so the check needs no extra pass. As a
    filter, it is not removed by column pruning.
    """
    message = F.concat(
        F.lit("left join would add rows for key "), F.to_json(F.struct(*keys))
    )
    return F.when(is_duplicate, F.raise_error(message)).otherwise(True)


def merge_by_key(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], deleted: Column
) -> DataFrame:
    """Upsert ``changes`` into ``rows`` by key, treating those matching ``deleted`` as deletes.

    Unchanged rows are rarely shuffled. Both inputs are read more than once and should be
    materialized.
    """
    changed_keys = changes.select(*keys)
    unchanged_rows = bloom_filter_join(
        rows, changed_keys, keys, "left_anti", small=fits_broadcast(changed_keys)
    )
    return project(
        union_by_name([unchanged_rows, changes.filter(~deleted)]), rows.columns
    )
