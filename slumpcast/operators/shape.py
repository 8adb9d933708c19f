"""Helpers for projecting, filtering, sorting and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from slumpcast.functions import column
from slumpcast.spec import Panel

PREVIEW_ROWS = 2_000


def project(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order, renaming those in ``renames``."""
    renames = renames or {}
    return df.select(*(column(name).alias(renames.get(name, name)) for name in columns))


def move_columns_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Put ``columns`` first, ignoring missing or duplicate names; the rest keep their order."""
    existing_cols = df.columns
    leading_cols = [name for name in columns if name in existing_cols]
    return project(df, list(dict.fromkeys(leading_cols + existing_cols)))


def filter_by_key(df: DataFrame, key: str, value: str | int) -> DataFrame:
    """Return the rows where ``key`` equals ``value``, such as the plays of one game."""
    return df.filter(column(key) == value)


def filter_by_minimum(df: DataFrame, metric: str, minimum: float) -> DataFrame:
    """Return the rows where ``metric`` is at least ``minimum``."""
    return df.filter(column(metric) >= minimum)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Rebalance the output of a selective filter into well-sized partitions, at any row count.

    Otherwise each task of a large scan would write its own small file.
    """
    return df.hint("rebalance")


def sort_chronologically(sessions: DataFrame, panel: Panel) -> DataFrame:
    """Sort sessions by period, entity and time for display."""
    return sessions.orderBy(*panel.keys)


def preview(sessions: DataFrame, panel: Panel, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first sessions in chronological order. Spark plans a top-k, not a full sort."""
    return sort_chronologically(sessions, panel).limit(rows)
