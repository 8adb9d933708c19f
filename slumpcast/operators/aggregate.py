"""Aggregate events by session and period. Rows with a null grouping key are excluded."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from slumpcast.functions import all_present, column
from slumpcast.spec import Panel

MEASURES = {
    "sum": F.sum,
    "mean": F.avg,
    "count": F.count,
    "nunique": F.count_distinct,
    "min": F.min,
    "max": F.max,
}

# Periods are calendar years, which bounds the number of distinct values.
MAX_PERIODS = 9_999

Measures = Mapping[str, Sequence[str] | Mapping[str, str]]


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Measures, combine: bool = False
) -> DataFrame:
    """Group by ``keys`` and compute multiple aggregates per column, with flat output names.

    Args:
        measures: for each source column, a list of names from ``MEASURES``, or a mapping from
            output column name to measure name. Null values are ignored.
        combine: prefix each output name with its source column, as in ``hit_flag_sum``.

    Raises:
        ValueError: if a measure is unknown or output column names collide.
    """
    outputs = []
    for source, spec in measures.items():
        named_measures = spec.items() if isinstance(spec, Mapping) else zip(spec, spec)
        for name, measure in named_measures:
            if measure not in MEASURES:
                raise ValueError(
                    f"unknown measure {measure!r}; choose from {list(MEASURES)}"
                )
            expr = MEASURES[measure](column(source))
            outputs.append((f"{source}_{name}" if combine else name, expr))

    name_counts = Counter(
        name.lower() for name in [*keys, *(name for name, _ in outputs)]
    )
    if collisions := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"output names collide: {collisions}")
    grouped = df.filter(all_present(keys)).groupBy(*map(column, keys))
    return grouped.agg(*(expr.alias(name) for name, expr in outputs))


def aggregate_by_session(
    events: DataFrame, panel: Panel, measures: Measures
) -> DataFrame:
    """Aggregate events to one row per entity and session."""
    return aggregate(events, panel.keys, measures)


def aggregate_by_period(
    df: DataFrame, panel: Panel, sums: Mapping[str, str]
) -> DataFrame:
    """Sum columns per entity and period; ``sums`` maps each output name to its source column."""
    return aggregate(
        df, panel.series, {source: {name: "sum"} for name, source in sums.items()}
    )


def summarize_rates(
    events: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    output_cols: tuple[str, str, str],
) -> DataFrame:
    """Compute the flagged count, flagged rate and event count per key, named by ``output_cols``."""
    return aggregate(
        events, keys, {flag_col: dict(zip(output_cols, ("sum", "mean", "count")))}
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys``, excluding any with a missing value."""
    return df.filter(all_present(keys)).select(*keys).distinct()


def collect_period_stats(
    df: DataFrame, period: str, **extra_aggs: Column
) -> dict[int, Row]:
    """Collect the row count (``rows``) and any extra aggregates per period, in period order."""
    agg_exprs = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **extra_aggs}.items()
    ]
    period_stats = df.filter(all_present([period])).groupBy(period).agg(*agg_exprs)
    rows = period_stats.orderBy(period).take(MAX_PERIODS + 1)
    if len(rows) > MAX_PERIODS:
        raise ValueError(f"{period} has too many values to be a calendar year")
    return {row[period]: row for row in rows}


def collect_periods(df: DataFrame, period: str) -> list[int]:
    """Return the distinct periods in ascending order."""
    return list(collect_period_stats(df, period))
