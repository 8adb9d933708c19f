"""Distribution statistics for a count across the entities or sessions of each period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import ratio
from slumpcast.operators.aggregate import summarize_rates
from slumpcast.operators.groups import LargeGroups
from slumpcast.operators.shape import filter_by_minimum
from slumpcast.operators.skew import skew_join

QUARTILES = [0.25, 0.5, 0.75]


def with_cumulative_share(
    df: DataFrame, value_col: str, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the group's running total ``cumsum`` and its share of the group total, ``cum_pct``."""
    amount = F.col(value_col)
    with_totals = LargeGroups(by).running_totals(
        df, order_by, {"cumsum": amount}, {"_total": amount}
    )
    return with_totals.withColumn("cum_pct", ratio("cumsum", "_total")).drop("_total")


def quartile_dispersion(quartiles: Column) -> Column:
    """Return the interquartile range divided by the median, given an array of the three quartiles."""
    return ratio(quartiles[2] - quartiles[0], quartiles[1])


def with_group_quartiles(df: DataFrame, count_col: str, by: Sequence[str]) -> DataFrame:
    """Add the group's exact quartiles ``p25`` and ``p75`` of a count, and its dispersion ``cv``.

    Spark's ``percentile`` buffers one frequency per distinct value. The buffer stays small for
    counts, because ``k`` distinct counts require about ``k * k / 2`` events.
    """
    quartiles = F.percentile(count_col, QUARTILES)
    group_stats = df.groupBy(*by).agg(
        quartiles[0].alias("p25"),
        quartiles[2].alias("p75"),
        quartile_dispersion(quartiles).alias("cv"),
    )
    return skew_join(df, group_stats, by)


def build_distribution_report(
    events: DataFrame,
    period: str,
    level: str,
    flag_col: str,
    output_cols: tuple[str, str, str],
    min_count: int,
) -> DataFrame:
    """Return one row per period and ``level`` value with at least ``min_count`` flagged events.

    ``output_cols`` names the flagged count, the rate and the total count. The running total,
    share and quartiles cover qualifying rows only, and the running total is ordered by ``level``.
    """
    count_col = output_cols[0]
    filtered = filter_by_minimum(
        summarize_rates(events, [period, level], flag_col, output_cols),
        count_col,
        min_count,
    )
    return with_group_quartiles(
        with_cumulative_share(filtered, count_col, [period], [level]),
        count_col,
        [period],
    )
