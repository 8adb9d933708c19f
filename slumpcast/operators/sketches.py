"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import all_present
from slumpcast.operators.distribution import QUARTILES, quartile_dispersion
from slumpcast.operators.slumps import apply_with_running_means
from slumpcast.spec import Panel, Rule, get_rule_metrics

# A quantile's rank error is at most 1 / RANK_ACCURACY of the group size.
RANK_ACCURACY = 1_000
# 2**15 HyperLogLog buckets give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def approx_quartiles(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's exact count ``n``, approximate quartiles and their dispersion ``cv``."""
    quartiles = F.percentile_approx(
        F.col(value_col).cast("double"), QUARTILES, RANK_ACCURACY
    )
    return df.groupBy(*by).agg(
        F.count(value_col).alias("n"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
        quartile_dispersion(quartiles).alias("cv"),
    )


def approx_thresholds(
    sessions: DataFrame, panel: Panel, rules: Sequence[Rule]
) -> DataFrame:
    """Return each series' exact length ``n`` and an approximate threshold for each rule."""

    def estimate_threshold(rule: Rule) -> Column:
        threshold = F.percentile_approx(rule.mean, rule.percentile / 100, RANK_ACCURACY)
        return threshold.alias(f"{rule.metric}_threshold")

    means = apply_with_running_means(
        sessions, panel, get_rule_metrics(rules), lambda df, _series: df
    )
    return means.groupBy(*panel.series).agg(
        F.count("*").alias("n"), *map(estimate_threshold, rules)
    )


def distinct_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch of the value combinations in ``columns``, skipping any with nulls.

    Values are hashed first, because the sketch would skip an empty string.
    """
    return F.hll_sketch_agg(
        F.when(all_present(columns), F.xxhash64(*columns)), DISTINCT_SKETCH_BITS
    )


def approx_heavy_hitters(
    df: DataFrame, value_col: str, by: Sequence[str], min_share: float
) -> DataFrame:
    """Return values whose count ``estimate`` is at least ``min_share`` of the group's ``total``.

    Runs in one pass without shuffling the values. ``total`` is exact, and the error in an
    estimated share is under a tenth of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    # The frequent-items sketch has a maximum error of 3.5 / (items tracked) of the total.
    max_items_tracked = math.ceil(35 / min_share)
    frequent_items = F.call_function(
        "approx_top_k", F.col(value_col), F.lit(top_k), F.lit(max_items_tracked)
    )
    grouped = df.filter(all_present([*by, value_col])).groupBy(*by)
    return (
        grouped.agg(F.count("*").alias("total"), frequent_items.alias("_frequent"))
        .select(*by, "total", F.inline("_frequent").alias(value_col, "estimate"))
        .filter(F.col("estimate") >= min_share * F.col("total"))
    )
