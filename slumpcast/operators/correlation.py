"""Pearson and Spearman correlations between features and a label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import all_present, ratio
from slumpcast.operators.groups import rank_distinct_values
from slumpcast.operators.skew import fits_broadcast, skew_join
from slumpcast.workspace import materialize


def _safe_correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null for a constant input, where ``F.corr`` would raise."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def compute_label_correlations(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return one row per feature with its Pearson and Spearman correlation over complete rows.

    Ranks are computed once per distinct value and joined back, which avoids sorting the input
    rows. Ties get their average rank. ``df`` is read twice.
    """
    complete_rows = df.filter(all_present([*features, label]))
    rank_keys = ["_column", "_value"]
    values = complete_rows.select(
        F.posexplode(F.array(*features, label)).alias(*rank_keys)
    )
    mean_rank = ((F.col("first_rank") + F.col("last_rank")) / 2).alias("_rank")
    ranks = materialize(
        rank_distinct_values(values, ["_column"], "_value").select(
            *rank_keys, mean_rank
        )
    )
    can_broadcast = fits_broadcast(ranks)

    label_ranks = ranks.filter(F.col("_column") == len(features)).drop("_column")
    with_label_rank = skew_join(
        complete_rows,
        label_ranks.toDF(label, "_label_rank"),
        [label],
        small=can_broadcast,
    )
    unpivoted = with_label_rank.select(
        F.posexplode(F.array(*features)).alias(*rank_keys), label, "_label_rank"
    )
    pairs = skew_join(unpivoted, ranks, rank_keys, small=can_broadcast)
    correlations = pairs.groupBy("_column").agg(
        F.count("*").alias("pairs"),
        _safe_correlation(F.col("_value"), F.col(label)).alias("pearson"),
        _safe_correlation(F.col("_rank"), F.col("_label_rank")).alias("spearman"),
    )
    feature_names = df.sparkSession.tvf.posexplode(F.lit(list(features))).toDF(
        "_column", "feature"
    )
    return (
        feature_names.join(correlations, "_column", "left")
        .drop("_column")
        .fillna({"pairs": 0})
    )
