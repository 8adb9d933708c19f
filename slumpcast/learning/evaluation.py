"""Forecast error metrics and naive baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import absolute_error, map_codes
from slumpcast.learning import PREDICTION, RESIDUAL
from slumpcast.operators.aggregate import collect_period_stats
from slumpcast.operators.groups import LargeGroups, Percentile
from slumpcast.spec import label_column


def with_residual(predictions_df: DataFrame, label: str) -> DataFrame:
    """Add each prediction's absolute error; it is null for an unlabelled row."""
    return predictions_df.withColumn(RESIDUAL, absolute_error(PREDICTION, label))


def summarize_errors(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the count (``rows``), mean, exact median and RMSE of non-null residuals per group."""
    residual = F.col(RESIDUAL)
    errors_df = scored_df.filter(residual.isNotNull())
    metrics_df = errors_df.groupBy(*group_cols).agg(
        F.count("*").alias("rows"),
        F.avg(residual).alias("mean_error"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )
    medians_df = LargeGroups(group_cols).percentiles(
        errors_df, {"_median": Percentile(RESIDUAL, 50)}
    )
    median = F.col("_median.value").alias("median_error")
    return metrics_df.join(medians_df, list(group_cols)).select(
        *group_cols, "rows", "mean_error", median, "rmse"
    )


def summarize_errors_by_method(
    df: DataFrame, methods: Sequence[str], label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the prediction columns and apply :func:`summarize_errors` per ``method``."""
    predictions_df = df.unpivot(
        [*group_cols, label], list(methods), "method", PREDICTION
    )
    return summarize_errors(
        with_residual(predictions_df, label), [*group_cols, "method"]
    )


def naive_predictions(
    labelled: DataFrame, period_col: str, metric: str
) -> dict[str, Column]:
    """Return two baseline forecast expressions, keyed by name.

    ``same_<metric>`` carries the current period's total forward. ``earlier_mean`` predicts the
    mean label over all earlier periods, and is null if there are none.
    """
    label = label_column(metric)
    period_stats = collect_period_stats(
        labelled, period_col, labels=F.count(label), total=F.zeroifnull(F.sum(label))
    )
    earlier_means, label_count, label_sum = {}, 0, 0.0
    for period, stats in period_stats.items():
        if label_count:
            earlier_means[period] = label_sum / label_count
        label_count = label_count + stats.labels
        label_sum = label_sum + stats.total
    return {
        f"same_{metric}": F.col(metric).cast("double"),
        "earlier_mean": map_codes(period_col, earlier_means, "double"),
    }
