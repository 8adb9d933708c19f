"""Prediction intervals for random forest count forecasts, based on out-of-fold errors."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.learning import PREDICTION
from slumpcast.learning.forest import ForestSettings, fit_forest, predict
from slumpcast.operators.groups import collect_percentiles
from slumpcast.parallel import run_concurrently
from slumpcast.spec import Study

NUM_FOLDS = 3
# A total is an outlier if it exceeds this factor times this percentile of the training totals.
EXTREME_FACTOR, EXTREME_PERCENTILE = 5, 99


def predict_with_interval(
    train: DataFrame,
    df: DataFrame,
    study: Study,
    settings: ForestSettings,
    percent: float = 80,
) -> DataFrame:
    """Add a prediction and an interval (``low``, ``high``) with a target coverage of ``percent``.

    The point prediction comes from a forest fitted on all of ``train``. The interval uses
    cross-conformal prediction: entities are split into folds, and exact percentiles of the
    out-of-fold errors set the bounds. An interval always contains its prediction and is clipped
    at zero; it has zero width if all entities share a fold. Without training labels, all three
    columns are null.
    """
    if not 0 < percent < 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    fit = partial(
        fit_forest, features=study.features, label=study.label, settings=settings
    )
    fold = F.pmod(F.xxhash64(study.panel.entity), F.lit(NUM_FOLDS))
    train_sets = [train, *(train.filter(fold != index) for index in range(NUM_FOLDS))]
    model, *fold_models = run_concurrently(
        train.sparkSession, [partial(fit, train_set) for train_set in train_sets]
    )
    out_of_fold_dfs = [
        predict(fold_model, train.filter(fold == index))
        for index, fold_model in enumerate(fold_models)
    ]

    prediction = F.col(PREDICTION)
    # The standard deviation of a count grows with the square root of its mean.
    scale = F.sqrt(F.abs(prediction) + 1)
    scaled_error = ((F.col(study.label) - prediction) / scale).alias("error")
    errors_df = reduce(DataFrame.unionByName, out_of_fold_dfs).select(scaled_error)
    lower_error, upper_error = collect_percentiles(
        errors_df, "error", [50 - percent / 2, 50 + percent / 2]
    )
    low = prediction + min(lower_error or 0.0, 0.0) * scale
    high = prediction + max(upper_error or 0.0, 0.0) * scale
    bounds = {"low": F.when(low < 0, 0.0).otherwise(low), "high": high}
    return predict(model, df).withColumns(bounds)


def is_outlier(train: DataFrame, total_col: str) -> Column:
    """Return a non-null flag for whether ``total_col`` exceeds the training outlier threshold."""
    (percentile_value,) = collect_percentiles(train, total_col, [EXTREME_PERCENTILE])
    if percentile_value is None:
        return F.lit(False)
    # Round off interpolation error so that a total exactly at the threshold is not flagged.
    return (F.col(total_col) > round(EXTREME_FACTOR * percentile_value, 6)).eqNullSafe(
        True
    )


def compute_interval_coverage(intervals_df: DataFrame, label: str) -> DataFrame:
    """Count ``labelled`` rows and those ``inside`` their interval; ``share`` is the coverage."""
    is_covered = F.col(label).between(F.col("low"), F.col("high"))
    return intervals_df.agg(
        F.count(label).alias("labelled"),
        F.count_if(is_covered).alias("inside"),
        F.avg(is_covered.cast("int")).alias("share"),
    )
