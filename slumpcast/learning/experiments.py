"""Random forest experiments. To avoid leakage, models never train on the period being scored.

Each takes the output of :func:`~slumpcast.operators.labels.build_labelled_features`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slumpcast.functions import map_codes
from slumpcast.learning import RESIDUAL
from slumpcast.learning.evaluation import summarize_errors, with_residual
from slumpcast.learning.forest import (
    ForestSettings,
    fit_forest,
    predict,
    get_split_importances,
)
from slumpcast.operators.aggregate import collect_period_stats
from slumpcast.operators.labels import TEST, TRAIN, select_split, split_by_period
from slumpcast.operators.shape import union_by_name
from slumpcast.parallel import run_concurrently
from slumpcast.spec import Study
from slumpcast.workspace import materialize

ROWS_PER_PERMUTATION_BUCKET = 10_000


def _filter_labelled(df: DataFrame, study: Study) -> DataFrame:
    return df.filter(F.col(study.label).isNotNull())


def split_train_test(labelled: DataFrame, study: Study) -> tuple[DataFrame, DataFrame]:
    """Split the labelled rows into training and test sets by period."""
    split_df = _filter_labelled(split_by_period(labelled, study.panel.period), study)
    return select_split(split_df, TRAIN), select_split(split_df, TEST)


class _BacktestFold(NamedTuple):
    """An evaluation period, the number of labelled rows before it, and the forest settings."""

    period: int | None
    train_rows: int
    settings: ForestSettings


def _build_folds(
    labelled: DataFrame, study: Study, settings: ForestSettings
) -> list[_BacktestFold]:
    """Build one fold per period that can have labels, in order; the last is the test fold."""
    period_stats = collect_period_stats(
        labelled, study.panel.period, labels=F.count(study.label)
    )
    train_counts = accumulate((row.labels for row in period_stats.values()), initial=0)
    return [
        _BacktestFold(period, count, settings)
        for period, count in zip(period_stats, train_counts)
    ][:-1]


def _run_fold(labelled: DataFrame, study: Study, trial: _BacktestFold) -> DataFrame:
    """Train a forest on earlier periods and score the labelled rows of the fold's period."""
    df = _filter_labelled(labelled, study)
    period = F.col(study.panel.period)
    train = df.filter(period < trial.period)
    test = df.filter(period == trial.period)
    model = fit_forest(train, study.features, study.label, trial.settings)
    return with_residual(predict(model, test), study.label).withColumns(
        {
            "trees": F.lit(trial.settings.trees),
            "max_depth": F.lit(trial.settings.max_depth),
            "train_rows": F.lit(trial.train_rows).cast("long"),
        }
    )


def _run_folds(
    labelled: DataFrame, study: Study, folds: Sequence[_BacktestFold]
) -> DataFrame:
    """Run the folds that have training rows and union their results."""
    runnable_folds = [fold for fold in folds if fold.train_rows]
    if not runnable_folds:
        # A fold with a null period yields an empty DataFrame with the expected schema.
        return _run_fold(labelled, study, _BacktestFold(None, 0, ForestSettings()))
    jobs = [partial(_run_fold, labelled, study, fold) for fold in runnable_folds]
    return union_by_name(run_concurrently(labelled.sparkSession, jobs))


def backtest(labelled: DataFrame, study: Study, settings: ForestSettings) -> DataFrame:
    """Run a walk-forward backtest, retraining the forest for each period."""
    return _run_folds(labelled, study, _build_folds(labelled, study, settings))


def validate_settings(
    labelled: DataFrame, study: Study, candidates: Sequence[ForestSettings]
) -> DataFrame:
    """Return each candidate's predictions for the period before the test period."""
    validation_folds = _build_folds(labelled, study, ForestSettings())[-2:-1]
    folds = [
        fold._replace(settings=settings)
        for fold in validation_folds
        for settings in candidates
    ]
    return _run_folds(labelled, study, folds)


def select_best_settings(validation_df: DataFrame) -> DataFrame:
    """Return each candidate's median error and flag the lowest as ``chosen``.

    Ties are broken by fewest trees, then lowest depth.
    """
    summary_df = summarize_errors(validation_df, ["trees", "max_depth", "train_rows"])
    scores_df = materialize(summary_df.drop("mean_error", "rmse"))
    best = scores_df.orderBy("median_error", "trees", "max_depth").first()
    trees, max_depth = (best.trees, best.max_depth) if best else (None, None)
    is_best = (F.col("trees") == trees) & (F.col("max_depth") == max_depth)
    return scores_df.withColumnRenamed("rows", "validation_rows").withColumn(
        "chosen", is_best
    )


def compare_feature_sets(
    labelled: DataFrame,
    study: Study,
    feature_sets: Mapping[str, Sequence[str]],
    settings: ForestSettings,
) -> DataFrame:
    """Return the labelled test rows with one prediction column per named feature set."""
    train, test = split_train_test(labelled, study)
    jobs = [
        partial(fit_forest, train, features, study.label, settings)
        for features in feature_sets.values()
    ]
    for name, model in zip(feature_sets, run_concurrently(labelled.sparkSession, jobs)):
        test = predict(model, test, into=name)
    return test


def _permute_features(test: DataFrame, study: Study, seed: int) -> DataFrame:
    """Return one copy of the rows per ``feature``, with that feature's values permuted.

    Rows are hashed into small buckets, and values are shifted cyclically by one row per bucket.
    """
    row_hash = F.xxhash64(F.lit(seed), *study.panel.series)
    num_buckets = max(1, math.ceil(test.count() / ROWS_PER_PERMUTATION_BUCKET))
    window = Window.partitionBy("_pool").orderBy("_draw", *study.panel.series)
    feature_values = F.struct(*study.features)
    paired_df = test.withColumns(
        {"_draw": row_hash, "_pool": F.pmod(row_hash, F.lit(num_buckets))}
    ).withColumn(
        "_other",
        F.coalesce(
            F.lead(feature_values).over(window), F.first(feature_values).over(window)
        ),
    )

    def get_permuted_value(name: str) -> Column:
        return F.when(F.col("feature") == name, F.col("_other")[name]).otherwise(
            F.col(name)
        )

    exploded_df = paired_df.withColumn("feature", F.explode(F.lit(study.features)))
    return exploded_df.withColumns(
        {name: get_permuted_value(name) for name in study.features}
    )


def compute_feature_importance(
    labelled: DataFrame, study: Study, settings: ForestSettings
) -> DataFrame:
    """Compute impurity-based and permutation importance for each feature.

    ``importance`` is the feature's share of the variance reduction in training; a few outliers
    can dominate it. ``error_increase`` is the increase in mean absolute error on the test
    period when the feature is permuted. Both are null if no forest could be trained.
    """
    train, test = split_train_test(labelled, study)
    model = fit_forest(train, study.features, study.label, settings)
    baseline_df = with_residual(predict(model, test), study.label).select(
        *test.columns, F.col(RESIDUAL).alias("_intact")
    )
    permuted_df = predict(model, _permute_features(baseline_df, study, settings.seed))
    error_increase_df = (
        with_residual(permuted_df, study.label)
        .groupBy("feature")
        .agg(F.avg(F.col(RESIDUAL) - F.col("_intact")).alias("error_increase"))
    )
    importance = map_codes(
        "feature", get_split_importances(model) if model else {}, "double"
    )
    features_df = labelled.sparkSession.tvf.explode(F.lit(study.features)).toDF(
        "feature"
    )
    return features_df.withColumn("importance", importance).join(
        error_increase_df, "feature", "left"
    )
