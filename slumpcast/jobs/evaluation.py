"""Model evaluation jobs. Each takes session totals and writes its supporting results as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slumpcast.learning import experiments
from slumpcast.learning.evaluation import summarize_errors_by_method, naive_predictions
from slumpcast.learning.forest import ForestSettings, fit_forest, predict
from slumpcast.learning.ridge import fit_ridge, predict_linear
from slumpcast.operators.labels import build_labelled_features
from slumpcast.sources.tables import write_csv
from slumpcast.spec import Study
from slumpcast.workspace import materialize


def run_ablation(
    sessions: DataFrame,
    study: Study,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score the labelled test rows using the full feature set and using only the totals.

    Error metrics for both random forests are written to ``errors/``.
    """
    feature_sets = {"predicted_full": study.features, "predicted_totals": study.metrics}
    labelled = build_labelled_features(sessions, study)
    predictions = experiments.compare_feature_sets(
        labelled, study, feature_sets, settings
    )
    predictions = materialize(predictions.drop(*study.slump_features))
    write_csv(
        summarize_errors_by_method(predictions, list(feature_sets), study.label),
        f"{output}/errors",
    )
    return predictions


def run_settings_search(
    sessions: DataFrame, study: Study, output: str, candidates: Sequence[ForestSettings]
) -> DataFrame:
    """Tune hyperparameters on the validation period, writing predictions to ``validation/``."""
    labelled = build_labelled_features(sessions, study)
    predictions = materialize(
        experiments.validate_settings(labelled, study, candidates)
    )
    write_csv(predictions, f"{output}/validation")
    return experiments.select_best_settings(predictions)


def run_scorecard(
    sessions: DataFrame,
    study: Study,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare random forest, ridge and naive baseline errors on the same labelled test rows.

    Methods with no training data are omitted. All predictions are written to ``predictions/``.
    """
    labelled = build_labelled_features(sessions, study)
    train, test = experiments.split_train_test(labelled, study)
    prediction_cols = naive_predictions(labelled, study.panel.period, study.target)
    prediction_cols["ridge"] = predict_linear(
        fit_ridge(train, study.features, study.label)
    )
    forest = fit_forest(train, study.features, study.label, settings)
    predictions = materialize(
        predict(forest, test.withColumns(prediction_cols), into="forest")
    )
    write_csv(predictions, f"{output}/predictions")
    return summarize_errors_by_method(
        predictions, [*prediction_cols, "forest"], study.label
    )
