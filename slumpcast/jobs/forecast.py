"""Forecast job: train on the session totals of any panel and predict for the held-out period.

Outputs are CSV with a header. A rerun overwrites them or archives them to ``retired/``:

    train/, test/             training and test sets for the random forest
    predictions/              test rows with prediction and residual
    slump_detail/<metric>/    literal mode: the first sessions with their slump columns
    null_counts/              literal mode: null counts before and after imputation
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slumpcast.errors import DataError
from slumpcast.functions import any_missing
from slumpcast.learning import PREDICTION
from slumpcast.learning.evaluation import with_residual
from slumpcast.learning.forest import ForestSettings, fit_forest, predict
from slumpcast.learning.ridge import fit_ridge, predict_linear
from slumpcast.operators import labels, runs, slumps
from slumpcast.operators.aggregate import collect_period_stats
from slumpcast.operators.impute import build_imputation_report, impute_from_incomplete
from slumpcast.operators.labels import SPLIT, TEST, TRAIN, select_split
from slumpcast.operators.shape import PREVIEW_ROWS, preview, filter_by_key
from slumpcast.parallel import run_concurrently
from slumpcast.sources.tables import (
    require_replaceable,
    archive_stale_outputs,
    write_csv,
)
from slumpcast.spec import Mode, Panel, Rule, Study, get_rule_metrics
from slumpcast.workspace import materialize


def write_model_sets(table: DataFrame, output: str) -> DataFrame:
    """Write the splits to ``train/`` and ``test/`` and return the input table."""
    write_tasks = [
        partial(write_csv, select_split(table, s), f"{output}/{s}")
        for s in (TRAIN, TEST)
    ]
    run_concurrently(table.sparkSession, write_tasks)
    return table


def write_detail_previews(
    detail: DataFrame, panel: Panel, rules: Sequence[Rule], output: str
) -> DataFrame:
    """Write the first sessions as one sorted file per metric and return all preview rows."""
    preview_df = materialize(preview(detail, panel))
    detail_by_rule = slumps.unpivot_detail_by_rule(
        preview_df, [runs.POSITION, *panel.keys], rules
    )
    for metric in get_rule_metrics(rules):
        metric_df = filter_by_key(
            detail_by_rule, "metric", metric
        ).sortWithinPartitions(*panel.keys)
        write_csv(metric_df, f"{output}/slump_detail/{metric}")
    return detail_by_rule


def impute_splits(table: DataFrame, study: Study) -> DataFrame:
    """Impute each split's missing features and labels from its own incomplete rows.

    Only mean lengths and the label can be null, so count columns keep their integer type.
    """
    dtypes = dict(table.dtypes)
    impute_cols = [
        name for name in [*study.features, study.label] if dtypes[name] == "double"
    ]
    return impute_from_incomplete(table, impute_cols, study.features, by=[SPLIT])


def _write_null_counts(
    original: DataFrame, imputed: DataFrame, study: Study, output: str
) -> None:
    report = build_imputation_report(
        original, imputed, [*study.features, study.label], by=[SPLIT]
    )
    write_csv(report, f"{output}/null_counts")


def _build_literal_splits(sessions: DataFrame, study: Study, output: str) -> DataFrame:
    """Build the imputed splits for literal mode and write slump previews and null counts."""
    panel, rules = study.panel, study.rules
    series_runs = materialize(
        slumps.assign_literal_run_ids_by_series(sessions, panel, rules)
    )

    def build_imputed_splits() -> DataFrame:
        labelled = labels.with_label(
            runs.literal_run_summary(series_runs, panel.series, rules), study
        )
        table = labels.split_by_period(labelled, panel.period)
        imputed = materialize(impute_splits(table, study))
        _write_null_counts(table, imputed, study, output)
        return imputed

    preview_df = runs.literal_run_ids(
        series_runs.filter(F.col(runs.POSITION) <= PREVIEW_ROWS), rules
    )
    write_previews = partial(write_detail_previews, preview_df, panel, rules, output)
    return run_concurrently(
        sessions.sparkSession, [build_imputed_splits, write_previews]
    )[0]


def _require_complete(table: DataFrame, study: Study) -> None:
    missing_train_label = (F.col(SPLIT) == TRAIN) & F.col(study.label).isNull()
    if count := table.filter(any_missing(study.features) | missing_train_label).count():
        raise DataError(
            f"after filling, {count} rows still lack a feature or a training label"
        )


def run_forecast(
    sessions: DataFrame,
    study: Study,
    output: str,
    *,
    settings: ForestSettings = ForestSettings(),
    mode: Mode | str = Mode.ENTITY,
    strict: bool = False,
) -> DataFrame:
    """Train on earlier periods and predict for every entity in the second-latest period.

    In entity mode, features are never null and unlabelled rows are excluded from training. In
    literal mode, features and labels are imputed first; rows that remain incomplete are excluded
    from training or, if ``strict``, fail the job.
    """
    if Mode(mode) is Mode.LITERAL:
        table = _build_literal_splits(sessions, study, output)
        if strict:
            _require_complete(table, study)
    else:
        table = labels.build_training_table(sessions, study)
        archive_stale_outputs(
            sessions.sparkSession, output, ["slump_detail", "null_counts"]
        )

    fit = partial(
        fit_forest, select_split(table, TRAIN), study.features, study.label, settings
    )
    model, _ = run_concurrently(
        table.sparkSession, [fit, partial(write_model_sets, table, output)]
    )
    scored = predict(model, select_split(table, TEST))
    predictions = materialize(with_residual(scored, study.label))
    write_csv(predictions, f"{output}/predictions")
    return predictions


def run_linear_forecast(
    sessions: DataFrame, study: Study, output: str, penalty: float = 1.0
) -> DataFrame:
    """Run a ridge regression variant of :func:`run_forecast` and write ``coefficients/``."""
    table = labels.build_training_table(sessions, study)
    model = fit_ridge(select_split(table, TRAIN), study.features, study.label, penalty)
    if model is None:
        archive_stale_outputs(sessions.sparkSession, output, ["coefficients"])
    else:
        write_csv(model.coefficients(sessions.sparkSession), f"{output}/coefficients")
    scored = select_split(table, TEST).withColumn(PREDICTION, predict_linear(model))
    return with_residual(scored, study.label)


def forecast_next_period(
    sessions: DataFrame,
    study: Study,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on all labelled rows and forecast the next, unobserved period.

    The random forest and its feature list are saved to ``model/``. Scoring uses the reloaded
    model, so the results in ``forecasts/`` are reproducible from the saved artifact.
    """
    period = study.panel.period
    labelled = labels.build_labelled_features(sessions, study)
    period_stats = collect_period_stats(labelled, period, labels=F.count(study.label))
    model = fit_forest(labelled, study.features, study.label, settings)
    if model is None:
        archive_stale_outputs(sessions.sparkSession, output, ["model"])
    else:
        require_replaceable(sessions.sparkSession, f"{output}/model", nested=True)
        model.write().overwrite().save(f"{output}/model")
        model = PipelineModel.load(f"{output}/model")

    latest_period_df = labelled.filter(F.col(period) == max(period_stats, default=None))
    forecasts = predict(model, latest_period_df).select(
        *study.panel.series,
        (F.col(period) + 1).alias("target_period"),
        study.target,
        F.lit(sum(row.labels for row in period_stats.values()))
        .cast("long")
        .alias("train_rows"),
        PREDICTION,
    )
    write_csv(forecasts, f"{output}/forecasts")
    return forecasts
