"""Forecast uncertainty jobs: prediction intervals and entity retention probability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slumpcast.learning import PREDICTION
from slumpcast.learning.forest import ForestSettings
from slumpcast.learning.intervals import (
    is_outlier,
    predict_with_interval,
    compute_interval_coverage,
)
from slumpcast.learning.logistic import fit_logistic_regression
from slumpcast.operators.labels import TEST, TRAIN, select_split
from slumpcast.sources.tables import write_csv
from slumpcast.spec import Study
from slumpcast.workspace import materialize


def run_interval_forecast(
    table: DataFrame,
    study: Study,
    output: str,
    settings: ForestSettings = ForestSettings(),
    coverage_pct: float = 80,
) -> DataFrame:
    """Forecast the test split with prediction intervals and flag outliers as ``extreme``.

    Results are written to ``forecasts/``. Test labels are used only for ``coverage/``, which
    reports the fraction of labels that fall within their interval.
    """
    train = select_split(table, TRAIN).filter(F.col(study.label).isNotNull())
    predictions = predict_with_interval(
        train, select_split(table, TEST), study, settings, coverage_pct
    )
    outlier_flag = is_outlier(train, study.target).alias("extreme")
    output_cols = [
        *study.panel.series,
        study.target,
        outlier_flag,
        study.label,
        PREDICTION,
        "low",
        "high",
    ]
    forecasts = materialize(predictions.select(*output_cols))
    write_csv(forecasts, f"{output}/forecasts")
    write_csv(compute_interval_coverage(forecasts, study.label), f"{output}/coverage")
    return forecasts


def run_retention_forecast(table: DataFrame, study: Study, output: str) -> DataFrame:
    """Predict each test entity's probability of appearing in the immediately following period.

    ``returned`` is true for any non-null label, including zero. The model is fitted on the full
    training split and no other rows. Results are written to ``predictions/``.
    """
    outcomes = table.withColumn("returned", F.col(study.label).isNotNull())
    train = select_split(outcomes, TRAIN)
    predictions = select_split(outcomes, TEST).select(
        *study.panel.series,
        study.target,
        F.lit(train.count()).cast("long").alias("train_rows"),
        "returned",
        fit_logistic_regression(train, study.features, "returned").alias(
            "return_probability"
        ),
    )
    write_csv(predictions, f"{output}/predictions")
    return predictions
