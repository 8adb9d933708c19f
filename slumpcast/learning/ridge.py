"""Closed-form ridge regression: compute covariances in one pass, then solve on the driver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpcast.functions import all_present


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per unscaled feature."""

    intercept: float
    weights: dict[str, float]

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and weights as a DataFrame of ``term`` and ``weight``."""
        terms = {"intercept": self.intercept, **self.weights}
        term_map = F.map_from_arrays(F.lit(list(terms)), F.lit(list(terms.values())))
        return spark.tvf.explode(term_map).toDF("term", "weight")


def fit_ridge(
    train: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0
) -> LinearModel | None:
    """Minimise the sum of squared errors plus ``penalty`` times the sum of squared weights.

    The intercept is not penalised. MLlib's regression is not used because it rescales the penalty
    by the row count and the label's standard deviation. Returns ``None`` if no row is complete.
    """
    columns = [*features, label]
    upper_indices = np.triu_indices(len(columns))
    moments_df = train.filter(all_present(columns)).agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *(
                F.covar_pop(columns[row], columns[col])
                for row, col in zip(*upper_indices)
            )
        ),
    )
    row_count, means, covariances = moments_df.first()
    if row_count == 0:
        return None

    scatter = np.zeros((len(columns), len(columns)))
    scatter[upper_indices] = scatter.T[upper_indices] = row_count * np.array(
        covariances
    )
    weights = np.linalg.solve(
        scatter[:-1, :-1] + penalty * np.eye(len(features)), scatter[:-1, -1]
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(intercept, dict(zip(features, weights.tolist())))


def predict_linear(model: LinearModel | None) -> Column:
    """Return the prediction as a column expression, which is null if ``model`` is ``None``."""
    if model is None:
        return F.lit(None).cast("double")
    terms = (F.col(feature) * weight for feature, weight in model.weights.items())
    return sum(terms, start=F.lit(model.intercept))
