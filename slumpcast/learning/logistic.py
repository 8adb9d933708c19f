"""Binary logistic regression with MLlib."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import all_present


def fit_logistic_regression(
    train: DataFrame, features: Sequence[str], outcome: str, penalty: float = 1.0
) -> Column:
    """Fit on complete rows and return the probability of ``outcome`` as a column expression.

    Features are transformed with asinh, which grows logarithmically, so that outliers do not
    dominate the weights. If the outcome is constant, that value is always predicted. Otherwise,
    the probability is null if there are no training rows or any feature is null.
    """
    complete_df = train.filter(all_present([*features, outcome]))
    label = F.col(outcome).cast("double")
    row_count, positive_rate = complete_df.agg(F.count("*"), F.avg(label)).first()
    if positive_rate in (None, 0, 1):
        return F.lit(positive_rate).cast("double")
    feature_exprs = [F.asinh(name) for name in features]
    assembled_df = complete_df.select(
        array_to_vector(F.array(*feature_exprs)), label
    ).toDF("features", "label")
    model = LogisticRegression(regParam=penalty / row_count).fit(assembled_df)
    terms = zip(model.coefficients.toArray().tolist(), feature_exprs)
    log_odds = sum((weight * value for weight, value in terms), F.lit(model.intercept))
    return 1 / (1 + F.exp(-log_odds))
