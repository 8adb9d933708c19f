"""Random forest regression with MLlib."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import all_present
from slumpcast.learning import PREDICTION

MIN_TRAINING_PARTITIONS = 4
ROWS_PER_TRAINING_PARTITION = 200_000
# Fractions of each feature's range that are always split candidates, even if few rows exceed them.
TAIL_THRESHOLDS = (1 / 2, 1 / 16)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Every split considers all features.

    MLlib allows a ``max_depth`` of up to 30, which is close to fully grown trees; each additional
    level costs at least one pass over the data.
    """

    trees: int = 12
    max_depth: int = 10
    max_bins: int = 64
    seed: int = 0


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by row values, deriving the partition count from ``row_count``.

    MLlib draws random numbers per partition and row, so a seed needs a deterministic layout to
    reproduce a model across clusters and task retries. Double columns are excluded from the
    partition key where possible, since their last digit can depend on summation order.
    """
    num_partitions = max(
        MIN_TRAINING_PARTITIONS, math.ceil(row_count / ROWS_PER_TRAINING_PARTITION)
    )
    partition_cols = [
        name for name, dtype in df.dtypes if dtype != "double"
    ] or df.columns
    return df.repartition(num_partitions, *partition_cols).sortWithinPartitions(
        *df.columns
    )


def fit_forest(
    train: DataFrame, features: Sequence[str], label: str, settings: ForestSettings
) -> PipelineModel | None:
    """Fit a forest on rows with no missing feature or label; return ``None`` if there are none.

    Predictions are clipped to the range of the training labels. This matters only with very few
    rows, where MLlib may draw an empty bootstrap sample for a tree, which then always predicts 0.
    """
    complete_df = train.filter(all_present([*features, label]))
    min_max_exprs = (F.array(F.min(name), F.max(name)) for name in [label, *features])
    row_count, (label_min, label_max), *feature_ranges = complete_df.agg(
        F.count("*"), *min_max_exprs
    ).first()
    log.info("fitting %s on %d rows", settings, row_count)
    if row_count == 0:
        return None
    thresholds = _compute_tail_thresholds(features, feature_ranges)
    bucketizer = Bucketizer(
        inputCols=[_get_base_feature(indicator) for indicator in thresholds],
        outputCols=list(thresholds),
        splitsArray=[
            [-math.inf, threshold, math.inf] for threshold in thresholds.values()
        ],
        handleInvalid="keep",
    )
    input_cols = [*thresholds, *features]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="_vector", handleInvalid="keep"
    )
    forest = RandomForestRegressor(
        featuresCol="_vector",
        labelCol=label,
        predictionCol="_mean_of_trees",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy="all",
        seed=settings.seed,
    )
    clip_expr = (
        f"least(greatest(_mean_of_trees, double('{label_min}')), double('{label_max}'))"
    )
    clipper = SQLTransformer(
        statement=f"SELECT *, {clip_expr} AS _prediction FROM __THIS__"
    )
    stages = [assembler, forest, clipper]
    pipeline = Pipeline(stages=[bucketizer, *stages] if thresholds else stages)
    return pipeline.fit(repartition_deterministically(complete_df, row_count))


def _compute_tail_thresholds(
    features: Sequence[str], feature_ranges: Sequence[Sequence[float]]
) -> dict[str, float]:
    """Scale ``TAIL_THRESHOLDS`` to each non-constant feature's range, keyed by indicator column.

    MLlib splits continuous features only at sample quantiles, so an extreme outlier would share a
    leaf, and its label, with the largest typical entities. Indicators are categorical, so they are
    always split candidates. Ties go to the first split, so the highest thresholds come first.
    """
    return {
        f"_tail{index}_{name}": float(low) + fraction * float(high - low)
        for index, fraction in enumerate(TAIL_THRESHOLDS)
        for name, (low, high) in zip(features, feature_ranges)
        if low < high
    }


def _get_base_feature(name: str) -> str:
    return re.sub(r"^_tail\d_", "", name)


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the feature names that a fitted or reloaded forest expects."""
    *_, assembler, _, _ = model.stages
    return [
        name for name in assembler.getInputCols() if name == _get_base_feature(name)
    ]


def get_split_importances(model: PipelineModel) -> dict[str, float]:
    """Return each feature's share of the variance reduction, including its tail indicators."""
    *_, assembler, forest, _ = model.stages
    importances = dict.fromkeys(get_feature_names(model), 0.0)
    for name, importance in zip(
        assembler.getInputCols(), forest.featureImportances.toArray().tolist()
    ):
        importances[_get_base_feature(name)] += importance
    return importances


def predict(
    model: PipelineModel | None, df: DataFrame, into: str = PREDICTION
) -> DataFrame:
    """Add a prediction column, which is null if ``model`` is ``None`` or any feature is null."""
    if model is None:
        return df.withColumn(into, F.lit(None).cast("double"))
    prediction = F.when(all_present(get_feature_names(model)), F.col("_prediction"))
    return model.transform(df).select(*df.columns, prediction.alias(into))
