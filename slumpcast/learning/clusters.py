"""K-means clustering on feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slumpcast.learning.forest import repartition_deterministically
from slumpcast.workspace import materialize

MAX_ITERATIONS = 5_000
TOLERANCE = 1e-4


def assign_clusters(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Run k-means to convergence and add a ``cluster`` column with values from 0 to ``k - 1``.

    Raises:
        RuntimeError: if k-means does not converge in fewer than ``MAX_ITERATIONS`` iterations.
    """
    df = materialize(df)
    point = F.struct(*features)
    row_count, has_distinct_points = df.agg(
        F.count("*"), F.min(point) < F.max(point)
    ).first()
    if not has_distinct_points:
        # There is at most one distinct point, and MLlib fails when it finds only one centroid.
        return df.withColumn("cluster", F.lit(0))
    assembler = VectorAssembler(inputCols=list(features), outputCol="_vector")
    k_means = KMeans(
        featuresCol="_vector",
        predictionCol="cluster",
        k=k,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=seed,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
    )
    model = k_means.fit(
        assembler.transform(repartition_deterministically(df, row_count))
    )
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"k-means did not converge in under {MAX_ITERATIONS} iterations"
        )
    return model.transform(assembler.transform(df)).drop("_vector")
