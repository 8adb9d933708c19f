"""K-nearest-neighbour forecasting from the labelled series of other entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slumpcast.learning import PREDICTION
from slumpcast.operators.aggregate import collect_periods
from slumpcast.operators.neighbours import (
    DISTANCE,
    top_n_per_group,
    find_nearest_neighbours,
)
from slumpcast.operators.skew import skew_join
from slumpcast.spec import Study

_NEIGHBOUR_KEY = ["comparable_period", "comparable_entity"]


def find_nearest_series(labelled: DataFrame, study: Study, k: int = 10) -> DataFrame:
    """For each latest-period entity, find the ``k`` nearest labelled series of other entities.

    Distance is computed over the unscaled totals and each rule's run and session counts. Ties are
    broken by earliest period, then smallest id. The prediction is the neighbours' mean label.
    Entities with no neighbours are omitted. ``labelled`` should be materialized.
    """
    panel = study.panel
    features = [
        *study.metrics,
        *(name for rule in study.rules for name in rule.features[:2]),
    ]
    periods = collect_periods(labelled, panel.period)
    latest_df = labelled.filter(F.col(panel.period) == max(periods, default=None))
    history_df = labelled.filter(F.col(study.label).isNotNull())
    candidates_df = history_df.select(*panel.series, study.label, *features).toDF(
        *_NEIGHBOUR_KEY, "comparable_label", *features
    )
    # Entities with identical features share a search. Fetch extra neighbours to allow for
    # dropping self-matches, of which there is at most one per period.
    neighbours_df = find_nearest_neighbours(
        latest_df, candidates_df, features, _NEIGHBOUR_KEY, k + len(periods[:-1])
    )
    matched_df = skew_join(
        latest_df.select(*panel.series, *features), neighbours_df, features, "inner"
    )
    other_entities_df = matched_df.filter(
        F.col("comparable_entity") != F.col(panel.entity)
    )
    mean_label = (
        F.avg("comparable_label")
        .over(Window.partitionBy(*panel.series))
        .alias(PREDICTION)
    )
    return top_n_per_group(
        other_entities_df, panel.series, [DISTANCE, *_NEIGHBOUR_KEY], k
    ).select(
        *panel.series,
        "place",
        *_NEIGHBOUR_KEY,
        DISTANCE,
        "comparable_label",
        mean_label,
    )
