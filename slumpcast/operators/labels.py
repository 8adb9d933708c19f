"""Next-period labels and the period-based train/test split."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slumpcast.operators.aggregate import collect_periods
from slumpcast.operators.joins import fail_on_fanout
from slumpcast.operators.slumps import slump_features
from slumpcast.spec import Mode, Panel, Study, label_column
from slumpcast.workspace import materialize

SPLIT = "split"
TRAIN = "train"
TEST = "test"

log = logging.getLogger(__name__)


def add_next_period_label(totals: DataFrame, panel: Panel, metric: str) -> DataFrame:
    """Add the entity's ``metric`` from the next consecutive period, or null if it has no row there.

    The job fails and reports the key if an entity has duplicate rows for a period, since its label
    would be ambiguous. Each entity has one row per year, so a window replaces a self-join.
    """
    entity_window = Window.partitionBy(panel.entity).orderBy(panel.period)
    period_gap = F.lead(panel.period).over(entity_window) - F.col(panel.period)
    label = F.when(period_gap == 1, F.lead(metric).over(entity_window)).cast("double")
    labelled = totals.withColumns({label_column(metric): label, "_gap": period_gap})
    return labelled.filter(fail_on_fanout(F.col("_gap") == 0, panel.series)).drop(
        "_gap"
    )


def split_by_period(
    labelled: DataFrame, period: str, test_periods: Collection[int] | None = None
) -> DataFrame:
    """Drop the latest period, which only supplies labels, and mark the rest as train or test.

    Whole periods are held out; by default, the latest one that remains. ``labelled`` is read
    twice and should be materialized.
    """
    eligible_periods = collect_periods(labelled, period)[:-1]
    holdout_periods = list(
        eligible_periods[-1:] if test_periods is None else test_periods
    )
    log.info("of the periods %s, holding out %s", eligible_periods, holdout_periods)
    split = F.when(F.col(period).isin(holdout_periods), TEST).otherwise(TRAIN)
    return labelled.filter(F.col(period).isin(eligible_periods)).withColumn(
        SPLIT, split
    )


def select_split(df: DataFrame, split: str) -> DataFrame:
    """Return the training or test rows, without the split column."""
    return df.filter(F.col(SPLIT) == split).drop(SPLIT)


def with_label(features: DataFrame, study: Study) -> DataFrame:
    """Add the study's label to each series and materialize the result for repeated reads."""
    return materialize(add_next_period_label(features, study.panel, study.target))


def build_labelled_features(
    sessions: DataFrame, study: Study, mode: Mode | str = Mode.ENTITY
) -> DataFrame:
    """Materialize the features and label of every series, including those in the latest period."""
    return with_label(slump_features(sessions, study.panel, study.rules, mode), study)


def build_training_table(
    sessions: DataFrame, study: Study, mode: Mode | str = Mode.ENTITY
) -> DataFrame:
    """Aggregate sessions into one row per series with totals, slump features, label and split."""
    return split_by_period(
        build_labelled_features(sessions, study, mode), study.panel.period
    )
