"""Queries for labelled training datasets and missing value imputation."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from slumpcast.jobs.forecast import impute_splits, write_model_sets
from slumpcast.operators import impute, labels
from slumpcast.operators.aggregate import aggregate_by_period
from slumpcast.operators.correlation import compute_label_correlations
from slumpcast.operators.labels import SPLIT
from slumpcast.panels import baseball
from slumpcast.panels.baseball import BATTERS, NEXT_SEASON_HITS, SEASON
from slumpcast.plans import inputs
from slumpcast.plans.plays import stack_play_sources
from slumpcast.spec import Mode
from slumpcast.workspace import materialize, new_output_path

FEATURES = NEXT_SEASON_HITS.features
MODEL_COLUMNS = [*FEATURES, NEXT_SEASON_HITS.label]


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test sets of batter-season totals, slump features and next-season hits."""
    training_df = labels.build_training_table(
        inputs.load_game_totals(spark, data_dir), NEXT_SEASON_HITS
    )
    return write_model_sets(training_df, new_output_path(spark, "model-sets"))


def training_table_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with literal-mode slump features, which may be null."""
    return labels.build_training_table(
        inputs.load_game_totals(spark, data_dir), NEXT_SEASON_HITS, Mode.LITERAL
    )


def incomplete_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return literal-mode training rows with a null feature, which act as imputation donors."""
    return impute.filter_incomplete_rows(
        training_table_literal(spark, data_dir), FEATURES
    )


def donor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill values and donor counts for each feature and the label, per split."""
    training_df = training_table_literal(spark, data_dir)
    return impute.compute_donor_means(training_df, MODEL_COLUMNS, FEATURES, by=[SPLIT])


def imputed_model_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the literal-mode train and test sets with missing features and labels imputed."""
    imputed_df = impute_splits(
        training_table_literal(spark, data_dir), NEXT_SEASON_HITS
    )
    return write_model_sets(imputed_df, new_output_path(spark, "model-sets"))


def imputation_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per split and column, before and after imputation."""
    training_df = training_table_literal(spark, data_dir)
    imputed_df = impute_splits(training_df, NEXT_SEASON_HITS)
    return impute.build_imputation_report(
        training_df, imputed_df, MODEL_COLUMNS, by=[SPLIT]
    )


def next_season_labels(
    spark: SparkSession, data_dir: str, test_seasons: Collection[int] = (2014, 2015)
) -> DataFrame:
    """Return hits and next-season hits per batter-season, including archived seasons."""
    all_plays = baseball.with_hit_flag(
        baseball.filter_valid_dates(stack_play_sources(spark, data_dir))
    )
    totals = aggregate_by_period(all_plays, BATTERS, {"hits": "hit_flag"})
    labelled_df = materialize(labels.add_next_period_label(totals, BATTERS, "hits"))
    return labels.split_by_period(labelled_df, SEASON, test_seasons)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Pearson and Spearman correlation with next-season hits."""
    seasons = inputs.load_labelled_seasons(spark, data_dir)
    return compute_label_correlations(seasons, FEATURES, NEXT_SEASON_HITS.label)
