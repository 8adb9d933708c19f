"""Queries that forecast each batter's next-season hits and evaluate the forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from slumpcast.jobs import evaluation, forecast, outlook
from slumpcast.learning import PREDICTION, RESIDUAL, experiments
from slumpcast.learning.clusters import assign_clusters
from slumpcast.learning.evaluation import summarize_errors_by_method, naive_predictions
from slumpcast.learning.forest import ForestSettings
from slumpcast.learning.precedents import find_nearest_series
from slumpcast.operators.aggregate import aggregate_by_period
from slumpcast.operators.labels import build_training_table, with_label
from slumpcast.operators.shape import filter_by_minimum
from slumpcast.operators.slumps import rate_profiles
from slumpcast.panels.baseball import BATTER_SLUMPS, BATTERS, NEXT_SEASON_HITS, SEASON
from slumpcast.plans.inputs import (
    load_dated_plays,
    load_game_totals,
    load_labelled_seasons,
)
from slumpcast.spec import Mode
from slumpcast.workspace import new_output_path

STUDY = NEXT_SEASON_HITS


def forecast_next_season(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Train a random forest on earlier seasons and score the held-out season."""
    output_dir = new_output_path(spark, "forecast")
    settings = ForestSettings(seed=seed)
    return forecast.run_forecast(
        load_game_totals(spark, data_dir), STUDY, output_dir, settings=settings
    )


def forecast_next_season_literal(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Run the forecast job on literal-mode slump features, imputing missing features and labels."""
    output_dir = new_output_path(spark, "forecast")
    settings = ForestSettings(seed=seed)
    return forecast.run_forecast(
        load_game_totals(spark, data_dir),
        STUDY,
        output_dir,
        settings=settings,
        mode=Mode.LITERAL,
    )


def score_upcoming_season(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Predict hits in the upcoming season for each batter in the latest season."""
    output_dir = new_output_path(spark, "upcoming")
    settings = ForestSettings(seed=seed)
    predictions = forecast.forecast_next_period(
        load_game_totals(spark, data_dir), STUDY, output_dir, settings
    )
    return predictions.withColumnRenamed("target_period", "target_season")


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a deterministic ridge regression forecast on the same features as the random forest."""
    output_dir = new_output_path(spark, "linear")
    predictions = forecast.run_linear_forecast(
        load_game_totals(spark, data_dir), STUDY, output_dir
    )
    return predictions.select(*BATTERS.series, STUDY.label, PREDICTION, RESIDUAL)


def forecast_intervals(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return random forest forecasts for the held-out season with 80% prediction intervals."""
    output_dir = new_output_path(spark, "ranges")
    settings = ForestSettings(seed=seed)
    training_df = build_training_table(load_game_totals(spark, data_dir), STUDY)
    return outlook.run_interval_forecast(training_df, STUDY, output_dir, settings)


def batter_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each batter in the held-out season plays the next season."""
    training_df = build_training_table(load_game_totals(spark, data_dir), STUDY)
    return outlook.run_retention_forecast(
        training_df, STUDY, new_output_path(spark, "returns")
    )


def comparable_batters(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Find other batters' seasons nearest to each current batter's, with their next-season hits."""
    renames = {
        "comparable_period": "comparable_season",
        "comparable_entity": "comparable_batter",
        "comparable_label": "comparable_next_hits",
    }
    seasons = load_labelled_seasons(spark, data_dir)
    return find_nearest_series(seasons, STUDY, places).withColumnsRenamed(renames)


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season errors for the persistence (same hits) and historical mean baselines."""
    totals = aggregate_by_period(
        load_dated_plays(spark, data_dir), BATTERS, {"hits": "hit_flag"}
    )
    seasons = with_label(totals, STUDY)
    baselines = naive_predictions(seasons, SEASON, "hits")
    errors = summarize_errors_by_method(
        seasons.withColumns(baselines), list(baselines), STUDY.label, [SEASON]
    )
    return errors.withColumnRenamed("rows", "batters")


def forecast_scorecard(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compare random forest, ridge and naive baseline errors on the test season."""
    output_dir = new_output_path(spark, "scorecard")
    settings = ForestSettings(seed=seed)
    errors = evaluation.run_scorecard(
        load_game_totals(spark, data_dir), STUDY, output_dir, settings
    )
    return errors.withColumnRenamed("rows", "batters")


def forecast_backtest(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Backtest the random forest on each season, training only on earlier seasons."""
    seasons = load_labelled_seasons(spark, data_dir)
    predictions = experiments.backtest(seasons, STUDY, ForestSettings(seed=seed))
    return predictions.select(
        *BATTERS.series, "train_rows", STUDY.label, PREDICTION, RESIDUAL
    )


def slump_feature_ablation(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Ablate the slump features by comparing predictions from all features and from totals only."""
    output_dir = new_output_path(spark, "ablation")
    settings = ForestSettings(seed=seed)
    return evaluation.run_ablation(
        load_game_totals(spark, data_dir), STUDY, output_dir, settings
    )


def forest_settings_search(
    spark: SparkSession,
    data_dir: str,
    trees: Sequence[int] = (12, 48),
    depths: Sequence[int] = (4, 8, 12),
    seed: int = 0,
) -> DataFrame:
    """Return validation errors for a grid of tree counts and depths; the test season is unused."""
    param_grid = [
        ForestSettings(num_trees, depth, seed=seed)
        for num_trees, depth in product(trees, depths)
    ]
    output_dir = new_output_path(spark, "settings-search")
    return evaluation.run_settings_search(
        load_game_totals(spark, data_dir), STUDY, output_dir, param_grid
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute each feature's random forest importance and its effect on test-season error."""
    seasons = load_labelled_seasons(spark, data_dir)
    return experiments.compute_feature_importance(
        seasons, STUDY, ForestSettings(seed=seed)
    )


def batter_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    profiles: int = 5,
    min_games: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster batter-seasons by their per-game hit, strikeout and slump rates."""
    rates = rate_profiles(load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS)
    eligible_df = filter_by_minimum(rates, "sessions", min_games).drop("sessions")
    features = [name for name in eligible_df.columns if name not in BATTERS.series]
    return assign_clusters(eligible_df, features, profiles, seed)
