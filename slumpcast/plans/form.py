"""Queries for slumps, streaks and recent form of batters and pitchers.

A batter is in a hitting slump while their season-to-date mean hits per game is in the bottom
15% of its values for that season, and in a strikeout slump while their mean strikeouts per game
is in the top 15%. The ``_literal`` queries use :attr:`slumpcast.spec.Mode.LITERAL`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slumpcast.jobs.forecast import write_detail_previews
from slumpcast.operators import slumps
from slumpcast.operators.chance import run_permutation_test
from slumpcast.operators.shape import move_columns_to_front, project
from slumpcast.panels.baseball import (
    BATTER_SLUMPS,
    BATTER_STREAKS,
    BATTERS,
    PITCHER_SLUMPS,
    PITCHERS,
    SEASON,
)
from slumpcast.plans.inputs import load_game_totals
from slumpcast.spec import Mode, get_rule_metrics
from slumpcast.workspace import new_output_path

METRICS = get_rule_metrics(BATTER_SLUMPS)
BASEBALL_COLUMN_NAMES = {
    "sessions": "games",
    "start_session": "start_game_id",
    "ends_period": "ends_season",
    "value": "game_total",
}


def slump_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and length of hitting and strikeout slumps per batter-season."""
    return slumps.slump_features(
        load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS
    ).drop(*METRICS)


def slump_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slump features from a global running mean, with at most two games per slump."""
    features = slumps.slump_features(
        load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS, Mode.LITERAL
    )
    return features.drop(*METRICS)


def slump_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season's slump statistics between literal and entity mode."""
    comparison = slumps.compare_modes(
        load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS
    )
    return comparison.withColumnRenamed("series", "batters")


def hot_streak_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hot streak features using the inverted slump rules: high hits and low strikeouts."""
    return slumps.slump_features(
        load_game_totals(spark, data_dir), BATTERS, BATTER_STREAKS
    ).drop(*METRICS)


def pitcher_slump_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and slump features (high hits allowed, low strikeouts) per pitcher-season."""
    return slumps.slump_features(
        load_game_totals(spark, data_dir, PITCHERS), PITCHERS, PITCHER_SLUMPS
    )


def slump_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's games with running means, thresholds, slump flags and slump ids."""
    return slumps.slump_detail(
        load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS
    )


def slump_detail_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batter games with global row indexes and means, thresholds, flags and slump ids."""
    return slumps.slump_detail(
        load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS, Mode.LITERAL
    )


def slump_detail_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 2,000 literal-mode slump detail rows per metric and write them as CSV."""
    detail = slump_detail_literal(spark, data_dir)
    previews = write_detail_previews(
        detail, BATTERS, BATTER_SLUMPS, new_output_path(spark, "preview")
    )
    return (
        move_columns_to_front(previews, ["metric"])
        .drop("kind")
        .withColumnsRenamed(BASEBALL_COLUMN_NAMES)
    )


def slump_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slump's start date, end date, length and whether it ran to the season's end."""
    spells = slumps.slump_spells(
        load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS
    )
    return spells.drop("kind", "start_session").withColumnsRenamed(
        BASEBALL_COLUMN_NAMES
    )


def longest_slumps(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the longest hitting slumps and the longest strikeout slumps of each season."""
    spells = slumps.slump_spells(
        load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS
    )
    columns = [
        "metric",
        "place",
        "batter",
        "start_session",
        "start_date",
        "end_date",
        "sessions",
    ]
    return project(
        slumps.longest_spells(spells, BATTERS, places),
        [SEASON, *columns],
        BASEBALL_COLUMN_NAMES,
    )


def slump_threshold_sweep(
    spark: SparkSession, data_dir: str, tails: Sequence[int] = (5, 10, 15, 20, 25)
) -> DataFrame:
    """Compute slump counts and lengths per season for each tail percentile."""
    return slumps.threshold_sweep(
        load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS, tails
    )


def slump_chance_test(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Run a permutation test on each batter-season's mean slump length by shuffling game order."""
    results = run_permutation_test(
        load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS, seed=seed
    )
    return results.drop("kind").withColumnsRenamed(BASEBALL_COLUMN_NAMES)


def rolling_ten_game_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batter's ten-game rolling mean with their season-to-date mean, per game."""
    return slumps.rolling_form(
        load_game_totals(spark, data_dir), BATTERS, METRICS, span=10
    )
