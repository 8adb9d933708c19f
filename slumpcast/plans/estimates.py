"""Sketch-based approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slumpcast.operators import sketches
from slumpcast.operators.shape import project
from slumpcast.panels import batting, quality
from slumpcast.panels.baseball import BATTER_SLUMPS, BATTERS, SEASON
from slumpcast.plans.inputs import load_dated_plays, load_game_totals


def approx_hit_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each season's quartiles of hits per batter and per game, within 0.1% rank error."""
    return batting.approx_hit_quartiles(load_dated_plays(spark, data_dir))


def approx_slump_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate both slump thresholds per batter-season, within 0.1% rank error."""
    return sketches.approx_thresholds(
        load_game_totals(spark, data_dir), BATTERS, BATTER_SLUMPS
    )


def approx_season_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batters, games, matchups and cumulative batters per season (~1% error)."""
    return quality.approx_cardinalities(load_dated_plays(spark, data_dir))


def approx_dominant_batters(
    spark: SparkSession, data_dir: str, share: float = 0.015
) -> DataFrame:
    """Find batter ids with a disproportionate share of a season's plays, usually placeholders."""
    heavy_hitters = sketches.approx_heavy_hitters(
        load_dated_plays(spark, data_dir), "batter", [SEASON], share
    )
    renames = {"total": "season_plays", "estimate": "estimated_plays"}
    return project(heavy_hitters, [*BATTERS.series, *renames], renames)
