"""Totals, rates and distributions by game and by season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpcast.jobs.preparation import write_report
from slumpcast.operators import joins
from slumpcast.operators.aggregate import aggregate, aggregate_by_period
from slumpcast.operators.effects import compute_opponent_adjusted_rates
from slumpcast.panels import batting, quality
from slumpcast.panels.baseball import BATTERS, PITCHERS, SEASON
from slumpcast.plans import inputs
from slumpcast.sources.catalog import load
from slumpcast.workspace import materialize, new_output_path


def player_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits, hits per play and strikeouts per batter and game."""
    return inputs.load_game_totals(spark, data_dir)


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games, plays, hits, strikeouts and hits per play per batter and season."""
    return batting.season_totals(inputs.prepared_plays(spark, data_dir))


def player_hit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count singles, doubles, triples and home runs per batter and season."""
    return batting.hit_types(inputs.load_dated_plays(spark, data_dir))


def pitcher_season_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by pitcher and season into columns named ``<column>_<measure>``."""
    measures = {
        "hit_flag": ["sum", "mean", "count"],
        "strikeout_flag": ["sum", "mean"],
        "hit_value": ["sum", "mean", "count"],
        "batter": ["nunique"],
        "game_id": ["nunique"],
    }
    plays = inputs.prepared_plays(spark, data_dir)
    return aggregate(plays, PITCHERS.series, measures, combine=True)


def season_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available seasons with their sizes and roles (train, test or label-only)."""
    return quality.season_inventory(inputs.load_dated_plays(spark, data_dir))


def player_hit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each season's hit distribution across batters with at least 40 hits."""
    return write_report(
        inputs.load_dated_plays(spark, data_dir),
        "player",
        new_output_path(spark, "report"),
    )


def game_hit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each season's hit distribution across games with at least one hit."""
    return write_report(
        inputs.load_dated_plays(spark, data_dir),
        "game",
        new_output_path(spark, "report"),
    )


def caught_stealing_adjusted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batting averages with and without at-bats ended by a caught stealing."""
    return batting.adjusted_averages(inputs.prepared_plays(spark, data_dir))


def opponent_adjusted_hit_rates(
    spark: SparkSession, data_dir: str, penalty: float = 100
) -> DataFrame:
    """Compute each batter-season's hits per play, raw and adjusted for the pitchers faced."""
    plays = inputs.load_dated_plays(spark, data_dir)
    rates = compute_opponent_adjusted_rates(
        plays, SEASON, "batter", "pitcher", "hit_flag", penalty
    )
    return rates.withColumnRenamed("events", "plays")


def _load_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "rosters").withColumnRenamed("player", "batter")


def roster_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batter-season keys that would fan out in a left join to rosters, with row counts."""
    plays = inputs.load_dated_plays(spark, data_dir)
    return joins.find_fanout_keys(
        plays, _load_rosters(spark, data_dir), BATTERS.series
    ).select(
        *BATTERS.series,
        F.col("matches").alias("roster_rows"),
        (F.col("matches") - 1).alias("added_rows"),
    )


def attach_roster_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich batter-season hits with team, batting side and age from the latest roster entry."""
    hits = aggregate_by_period(
        inputs.load_dated_plays(spark, data_dir), BATTERS, {"hits": "hit_flag"}
    )
    latest_entries = joins.get_latest_per_key(
        _load_rosters(spark, data_dir), BATTERS.series, ["roster_id"]
    )
    return joins.left_join_without_fanout(
        materialize(hits), latest_entries.drop("roster_id"), BATTERS.series
    )
