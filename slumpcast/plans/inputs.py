"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slumpcast.operators.labels import build_labelled_features
from slumpcast.panels import baseball
from slumpcast.sources.catalog import load
from slumpcast.sources.sidecars import field_names
from slumpcast.sources.yearly import YearlyFiles
from slumpcast.spec import Panel

# The yearly source files required for a complete load.
EXPECTED_FILES = YearlyFiles("all{year}.csv", first_year=2010, last_year=2016)


def load_field_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the field names of the play files."""
    return field_names(load(spark, data_dir, "column_listing"))


def load_plays_and_glossary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw plays and the event code glossary."""
    return load(spark, data_dir, "plays"), load(spark, data_dir, "event_glossary")


def load_dated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays with a valid date, adding date, season and hit flag columns."""
    return baseball.with_hit_flag(
        baseball.filter_valid_dates(load(spark, data_dir, "plays"))
    )


def prepared_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and fully prepare the plays. Spark prunes any unused columns."""
    plays, glossary = load_plays_and_glossary(spark, data_dir)
    return baseball.prepare(baseball.filter_valid_dates(plays), glossary)


def load_game_totals(
    spark: SparkSession, data_dir: str, panel: Panel = baseball.BATTERS
) -> DataFrame:
    """Load plays and aggregate them to totals per player and game."""
    return baseball.game_totals(
        baseball.with_flags(*load_plays_and_glossary(spark, data_dir)), panel
    )


def load_labelled_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features and the next-season hits label for each batter-season."""
    return build_labelled_features(
        load_game_totals(spark, data_dir), baseball.NEXT_SEASON_HITS
    )
