"""Queries that prepare, store and validate typed plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpcast.jobs import preparation
from slumpcast.operators.aggregate import aggregate
from slumpcast.operators.shape import union_by_name
from slumpcast.panels import baseball, quality
from slumpcast.panels.baseball import SEASON
from slumpcast.plans import inputs
from slumpcast.sources import tables
from slumpcast.sources.catalog import load
from slumpcast.tasks import materialize_if_large
from slumpcast.workspace import new_output_path


def prepare_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated play with its season, event label, hit and strikeout flags and hit type."""
    plays, glossary = inputs.load_plays_and_glossary(spark, data_dir)
    return preparation.prepare_table(
        plays, glossary, new_output_path(spark, "preparation")
    )


def prepare_predecoded_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add dates and flags to archived plays, using their existing event labels."""
    archive = load(spark, data_dir, "archive_plays")
    output_path = new_output_path(spark, "preparation")
    return preparation.prepare_table(archive, None, output_path, name_hits=False)


def prepared_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip prepared plays through CSV. Missing-value tokens are read back as null."""
    prepared = inputs.prepared_plays(spark, data_dir)
    path = new_output_path(spark, "handoff")
    tables.write_csv(prepared, path)
    return tables.read_csv(spark, path, prepared.schema)


def one_game_sample(
    spark: SparkSession, data_dir: str, game_id: str = "A0A201403310"
) -> DataFrame:
    """Return one game's prepared plays and write them to CSV for manual inspection."""
    prepared = inputs.prepared_plays(spark, data_dir)
    return preparation.write_sample(prepared, game_id, new_output_path(spark, "sample"))


def season_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plays partitioned by season, overwrite the latest partition and return game totals."""
    path = new_output_path(spark, "season-store")
    plays = baseball.filter_valid_dates(load(spark, data_dir, "plays"))
    tables.write_by_period(plays, path, SEASON)
    seasons_to_reload = tables.list_period_partitions(spark, path, SEASON)[-1:]
    tables.overwrite_period_partitions(
        plays.filter(F.col(SEASON).isin(seasons_to_reload)), path, SEASON
    )

    stored_plays = baseball.with_hit_flag(
        tables.read_table(spark, path, schema=plays.schema)
    )
    measures = {
        "game_id": {"plays": "count"},
        "batter": {"batters": "nunique"},
        "hit_flag": {"hits": "sum"},
    }
    return materialize_if_large(
        aggregate(stored_plays, ["game_id", SEASON, "game_date"], measures)
    )


def stack_play_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw current and archived plays by name, keeping the columns of both."""
    return union_by_name(
        load(spark, data_dir, name) for name in ("plays", "archive_plays")
    )


def event_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event code coverage per season. Undecoded plays can never count as strikeouts."""
    plays, glossary = inputs.load_plays_and_glossary(spark, data_dir)
    return quality.code_coverage(baseball.filter_valid_dates(plays), glossary)


def repeated_play_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate play keys, including undated plays, and count their distinct versions."""
    return quality.find_duplicate_keys(
        load(spark, data_dir, "plays"), baseball.PLAY_KEY
    )
