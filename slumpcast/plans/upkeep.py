"""Queries that write a table, apply an incremental update and return the updated table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpcast.jobs import updates
from slumpcast.panels.baseball import BATTERS, SEASON
from slumpcast.plans import inputs
from slumpcast.sources import tables
from slumpcast.sources.catalog import load
from slumpcast.workspace import new_output_path


def merge_play_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge scorer corrections into the stored plays and return all plays, even undated ones."""
    table = updates.store_plays(
        load(spark, data_dir, "plays"), new_output_path(spark, "plays")
    )
    updates.merge_corrections(table, load(spark, data_dir, "play_corrections"))
    return table.read()


def refresh_corrected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the batter-seasons affected by corrections and return the full feature table."""
    plays, glossary = inputs.load_plays_and_glossary(spark, data_dir)
    table = updates.store_features(plays, glossary, new_output_path(spark, "features"))
    updates.refresh_features(
        table, plays, load(spark, data_dir, "play_corrections"), glossary
    )
    return table.read()


def add_new_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest season and return every batter-season with its ``update_kind``."""
    output_path = new_output_path(spark, "seasons")
    plays_path = f"{output_path}/plays"
    prepared = inputs.prepared_plays(spark, data_dir)
    flags = prepared.select(*BATTERS.series, "hit_flag", "strikeout_flag")
    tables.write_by_period(flags, plays_path, SEASON)
    seasons = tables.list_period_partitions(spark, plays_path, SEASON)
    read_plays = partial(
        tables.read_periods, spark, plays_path, SEASON, schema=flags.schema
    )

    season = F.col(SEASON)
    latest_season = max(seasons, default=0)
    table = updates.store_seasons(read_plays(seasons[:-1]), f"{output_path}/seasons")
    updates.upsert_season(table, read_plays(seasons[-1:]), latest_season)
    update_kind = (
        F.when(season == latest_season, "inserted")
        .when(
            (season == latest_season - 1) & F.col("next_year_hits").isNotNull(),
            "labelled",
        )
        .otherwise("unchanged")
    )
    return table.read().withColumn("update_kind", update_kind)
