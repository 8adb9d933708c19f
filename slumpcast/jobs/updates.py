"""Incremental table updates for scoring corrections and new seasons.

Every update ends in an idempotent merge into a :class:`~slumpcast.sources.keyed.KeyedTable`,
so an update that fails at any point is safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import all_present, any_missing
from slumpcast.operators.aggregate import aggregate, distinct_keys, aggregate_by_period
from slumpcast.operators.joins import get_latest_per_key
from slumpcast.operators.labels import add_next_period_label
from slumpcast.operators.shape import union_by_name
from slumpcast.operators.skew import fits_broadcast, skew_join
from slumpcast.operators.slumps import slump_features
from slumpcast.panels import baseball
from slumpcast.panels.baseball import BATTER_SLUMPS, BATTERS, PLAY_KEY, SEASON
from slumpcast.sources.keyed import KeyedTable
from slumpcast.sources.quarantine import write_quarantine
from slumpcast.workspace import materialize

# When a play has several corrections, the last one in this sort order takes precedence.
CORRECTION_ORDER_COLUMNS = ["issued_at", "correction_id"]
# Columns that describe the corrected result of a play.
CORRECTION_VALUE_COLUMNS = ["change_kind", "batter", "event_type", "hit_value"]
# Play tables are partitioned by the year in the game id, even if the id's date is invalid.
GAME_YEAR_PARTITIONING = {
    "partition_by": ["game_year"],
    "derived": {"game_year": "coalesce(try_cast(substring(game_id, 4, 4) AS int), 0)"},
}


def _is_delete() -> Column:
    return F.col("change_kind").eqNullSafe("delete")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each play, ignoring rows with an incomplete key."""
    return get_latest_per_key(
        corrections.filter(all_present(PLAY_KEY)), PLAY_KEY, CORRECTION_ORDER_COLUMNS
    )


def store_plays(plays: DataFrame, path: str) -> KeyedTable:
    """Create the plays table, adding ``correction_id`` to track which correction wrote a row."""
    df = plays.withColumn("correction_id", F.lit(None).cast("long"))
    return KeyedTable.create(df, path, PLAY_KEY, **GAME_YEAR_PARTITIONING)


def record_corrections(plays: KeyedTable, corrections: DataFrame) -> DataFrame:
    """Record a batch of corrections and return the latest correction for each affected play.

    Corrections are persisted under the plays table's ``rulings/`` directory, so that a
    late-arriving correction cannot overwrite a newer one. Corrections with an incomplete play key
    are written to ``quarantine/``, with one directory per batch.
    """
    quarantine_path = f"{plays.path}/quarantine/delivery={plays.latest_version() + 1}"
    write_quarantine(corrections.filter(any_missing(PLAY_KEY)), quarantine_path)
    corrections_path = f"{plays.path}/rulings"
    corrections_table = KeyedTable(
        plays.spark,
        corrections_path,
        corrections.schema,
        PLAY_KEY,
        **GAME_YEAR_PARTITIONING,
    )
    stored_df = corrections_table.read(corrections_table.partitions_of(corrections))
    matched_df = stored_df.join(
        distinct_keys(corrections, PLAY_KEY), PLAY_KEY, "left_semi"
    )
    latest_df = materialize(
        get_latest_corrections(union_by_name([corrections, matched_df]))
    )
    corrections_table.merge(latest_df)
    return latest_df


def merge_corrections(plays: KeyedTable, corrections: DataFrame) -> None:
    """Apply a batch of corrections, upserting or deleting each play per its latest correction.

    The affected year partitions are compacted immediately, so that reads remain a plain scan.
    """
    plays.merge(record_corrections(plays, corrections), deleted=_is_delete())
    plays.compact()


def store_features(plays: DataFrame, glossary: DataFrame, path: str) -> KeyedTable:
    """Store totals and slump features per batter-season, with per-game totals under ``games/``."""
    totals_df = baseball.game_totals(baseball.with_flags(plays, glossary)).drop(
        "batting_avg"
    )
    games_table = KeyedTable.create(totals_df, f"{path}/games", BATTERS.keys, [SEASON])
    features = slump_features(games_table.read(), BATTERS, BATTER_SLUMPS, summed=True)
    return KeyedTable.create(features, path, BATTERS.series, [SEASON])


def _recompute_game_totals(
    plays: DataFrame, corrections: DataFrame, glossary: DataFrame
) -> DataFrame:
    """Recompute play, hit and strikeout totals for each batter-game affected by a correction."""

    def get_contributions(df: DataFrame, weight: Column, changed: Column) -> DataFrame:
        return baseball.with_flags(df, glossary).select(
            "game_id",
            "batter",
            changed.alias("changed"),
            weight.alias("plays"),
            (weight * F.col("hit_flag")).alias("hits"),
            (weight * F.col("strikeout_flag")).alias("strikeouts"),
        )

    corrected_keys = corrections.select(*PLAY_KEY, F.lit(1).alias("_ruled"))
    # Materializing one side lets Spark split skewed games itself, avoiding a skew detection pass.
    game_ids = materialize(distinct_keys(corrections, ["game_id"]))
    projected_df = plays.select(*PLAY_KEY, "batter", "event_type", "hit_value")
    game_plays_df = materialize(projected_df.join(game_ids, "game_id", "left_semi"))
    flagged_df = skew_join(
        game_plays_df, corrected_keys, PLAY_KEY, small=fits_broadcast(corrected_keys)
    )
    superseded, one = F.zeroifnull("_ruled"), F.lit(1)
    contributions = [
        get_contributions(flagged_df, one - superseded, superseded),
        get_contributions(corrections.filter(~_is_delete()), one, one),
    ]
    aggregations = {
        name: {name: "sum"} for name in ("changed", "plays", "hits", "strikeouts")
    }
    totals_df = aggregate(
        union_by_name(contributions), ["game_id", "batter"], aggregations
    )
    return baseball.filter_valid_dates(totals_df.filter(F.col("changed") > 0))


def refresh_features(
    features: KeyedTable, plays: DataFrame, corrections: DataFrame, glossary: DataFrame
) -> None:
    """Recompute features for the batter-seasons affected by corrections to ``plays``.

    The plays are scanned once to re-aggregate the corrected games. The remaining games of those
    batter-seasons come from the stored totals, and unaffected batter-seasons are not rewritten.
    A batter-season with no remaining plays is deleted.

    To keep features in sync with the plays table, call this with the result of
    :func:`record_corrections` before merging the corrections into that table.
    """
    projected_df = corrections.select(
        *PLAY_KEY, *CORRECTION_ORDER_COLUMNS, *CORRECTION_VALUE_COLUMNS
    )
    updated_totals = materialize(
        _recompute_game_totals(
            plays, materialize(get_latest_corrections(projected_df)), glossary
        )
    )
    games_table = KeyedTable.open(features.spark, f"{features.path}/games")
    games_table.merge(updated_totals, deleted=F.col("plays") == 0)

    affected_keys = distinct_keys(updated_totals, BATTERS.series)
    season_games = games_table.read(games_table.partitions_of(updated_totals))
    affected_games = skew_join(season_games, affected_keys, BATTERS.series, "left_semi")
    updated_features = slump_features(
        affected_games, BATTERS, BATTER_SLUMPS, summed=True
    )
    features.merge(
        affected_keys.join(updated_features, BATTERS.series, "left"),
        deleted=F.col("hits").isNull(),
    )


def _aggregate_season_totals(prepared_df: DataFrame) -> DataFrame:
    return aggregate_by_period(
        prepared_df, BATTERS, {"hits": "hit_flag", "strikeouts": "strikeout_flag"}
    )


def store_seasons(prepared_df: DataFrame, path: str) -> KeyedTable:
    """Store batter-season totals labelled with next season's hits, partitioned by season."""
    labelled = add_next_period_label(
        _aggregate_season_totals(prepared_df), BATTERS, "hits"
    )
    return KeyedTable.create(labelled, path, BATTERS.series, partition_by=[SEASON])


def upsert_season(seasons: KeyedTable, prepared_df: DataFrame, season: int) -> None:
    """Insert or replace one season, and backfill the previous season's labels.

    Reads only that season's plays, and the stored rows for that season and the adjacent ones.
    """
    season_col = F.col(SEASON)
    stored_df = seasons.read(season_col.between(season - 1, season + 1))
    totals_df = materialize(
        _aggregate_season_totals(prepared_df.filter(season_col == season))
    )
    adjacent_df = stored_df.filter(season_col != season).select(*totals_df.columns)
    labelled = add_next_period_label(
        union_by_name([totals_df, adjacent_df]), BATTERS, "hits"
    ).filter(season_col <= season)
    deleted_df = stored_df.filter(season_col == season).join(
        totals_df, BATTERS.series, "left_anti"
    )
    changes_df = union_by_name([labelled, deleted_df.select(*BATTERS.series)])
    seasons.merge(changes_df, deleted=F.col("hits").isNull())
