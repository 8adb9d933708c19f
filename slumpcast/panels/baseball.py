"""Batter and pitcher panels built from baseball play-by-play records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import (
    date_digits,
    date_from_digits,
    evaluated_once,
    flag_above,
    flag_equals,
    map_codes,
    period_of,
)
from slumpcast.operators.aggregate import aggregate
from slumpcast.operators.joins import decode
from slumpcast.operators.shape import move_columns_to_front, project
from slumpcast.spec import Panel, Rule, Study

SEASON = "mlb_season"
PLAY_KEY = ["game_id", "event_number"]

BATTERS = Panel(entity="batter", period=SEASON, date="game_date", session="game_id")
PITCHERS = Panel(entity="pitcher", period=SEASON, date="game_date", session="game_id")

# Batters slump with few hits or many strikeouts; the directions are reversed for pitchers.
BATTER_SLUMPS = (Rule("hits", 15, "low"), Rule("strikeouts", 85, "high"))
PITCHER_SLUMPS = (Rule("hits", 85, "high"), Rule("strikeouts", 15, "low"))
BATTER_STREAKS = (
    Rule("hits", 85, "high", "streak"),
    Rule("strikeouts", 15, "low", "streak"),
)

NEXT_SEASON_HITS = Study(BATTERS, BATTER_SLUMPS, target="hits")

# Glossary labels for a strikeout and for a runner caught stealing.
STRIKEOUT = "so"
CAUGHT_STEALING = "cs"

# Hit type by number of bases.
HIT_TYPES = {1: "single", 2: "double", 3: "triple", 4: "home_run"}

# Columns placed first in a prepared table to make a game easy to read.
LEADING_COLUMNS = (
    "game_id",
    "game_date",
    "event_number",
    "batter",
    "pitcher",
    "pitch_sequence",
    "pitcher_hand",
    "hit_flag",
    "strikeout_flag",
    "batted_ball_type",
    "fielded_by",
    "hit_location",
    "event_type",
    "event_descr",
)


def hit_flag() -> Column:
    """Return 1 for a play worth at least one base, otherwise 0."""
    return flag_above("hit_value", 0)


def with_game_date(df: DataFrame) -> DataFrame:
    """Parse ``game_date`` and the season from ``game_id``; both are null if the date is invalid."""
    with_digits = df.withColumn("_digits", evaluated_once(date_digits("game_id")))
    with_date = with_digits.withColumn(
        "game_date", evaluated_once(date_from_digits("_digits"))
    )
    return with_date.withColumn(SEASON, period_of("game_date")).drop("_digits")


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Return the rows with a valid date, adding ``game_date`` and the season."""
    return with_game_date(df).filter(F.col("game_date").isNotNull())


def filter_invalid_dates(df: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_dates`, with their original columns."""
    return project(with_game_date(df).filter(F.col("game_date").isNull()), df.columns)


def with_hit_flag(plays: DataFrame) -> DataFrame:
    """Add ``hit_flag``, which does not require the glossary."""
    return plays.withColumn("hit_flag", hit_flag())


def with_flags(plays: DataFrame, glossary: DataFrame | None) -> DataFrame:
    """Decode ``event_type`` using the glossary, then add ``hit_flag`` and ``strikeout_flag``.

    If ``glossary`` is ``None``, ``plays`` must already have an ``event_descr`` column.
    """
    if glossary is not None:
        plays = decode(plays, "event_type", glossary, "event_descr")
    elif "event_descr" not in plays.columns:
        raise ValueError(
            "plays that are not decoded must already have an event_descr column"
        )
    return plays.withColumns(
        {
            "hit_flag": hit_flag(),
            "strikeout_flag": flag_equals("event_descr", STRIKEOUT),
        }
    )


def prepare(
    plays: DataFrame, glossary: DataFrame | None, add_hit_type: bool = True
) -> DataFrame:
    """Add flags to dated plays and reorder the columns. Needs no shuffle and supports streaming.

    Args:
        glossary: lookup table for ``event_type``; pass ``None`` if the plays are already decoded.
        add_hit_type: whether to add ``hit_type``.
    """
    plays = with_flags(plays, glossary)
    if add_hit_type:
        plays = plays.withColumn("hit_type", map_codes("hit_value", HIT_TYPES))
    return move_columns_to_front(plays, LEADING_COLUMNS)


def game_totals(flagged_plays: DataFrame, panel: Panel = BATTERS) -> DataFrame:
    """Aggregate hits, hits per play and strikeouts by player and game.

    The date is derived from the game id, so it is parsed after aggregation instead of per play.
    """
    agg_spec = {
        "hit_flag": {"hits": "sum", "batting_avg": "mean"},
        "strikeout_flag": {"strikeouts": "sum"},
    }
    totals = filter_valid_dates(
        aggregate(flagged_plays, ["game_id", panel.entity], agg_spec)
    )
    return move_columns_to_front(totals, [SEASON, "game_id", "game_date"])
