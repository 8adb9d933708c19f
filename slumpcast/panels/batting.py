"""Season reports on batters and pitchers. Input plays must have dates and the required flags."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import all_present, ratio
from slumpcast.operators.aggregate import (
    aggregate,
    aggregate_by_period,
    summarize_rates,
)
from slumpcast.operators.distribution import build_distribution_report
from slumpcast.operators.shape import filter_by_minimum, union_by_name
from slumpcast.operators.sketches import approx_quartiles
from slumpcast.operators.skew import fits_broadcast
from slumpcast.panels.baseball import BATTERS, CAUGHT_STEALING, HIT_TYPES, SEASON
from slumpcast.workspace import materialize

HIT_MEASURES = ("hits", "batting_average", "at_bats")
HALF_INNING = ["game_id", "inning", "batting_team"]


class ReportLevel(NamedTuple):
    """The grouping column of a hit report and its default minimum hit count."""

    column: str
    min_hits: int


LEVELS = {"player": ReportLevel("batter", 40), "game": ReportLevel("game_id", 1)}


def report_level(name: str) -> ReportLevel:
    """Look up a report level by name."""
    if name not in LEVELS:
        raise ValueError(f"level must be one of {list(LEVELS)}, not {name!r}")
    return LEVELS[name]


def hit_distribution(
    plays: DataFrame, level: str, min_hits: int | None = None
) -> DataFrame:
    """Return each season's distribution of hits by batter (``"player"``) or by game."""
    key, default_min_hits = report_level(level)
    minimum = default_min_hits if min_hits is None else min_hits
    return build_distribution_report(
        plays, SEASON, key, "hit_flag", HIT_MEASURES, minimum
    )


def approx_hit_quartiles(plays: DataFrame) -> DataFrame:
    """Estimate the quartiles of :func:`hit_distribution`, with one row per season and level."""
    totals = [
        filter_by_minimum(
            summarize_rates(plays, [SEASON, key], "hit_flag", HIT_MEASURES),
            "hits",
            minimum,
        ).select(SEASON, F.lit(name).alias("level"), "hits")
        for name, (key, minimum) in LEVELS.items()
    ]
    return approx_quartiles(union_by_name(totals), "hits", [SEASON, "level"])


def season_totals(plays: DataFrame) -> DataFrame:
    """Aggregate games, plays, hits, strikeouts and hits per play by batter and season."""
    agg_spec = {
        "game_id": {"games": "nunique"},
        "hit_flag": {"at_bats": "count", "hits": "sum"},
        "strikeout_flag": {"strikeouts": "sum"},
    }
    totals = aggregate(plays, BATTERS.series, agg_spec)
    return totals.withColumn("batting_average", ratio("hits", "at_bats"))


def hit_types(plays: DataFrame) -> DataFrame:
    """Count hits by type per batter and season; hits worth more than four bases are untyped."""
    bases = F.col("hit_value")
    return (
        plays.filter(all_present(BATTERS.series))
        .groupBy(*BATTERS.series)
        .agg(
            F.sum("hit_flag").alias("hits"),
            *(
                F.count_if(bases == value).alias(f"{name}s")
                for value, name in HIT_TYPES.items()
            ),
            F.count_if(bases > max(HIT_TYPES)).alias("untyped_hits"),
        )
    )


def adjusted_averages(plays: DataFrame) -> DataFrame:
    """Compute batting averages that exclude caught-stealing plays ending a half-inning.

    These plays end the at-bat through no fault of the batter. The first pass computes totals and
    identifies caught-stealing plays; the second finds the last event of those half-innings.
    """
    is_caught_stealing = (F.col("event_descr") == CAUGHT_STEALING) & (
        F.col("hit_flag") == 0
    )
    event_key = [*HALF_INNING, "event_number"]
    partial_totals = materialize(
        plays.filter(all_present(BATTERS.series))
        .groupBy(
            *BATTERS.series,
            *(
                F.when(is_caught_stealing, F.col(name)).alias(name)
                for name in event_key
            ),
        )
        .agg(F.sum("hit_flag").alias("hits"), F.count("hit_flag").alias("at_bats"))
    )
    candidates = partial_totals.filter(all_present(event_key))
    half_innings = candidates.select(*HALF_INNING)
    events = plays.filter(all_present(event_key)).select(*event_key)
    # Without a broadcast, shuffling one row per half-inning is cheaper than pre-filtering.
    if fits_broadcast(half_innings):
        events = events.join(F.broadcast(half_innings), HALF_INNING, "left_semi")
    last_events = events.groupBy(*HALF_INNING).agg(
        F.max("event_number").alias("event_number")
    )
    excused = candidates.join(last_events, event_key, "left_semi")
    totals = (
        aggregate_by_period(
            partial_totals, BATTERS, {"hits": "hits", "at_bats": "at_bats"}
        )
        .join(
            aggregate_by_period(excused, BATTERS, {"excused": "at_bats"}),
            BATTERS.series,
            "left",
        )
        .fillna({"excused": 0})
        .withColumn("batting_average", ratio("hits", "at_bats"))
    )
    adjusted_average = ratio("hits", F.col("at_bats") - F.col("excused")).alias(
        "adjusted_average"
    )
    return totals.select(
        *BATTERS.series,
        "hits",
        "at_bats",
        "excused",
        "batting_average",
        adjusted_average,
    )
