"""Data profiling and quality checks for the plays table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slumpcast.functions import all_present, column, ratio
from slumpcast.operators.aggregate import aggregate, collect_periods
from slumpcast.operators.joins import get_latest_labels
from slumpcast.operators.labels import TEST, TRAIN
from slumpcast.operators.sketches import distinct_sketch
from slumpcast.operators.skew import skew_join
from slumpcast.panels.baseball import SEASON
from slumpcast.workspace import materialize


def code_coverage(plays: DataFrame, glossary: DataFrame) -> DataFrame:
    """Count dated plays by season and event code, with each code's glossary lookup status."""
    code_counts = materialize(
        plays.groupBy(SEASON, "event_type").agg(F.count("*").alias("plays"))
    )
    season_totals = code_counts.groupBy(SEASON).agg(
        F.sum("plays").alias("season_plays")
    )
    status = (
        F.when(F.col("event_type").isNull(), "no_code")
        .when(F.col("code").isNull(), "unknown")
        .when(F.col("event").isNull(), "unlabelled")
        .otherwise("decoded")
    )
    return (
        skew_join(code_counts, season_totals, [SEASON])
        .join(get_latest_labels(glossary), F.col("event_type") == F.col("code"), "left")
        .select(
            SEASON,
            "event_type",
            F.col("event").alias("event_descr"),
            status.alias("status"),
            "plays",
            ratio("plays", "season_plays").alias("share"),
        )
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with total (``copies``) and distinct (``versions``) rows.

    Keys are counted first, so the full-row comparison only runs on rows with duplicate keys.
    """
    key_counts = df.filter(all_present(keys)).groupBy(*keys).count()
    duplicates = skew_join(
        df, key_counts.filter(F.col("count") > 1).select(*keys), keys, "left_semi"
    )
    versions = duplicates.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return versions.groupBy(*keys).agg(
        F.sum("_copies").alias("copies"), F.count("*").alias("versions")
    )


def season_inventory(plays: DataFrame) -> DataFrame:
    """Return each season's counts, date range and forecast role for dated plays with a batter."""
    measures = {
        "game_id": {"plays": "count", "games": "nunique"},
        "batter": {"batters": "nunique"},
        "game_date": {"first_date": "min", "last_date": "max"},
    }
    season_stats = materialize(
        aggregate(plays.filter(F.col("batter").isNotNull()), [SEASON], measures)
    )
    seasons = collect_periods(season_stats, SEASON)
    role = (
        F.when(F.col(SEASON).isin(seasons[-1:]), "label_only")
        .when(F.col(SEASON).isin(seasons[-2:-1]), TEST)
        .otherwise(TRAIN)
    )
    return season_stats.withColumns(
        {
            "first_season": F.lit(min(seasons, default=None)).cast("int"),
            "last_season": F.lit(max(seasons, default=None)).cast("int"),
            "role": role,
        }
    )


def approx_cardinalities(plays: DataFrame) -> DataFrame:
    """Count dated plays and estimate distinct batters, games and matchups per season in one pass.

    ``batters_to_date`` is a cumulative union of HLL sketches over a window with one row per season.
    """
    sketch_columns = {
        "batters": ["batter"],
        "games": ["game_id"],
        "matchups": ["batter", "pitcher"],
    }
    season_sketches = plays.groupBy(SEASON).agg(
        F.count("*").alias("plays"),
        *(
            distinct_sketch(*cols).alias(f"_{name}")
            for name, cols in sketch_columns.items()
        ),
    )
    cumulative_sketch = F.hll_union_agg("_batters").over(Window.orderBy(SEASON))
    return season_sketches.select(
        SEASON,
        "plays",
        *(F.hll_sketch_estimate(f"_{name}").alias(name) for name in sketch_columns),
        F.hll_sketch_estimate(cumulative_sketch).alias("batters_to_date"),
    )
