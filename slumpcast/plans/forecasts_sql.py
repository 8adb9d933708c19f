"""DuckDB reference SQL for the forecasts that need no fitted model."""

from slumpcast.plans.inputs_sql import BATTER_FEATURES, SEASON_HITS, labelled

NAIVE_FORECAST_ERRORS = f"""
    WITH seasons AS (FROM ({labelled(SEASON_HITS)}) WHERE next_year_hits IS NOT NULL),
    errors AS (
        SELECT mlb_season, 'same_hits' AS method, abs(hits - next_year_hits) AS miss FROM seasons
        UNION ALL
        SELECT mlb_season, 'earlier_mean', abs(avg(next_year_hits) OVER earlier - next_year_hits)
        FROM seasons
        WINDOW earlier AS (ORDER BY mlb_season RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT mlb_season, method, count(*) AS batters, avg(miss) AS mean_error,
           quantile_cont(miss, 0.5) AS median_error, sqrt(avg(miss * miss)) AS rmse
    FROM errors WHERE miss IS NOT NULL GROUP BY ALL
"""

_SQUARED_DISTANCE = " + ".join(
    f"(now.{metric}{suffix} - past.{metric}{suffix}) * (now.{metric}{suffix} - past.{metric}{suffix})"
    for metric in ("hits", "strikeouts")
    for suffix in ("", "_slump_count", "_slump_days")
)

COMPARABLE_BATTERS = f"""
    WITH seasons AS MATERIALIZED ({labelled(BATTER_FEATURES)}),
    pairs AS (
        SELECT now.mlb_season, now.batter, past.mlb_season AS comparable_season,
               past.batter AS comparable_batter, {_SQUARED_DISTANCE} AS squared_distance,
               past.next_year_hits AS comparable_next_hits
        FROM seasons now JOIN seasons past ON past.batter <> now.batter
        WHERE now.mlb_season = (SELECT max(mlb_season) FROM seasons)
          AND past.next_year_hits IS NOT NULL
    ), nearest AS (
        SELECT mlb_season, batter, (row_number() OVER by_distance)::INT AS place,
               * EXCLUDE (mlb_season, batter)
        FROM pairs
        WINDOW by_distance AS (
            PARTITION BY batter ORDER BY squared_distance, comparable_season, comparable_batter
        )
        QUALIFY place <= 10
    )
    SELECT *, avg(comparable_next_hits) OVER (PARTITION BY batter) AS predicted_value FROM nearest
"""
