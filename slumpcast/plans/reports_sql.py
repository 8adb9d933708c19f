"""DuckDB reference SQL for the totals, rates and distributions."""

from slumpcast.plans.inputs_sql import (
    DATED_PLAYS,
    PREPARED_PLAYS,
    SEASON_HITS,
    distribution_sql,
)


def _hit_distribution_sql(entity_col: str, min_hits: int) -> str:
    totals = f"""
        SELECT mlb_season, {entity_col}, sum(hit_flag)::BIGINT AS hits,
               avg(hit_flag) AS batting_average, count(*) AS at_bats
        FROM ({DATED_PLAYS}) WHERE {entity_col} IS NOT NULL GROUP BY ALL HAVING hits >= {min_hits}
    """
    return distribution_sql(totals, "mlb_season", entity_col, "hits")


PLAYER_DISTRIBUTION = _hit_distribution_sql("batter", 40)
GAME_DISTRIBUTION = _hit_distribution_sql("game_id", 1)

SEASON_TOTALS = f"""
    SELECT mlb_season, batter, count(DISTINCT game_id) AS games, count(*) AS at_bats,
           sum(hit_flag)::BIGINT AS hits, sum(strikeout_flag)::BIGINT AS strikeouts,
           avg(hit_flag) AS batting_average
    FROM ({PREPARED_PLAYS}) WHERE batter IS NOT NULL GROUP BY ALL
"""

HIT_TYPES = f"""
    SELECT mlb_season, batter, count(*) FILTER (hit_value > 0) AS hits,
           count(*) FILTER (hit_value = 1) AS singles, count(*) FILTER (hit_value = 2) AS doubles,
           count(*) FILTER (hit_value = 3) AS triples, count(*) FILTER (hit_value = 4) AS home_runs,
           count(*) FILTER (hit_value > 4) AS untyped_hits
    FROM ({DATED_PLAYS}) WHERE batter IS NOT NULL GROUP BY ALL
"""

PITCHER_MEASURES = f"""
    SELECT mlb_season, pitcher,
           sum(hit_flag)::BIGINT AS hit_flag_sum, avg(hit_flag) AS hit_flag_mean,
           count(hit_flag) AS hit_flag_count,
           sum(strikeout_flag)::BIGINT AS strikeout_flag_sum,
           avg(strikeout_flag) AS strikeout_flag_mean,
           sum(hit_value)::BIGINT AS hit_value_sum, avg(hit_value) AS hit_value_mean,
           count(hit_value) AS hit_value_count,
           count(DISTINCT batter) AS batter_nunique, count(DISTINCT game_id) AS game_id_nunique
    FROM ({PREPARED_PLAYS}) WHERE pitcher IS NOT NULL GROUP BY ALL
"""

SEASON_INVENTORY = f"""
    SELECT mlb_season, count(*) AS plays, count(DISTINCT game_id) AS games,
           count(DISTINCT batter) AS batters,
           min(game_date) AS first_date, max(game_date) AS last_date,
           min(mlb_season) OVER () AS first_season, max(mlb_season) OVER () AS last_season,
           CASE row_number() OVER (ORDER BY mlb_season DESC)
                WHEN 1 THEN 'label_only' WHEN 2 THEN 'test' ELSE 'train' END AS role
    FROM ({DATED_PLAYS}) WHERE batter IS NOT NULL GROUP BY mlb_season
"""

ADJUSTED_AVERAGES = f"""
    SELECT mlb_season, batter, sum(hit_flag)::BIGINT AS hits, count(*) AS at_bats,
           count(*) FILTER (ends_half_inning AND event_descr = 'cs' AND hit_flag = 0) AS excused,
           hits / at_bats AS batting_average,
           hits / nullif(at_bats - excused, 0) AS adjusted_average
    FROM (
        SELECT *, inning IS NOT NULL AND batting_team IS NOT NULL
                  AND event_number = max(event_number) OVER half_inning AS ends_half_inning
        FROM ({PREPARED_PLAYS}) WINDOW half_inning AS (PARTITION BY game_id, inning, batting_team)
    ) WHERE batter IS NOT NULL GROUP BY mlb_season, batter
"""

ROSTER_FANOUT = f"""
    SELECT s.mlb_season, batter, count(*) AS roster_rows, count(*) - 1 AS added_rows
    FROM ({SEASON_HITS}) s JOIN rosters r ON r.mlb_season = s.mlb_season AND player = batter
    GROUP BY ALL HAVING count(*) > 1
"""

HITS_WITH_ROSTER = f"""
    SELECT s.*, team, bats, player_age
    FROM ({SEASON_HITS}) s LEFT JOIN rosters r ON r.mlb_season = s.mlb_season AND player = batter
    QUALIFY row_number() OVER (PARTITION BY s.mlb_season, batter ORDER BY roster_id DESC) = 1
"""
