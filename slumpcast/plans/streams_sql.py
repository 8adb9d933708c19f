"""DuckDB reference SQL for the expected final output of the streaming queries."""

from slumpcast.plans.files_sql import VALID_LINES
from slumpcast.plans.inputs_sql import (
    BATTER_RULES,
    BATTER_RUNS,
    PREPARED_PLAYS,
    render_per_rule,
    prepared,
)
from slumpcast.plans.upkeep_sql import EFFECTIVE_CORRECTIONS

_STATUS_OF_METRIC = """
    {m}_stdt, {m}_stdt_{q}pctl AS {m}_threshold,
    count({m}_slump_id) OVER (PARTITION BY mlb_season, batter, {m}_slump_id) AS {m}_slump_games
"""

PREPARED_LINES_WITH_IDS = prepared(VALID_LINES, leading="line_id,")

DISTINCT_SEASON_TOTALS = f"""
    SELECT mlb_season, batter, count(*) AS at_bats, sum(hit_flag)::BIGINT AS hits,
           sum(strikeout_flag)::BIGINT AS strikeouts
    FROM ({prepared("SELECT DISTINCT * FROM plays")}) WHERE batter IS NOT NULL GROUP BY ALL
"""

SLUMP_BOARD = f"""
    SELECT mlb_season, batter, increment_index AS games, game_id AS last_game_id,
           {render_per_rule(_STATUS_OF_METRIC, BATTER_RULES)}
    FROM ({BATTER_RUNS})
    QUALIFY increment_index = count(*) OVER (PARTITION BY mlb_season, batter)
"""

WEEKLY_TEAM_RATES = f"""
    SELECT batting_team, date_trunc('week', game_date)::DATE AS week_start, count(*) AS plays,
           sum(hit_flag)::BIGINT AS hits, sum(strikeout_flag)::BIGINT AS strikeouts,
           avg(hit_flag) AS hit_rate, avg(strikeout_flag) AS strikeout_rate
    FROM ({PREPARED_PLAYS}) WHERE batting_team IS NOT NULL GROUP BY ALL
"""

LATEST_CORRECTIONS = f"""
    SELECT game_id, event_number, correction_id, change_kind, batter, event_type, hit_value, rulings
    FROM ({EFFECTIVE_CORRECTIONS})
"""
