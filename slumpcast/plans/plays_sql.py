"""DuckDB reference SQL for the queries that prepare, store and validate typed plays."""

from slumpcast.plans.inputs_sql import (
    DATED_PLAYS,
    EVENT_LABELS,
    PREPARED_PLAYS,
    dated_plays_sql,
)

_TEXT_COLUMNS = """
    batter pitcher pitch_sequence pitcher_hand batted_ball_type hit_location event_descr
    batting_team scorer_note
""".split()

_TOKENS_AS_NULL = ", ".join(
    f"CASE WHEN {name} NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan') THEN {name} END AS {name}"
    for name in _TEXT_COLUMNS
)

PLAYS_AFTER_CSV = f"SELECT * REPLACE ({_TOKENS_AS_NULL}) FROM ({PREPARED_PLAYS})"

ONE_GAME = f"FROM ({PREPARED_PLAYS}) WHERE game_id = 'A0A201403310'"

PREPARED_ARCHIVE = f"""
    SELECT game_id, game_date, event_number, batter, pitcher, hit_flag,
           coalesce(event_descr = 'so', false)::INT AS strikeout_flag, event_descr, batting_team,
           inning, hit_value, transcribed_from, mlb_season
    FROM ({dated_plays_sql("FROM archive_plays")})
"""

GAME_SIZES = f"""
    SELECT game_id, mlb_season, game_date, count(*) AS plays, count(DISTINCT batter) AS batters,
           sum(hit_flag)::BIGINT AS hits
    FROM ({DATED_PLAYS}) GROUP BY ALL
"""

STACKED_SOURCES = "FROM plays UNION ALL BY NAME FROM archive_plays"

CODE_COVERAGE = f"""
    SELECT *, plays / sum(plays) OVER (PARTITION BY mlb_season) AS share
    FROM (
        SELECT mlb_season, event_type, event AS event_descr,
               CASE WHEN event_type IS NULL THEN 'no_code' WHEN code IS NULL THEN 'unknown'
                    WHEN event IS NULL THEN 'unlabelled' ELSE 'decoded' END AS status,
               count(*) AS plays
        FROM ({DATED_PLAYS}) LEFT JOIN ({EVENT_LABELS}) ON event_type = code GROUP BY ALL
    )
"""

DUPLICATE_KEYS = """
    SELECT game_id, event_number, count(*) AS copies, count(DISTINCT plays) AS versions
    FROM plays WHERE game_id IS NOT NULL AND event_number IS NOT NULL
    GROUP BY game_id, event_number HAVING count(*) > 1
"""
