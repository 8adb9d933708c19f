"""DuckDB reference SQL for the queries on slumps, streaks and form."""

from slumpcast.plans.inputs_sql import (
    BATTER_FEATURES,
    BATTER_GAMES,
    BATTER_RULES,
    BATTER_RUNS,
    PREPARED_PLAYS,
    REVERSED_RULES,
    render_per_rule,
    slump_flags_sql,
    game_totals_sql,
    run_ids_sql,
    run_summary_sql,
)

_FIRST_GAME_ID = """
    CASE WHEN in_{m}_slump = 1 AND lag(in_{m}_slump) OVER (ORDER BY increment_index) = 0
         THEN increment_index END AS {m}_first
"""

_SHARED_ID = """
    CASE WHEN in_{m}_slump = 1
         THEN coalesce({m}_first, lag({m}_first) OVER (ORDER BY increment_index))
    END AS {m}_slump_id
"""


def literal_runs_sql(
    sessions_sql: str, rules: tuple, series_keys: str, order_by: str
) -> str:
    """Build SQL that orders sessions globally and assigns ids to the first two of each run."""
    return f"""
        SELECT *, {render_per_rule(_SHARED_ID, rules)}
        FROM (
            SELECT *, {render_per_rule(_FIRST_GAME_ID, rules)}
            FROM ({slump_flags_sql(sessions_sql, rules, series_keys, f"ORDER BY {series_keys}, {order_by}")})
        )
    """


_LITERAL_RUNS = literal_runs_sql(
    BATTER_GAMES, BATTER_RULES, "mlb_season, batter", "game_date, game_id"
)

_DETAIL_COLUMNS = f"""
    mlb_season, batter, game_date, game_id, increment_index,
    {render_per_rule("{m}, {m}_stdt, {m}_stdt_{q}pctl, in_{m}_slump, {m}_slump_id", BATTER_RULES)}
"""

_PREVIEW_OF_METRIC = """
    SELECT '{m}' AS metric, increment_index, mlb_season, batter, game_date, game_id,
           {m} AS game_total, {m}_stdt AS stdt, {m}_stdt_{q}pctl AS threshold,
           in_{m}_slump AS in_slump, {m}_slump_id AS slump_id
    FROM runs WHERE increment_index <= 2000
"""

_SPELLS_OF_METRIC = """
    SELECT mlb_season, batter, '{m}' AS metric, {m}_slump_id AS slump_id,
           arg_min(game_id, increment_index) AS start_game_id,
           min(game_date) AS start_date, max(game_date) AS end_date, count(*) AS games,
           sum({m})::BIGINT AS metric_total, max(increment_index) = max(season_games) AS ends_season
    FROM runs WHERE in_{m}_slump = 1 GROUP BY mlb_season, batter, {m}_slump_id
"""

_FORM_OF_METRIC = """
    avg({m}) OVER so_far AS {m}_stdt,
    CASE WHEN count(*) OVER last_ten = 10 THEN avg({m}) OVER last_ten END AS {m}_rolling10,
    {m}_rolling10 / nullif({m}_stdt, 0) AS {m}_form
"""

_COMPARISON_OF_METRIC = """
    SELECT mlb_season, '{m}' AS metric, count(*) AS batters,
           count(*) FILTER (
               e.{m}_slump_count = l.{m}_slump_count AND e.{m}_slump_days = l.{m}_slump_days
           ) AS agreeing,
           sum(e.{m}_slump_count)::BIGINT AS entity_count,
           sum(l.{m}_slump_count)::BIGINT AS literal_count,
           sum(e.{m}_slump_days)::BIGINT AS entity_days,
           sum(l.{m}_slump_days)::BIGINT AS literal_days
    FROM e JOIN l USING (mlb_season, batter) GROUP BY mlb_season
"""


def _without_totals(features: str) -> str:
    return f"SELECT * EXCLUDE (hits, strikeouts) FROM ({features})"


def _spells_sql(tail: int) -> str:
    rules = (("hits", tail, "<="), ("strikeouts", 100 - tail, ">="))
    return f"""
        WITH runs AS (
            SELECT *, count(*) OVER (PARTITION BY mlb_season, batter) AS season_games
            FROM ({run_ids_sql(BATTER_GAMES, rules)})
        )
        {render_per_rule(_SPELLS_OF_METRIC, rules, " UNION ALL ")}
    """


LITERAL_FEATURES = run_summary_sql(_LITERAL_RUNS, BATTER_RULES)

SLUMP_FEATURES = _without_totals(BATTER_FEATURES)

LITERAL_SLUMP_FEATURES = _without_totals(LITERAL_FEATURES)

MODE_COMPARISON = f"""
    WITH e AS ({BATTER_FEATURES}), l AS ({LITERAL_FEATURES})
    {render_per_rule(_COMPARISON_OF_METRIC, BATTER_RULES, " UNION ALL ")}
"""

STREAK_FEATURES = _without_totals(
    run_summary_sql(
        run_ids_sql(BATTER_GAMES, REVERSED_RULES), REVERSED_RULES, kind="streak"
    )
)

PITCHER_FEATURES = run_summary_sql(
    run_ids_sql(
        game_totals_sql(PREPARED_PLAYS, "pitcher"),
        REVERSED_RULES,
        "mlb_season, pitcher",
    ),
    REVERSED_RULES,
    "mlb_season, pitcher",
)

SLUMP_DETAIL = f"SELECT {_DETAIL_COLUMNS} FROM ({BATTER_RUNS})"

LITERAL_SLUMP_DETAIL = f"SELECT {_DETAIL_COLUMNS} FROM ({_LITERAL_RUNS})"

DETAIL_PREVIEW = f"""
    WITH runs AS ({_LITERAL_RUNS}) {render_per_rule(_PREVIEW_OF_METRIC, BATTER_RULES, " UNION ALL ")}
"""

SLUMP_SPELLS = f"SELECT * EXCLUDE (start_game_id) FROM ({_spells_sql(15)})"

LONGEST_SLUMPS = f"""
    SELECT mlb_season, metric,
           row_number() OVER (
               PARTITION BY mlb_season, metric
               ORDER BY games DESC, batter, start_date, start_game_id
           )::INT AS place,
           batter, start_game_id, start_date, end_date, games
    FROM ({_spells_sql(15)}) QUALIFY place <= 10
"""

_SPELLS_BY_TAIL = " UNION ALL ".join(
    f"SELECT *, {tail} AS tail FROM ({_spells_sql(tail)})"
    for tail in (5, 10, 15, 20, 25)
)

THRESHOLD_SWEEP = f"""
    SELECT mlb_season, metric, tail, count(*) AS slump_count, sum(games)::BIGINT AS slump_days,
           avg(games) AS slump_avg_len, max(games) AS longest
    FROM ({_SPELLS_BY_TAIL}) GROUP BY ALL
"""

TEN_GAME_FORM = f"""
    SELECT mlb_season, batter, game_date, game_id, {render_per_rule(_FORM_OF_METRIC, BATTER_RULES)}
    FROM ({BATTER_GAMES})
    WINDOW so_far AS (PARTITION BY mlb_season, batter ORDER BY game_date, game_id),
           last_ten AS (so_far ROWS 9 PRECEDING)
"""
