"""DuckDB reference SQL for the steps shared by several queries.

The SQL deliberately uses simple global windows and self-joins, so that it is an independent
check on the library's distributed implementation.
"""

PLAY_FIELDS = """
    game_id, event_number, batter, pitcher, pitch_sequence, pitcher_hand, batted_ball_type,
    fielded_by, hit_location, event_type, hit_value, inning, batting_team, scorer_note
"""

GAME_DATE = """
    CASE WHEN regexp_full_match(game_id[4:11], '[0-9]{8}') AND game_id[4:7] > '0000'
         THEN try_strptime(game_id[4:11], '%Y%m%d')::DATE END
"""

EVENT_LABELS = """
    SELECT code, event FROM event_glossary WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_no DESC) = 1
"""

BATTER_SEASON = "mlb_season, batter"

# Slump rules as (metric, percentile, operator comparing the running mean to that percentile).
BATTER_RULES = (("hits", 15, "<="), ("strikeouts", 85, ">="))
REVERSED_RULES = (("hits", 85, ">="), ("strikeouts", 15, "<="))


def dated_plays_sql(plays: str) -> str:
    """Build SQL that keeps plays with a valid date and adds the season and hit flag."""
    return f"""
        SELECT *, year(game_date)::INT AS mlb_season,
               coalesce(hit_value > 0, false)::INT AS hit_flag
        FROM (SELECT *, {GAME_DATE} AS game_date FROM ({plays})) WHERE game_date IS NOT NULL
    """


def prepared(plays: str, leading: str = "") -> str:
    """Build SQL for fully prepared plays, selecting any ``leading`` columns first."""
    return f"""
        SELECT {leading} game_id, game_date, event_number, batter, pitcher, pitch_sequence,
               pitcher_hand, hit_flag, coalesce(event = 'so', false)::INT AS strikeout_flag,
               batted_ball_type, fielded_by, hit_location, event_type, event AS event_descr,
               hit_value, inning, batting_team, scorer_note, mlb_season,
               CASE hit_value WHEN 1 THEN 'single' WHEN 2 THEN 'double' WHEN 3 THEN 'triple'
                              WHEN 4 THEN 'home_run' END AS hit_type
        FROM ({dated_plays_sql(plays)}) LEFT JOIN ({EVENT_LABELS}) ON event_type = code
    """


def game_totals_sql(prepared_plays: str, player_col: str = "batter") -> str:
    """Build SQL that aggregates plays by player and game."""
    return f"""
        SELECT mlb_season, game_id, game_date, {player_col}, sum(hit_flag)::BIGINT AS hits,
               avg(hit_flag) AS batting_avg, sum(strikeout_flag)::BIGINT AS strikeouts
        FROM ({prepared_plays}) WHERE {player_col} IS NOT NULL GROUP BY ALL
    """


def render_per_rule(template: str, rules: tuple, separator: str = ", ") -> str:
    """Render ``template`` per rule with metric ``{m}``, percentile ``{q}`` and operator ``{op}``."""
    return separator.join(template.format(m=m, q=q, op=op) for m, q, op in rules)


def slump_flags_sql(
    sessions: str, rules: tuple, series_keys: str, window_spec: str
) -> str:
    """Build SQL that adds running means over ``window_spec``, series thresholds and slump flags."""
    return f"""
        SELECT *, {render_per_rule("({m}_stdt {op} {m}_stdt_{q}pctl)::INT AS in_{m}_slump", rules)}
        FROM (
            SELECT *, {render_per_rule("quantile_cont({m}_stdt, {q} / 100) OVER s AS {m}_stdt_{q}pctl", rules)}
            FROM (
                SELECT *, row_number() OVER w AS increment_index,
                       {render_per_rule("(sum({m}) OVER w) / (row_number() OVER w) AS {m}_stdt", rules)}
                FROM ({sessions}) WINDOW w AS ({window_spec})
            ) WINDOW s AS (PARTITION BY {series_keys})
        )
    """


def run_ids_sql(
    sessions: str,
    rules: tuple,
    series_keys: str = BATTER_SEASON,
    order_by: str = "game_date, game_id",
) -> str:
    """Build SQL that flags sessions and numbers the runs within each series from 1."""
    window_spec = f"PARTITION BY {series_keys} ORDER BY {order_by}"
    run_start = "(in_{m}_slump > lag(in_{m}_slump, 1, 0) OVER w)::INT AS {m}_start"
    run_id = "CASE WHEN in_{m}_slump = 1 THEN sum({m}_start) OVER w END::BIGINT AS {m}_slump_id"
    return f"""
        SELECT *, {render_per_rule(run_id.replace("OVER w", f"OVER ({window_spec})"), rules)}
        FROM (
            SELECT *, {render_per_rule(run_start.replace("OVER w", f"OVER ({window_spec})"), rules)}
            FROM ({slump_flags_sql(sessions, rules, series_keys, window_spec)})
        )
    """


def run_summary_sql(
    runs: str, rules: tuple, series_keys: str = BATTER_SEASON, kind: str = "slump"
) -> str:
    """Build SQL for each series' totals, run count, sessions in runs and mean run length."""
    features = """
        count(DISTINCT {m}_slump_id) AS {m}_KIND_count, count({m}_slump_id) AS {m}_KIND_days,
        count({m}_slump_id) / nullif(count(DISTINCT {m}_slump_id), 0) AS {m}_KIND_avg_len
    """.replace("KIND", kind)
    return f"""
        SELECT {series_keys}, {render_per_rule("sum({m})::BIGINT AS {m}", rules)}, {render_per_rule(features, rules)}
        FROM ({runs}) GROUP BY {series_keys}
    """


def labelled(
    totals: str,
    period_col: str = "mlb_season",
    entity_col: str = "batter",
    metric: str = "hits",
) -> str:
    """Build SQL that labels each series with the metric's total in the next period."""
    return f"""
        WITH totals AS ({totals})
        SELECT this.*, later.{metric}::DOUBLE AS next_year_{metric}
        FROM totals this LEFT JOIN totals later
          ON later.{entity_col} = this.{entity_col} AND later.{period_col} = this.{period_col} + 1
    """


def split(source_sql: str, period_col: str = "mlb_season") -> str:
    """Build train/test split SQL: drop the latest period and test on the latest remaining one."""
    return f"""
        SELECT *, CASE WHEN {period_col} = max({period_col}) OVER () THEN 'test' ELSE 'train' END AS split
        FROM (FROM ({source_sql}) QUALIFY {period_col} < max({period_col}) OVER ())
    """


def distribution_sql(
    totals: str, period_col: str, entity_col: str, count_col: str
) -> str:
    """Build SQL that adds per-period cumulative sums, cumulative shares and quartiles to totals."""
    return f"""
        SELECT *, (sum({count_col}) OVER ordered)::BIGINT AS cumsum,
               cumsum / sum({count_col}) OVER whole AS cum_pct,
               quantile_cont({count_col}, 0.25) OVER whole AS p25,
               quantile_cont({count_col}, 0.75) OVER whole AS p75,
               (p75 - p25) / quantile_cont({count_col}, 0.5) OVER whole AS cv
        FROM ({totals})
        WINDOW whole AS (PARTITION BY {period_col}), ordered AS (PARTITION BY {period_col} ORDER BY {entity_col})
    """


DATED_PLAYS = dated_plays_sql("FROM plays")
PREPARED_PLAYS = prepared("FROM plays")
BATTER_GAMES = game_totals_sql(PREPARED_PLAYS)
BATTER_RUNS = run_ids_sql(BATTER_GAMES, BATTER_RULES)
BATTER_FEATURES = run_summary_sql(BATTER_RUNS, BATTER_RULES)

SEASON_HITS = f"""
    SELECT mlb_season, batter, sum(hit_flag)::BIGINT AS hits
    FROM ({DATED_PLAYS}) WHERE batter IS NOT NULL GROUP BY ALL
"""
