"""DuckDB reference SQL for the full rebuilds that incrementally updated tables must match."""

from slumpcast.plans.inputs_sql import (
    BATTER_RULES,
    PLAY_FIELDS,
    game_totals_sql,
    labelled,
    run_ids_sql,
    prepared,
    run_summary_sql,
)
from slumpcast.plans.reports_sql import SEASON_TOTALS

EFFECTIVE_CORRECTIONS = """
    SELECT *, count(DISTINCT correction_id) OVER (PARTITION BY game_id, event_number) AS rulings
    FROM play_corrections WHERE game_id IS NOT NULL AND event_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_id, event_number ORDER BY issued_at DESC, correction_id DESC
    ) = 1
"""

CORRECTED_PLAYS = f"""
    SELECT {PLAY_FIELDS}, NULL::BIGINT AS correction_id
    FROM plays ANTI JOIN ({EFFECTIVE_CORRECTIONS}) USING (game_id, event_number)
    UNION ALL
    SELECT {PLAY_FIELDS}, correction_id FROM ({EFFECTIVE_CORRECTIONS}) WHERE change_kind <> 'delete'
"""

CORRECTED_FEATURES = run_summary_sql(
    run_ids_sql(game_totals_sql(prepared(CORRECTED_PLAYS)), BATTER_RULES), BATTER_RULES
)

UPDATED_SEASONS = f"""
    SELECT mlb_season, batter, hits, strikeouts, next_year_hits,
           CASE WHEN mlb_season = max(mlb_season) OVER () THEN 'inserted'
                WHEN mlb_season + 1 = max(mlb_season) OVER () AND next_year_hits IS NOT NULL
                     THEN 'labelled'
                ELSE 'unchanged' END AS update_kind
    FROM ({labelled(SEASON_TOTALS)})
"""
