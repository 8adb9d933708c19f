"""DuckDB reference SQL for slump detection on a user event log."""

from slumpcast.plans.form_sql import literal_runs_sql
from slumpcast.plans.inputs_sql import run_ids_sql, run_summary_sql

_RULES = (("cents", 15, "<="),)
_SERIES = "month_start, user_id"

_RUNS = {
    "entity": run_ids_sql("FROM days", _RULES, _SERIES, "day"),
    "literal": literal_runs_sql("FROM days", _RULES, _SERIES, "day"),
}

_BOTH_MODES = " UNION ALL ".join(
    f"SELECT '{mode}' AS mode, * FROM ({run_summary_sql(runs, _RULES, _SERIES)})"
    for mode, runs in _RUNS.items()
)

MONTHLY_USER_SLUMPS = f"""
    WITH days AS (
        SELECT date_trunc('month', ts)::DATE AS month_start, user_id, ts::DATE AS day,
               count(*) AS logged,
               sum(CASE WHEN isfinite(value) THEN round(value * 100) ELSE 0 END)::BIGINT AS cents
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    ), sizes AS (
        SELECT {_SERIES}, sum(logged)::BIGINT AS source_rows, count(*) AS sessions
        FROM days GROUP BY ALL
    )
    SELECT mode, {_SERIES}, source_rows, sessions, cents / 100 AS amount,
           cents_slump_count AS slump_count, cents_slump_days AS slump_days,
           cents_slump_avg_len AS slump_avg_len
    FROM ({_BOTH_MODES}) JOIN sizes USING ({_SERIES})
"""
