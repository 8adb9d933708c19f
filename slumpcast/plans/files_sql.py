"""DuckDB reference SQL for the queries on yearly play files."""

from slumpcast.plans.inputs_sql import GAME_DATE, PLAY_FIELDS, dated_plays_sql, prepared

_NAMES = [name.strip() for name in PLAY_FIELDS.split(",")]
_INTEGERS = ["event_number", "fielded_by", "event_type", "hit_value", "inning"]
_FIELD = '("(?:[^"]|"")*"|[^",]*),'

_EXPECTED = "SELECT 'all' || y || '.csv' AS file_name FROM range(2010, 2017) years(y)"

_SPLIT_LINES = f"""
    SELECT *, regexp_full_match(line_text || ',', '({_FIELD})*')
                AND len(fields) = (SELECT count(*) FROM column_listing) AS is_record
    FROM (
        SELECT *, [
            CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan') THEN text END
            FOR text IN [
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line_text || ',', '{_FIELD}', 1)
            ]
        ] AS fields
        FROM play_lines
    )
"""

_VALIDATED_LINES = f"""
    SELECT *, CASE
        WHEN line_text = '' THEN 'empty'
        WHEN NOT is_record THEN 'width'
        WHEN len([
            n FOR n IN [{", ".join(_INTEGERS)}]
            IF n IS NOT NULL
               AND (NOT regexp_full_match(n, '-?[0-9]+') OR try_cast(n AS INT) IS NULL)
        ]) > 0 THEN 'integer'
        WHEN ({GAME_DATE}) IS NULL THEN 'date'
    END AS reason
    FROM (
        SELECT *, {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(_NAMES, 1))}
        FROM ({_SPLIT_LINES})
    )
"""

VALID_LINES = f"""
    SELECT * REPLACE ({", ".join(f"try_cast({name} AS INT) AS {name}" for name in _INTEGERS)})
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL AND file_name IN ({_EXPECTED})
"""

PREPARED_LINES = prepared(VALID_LINES)

COMBINED_YEARS = f"""
    SELECT {PLAY_FIELDS}, game_date, mlb_season, substr(file_name, 4, 4)::INT AS file_year
    FROM ({dated_plays_sql(VALID_LINES)})
"""

REJECTED_LINES = f"""
    SELECT line_id, file_name, reason, line_text FROM ({_VALIDATED_LINES})
    WHERE reason <> 'empty' AND file_name IN ({_EXPECTED})
"""

FILE_AUDIT = f"""
    SELECT file_name,
           CASE WHEN file_name NOT IN ({_EXPECTED}) THEN 'stray'
                WHEN count(line_id) = 0 THEN 'missing' ELSE 'present' END AS status,
           count(line_id) AS total_lines,
           count(line_id) FILTER (reason = 'empty') AS empty_lines,
           count(line_id) FILTER (reason IS NULL) AS good_lines,
           count(line_id) FILTER (reason <> 'empty') AS bad_lines,
           count(line_id) FILTER (
               reason IS NULL AND file_name <> 'all' || year({GAME_DATE}) || '.csv'
           ) AS misfiled_lines
    FROM (FROM ({_VALIDATED_LINES}) FULL JOIN ({_EXPECTED}) USING (file_name)) GROUP BY file_name
"""

FIELD_TYPES = f"""
    WITH field_values AS (
        SELECT file_name, unnest(fields) AS text, generate_subscripts(fields, 1) AS place
        FROM ({_SPLIT_LINES}) WHERE is_record AND file_name IN ({_EXPECTED})
    ), names AS (
        SELECT row_number() OVER (ORDER BY field_no) AS place,
               translate(lower(description), ' -', '__') AS field_name
        FROM column_listing
    ), types AS (
        SELECT file_name, field_name,
               CASE WHEN count(text) = 0 THEN 'empty'
                    WHEN bool_and(regexp_full_match(text, '-?[0-9]{{1,18}}')) THEN 'bigint'
                    WHEN bool_and(regexp_full_match(text, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
                    ELSE 'string' END AS inferred_type,
               count(*) - count(text) AS null_values, count(text) AS filled_values
        FROM field_values JOIN names USING (place) GROUP BY file_name, field_name
    )
    SELECT *, count(DISTINCT inferred_type) OVER (PARTITION BY field_name) > 1 AS differs FROM types
"""
