"""DuckDB reference SQL for the labelled training datasets."""

from slumpcast.plans.form_sql import LITERAL_FEATURES
from slumpcast.plans.inputs_sql import BATTER_FEATURES, dated_plays_sql, labelled, split
from slumpcast.plans.plays_sql import STACKED_SOURCES

_FEATURES = """
    hits strikeouts hits_slump_count hits_slump_days hits_slump_avg_len
    strikeouts_slump_count strikeouts_slump_days strikeouts_slump_avg_len
""".split()

_HAS_NULL_FEATURE = "(" + " OR ".join(f"{name} IS NULL" for name in _FEATURES) + ")"

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, avg({name}) FILTER {_HAS_NULL_FEATURE} OVER (PARTITION BY split)) AS {name}"
    for name in ("hits_slump_avg_len", "strikeouts_slump_avg_len", "next_year_hits")
)

TRAINING_TABLE = split(labelled(BATTER_FEATURES))

LITERAL_TRAINING_TABLE = split(labelled(LITERAL_FEATURES))

INCOMPLETE_SEASONS = f"FROM ({LITERAL_TRAINING_TABLE}) WHERE {_HAS_NULL_FEATURE}"

IMPUTED_SETS = f"SELECT * REPLACE ({_IMPUTED_COLUMNS}) FROM ({LITERAL_TRAINING_TABLE})"

_UNPIVOTED_VALUES = f"""
    SELECT split, {_HAS_NULL_FEATURE} AS is_donor, unnest({[*_FEATURES, "next_year_hits"]}) AS column_name,
           unnest([{", ".join(_FEATURES)}, next_year_hits]) AS cell
    FROM ({LITERAL_TRAINING_TABLE})
"""

IMPUTATION_MEANS = f"""
    SELECT split, column_name, count(*) FILTER (is_donor) AS donors,
           count(cell) FILTER (is_donor) AS donor_values, avg(cell) FILTER (is_donor) AS fill_value
    FROM ({_UNPIVOTED_VALUES}) GROUP BY split, column_name
"""

NULL_COUNTS = f"""
    SELECT split, column_name, count(*) AS total_rows, count(*) - count(cell) AS nulls_before,
           CASE WHEN count(cell) FILTER (is_donor) > 0 THEN 0 ELSE nulls_before END AS nulls_after
    FROM ({_UNPIVOTED_VALUES}) GROUP BY split, column_name
"""

_HISTORY_HITS = f"""
    SELECT mlb_season, batter, sum(hit_flag)::BIGINT AS hits
    FROM ({dated_plays_sql(STACKED_SOURCES)}) WHERE batter IS NOT NULL GROUP BY ALL
"""

HISTORY_LABELS = f"""
    SELECT *, CASE WHEN mlb_season IN (2014, 2015) THEN 'test' ELSE 'train' END AS split
    FROM ({labelled(_HISTORY_HITS)}) QUALIFY mlb_season < max(mlb_season) OVER ()
"""

LABEL_CORRELATIONS = f"""
    WITH observed AS (
        SELECT unnest({_FEATURES}) AS feature, unnest([{", ".join(_FEATURES)}]) AS x,
               next_year_hits AS y
        FROM ({labelled(BATTER_FEATURES)}) WHERE next_year_hits IS NOT NULL
    ), ranked AS (
        SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
                  (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
        FROM observed
        WINDOW by_x AS (PARTITION BY feature ORDER BY x), by_y AS (PARTITION BY feature ORDER BY y)
    )
    SELECT feature, count(x) AS pairs,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
    FROM (SELECT unnest({_FEATURES}) AS feature) LEFT JOIN ranked USING (feature) GROUP BY feature
"""
