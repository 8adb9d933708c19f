"""Catalog of the Parquet tables in a data directory and their read schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAY_COLUMNS = """
    game_id string, event_number int, batter string, pitcher string, pitch_sequence string,
    pitcher_hand string, batted_ball_type string, fielded_by int, hit_location string,
    event_type int, hit_value int, inning int, batting_team string, scorer_note string
"""

SCHEMAS = {
    "plays": PLAY_COLUMNS,
    "play_lines": "line_id bigint, file_name string, line_text string",
    "column_listing": "field_no bigint, description string",
    "event_glossary": "entry_no bigint, code int, event string",
    "archive_plays": """
        game_id string, batting_team string, inning int, event_number int, pitcher string,
        batter string, event_descr string, hit_value int, transcribed_from string
    """,
    "play_corrections": f"""
        correction_id bigint, issued_at timestamp, change_kind string, {PLAY_COLUMNS}
    """,
    "rosters": """
        roster_id bigint, mlb_season int, player string, team string, bats string, player_age int
    """,
    "lineitem": "l_partkey bigint, l_suppkey bigint, l_returnflag string, l_shipdate timestamp_ntz",
    "events": "user_id bigint, ts timestamp_ntz, value double",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
