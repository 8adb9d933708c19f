"""Preparation job: enrich raw plays with game dates, decoded events and flags.

A rerun overwrites these outputs and archives any that were not requested to ``retired/``:

    quarantine/   rejected lines or rows
    combined/     all years before preparation, as Parquet partitioned by file year
    prepared/     prepared plays, partitioned by season when written as Parquet
    sample/       prepared plays for one game, as CSV (optional)
    report/       hit distribution, as CSV (optional)
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slumpcast.errors import DeliveryError
from slumpcast.operators.shape import project, rebalance_partitions, filter_by_key
from slumpcast.panels import baseball, batting
from slumpcast.parallel import run_concurrently
from slumpcast.sources import yearly
from slumpcast.sources.quarantine import require_no_rejects, write_quarantine
from slumpcast.sources.sidecars import field_names, read_glossary, read_listing
from slumpcast.sources.tables import (
    write_and_reload,
    read_csv_text,
    read_table,
    archive_stale_outputs,
    write_by_period,
    write_csv,
    write_non_null_periods,
)
from slumpcast.sources.yearly import FILE_YEAR, YearlyFiles
from slumpcast.workspace import materialize

MODEL_INPUT_TYPES = {
    "game_id": "string",
    "batter": "string",
    "hit_flag": "int",
    "strikeout_flag": "int",
}


@dataclass(frozen=True)
class Delivery:
    """Paths to the yearly files, their column listing and the event glossary."""

    files: YearlyFiles
    listing: str
    glossary: str


def export_source_files(
    lines: DataFrame,
    listing: DataFrame,
    glossary: DataFrame,
    expected_files: YearlyFiles,
    folder: str,
) -> Delivery:
    """Export archived source tables to the CSV files that the job reads."""
    listing_path = f"{folder}/column_listing.csv"
    glossary_path = f"{folder}/event_glossary.csv"
    files, *_ = run_concurrently(
        lines.sparkSession,
        [
            partial(yearly.export_lines, lines, expected_files, f"{folder}/years"),
            partial(write_csv, listing, listing_path),
            partial(write_csv, glossary, glossary_path),
        ],
    )
    return Delivery(files, listing_path, glossary_path)


def combine_years(
    files: YearlyFiles, listing: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Union the yearly files, write them to ``combined/`` and return that table."""
    column_names = field_names(listing)
    plays = yearly.load_plays(
        listing.sparkSession, files, column_names, f"{output}/quarantine", strict
    )
    return write_by_period(plays, f"{output}/combined", FILE_YEAR)


def write_prepared(
    prepared: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Write prepared plays to ``prepared/`` and return the stored table."""
    if file_format == "parquet":
        return write_by_period(prepared, f"{output}/prepared", baseball.SEASON)
    return write_and_reload(prepared, f"{output}/prepared", file_format)


def write_sample(prepared: DataFrame, game_id: str, output: str) -> DataFrame:
    """Write one game's plays to ``sample/``, sorted by event number, and return them."""
    sample = materialize(
        rebalance_partitions(filter_by_key(prepared, "game_id", game_id))
    )
    write_csv(sample.sortWithinPartitions("event_number"), f"{output}/sample")
    return sample


def write_report(
    plays: DataFrame, level: str, output: str, min_hits: int | None = None
) -> DataFrame:
    """Write the sorted hit distribution by player or game to ``report/`` and return it."""
    report = materialize(batting.hit_distribution(plays, level, min_hits))
    sorted_report = report.orderBy(baseball.SEASON, batting.report_level(level).column)
    write_csv(sorted_report, f"{output}/report")
    return report


def prepare_source_files(
    spark: SparkSession,
    source_files: Delivery,
    output: str,
    *,
    strict: bool = False,
    file_format: str = "csv",
    sample_game: str | None = None,
    report_level: str | None = None,
    min_hits: int | None = None,
) -> DataFrame:
    """Run the full preparation job on yearly files and return the stored prepared plays.

    Args:
        strict: fail on invalid lines instead of only quarantining them.
        file_format: output format for the prepared plays, ``"csv"`` or ``"parquet"``.
        sample_game: the id of a game to write out for inspection.
        report_level: ``"player"`` or ``"game"`` to write the hit distribution.
        min_hits: minimum hits for a report row; overrides the level's default.
    """
    if report_level is not None:
        batting.report_level(report_level)
    glossary = read_glossary(spark, source_files.glossary)
    combined = combine_years(
        source_files.files, read_listing(spark, source_files.listing), output, strict
    )
    prepared = baseball.prepare(combined.drop(FILE_YEAR), glossary)

    optional_outputs = {"sample": sample_game, "report": report_level}
    archive_stale_outputs(
        spark,
        output,
        [name for name, option in optional_outputs.items() if option is None],
    )
    write_tasks = [partial(write_prepared, prepared, output, file_format)]
    if sample_game is not None:
        write_tasks.append(partial(write_sample, prepared, sample_game, output))
    if report_level is not None:
        write_tasks.append(
            partial(write_report, prepared, report_level, output, min_hits)
        )
    return run_concurrently(spark, write_tasks)[0]


def prepare_table(
    plays: DataFrame,
    glossary: DataFrame | None,
    output: str,
    *,
    strict: bool = False,
    name_hits: bool = True,
    file_format: str = "parquet",
) -> DataFrame:
    """Prepare an already typed DataFrame of plays and return the stored table.

    Plays without a valid date are quarantined or, if ``strict``, fail the job. Non-strict Parquet
    runs write valid and invalid rows in one pass. Strict runs first scan only the game ids, so they
    fail before overwriting the prepared plays.
    """
    quarantine_path = f"{output}/quarantine"
    if file_format == "parquet" and not strict:
        prepared = baseball.prepare(baseball.with_game_date(plays), glossary, name_hits)
        valid_df, invalid_df = write_non_null_periods(
            prepared, f"{output}/prepared", baseball.SEASON
        )
        write_quarantine(project(invalid_df, plays.columns), quarantine_path)
        return valid_df

    prepared = baseball.prepare(baseball.filter_valid_dates(plays), glossary, name_hits)
    all_dates_valid = baseball.filter_invalid_dates(plays.select("game_id")).isEmpty()
    rejected = write_quarantine(
        baseball.filter_invalid_dates(plays.limit(0) if all_dates_valid else plays),
        quarantine_path,
    )
    if strict:
        require_no_rejects(rejected, quarantine_path)
    return write_prepared(prepared, output, file_format)


def read_prepared(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read the prepared play columns required by the forecast job and cast them to their types.

    Other fields from the column listing are not parsed. The season column is kept if present, so
    filters on it benefit from partition pruning.
    """
    reader = (
        read_csv_text
        if file_format == "csv"
        else partial(read_table, file_format=file_format)
    )
    plays = reader(spark, path)
    if missing_cols := [
        name for name in MODEL_INPUT_TYPES if name not in plays.columns
    ]:
        raise DeliveryError(
            f"{path} does not hold prepared plays: it lacks {missing_cols}"
        )
    dtypes = MODEL_INPUT_TYPES | {baseball.SEASON: "int"}
    return plays.select(
        *(plays[name].cast(dtypes[name]) for name in dtypes if name in plays.columns)
    )
