"""Queries on the yearly play files, whose raw lines are stored in the ``play_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slumpcast.jobs import preparation
from slumpcast.jobs.end_to_end import forecast_from_files
from slumpcast.plans.inputs import EXPECTED_FILES, load_field_names
from slumpcast.sources import records, yearly
from slumpcast.sources.catalog import load
from slumpcast.sources.quarantine import write_quarantine
from slumpcast.workspace import new_output_path


def _export_delivery(
    spark: SparkSession, data_dir: str, folder: str
) -> preparation.Delivery:
    tables = (
        load(spark, data_dir, n)
        for n in ("play_lines", "column_listing", "event_glossary")
    )
    return preparation.export_source_files(
        *tables, EXPECTED_FILES, f"{folder}/delivery"
    )


def prepare_yearly_files(
    spark: SparkSession,
    data_dir: str,
    sample_game: str = "7O6201003310",
    report_level: str | None = None,
) -> DataFrame:
    """Run the full preparation job on the yearly CSV files and write the prepared plays table."""
    output_dir = new_output_path(spark, "preparation")
    source_files = _export_delivery(spark, data_dir, output_dir)
    return preparation.prepare_source_files(
        spark,
        source_files,
        output_dir,
        sample_game=sample_game,
        report_level=report_level,
    )


def combine_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines from all years into one typed table with dates, without decoding events."""
    output_dir = new_output_path(spark, "combination")
    lines = load(spark, data_dir, "play_lines")
    files = yearly.export_lines(lines, EXPECTED_FILES, f"{output_dir}/delivery")
    return preparation.combine_years(
        files, load(spark, data_dir, "column_listing"), output_dir
    )


def files_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yearly files, write the prepared plays, and predict hits for each test batter."""
    output_dir = new_output_path(spark, "files-to-forecast")
    return forecast_from_files(
        spark, _export_delivery(spark, data_dir, output_dir), output_dir
    )


def rejected_play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would fail a strict load, with the reason: width, integer or date."""
    lines = yearly.filter_expected_files(
        load(spark, data_dir, "play_lines"), EXPECTED_FILES
    )
    invalid_lines = records.find_invalid_lines(lines, load_field_names(spark, data_dir))
    return write_quarantine(invalid_lines, new_output_path(spark, "quarantine"))


def yearly_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pre-load audit for missing or unexpected files, invalid lines and misfiled games."""
    lines = load(spark, data_dir, "play_lines")
    return yearly.audit_files(lines, load_field_names(spark, data_dir), EXPECTED_FILES)


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type per file and flag schema drift across years."""
    lines = load(spark, data_dir, "play_lines")
    return yearly.field_types(lines, load_field_names(spark, data_dir), EXPECTED_FILES)
