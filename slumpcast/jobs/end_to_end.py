"""End-to-end preparation and forecast job that can resume from the stored prepared plays."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from slumpcast.jobs.forecast import run_forecast
from slumpcast.jobs.preparation import Delivery, write_prepared
from slumpcast.learning.forest import ForestSettings
from slumpcast.panels import baseball
from slumpcast.sources import filesystem, yearly
from slumpcast.sources.sidecars import field_names, read_glossary, read_listing
from slumpcast.sources.tables import read_table, archive_stale_outputs
from slumpcast.spec import Mode

log = logging.getLogger(__name__)


def _build_manifest(spark: SparkSession, delivery: Delivery, strict: bool) -> str:
    """Build a JSON manifest of the ``strict`` flag and each input's size and modification time."""
    paths = [*delivery.files.paths.values(), delivery.listing, delivery.glossary]
    file_stats = {path: filesystem.get_size_and_mtime(spark, path) for path in paths}
    return json.dumps({"strict": strict, "inputs": file_stats})


def load_or_prepare_plays(
    spark: SparkSession, delivery: Delivery, output: str, strict: bool = False
) -> DataFrame:
    """Load plays from ``prepared/``, rebuilding them first if they are missing or stale.

    An input manifest is written to the same directory last, so it exists and matches only if
    preparation completed for exactly these source files.
    """
    yearly.require_all_years(spark, delivery.files)
    prepared_dir = f"{output}/prepared"
    manifest_path = f"{prepared_dir}/_prepared_from.json"
    manifest = _build_manifest(spark, delivery, strict)
    if (
        filesystem.exists(spark, manifest_path)
        and filesystem.read_text(spark, manifest_path) == manifest
    ):
        log.info("reusing the prepared plays in %s", prepared_dir)
    else:
        column_names = field_names(read_listing(spark, delivery.listing))
        glossary = read_glossary(spark, delivery.glossary)
        plays = yearly.load_plays(
            spark, delivery.files, column_names, f"{output}/quarantine", strict
        )
        archive_stale_outputs(spark, output, ["combined", "sample", "report"])
        write_prepared(baseball.prepare(plays.drop(yearly.FILE_YEAR), glossary), output)
        filesystem.write_text(spark, manifest_path, manifest)
    return read_table(spark, prepared_dir)


def forecast_from_files(
    spark: SparkSession,
    delivery: Delivery,
    output: str,
    *,
    settings: ForestSettings = ForestSettings(),
    mode: Mode | str = Mode.ENTITY,
    strict: bool = False,
) -> DataFrame:
    """Prepare the yearly files and predict next season's hits for each batter in the test set."""
    games = baseball.game_totals(load_or_prepare_plays(spark, delivery, output, strict))
    study = baseball.NEXT_SEASON_HITS
    return run_forecast(
        games, study, output, settings=settings, mode=mode, strict=strict
    )
