"""Prepare play-by-play files, measure slumps and forecast next season's hits."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from slumpcast.errors import DataError
from slumpcast.jobs import end_to_end, forecast, preparation, updates
from slumpcast.learning.forest import ForestSettings
from slumpcast.operators.slumps import slump_features_from_events
from slumpcast.panels import baseball, batting
from slumpcast.plans import (
    activity,
    datasets,
    estimates,
    files,
    forecasts,
    form,
    plays,
    reports,
    streams,
    supply,
    upkeep,
)
from slumpcast.session import build_session
from slumpcast.sources.catalog import PLAY_COLUMNS
from slumpcast.sources.keyed import KeyedTable
from slumpcast.sources.sidecars import field_names, read_glossary, read_listing
from slumpcast.sources.tables import FORMATS, read_table, write_table
from slumpcast.sources.yearly import YearlyFiles
from slumpcast.spec import Mode, Panel, Rule
from slumpcast.streaming import live
from slumpcast.streaming.feeds import watch_folder, watch_lines
from slumpcast.streaming.sinks import StreamSettings
from slumpcast.workspace import OUTPUT_SETTING

LIVE_TABLES = {
    "game-totals": live.game_totals,
    "season-totals": live.distinct_season_totals,
    "team-weeks": live.weekly_team_rates,
    "slump-board": live.slump_watch,
}


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by function name."""
    baseball_modules = (
        files,
        plays,
        reports,
        form,
        datasets,
        forecasts,
        upkeep,
        streams,
        estimates,
    )
    return {
        name: query
        for module in (*baseball_modules, supply, activity)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_source_files(args: Namespace) -> preparation.Delivery:
    yearly_files = YearlyFiles(args.files, args.first_year, args.last_year)
    return preparation.Delivery(yearly_files, args.listing, args.glossary)


def _load_prepared_plays(args: Namespace) -> DataFrame:
    return preparation.read_prepared(
        build_session(args.master), args.prepared, args.format
    )


def _build_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(trees=args.trees, max_depth=args.max_depth, seed=args.seed)


def _build_model_options(args: Namespace) -> dict:
    return {
        "settings": _build_forest_settings(args),
        "mode": args.mode,
        "strict": args.strict,
    }


def _rule(text: str) -> Rule:
    try:
        metric, percentile, direction = text.rsplit(":", 2)
        return Rule(metric, float(percentile), direction)
    except ValueError as error:
        raise ArgumentTypeError(
            f"{text!r} is not like sales:15:low ({error})"
        ) from error


def _prepare(args: Namespace) -> None:
    """Convert yearly play files into a table with game dates, decoded events and flags."""
    preparation.prepare_source_files(
        build_session(args.master),
        _build_source_files(args),
        args.output,
        strict=args.strict,
        file_format=args.format,
        sample_game=args.sample_game,
        report_level=args.report,
        min_hits=args.min_hits,
    )


def _forecast(args: Namespace) -> None:
    """From prepared plays, predict next season's hits for the batters of the held-out season."""
    games = baseball.game_totals(_load_prepared_plays(args))
    forecast.run_forecast(
        games, baseball.NEXT_SEASON_HITS, args.output, **_build_model_options(args)
    )


def _run(args: Namespace) -> None:
    """Run preparation and forecasting, reusing a completed preparation on restart."""
    spark = build_session(args.master)
    end_to_end.forecast_from_files(
        spark, _build_source_files(args), args.output, **_build_model_options(args)
    )


def _score(args: Namespace) -> None:
    """Train and save a random forest on prepared plays, then predict the upcoming season's hits."""
    games = baseball.game_totals(_load_prepared_plays(args))
    forecast.forecast_next_period(
        games, baseball.NEXT_SEASON_HITS, args.output, _build_forest_settings(args)
    )


def _slumps(args: Namespace) -> None:
    """Detect slumps in any Parquet table; multiple rows per session are allowed."""
    events = read_table(build_session(args.master), args.events)
    panel = Panel(args.entity, args.period, args.date, args.session)
    slump_features = slump_features_from_events(events, panel, args.rule, args.mode)
    write_table(slump_features, f"{args.output}/slumps", args.format)


def _seasons(args: Namespace) -> None:
    """Build the labelled batter-season table from prepared plays, or upsert one season."""
    prepared = _load_prepared_plays(args)
    if baseball.SEASON not in prepared.columns:
        prepared = baseball.filter_valid_dates(prepared)
    if args.add is None:
        updates.store_seasons(prepared, args.table)
    else:
        updates.upsert_season(
            KeyedTable.open(prepared.sparkSession, args.table), prepared, args.add
        )


def _correct(args: Namespace) -> None:
    """Merge the scorers' corrections into stored plays."""
    spark = build_session(args.master)
    if args.start_from:
        updates.store_plays(read_table(spark, args.start_from), args.table)
    corrections = read_table(spark, args.corrections)
    updates.merge_corrections(KeyedTable.open(spark, args.table), corrections)


def _watch(args: Namespace) -> None:
    """Incrementally update a table from Parquet play files in a landing directory."""
    spark = build_session(args.master)
    stream = watch_folder(spark, args.inbox, PLAY_COLUMNS)
    glossary = read_glossary(spark, args.glossary)
    LIVE_TABLES[args.kind](
        stream, glossary, args.output, StreamSettings(args.interval)
    ).finish()


def _ingest(args: Namespace) -> None:
    """Prepare play files from a landing directory, appending each valid line exactly once."""
    spark = build_session(args.master)
    live.prepared_plays(
        watch_lines(spark, args.inbox),
        field_names(read_listing(spark, args.listing)),
        read_glossary(spark, args.glossary),
        args.output,
        StreamSettings(args.interval),
    ).finish()


def _query(args: Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    spark = build_session(args.master)
    if args.keep_outputs:
        spark.conf.set(OUTPUT_SETTING, args.keep_outputs)
    result = get_query_registry()[args.name](spark, args.data)
    if args.write_to:
        write_table(result, args.write_to, args.format)
    else:
        result.show()


def _list(_args: Namespace) -> None:
    """List the built-in queries with a summary of each."""
    for name, query in get_query_registry().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


OPTIONS = {
    "--files": {"required": True, "help": "path with {year}, as in in/all{year}.csv"},
    "--first-year": {"required": True, "type": int},
    "--last-year": {"required": True, "type": int},
    "--listing": {"required": True, "help": "CSV with a Description of each field"},
    "--glossary": {"required": True, "help": "CSV with the event of each code"},
    "--prepared": {"required": True, "help": "the prepared/ folder of an earlier job"},
    "--output": {"required": True, "help": "folder for all outputs"},
    "--format": {"choices": FORMATS, "default": "csv"},
    "--strict": {"action": "store_true", "help": "fail on rows that cannot be used"},
    "--sample-game": {"help": "id of a game to write out for inspection"},
    "--report": {
        "choices": batting.LEVELS,
        "help": "write the hit distribution at this level",
    },
    "--min-hits": {"type": int, "help": "hits that a row of the report needs"},
    "--mode": {"choices": [mode.value for mode in Mode], "default": Mode.ENTITY},
    "--seed": {"type": int, "default": ForestSettings.seed},
    "--trees": {"type": int, "default": ForestSettings.trees},
    "--max-depth": {"type": int, "default": ForestSettings.max_depth},
    "--events": {"required": True, "help": "Parquet table with the keys and metrics"},
    "--entity": {"required": True, "help": "column that tells who is followed"},
    "--period": {"required": True, "help": "column with the season, year or month"},
    "--date": {"required": True, "help": "column with the day"},
    "--session": {"help": "column that orders the sessions of one day"},
    "--rule": {
        "required": True,
        "action": "append",
        "type": _rule,
        "help": "as in sales:15:low",
    },
    "--table": {"required": True, "help": "folder of the stored table"},
    "--add": {
        "type": int,
        "metavar": "SEASON",
        "help": "add or replace only this season",
    },
    "--corrections": {"required": True, "help": "Parquet table of corrections"},
    "--start-from": {"help": "Parquet table of plays to store first"},
    "kind": {"choices": LIVE_TABLES},
    "--inbox": {"required": True, "help": "folder in which files land"},
    "--interval": {"help": "as in '1 minute'; without it, catch up and stop"},
    "name": {"choices": get_query_registry(), "metavar": "NAME", "help": "see 'list'"},
    "--data": {"required": True, "help": "folder of <table>.parquet"},
    "--write-to": {
        "help": "folder for the result; without it, the first rows are shown"
    },
    "--keep-outputs": {
        "help": "folder for the reports, models and tables that the query writes"
    },
}

_SOURCE_FLAGS = (
    "--files --first-year --last-year --listing --glossary --output --strict"
)
_PANEL_FLAGS = "--events --entity --period --date --session"
_FOREST_FLAGS = "--seed --trees --max-depth"

COMMANDS = {
    "prepare": (
        _prepare,
        f"{_SOURCE_FLAGS} --format --sample-game --report --min-hits",
    ),
    "forecast": (
        _forecast,
        f"--prepared --format --output --mode --strict {_FOREST_FLAGS}",
    ),
    "run": (_run, f"{_SOURCE_FLAGS} --mode {_FOREST_FLAGS}"),
    "score": (_score, f"--prepared --format --output {_FOREST_FLAGS}"),
    "slumps": (_slumps, f"{_PANEL_FLAGS} --rule --mode --output --format"),
    "seasons": (_seasons, "--prepared --format --table --add"),
    "correct": (_correct, "--table --corrections --start-from"),
    "watch": (_watch, "kind --inbox --glossary --output --interval"),
    "ingest": (_ingest, "--inbox --listing --glossary --output --interval"),
    "query": (_query, "name --data --write-to --format --keep-outputs"),
    "list": (_list, ""),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="slumpcast", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 on a data error or an output path conflict."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("slumpcast").setLevel(logging.INFO)
    try:
        args.action(args)
    except (DataError, FileExistsError) as error:
        print(f"slumpcast: {error}", file=sys.stderr)
        return 1
    return 0
