import re
import shutil

import pytest

from slumpcast import cli
from slumpcast.plans.upkeep_sql import CORRECTED_PLAYS
from slumpcast.sources.tables import read_table
from slumpcast.workspace import OUTPUT_SETTING
from tests.support import read_csv_rows, create_df, collect_sorted


@pytest.fixture(autouse=True)
def on_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def run_cli(*command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([*command, *flags])


@pytest.fixture
def source(delivery):
    paths = vars(delivery) | {"files": delivery.files.pattern}
    return paths | {"first_year": 2010, "last_year": 2013}


def test_prepare_then_forecast_matches_run(source, tmp_path):
    model_params = {"seed": 5, "max_depth": 3}
    assert run_cli("prepare", **source, output=tmp_path / "one", report="game") == 0
    prepared_path = tmp_path / "one/prepared"
    assert (
        run_cli(
            "forecast", **model_params, prepared=prepared_path, output=tmp_path / "two"
        )
        == 0
    )
    assert run_cli("run", **source, **model_params, output=tmp_path / "both") == 0

    two_step_predictions, one_step_predictions = (
        {row["batter"]: row for row in read_csv_rows(tmp_path / name / "predictions")}
        for name in ("two", "both")
    )
    assert two_step_predictions == one_step_predictions != {}


def test_adding_a_season_prunes_other_season_partitions(
    source, tmp_path, session_setting, checkpointed_plans
):
    session_setting("spark.sql.maxMetadataStringLength", "1000")
    assert run_cli("prepare", **source, format="parquet", output=tmp_path) == 0
    options = {
        "prepared": tmp_path / "prepared",
        "format": "parquet",
        "table": tmp_path / "table",
    }
    assert run_cli("seasons", **options) == 0
    checkpointed_plans.clear()
    assert run_cli("seasons", **options, add=2013) == 0
    [partition_filters] = re.findall(
        r"/prepared\], PartitionFilters: \[(.*?)\]", "".join(checkpointed_plans)
    )
    assert "= 2013" in partition_filters


def test_invalid_input_prints_error_and_exits_nonzero(source, tmp_path, capsys):
    assert run_cli("prepare", "--strict", **source, output=tmp_path / "out") == 1
    assert (
        run_cli("forecast", prepared=source["glossary"], output=tmp_path / "out") == 1
    )
    prepare_error, forecast_error = capsys.readouterr().err.splitlines()
    assert "rows were rejected" in prepare_error
    assert "does not hold prepared plays" in forecast_error


def test_queries_are_listed_and_run_by_name(odd_data, tmp_path, capsys):
    assert run_cli("list") == 0
    assert "season_inventory" in capsys.readouterr().out
    assert (
        run_cli("query", "season_inventory", data=odd_data, write_to=tmp_path / "out")
        == 0
    )
    assert len(read_csv_rows(tmp_path / "out")) == 6


def test_keep_outputs_retains_query_output_files(odd_data, tmp_path, session_setting):
    session_setting(OUTPUT_SETTING, "")
    assert (
        run_cli("query", "linear_forecast", data=odd_data, keep_outputs=tmp_path) == 0
    )
    [coefficients_dir] = tmp_path.glob("*/coefficients")
    assert len(read_csv_rows(coefficients_dir)) == 9


def test_detects_slumps_in_raw_table_with_custom_schema(spark, tmp_path):
    rows = [
        ("a", 1, 1, 2),
        ("a", 1, 1, 2),
        ("a", 1, 2, None),
        ("a", 1, 3, 5),
        (None, 1, 1, 9),
    ]
    receipts_df = create_df(spark, "store string, year int, day int, sales int", rows)
    receipts_df.write.parquet(str(tmp_path / "receipts"))
    options = {
        "entity": "store",
        "period": "year",
        "date": "day",
        "rule": "sales:15:low",
    }
    assert (
        run_cli("slumps", events=tmp_path / "receipts", **options, output=tmp_path) == 0
    )
    (slump_row,) = read_csv_rows(tmp_path / "slumps")
    columns = ["mode", "source_rows", "sessions", "sales", "sales_slump_days"]
    assert [slump_row[name] for name in columns] == ["entity", "4", "3", "9", "1"]

    with pytest.raises(SystemExit):
        run_cli(
            "slumps", events=tmp_path, **options | {"rule": "sales:15"}, output=tmp_path
        )
