import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from slumpcast.errors import DeliveryError, RejectedRowsError
from slumpcast.jobs import end_to_end, preparation
from slumpcast.panels import baseball
from slumpcast.plans.files_sql import VALID_LINES, REJECTED_LINES
from slumpcast.plans.inputs_sql import prepared
from slumpcast.sources import filesystem
from slumpcast.sources.sidecars import field_names, read_listing
from slumpcast.sources.tables import read_table, list_period_partitions
from slumpcast.sources.yearly import YearlyFiles, load_plays
from tests.odd_tables import DESCRIPTIONS
from tests.support import (
    Stop,
    assert_matches_sql,
    read_csv_rows,
    create_df,
    inject_crash,
    collect_sorted,
)

PREPARED_TO_2013 = prepared(f"FROM ({VALID_LINES}) WHERE file_name <= 'all2013.csv'")


def with_year_range(delivery, first_year, last_year):
    return replace(
        delivery,
        files=replace(delivery.files, first_year=first_year, last_year=last_year),
    )


@pytest.fixture
def typed_plays(spark):
    rows = [
        (1, "AAA201004050", 20, 1),
        (2, "AAA201004050", 3, 0),
        (3, "BBB201107041", 20, 4),
        (4, "BBB201107042", 2, None),
        (5, "BBB201107042", 99, 5),
        (6, "AAA201013310", 20, 1),
    ]
    return create_df(
        spark, "event_number int, game_id string, event_type int, hit_value int", rows
    )


@pytest.fixture
def glossary(spark):
    entries = [(1, 2, "old"), (2, 3, "so"), (3, 20, "hit"), (4, 2, "out")]
    return create_df(spark, "entry_no bigint, code int, event string", entries)


def test_prepare_table_adds_dates_event_labels_and_flags(
    spark, typed_plays, glossary, tmp_path
):
    april = dt.date(2010, 4, 5)
    july = dt.date(2011, 7, 4)
    assert collect_sorted(
        preparation.prepare_table(typed_plays, glossary, str(tmp_path))
    ) == [
        ("AAA201004050", april, 1, 1, 0, 20, "hit", 1, 2010, "single"),
        ("AAA201004050", april, 2, 0, 1, 3, "so", 0, 2010, None),
        ("BBB201107041", july, 3, 1, 0, 20, "hit", 4, 2011, "home_run"),
        ("BBB201107042", july, 4, 0, 0, 2, "out", None, 2011, None),
        ("BBB201107042", july, 5, 1, 0, 99, None, 5, 2011, None),
    ]
    assert collect_sorted(read_table(spark, f"{tmp_path}/quarantine")) == [
        (6, "AAA201013310", 20, 1)
    ]


def test_prepare_table_scans_input_once(spark, typed_plays, glossary, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(game_id):
        rows_read.add(1)
        return game_id

    instrumented_df = typed_plays.withColumn(
        "game_id", F.udf(count_read).asNondeterministic()("game_id")
    )
    assert (
        preparation.prepare_table(instrumented_df, glossary, str(tmp_path)).count() == 5
    )
    assert rows_read.value == typed_plays.count()


def test_rerun_overwrites_prepared_and_quarantine_tables(
    spark, typed_plays, glossary, tmp_path
):
    counts_by_predicate = {
        "true": [5, 1],
        "event_number = 6": [0, 1],
        "event_number < 3": [2, 0],
        "false": [0, 0],
    }
    for predicate, expected_counts in counts_by_predicate.items():
        preparation.prepare_table(
            typed_plays.filter(predicate), glossary, str(tmp_path)
        )
        output_dfs = (
            read_table(spark, f"{tmp_path}/{name}")
            for name in ("prepared", "quarantine")
        )
        assert [df.count() for df in output_dfs] == expected_counts


def test_strict_mode_fails_only_on_invalid_game_date(typed_plays, glossary, tmp_path):
    with pytest.raises(RejectedRowsError, match="1 rows"):
        preparation.prepare_table(typed_plays, glossary, str(tmp_path), strict=True)
    assert not (tmp_path / "prepared").exists()
    valid_df = typed_plays.filter("event_number < 6")
    assert (
        preparation.prepare_table(
            valid_df, glossary, str(tmp_path), strict=True
        ).count()
        == 5
    )


def test_prepare_without_glossary_requires_label_columns(typed_plays):
    with pytest.raises(ValueError, match="event_descr"):
        baseball.prepare(typed_plays, glossary=None)


def test_job_writes_all_outputs_and_rerun_overwrites_them(
    spark, delivery, odd_data, tmp_path
):
    output_dir = f"{tmp_path}/out"
    options = {"sample_game": "ZZZ201004050", "report_level": "player", "min_hits": 5}

    plays = preparation.prepare_source_files(spark, delivery, output_dir, **options)

    assert_matches_sql(plays, odd_data, PREPARED_TO_2013)
    rejected_df = read_table(spark, f"{output_dir}/quarantine")
    expected_sql = (
        f"SELECT 2012 AS file_year, reason, line_text FROM ({REJECTED_LINES})"
    )
    assert_matches_sql(rejected_df, odd_data, expected_sql)
    assert list_period_partitions(spark, f"{output_dir}/combined", "file_year") == [
        2010,
        2011,
        2012,
        2013,
    ]
    assert len(read_csv_rows(f"{output_dir}/prepared")) == plays.count()
    assert {row["game_id"] for row in read_csv_rows(f"{output_dir}/sample")} == {
        "ZZZ201004050"
    }
    report_keys = [
        (row["mlb_season"], row["batter"])
        for row in read_csv_rows(f"{output_dir}/report")
    ]
    assert report_keys == sorted(report_keys)
    assert {season for season, _ in report_keys} == {"2010", "2011", "2012", "2013"}

    valid_delivery = with_year_range(delivery, 2013, 2013)
    preparation.prepare_source_files(
        spark, valid_delivery, output_dir, strict=True, **options
    )

    assert list_period_partitions(spark, f"{output_dir}/combined", "file_year") == [
        2013
    ]
    assert read_table(spark, f"{output_dir}/quarantine").isEmpty()
    assert read_csv_rows(f"{output_dir}/sample") == []
    for table_name in ("prepared", "report"):
        assert {
            row["mlb_season"] for row in read_csv_rows(f"{output_dir}/{table_name}")
        } == {"2013"}

    preparation.prepare_source_files(spark, valid_delivery, output_dir)

    assert not any(Path(output_dir, name).exists() for name in ("sample", "report"))
    assert {path.name for path in Path(output_dir).glob("retired/*/*")} == {
        "sample",
        "report",
    }


def test_truncated_lines_are_quarantined_without_failing_listing_validation(
    spark, delivery, odd_data, tmp_path
):
    # Append enough deliberately truncated lines to outnumber the year's valid ones.
    with open(delivery.files.paths[2011], "a") as file:
        file.writelines(f"AAA201104050,{i}\n" for i in range(5000))
    plays = preparation.prepare_source_files(spark, delivery, f"{tmp_path}/out")
    assert_matches_sql(plays, odd_data, PREPARED_TO_2013)
    assert (
        read_table(spark, f"{tmp_path}/out/quarantine")
        .filter("file_year = 2011")
        .count()
        == 5000
    )


def test_empty_yearly_file_is_not_treated_as_missing(spark, delivery, tmp_path):
    Path(delivery.files.paths[2010]).write_text("")
    empty_delivery = with_year_range(delivery, 2010, 2010)
    assert preparation.prepare_source_files(
        spark, empty_delivery, f"{tmp_path}/out"
    ).isEmpty()


def test_missing_yearly_file_raises(spark, delivery, tmp_path):
    with pytest.raises(DeliveryError, match="all2009.csv"):
        preparation.prepare_source_files(
            spark, with_year_range(delivery, 2009, 2011), f"{tmp_path}/out"
        )


@pytest.mark.parametrize("descriptions", [DESCRIPTIONS[:-1], [*DESCRIPTIONS, "Extra"]])
def test_listing_field_count_mismatch_raises(spark, delivery, tmp_path, descriptions):
    Path(delivery.listing).write_text("\n".join(["Description", *descriptions]))
    with pytest.raises(
        DeliveryError, match=f"{len(descriptions)} fields, the file of 2012 has 14"
    ):
        preparation.prepare_source_files(
            spark, with_year_range(delivery, 2012, 2012), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out/combined").exists()


def test_strict_mode_fails_on_invalid_lines(spark, delivery, tmp_path):
    with pytest.raises(RejectedRowsError, match="quarantine"):
        preparation.prepare_source_files(
            spark, delivery, f"{tmp_path}/out", strict=True
        )
    assert not (tmp_path / "out/combined").exists()


@pytest.mark.parametrize(
    "arguments", [("all.csv", 2010, 2011), ("all{year}.csv", 2011, 2010)]
)
def test_yearly_files_require_year_placeholder_and_valid_range(arguments):
    with pytest.raises(ValueError, match="year"):
        YearlyFiles(*arguments)


def test_restart_reruns_incomplete_preparation_and_reuses_completed_output(
    spark, delivery, tmp_path, monkeypatch
):
    def run_pipeline(output_name):
        return collect_sorted(
            end_to_end.forecast_from_files(spark, delivery, f"{tmp_path}/{output_name}")
        )

    def list_prepared_files():
        return set((tmp_path / "stopped/prepared").glob("*/part-*"))

    expected = run_pipeline("unbroken")
    inject_crash(monkeypatch, filesystem, "write_text", call=1)
    inject_crash(monkeypatch, end_to_end, "run_forecast", call=1)
    files_by_attempt = []
    for _ in range(2):
        with pytest.raises(Stop):
            run_pipeline("stopped")
        files_by_attempt.append(list_prepared_files())

    assert run_pipeline("stopped") == expected
    assert files_by_attempt[0].isdisjoint(files_by_attempt[1])
    assert list_prepared_files() == files_by_attempt[1] != set()


def test_source_file_change_invalidates_stored_plays(spark, delivery, tmp_path):
    initial_count = end_to_end.load_or_prepare_plays(
        spark, delivery, f"{tmp_path}/out"
    ).count()
    with open(delivery.files.paths[2010], "a") as file:
        file.write("AAA201004050" + "," * 13)
    assert (
        end_to_end.load_or_prepare_plays(spark, delivery, f"{tmp_path}/out").count()
        == initial_count + 1
    )


def test_loaded_plays_are_unaffected_by_source_changes_after_validation(
    spark, delivery, tmp_path
):
    column_names = field_names(read_listing(spark, delivery.listing))
    plays = load_plays(spark, delivery.files, column_names, f"{tmp_path}/quarantine")
    validated_rows = collect_sorted(plays)
    for path in delivery.files.paths.values():
        Path(path).write_text("")
    assert collect_sorted(plays.select("*")) == validated_rows != []
