import datetime as dt
import itertools
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from slumpcast.errors import DeliveryError
from slumpcast.sources import tables
from tests.support import read_csv_rows, create_df, collect_sorted


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = ['"', ",", "\\", " ", "#", "\n", "\r", "\0", "🧢"]
    values = [
        "".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product(characters, repeat=n)
    ]
    rows = [
        (value, i, dt.date(2010, 4, 5), 1 / 3, value) for i, value in enumerate(values)
    ]
    df = create_df(
        spark, "first string, n int, day date, rate double, last string", rows
    )

    reloaded_df = tables.write_and_reload(df.repartition(3), str(tmp_path / "t"), "csv")

    assert reloaded_df.dtypes == df.dtypes
    assert collect_sorted(reloaded_df) == sorted(rows)
    assert sorted(row["last"] for row in read_csv_rows(tmp_path / "t")) == sorted(
        values
    )


def test_empty_strings_are_preserved_only_without_missing_value_tokens(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [("1", ""), ("2", None), ("3", "NA")]
    tables.write_csv(create_df(spark, "n string, v string", rows), path)
    assert collect_sorted(tables.read_csv_text(spark, path), "v") == [(None,)] * 3
    assert collect_sorted(tables.read_csv_text(spark, path, missing=()), "v") == [
        (None,),
        ("",),
        ("NA",),
    ]


def test_schema_is_inferred_from_all_non_missing_values(spark, tmp_path):
    csv_path = tmp_path / "t.csv"
    csv_path.write_bytes(b",n,rate,id,blank,n\r\n0,NA,1,7,,1\r\n1,-2,0.5,8XD,,2\r\n")
    df = tables.read_table(spark, str(csv_path), "csv")
    assert df.columns == ["_c0", "n", "rate", "id", "blank", "_c5"]
    assert collect_sorted(df) == [
        (0, None, 1.0, "7", None, 1),
        (1, -2, 0.5, "8XD", None, 2),
    ]


def test_header_mismatch_in_any_file_raises(spark, tmp_path):
    schema = create_df(spark, "a int, b int", []).schema
    (tmp_path / "1.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(DeliveryError, match="header"):
        tables.read_csv(spark, str(tmp_path / "2.csv"), schema)
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        tables.read_csv(spark, str(tmp_path), schema).collect()


@pytest.mark.parametrize("file_format", tables.FORMATS)
def test_write_overwrites_existing_table(spark, tmp_path, file_format):
    path = str(tmp_path / "t")
    tables.write_table(spark.range(100), path, file_format)
    assert collect_sorted(
        tables.write_and_reload(spark.range(1), path, file_format)
    ) == [(0,)]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_refuses_to_overwrite_non_table_path(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("note", ["my_notes.txt", "_notes.txt", "year=2010/notes.txt"])
def test_write_refuses_to_overwrite_table_containing_user_files(spark, tmp_path, note):
    df = create_df(spark, "year int, v string", [(2010, "a")])
    tables.write_by_period(df, str(tmp_path), "year")
    (tmp_path / note).write_text("keep me")
    with pytest.raises(FileExistsError, match=note):
        tables.write_by_period(df, str(tmp_path), "year")
    assert (tmp_path / note).read_text() == "keep me"


def test_partition_overwrite_and_read_skip_other_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "year int, v string"
    stored_df = tables.write_by_period(
        create_df(spark, schema, [(2010, "a"), (2011, "b")]), path, "year"
    )
    (original_file,) = Path(path).glob("year=2010/part-*")

    tables.overwrite_period_partitions(
        create_df(spark, schema, [(2011, "c"), (2012, "d")]), path, "year"
    )

    assert tables.list_period_partitions(spark, path, "year") == [2010, 2011, 2012]
    assert collect_sorted(tables.read_table(spark, path), "v") == [
        ("a",),
        ("c",),
        ("d",),
    ]
    assert original_file.exists()
    original_file.write_text("Damaged on purpose: reading this file would fail.")
    assert collect_sorted(
        tables.read_periods(spark, path, "year", [2011], stored_df.schema)
    ) == [(2011, "c")]
