"""Tests for record parsing. All input lines are synthetic, and most are deliberately malformed."""

import datetime as dt

import pytest
from hypothesis import given
from hypothesis import strategies as st

from slumpcast.errors import DeliveryError
from slumpcast.functions import MISSING_TOKENS
from slumpcast.sources import records, sidecars
from tests.odd_tables import csv_line
from tests.support import create_df, collect_sorted

FIELD_NAMES = ["game_id", "inning", "rbi_on_play.*"]


def make_lines_df(spark, lines):
    return create_df(spark, "n int, line_text string", enumerate(lines))


def listing(spark, *descriptions):
    return create_df(
        spark,
        "field_no bigint, description string",
        list(enumerate(descriptions))[::-1],
    )


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    reason_by_line = {
        'AAA201004050,1,"a, ""b"" \\"': None,
        '"AAA201004050","-2147483648",': None,
        "AAA201004050,NULL,x": None,
        "": "empty",
        " ": "width",
        "bad,x": "width",
        "AAA201004050,1,a,": "width",
        'AAA201004050,1,"open': "width",
        'AAA201004050,1,a"b': "width",
        "bad,x,a": "integer",
        "AAA201004050,2147483648,a": "integer",
        "AAA201004050,1.0,a": "integer",
        "AAA201004050, 1,a": "integer",
        "AAA201013310,1,a": "date",
        "NA,1,a": "date",
    }
    lines_df = make_lines_df(spark, reason_by_line)
    parsed_df = records.parse_plays(lines_df, FIELD_NAMES)

    assert [reason for _, reason in collect_sorted(parsed_df, "n", "reason")] == list(
        reason_by_line.values()
    )
    assert records.find_invalid_lines(lines_df, FIELD_NAMES).count() == 11
    assert collect_sorted(records.parse_valid_lines(lines_df, FIELD_NAMES)) == [
        (0, "AAA201004050", 1, 'a, "b" \\', dt.date(2010, 4, 5), 2010),
        (1, "AAA201004050", -(2**31), None, dt.date(2010, 4, 5), 2010),
        (2, "AAA201004050", None, "x", dt.date(2010, 4, 5), 2010),
    ]


def test_fast_path_validation_matches_full_validation(spark):
    valid_line = '"AAA201104050",123456789,"a"'
    lines = [
        f"AAA{year}{month_day:04}0,1,"
        for year in ("0000", "2011")
        for month_day in range(1400)
    ]
    lines += [
        valid_line[:position] + character + valid_line[position + num_replaced :]
        for position in range(len(valid_line) + 1)
        for character in ["", *'",9- x٣']
        for num_replaced in (0, 1)
    ]
    lines_df = make_lines_df(spark, lines)
    expected_df = records.parse_plays(lines_df, FIELD_NAMES).filter(
        records.is_invalid()
    )
    assert collect_sorted(
        records.find_invalid_lines(lines_df, FIELD_NAMES), "n"
    ) == collect_sorted(expected_df, "n")


@given(st.lists(st.tuples(*[st.text('",\\ #NA\0é')] * 3), min_size=30))
def test_split_fields_round_trips_csv_values(spark, rows):
    fields_df = records.split_fields(
        make_lines_df(spark, map(csv_line, rows)), ["a", "b", "c"]
    )
    expected = [
        tuple(None if value in MISSING_TOKENS else value for value in row)
        for row in rows
    ]
    assert [
        row[1:] for row in collect_sorted(fields_df, "n", "a", "b", "c")
    ] == expected


def test_large_field_with_escaped_quotes_is_not_truncated(spark):
    note = '"x", ' * 200_000
    fields_df = records.split_fields(
        make_lines_df(spark, [csv_line(["a", note])]), ["a", "note"]
    )
    assert fields_df.first().note == note


def test_column_names_are_snake_cased_with_other_punctuation_preserved(spark):
    listing_df = listing(spark, "Game ID", "Batted-Ball Type", "RBI on play*")
    renamed_df = sidecars.apply_column_listing(
        create_df(spark, "a int, b int, c int", []), listing_df
    )
    assert renamed_df.columns == ["game_id", "batted_ball_type", "rbi_on_play*"]
    with pytest.raises(DeliveryError, match="3 fields, the table 1"):
        sidecars.apply_column_listing(spark.range(1), listing_df)


@pytest.mark.parametrize(
    "descriptions", [[], ["Game ID", "game-id"], ["Game ID", None]]
)
def test_listing_with_missing_or_duplicate_field_names_raises(spark, descriptions):
    with pytest.raises(DeliveryError, match="listing"):
        sidecars.field_names(listing(spark, *descriptions))
