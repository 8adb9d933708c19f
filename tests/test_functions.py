import datetime as dt
import itertools
import re

import pytest

from slumpcast import functions as fn
from tests.support import create_df, collect_sorted


def values(spark, data_type, inputs, expression):
    df = create_df(spark, f"place int, v {data_type}", enumerate(inputs))
    return [value for _, value in collect_sorted(df, "place", expression)]


def parse_date_or_none(text):
    if not re.fullmatch("[0-9]{8}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def test_date_from_id_parses_only_valid_yyyymmdd_dates(spark):
    texts = [
        "20120229",
        "20110229",
        "19000229",
        "00000101",
        "00010101",
        "99991231",
        "15821010",
    ]
    texts += [f"{year}{day:04}" for year in (1900, 2000) for day in range(1400)]
    texts += ["20101105"[:length] for length in range(8)]
    for positions in itertools.combinations(range(8), 2):
        for characters in itertools.product("039 -+T:.\t\nZ٣", repeat=2):
            replacements = dict(zip(positions, characters))
            texts.append(
                "".join(
                    replacements.get(i, digit) for i, digit in enumerate("20101105")
                )
            )

    dates = values(
        spark, "string", [f"ñ⚾A{text}" for text in texts], fn.date_from_id("v")
    )

    assert dates == [parse_date_or_none(text) for text in texts]


def test_date_from_id_supports_custom_start_position(spark):
    dates = values(spark, "string", ["20100405x", None], fn.date_from_id("v", start=1))
    assert dates == [dt.date(2010, 4, 5), None]


def test_weeks_start_on_monday_across_year_boundary(spark):
    days = [dt.date(2010, 1, 3), dt.date(2010, 1, 4)]
    assert values(spark, "date", days, fn.week_start("v")) == [
        dt.date(2009, 12, 28),
        days[1],
    ]
    assert values(spark, "date", days, fn.period_of("v")) == [2010, 2010]


def test_flags_are_zero_for_missing_values(spark):
    assert values(spark, "int", [1, 0, -1, None], fn.flag_above("v", 0)) == [1, 0, 0, 0]
    assert values(spark, "double", [0.5, float("nan")], fn.flag_above("v", 0)) == [1, 0]
    labels = ["so", "SO", "so ", None]
    assert values(spark, "string", labels, fn.flag_equals("v", "so")) == [1, 0, 0, 0]


@pytest.mark.parametrize(
    ("labels", "first"), [({1: "single", 2: None}, "single"), ({}, None)]
)
def test_codes_without_a_label_map_to_null(spark, labels, first):
    mapped = values(spark, "bigint", [1, 2, 5, None], fn.map_codes("v", labels))
    assert mapped == [first, None, None, None]


def test_undefined_arithmetic_is_null(spark):
    pairs = create_df(spark, "a int, b int", [(0, 0), (1, 0), (2, 8), (3, None)])
    assert collect_sorted(
        pairs, "a", fn.ratio("a", "b"), fn.absolute_error("a", "b")
    ) == [
        (0, None, 0),
        (1, None, 1),
        (2, 0.25, 6),
        (3, None, None),
    ]


def test_null_if_token_requires_exact_match(spark):
    non_tokens = [" ", "na", "NA ", "null", "None"]
    cleaned = values(
        spark, "string", [*fn.MISSING_TOKENS, *non_tokens], fn.null_if_token("v")
    )
    assert cleaned == [None] * len(fn.MISSING_TOKENS) + non_tokens
