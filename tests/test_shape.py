import datetime as dt

from slumpcast import Panel
from slumpcast.operators import shape
from tests.support import create_df, collect_sorted


def test_move_columns_to_front_ignores_missing_and_duplicate_names(spark):
    df = create_df(spark, "a int, b int, c int, d int", [(1, 2, 3, 4)]).toDF(
        "a", "no. 1*", "c", "d"
    )
    reordered_df = shape.move_columns_to_front(df, ["d", "absent", "c", "d"])
    assert reordered_df.columns == ["d", "c", "a", "no. 1*"]
    assert collect_sorted(reordered_df) == [(4, 3, 1, 2)]


def test_project_reorders_and_renames_columns(spark):
    df = create_df(spark, "a int, b int, c int", [(1, 2, 3)])
    assert shape.project(df, ["c", "a"], {"a": "z"}).first().asDict() == {
        "c": 3,
        "z": 1,
    }


def test_filters_by_exact_key_or_inclusive_minimum(spark):
    df = create_df(
        spark, "id string, hits int", [("a", 39), ("A", 40), ("a ", 41), (None, None)]
    )
    assert collect_sorted(shape.filter_by_key(df, "id", "a")) == [("a", 39)]
    assert collect_sorted(shape.filter_by_minimum(df, "hits", 40), "hits") == [
        (40,),
        (41,),
    ]


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first_df = create_df(spark, "a int, b string", [(1, "x"), (1, "x")])
    second_df = create_df(spark, "c string, a int", [("y", 2)])
    assert collect_sorted(shape.union_by_name([first_df, second_df])) == [
        (1, "x", None),
        (1, "x", None),
        (2, None, "y"),
    ]


def test_preview_returns_first_sessions_ordered_by_period_entity_and_time(spark):
    day = dt.date(2010, 4, 5)
    next_day = dt.date(2010, 4, 6)
    sorted_rows = [
        (2010, "a", day, "Z1"),
        (2010, "a", day, "Z2"),
        (2010, "a", next_day, "A0"),
        (2010, "b", day, "A0"),
        (2011, "a", dt.date(2011, 1, 1), "A0"),
    ]
    sessions = create_df(
        spark, "year int, who string, day date, game string", sorted_rows[::-1]
    )
    preview_df = shape.preview(sessions, Panel("who", "year", "day", "game"), rows=4)
    assert [tuple(row) for row in preview_df.collect()] == sorted_rows[:4]
