import pytest
from pyspark.sql import functions as F

from slumpcast.errors import FanOutError
from slumpcast.operators import joins
from tests.support import create_df, collect_sorted


@pytest.fixture
def left(spark):
    return create_df(spark, "key string", [("A",), ("B",), ("B",), (None,)])


def make_right_df(spark, *keys):
    return create_df(spark, "value int, key string", enumerate(keys))


def test_decode_uses_last_label_even_if_null(spark, at_any_size):
    entries = [
        (4, 2, "out"),
        (1, 2, "old"),
        (2, 3, "so"),
        (5, 3, None),
        (3, None, "no code"),
    ]
    lookup = create_df(spark, "entry_no bigint, code int, event string", entries)
    codes = [2, 2, 3, 99, None]
    plays = create_df(
        spark, "code int, label string", [(code, "stale") for code in codes]
    )

    decoded = joins.decode(plays, "code", lookup, into="label")

    assert collect_sorted(decoded) == [
        (None, None),
        (2, "out"),
        (2, "out"),
        (3, None),
        (99, None),
    ]


def test_unmatched_duplicate_keys_pass_fanout_check(spark, left):
    right = make_right_df(spark, "A", "Z", "Z", None, None)
    joined = joins.left_join_without_fanout(left, right, ["key"])
    assert collect_sorted(joined) == [(None, None), ("A", 0), ("B", None), ("B", None)]


def test_fanout_raises_error_with_join_key(spark, left):
    right = make_right_df(spark, "A", "A", "A", "B", "Z", "Z")
    assert collect_sorted(joins.find_fanout_keys(left, right, ["key"])) == [("A", 3)]
    with pytest.raises(FanOutError, match="'key': 'A'"):
        joins.left_join_without_fanout(left, right, ["key"])


def test_get_latest_per_key_preserves_nulls(spark):
    df = create_df(
        spark, "key string, at int, team string", [("a", 2, None), ("a", 1, "old")]
    )
    assert collect_sorted(joins.get_latest_per_key(df, ["key"], ["at"])) == [
        ("a", 2, None)
    ]


def test_merge_by_key_updates_inserts_and_deletes(spark):
    target = create_df(
        spark, "key string, v int", [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)]
    )
    changes = create_df(spark, "key string, v int", [("a", 10), ("b", None), ("d", 11)])
    merged = joins.merge_by_key(target, changes, ["key"], deleted=F.col("v").isNull())
    assert collect_sorted(merged) == [(None, 5), ("a", 10), ("c", 4), ("d", 11)]
