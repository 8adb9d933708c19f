import pytest

from slumpcast.operators import aggregate as rollups
from slumpcast.operators.aggregate import aggregate
from tests.support import create_df, collect_sorted


@pytest.fixture
def events(spark):
    rows = [
        (2011, "a", 1),
        (2011, "a", 1),
        (2011, "a", 4),
        (2010, "b", None),
        (2012, None, 9),
    ]
    return create_df(spark, "year int, who string, bases int", rows)


def test_aggregate_ignores_null_values_and_drops_null_keys(events):
    result_df = aggregate(
        events, ["who"], {"bases": ["sum", "mean", "count", "nunique"]}
    )
    assert result_df.columns == ["who", "sum", "mean", "count", "nunique"]
    assert collect_sorted(result_df) == [("a", 6, 2.0, 3, 2), ("b", None, None, 0, 0)]


def test_measures_can_be_aliased_and_prefixed_with_source_column(events):
    measures = {"bases": {"total": "sum"}, "year": ["max"]}
    assert aggregate(events, ["who"], measures).columns == ["who", "total", "max"]
    prefixed_df = aggregate(events, ["who"], measures, combine=True)
    assert prefixed_df.columns == ["who", "bases_total", "year_max"]


@pytest.mark.parametrize(
    ("measures", "complaint"),
    [
        ({"bases": ["sum"], "year": ["sum"]}, "collide"),
        ({"bases": ["sum", "sum"]}, "collide"),
        ({"bases": {"WHO": "sum"}}, "collide"),
        ({"bases": ["mode"]}, "unknown measure"),
    ],
)
def test_invalid_measures_are_rejected(events, measures, complaint):
    with pytest.raises(ValueError, match=complaint):
        aggregate(events, ["who"], measures)


def test_distinct_keys_and_periods(events):
    assert collect_sorted(rollups.distinct_keys(events, ["year", "who"])) == [
        (2010, "b"),
        (2011, "a"),
    ]
    assert rollups.collect_periods(events, "year") == [2010, 2011, 2012]


def test_collect_periods_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many values"):
        rollups.collect_periods(spark.range(rollups.MAX_PERIODS + 1), "id")
