import pytest
from pyspark.errors import SparkRuntimeException

from slumpcast.operators.labels import add_next_period_label, split_by_period
from slumpcast.panels.baseball import BATTERS
from tests.support import create_df, collect_sorted

HITS = [
    (2010, "A", 10),
    (2011, "A", 20),
    (2012, "A", 0),
    (2010, "B", 5),
    (2012, "B", 7),
    (2011, "C", 9),
]


def labelled(spark, rows):
    totals = create_df(spark, "mlb_season int, batter string, hits bigint", rows)
    return add_next_period_label(totals, BATTERS, "hits")


def test_label_uses_consecutive_season_and_latest_season_is_dropped(spark):
    assert collect_sorted(split_by_period(labelled(spark, HITS), "mlb_season")) == [
        (2010, "A", 10, 20.0, "train"),
        (2010, "B", 5, None, "train"),
        (2011, "A", 20, 0.0, "test"),
        (2011, "C", 9, None, "test"),
    ]


def test_missing_season_leaves_labels_null(spark):
    table = split_by_period(
        labelled(spark, [row for row in HITS if row[0] != 2011]), "mlb_season"
    )
    assert collect_sorted(table) == [
        (2010, "A", 10, None, "test"),
        (2010, "B", 5, None, "test"),
    ]


@pytest.mark.parametrize(
    ("held_out", "splits"),
    [([2010, 2012], ["test", "train"]), ([], ["train", "train"])],
)
def test_held_out_seasons_are_configurable(spark, held_out, splits):
    table = split_by_period(labelled(spark, HITS), "mlb_season", held_out)
    assert collect_sorted(table.select("mlb_season", "split").distinct()) == list(
        zip([2010, 2011], splits)
    )


def test_duplicate_batter_season_raises_even_if_filtered_out(spark):
    with_duplicate = labelled(spark, [*HITS, (2012, "A", 3)])
    with pytest.raises(SparkRuntimeException, match='"mlb_season":2012,"batter":"A"'):
        with_duplicate.filter("mlb_season < 2012").count()
