import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from slumpcast.jobs.outlook import run_interval_forecast, run_retention_forecast
from slumpcast.learning.forest import ForestSettings
from slumpcast.learning.intervals import is_outlier
from slumpcast.spec import Panel, Rule, Study
from tests.support import read_csv_rows, create_df, collect_sorted

STUDY = Study(Panel("who", "year", "day"), (Rule("hits", 15, "low"),), "hits")
SHALLOW_FOREST_SETTINGS = ForestSettings(max_depth=4)
COLUMNS = """
    split string, year int, who int, hits bigint, next_year_hits double,
    hits_slump_count bigint, hits_slump_days bigint, hits_slump_avg_len double
"""


def make_training_table(spark, train, test):
    """Build a training table from (hits, label) pairs for the train and test splits."""
    splits = [("train", 2020, train), ("test", 2021, test)]
    rows = [
        (split, year, entity_id, *pair, 1, 2, 2.0)
        for split, year, pairs in splits
        for entity_id, pair in enumerate(pairs)
    ]
    return create_df(spark, COLUMNS, rows).coalesce(2)


@pytest.fixture
def league(spark):
    """Generate a training table where better hitters are more likely to return.

    Returning hitters have similar totals the next season. One entity is an extreme outlier.
    """
    rng = random.Random(5)

    def sample_season():
        hits = rng.randrange(200)
        label = max(0.0, round(rng.gauss(hits, 2 * hits**0.5), 0))
        return hits, label if rng.random() < 0.3 + hits / 300 else None

    splits = [
        [(100_000, 100_000.0), *(sample_season() for _ in range(size))]
        for size in (2_000, 700)
    ]
    return make_training_table(spark, *splits)


def mask_test_labels(df):
    return df.withColumn(
        STUDY.label, F.when(F.col("split") == "train", F.col(STUDY.label))
    )


def test_prediction_intervals_cover_80_percent_of_held_out_labels(league, tmp_path):
    intervals = run_interval_forecast(
        league, STUDY, str(tmp_path), SHALLOW_FOREST_SETTINGS
    )
    rows = intervals.collect()
    labelled = [row for row in rows if row.next_year_hits is not None]
    coverage = mean(row.low <= row.next_year_hits <= row.high for row in labelled)
    assert 0.74 <= coverage <= 0.86
    assert all(0 <= row.low <= row.predicted_value <= row.high for row in rows)
    assert [row.who for row in rows if row.extreme] == [0]
    assert max(row.predicted_value for row in rows if not row.extreme) < 250
    assert len(read_csv_rows(tmp_path / "forecasts")) == len(rows) == 701
    assert float(read_csv_rows(tmp_path / "coverage")[0]["share"]) == pytest.approx(
        coverage
    )

    masked_result = run_interval_forecast(
        mask_test_labels(league), STUDY, str(tmp_path), SHALLOW_FOREST_SETTINGS
    )
    assert collect_sorted(masked_result.drop(STUDY.label)) == collect_sorted(
        intervals.drop(STUDY.label)
    )


@pytest.mark.parametrize("label", [None, 7.0])
def test_prediction_intervals_with_single_training_row(spark, tmp_path, label):
    table = make_training_table(spark, [(3, label)], [(4, 5.0)])
    intervals = run_interval_forecast(
        table, STUDY, str(tmp_path), SHALLOW_FOREST_SETTINGS
    )
    assert collect_sorted(intervals, "extreme", "low", "predicted_value", "high") == [
        (False, *[label] * 3)
    ]


def test_value_at_threshold_is_not_an_outlier(spark):
    outlier_flag = is_outlier(create_df(spark, "hits bigint", [(0,), (20,)]), "hits")
    df = create_df(spark, "hits bigint", [(None,), (99,), (100,)])
    assert collect_sorted(df, "hits", outlier_flag) == [
        (None, False),
        (99, False),
        (100, True),
    ]


def test_retention_forecast_beats_base_rate_without_label_leakage(league, tmp_path):
    rows = run_retention_forecast(league, STUDY, str(tmp_path)).collect()
    base_rate = mean(row.returned for row in rows)
    assert mean(
        (row.return_probability - row.returned) ** 2 for row in rows
    ) < base_rate * (1 - base_rate)
    assert mean(row.return_probability for row in rows) == pytest.approx(
        base_rate, abs=0.05
    )
    assert {row.train_rows for row in rows} == {2_001}
    assert len(read_csv_rows(tmp_path / "predictions")) == len(rows) == 701

    masked_result = run_retention_forecast(
        mask_test_labels(league), STUDY, str(tmp_path)
    )
    probabilities = {row.who: row.return_probability for row in rows}
    assert dict(
        collect_sorted(masked_result, "who", "return_probability")
    ) == pytest.approx(probabilities)


@pytest.mark.parametrize(
    "train, chance", [([], None), ([(3, None)], 0.0), ([(3, 0.0)], 1.0)]
)
def test_retention_forecast_with_empty_or_single_class_training_set(
    spark, tmp_path, train, chance
):
    predicted = run_retention_forecast(
        make_training_table(spark, train, [(4, 0.0)]), STUDY, str(tmp_path)
    )
    assert collect_sorted(predicted, "returned", "return_probability") == [
        (True, chance)
    ]
