"""Check forecast inputs against reference SQL and predictions against held-out labels."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slumpcast.errors import DataError
from slumpcast.jobs.forecast import (
    run_forecast,
    run_linear_forecast,
    forecast_next_period,
)
from slumpcast.learning.forest import ForestSettings
from slumpcast.panels.baseball import NEXT_SEASON_HITS as STUDY
from slumpcast.plans import files, forecasts, inputs, inputs_sql, supply
from slumpcast.plans.datasets_sql import IMPUTED_SETS, TRAINING_TABLE
from slumpcast.plans.files_sql import PREPARED_LINES
from slumpcast.plans.inputs_sql import BATTER_FEATURES, BATTER_RULES, labelled, split
from slumpcast.plans.reports_sql import SEASON_TOTALS
from slumpcast.plans.supply_sql import SUPPLIER_FEATURES
from slumpcast.workspace import OUTPUT_SETTING
from tests.support import (
    assert_matches_sql,
    read_csv_rows,
    create_df,
    run_sql,
    collect_sorted,
)

SHALLOW = ForestSettings(max_depth=3)


@pytest.fixture(scope="module", params=["sample_data", "learnable_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def known(data_dir):
    """Return the labelled batter-seasons as a pandas DataFrame."""
    return run_sql(data_dir, TRAINING_TABLE).to_pandas().dropna()


@pytest.fixture
def written(tmp_path, session_setting):
    """Return a function that reads one of the query's CSV side outputs by name."""
    session_setting(OUTPUT_SETTING, str(tmp_path))
    return lambda name: pd.concat(map(pd.read_csv, tmp_path.glob(f"*/{name}/part-*")))


def assert_valid_predictions(predicted, actual, training_labels, beats_mean_by):
    assert predicted.between(training_labels.min(), training_labels.max()).all()
    if beats_mean_by:
        baseline_error = (actual - training_labels.mean()).abs().median()
        assert (actual - predicted).abs().median() < beats_mean_by * baseline_error


def assert_forecast(
    forecast, data_dir, table_sql, label=STUDY.label, beats_mean_by=None
):
    test_sql = f"SELECT * EXCLUDE (split) FROM ({table_sql}) WHERE split = 'test'"
    assert_matches_sql(forecast.drop("predicted_value", "residual"), data_dir, test_sql)
    train = run_sql(data_dir, table_sql).to_pandas().query("split == 'train'").dropna()
    rows = forecast.toPandas()
    has_features = rows[train.columns.drop([label, "split"])].notna().all(axis=1)
    assert rows.predicted_value.notna().equals(has_features)
    scored = rows[has_features]
    assert_valid_predictions(
        scored.predicted_value, scored[label], train[label], beats_mean_by
    )
    np.testing.assert_array_equal(
        rows.residual, (rows.predicted_value - rows[label]).abs()
    )


def test_forest_beats_mean_baseline(spark, data_dir):
    forecast = forecasts.forecast_next_season(spark, data_dir)
    assert_forecast(forecast, data_dir, TRAINING_TABLE, beats_mean_by=0.8)


def test_forest_handles_edge_case_rows(spark, odd_data):
    assert_forecast(
        forecasts.forecast_next_season(spark, odd_data), odd_data, TRAINING_TABLE
    )


def test_literal_mode_forest_beats_mean_baseline(spark, data_dir):
    forecast = forecasts.forecast_next_season_literal(spark, data_dir)
    assert_forecast(forecast, data_dir, IMPUTED_SETS, beats_mean_by=1)


def test_forecast_from_files(spark, data_dir):
    runs_sql = inputs_sql.run_ids_sql(
        inputs_sql.game_totals_sql(PREPARED_LINES), BATTER_RULES
    )
    table_sql = split(labelled(inputs_sql.run_summary_sql(runs_sql, BATTER_RULES)))
    assert_forecast(
        files.files_to_forecast(spark, data_dir), data_dir, table_sql, beats_mean_by=0.8
    )


def test_supplier_forest_does_not_overfit_noise(spark, data_dir):
    table_sql = split(
        labelled(SUPPLIER_FEATURES, "ship_year", "l_suppkey", "accepted"), "ship_year"
    )
    forecast = supply.supplier_forecast(spark, data_dir)
    assert_forecast(
        forecast, data_dir, table_sql, "next_year_accepted", beats_mean_by=1.5
    )


def test_upcoming_season_is_scored_by_forest_trained_on_all_labels(
    spark, data_dir, known
):
    scored = forecasts.score_upcoming_season(spark, data_dir)
    latest_season_sql = f"""
        SELECT mlb_season, batter, mlb_season + 1 AS target_season, hits,
               {len(known)}::BIGINT AS train_rows
        FROM ({SEASON_TOTALS}) QUALIFY mlb_season = max(mlb_season) OVER ()
    """
    assert_matches_sql(scored.drop("predicted_value"), data_dir, latest_season_sql)
    rows = scored.toPandas()
    assert_valid_predictions(
        rows.predicted_value, None, known.next_year_hits, beats_mean_by=None
    )
    assert rows.hits.rank().corr(rows.predicted_value.rank()) > 0.6


def test_backtest_beats_mean_of_prior_seasons(spark, data_dir, known):
    rows = forecasts.forecast_backtest(spark, data_dir).toPandas()
    prior_labels = {
        year: known.next_year_hits[known.mlb_season < year]
        for year in set(rows.mlb_season)
    }
    baseline = rows.mlb_season.map(lambda season: prior_labels[season].mean())

    assert len(rows) == (known.mlb_season > known.mlb_season.min()).sum()
    assert (
        rows.train_rows == rows.mlb_season.map(lambda season: len(prior_labels[season]))
    ).all()
    assert (
        rows.residual.median() < 0.8 * (rows.next_year_hits - baseline).abs().median()
    )


def test_both_ablation_models_beat_mean_baseline(spark, data_dir, known, written):
    rows = forecasts.slump_feature_ablation(spark, data_dir).toPandas()
    assert sorted(rows.batter) == sorted(known.batter[known.split == "test"])
    assert not rows.predicted_full.equals(rows.predicted_totals)
    for predicted in (rows.predicted_full, rows.predicted_totals):
        training_labels = known.next_year_hits[known.split == "train"]
        assert_valid_predictions(
            predicted, rows.next_year_hits, training_labels, beats_mean_by=0.8
        )
        mae = (predicted - rows.next_year_hits).abs().mean()
        reported_mae = written("errors").set_index("method").mean_error
        assert reported_mae[predicted.name] == pytest.approx(mae)


def test_hyperparameter_search_selects_lowest_validation_error(
    spark, data_dir, known, written
):
    rows = forecasts.forest_settings_search(spark, data_dir).toPandas()
    validation_season = known.mlb_season.max() - 1
    train = known.next_year_hits[known.mlb_season < validation_season]
    validation = known.next_year_hits[known.mlb_season == validation_season]

    assert len(rows) == 6
    assert set(zip(rows.train_rows, rows.validation_rows)) == {
        (len(train), len(validation))
    }
    assert rows.median_error.max() < (validation - train.mean()).abs().median()
    assert list(rows.median_error[rows.chosen]) == [rows.median_error.min()]
    residuals = written("validation").groupby(["trees", "max_depth"]).residual
    assert set(residuals.size()) == {len(validation)}
    medians = rows.set_index(["trees", "max_depth"]).median_error
    assert dict(residuals.median()) == pytest.approx(dict(medians))


def test_scorecard_matches_individual_forecasts(spark, data_dir, known):
    train, test = (known[known.split == name] for name in ("train", "test"))
    residuals_by_method = {
        "forest": forecasts.forecast_next_season(spark, data_dir)
        .toPandas()
        .residual.dropna(),
        "ridge": forecasts.linear_forecast(spark, data_dir)
        .toPandas()
        .residual.dropna(),
        "same_hits": (test.next_year_hits - test.hits).abs(),
        "earlier_mean": (test.next_year_hits - train.next_year_hits.mean()).abs(),
    }
    scorecard = collect_sorted(forecasts.forecast_scorecard(spark, data_dir))

    assert [method for method, *_ in scorecard] == sorted(residuals_by_method)
    for method, *metrics in scorecard:
        residuals = residuals_by_method[method]
        expected = [
            len(test),
            residuals.mean(),
            residuals.median(),
            (residuals**2).mean() ** 0.5,
        ]
        assert metrics == pytest.approx(expected)


def test_importances_cover_every_feature(spark, data_dir):
    rows = (
        forecasts.forest_feature_importance(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert sorted(rows.index) == sorted(STUDY.features)
    assert rows.importance.sum() == pytest.approx(1)
    assert rows.error_increase["hits"] > 0


def test_linear_forecast_matches_direct_least_squares_fit(spark, data_dir, written):
    table = run_sql(data_dir, TRAINING_TABLE).to_pandas().assign(one=1.0)
    terms = ["one", *STUDY.features]
    train = table.query("split == 'train'").dropna()
    test = table.query("split == 'test'")
    penalty_rows = np.eye(len(terms))[1:]
    targets = np.concatenate([train.next_year_hits, np.zeros(len(penalty_rows))])
    weights = np.linalg.lstsq(np.vstack([train[terms], penalty_rows]), targets)[0]

    forecast = forecasts.linear_forecast(spark, data_dir)
    predicted = dict(collect_sorted(forecast, "batter", "predicted_value"))

    assert predicted == pytest.approx(
        dict(zip(test.batter, test[terms] @ weights)), rel=1e-9
    )
    coefficients = dict(written("coefficients").itertuples(index=False))
    assert coefficients == pytest.approx(
        dict(zip(["intercept", *STUDY.features], weights)), abs=1e-7
    )


def test_profile_clusters_converge(spark, data_dir):
    clustered = forecasts.batter_profile_clusters(spark, data_dir)
    rates_sql = f"""
        SELECT mlb_season, batter, hits / games AS hits_rate, strikeouts / games AS strikeouts_rate,
               hits_slump_count / games AS hits_slump_rate,
               strikeouts_slump_count / games AS strikeouts_slump_rate
        FROM ({BATTER_FEATURES}) NATURAL JOIN ({SEASON_TOTALS}) WHERE games >= 10
    """
    assert_matches_sql(clustered.drop("cluster"), data_dir, rates_sql)

    rows = clustered.toPandas()
    points = rows.filter(like="_rate")
    centroids = points.groupby(rows.cluster).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == rows.cluster).mean() >= 0.98
    total_sum_of_squares = ((points - points.mean()) ** 2).to_numpy().sum()
    assert squared_distances[rows.index, rows.cluster].sum() < total_sum_of_squares / 2


@pytest.mark.parametrize(
    "query",
    [
        forecasts.forecast_next_season,
        forecasts.forecast_next_season_literal,
        forecasts.score_upcoming_season,
        forecasts.linear_forecast,
        forecasts.forecast_scorecard,
        forecasts.forecast_backtest,
        forecasts.slump_feature_ablation,
        forecasts.forest_settings_search,
        forecasts.batter_profile_clusters,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(result_of, empty_data, query):
    assert result_of(query, empty_data).num_rows == 0


def test_job_writes_outputs_and_does_not_leak_test_labels(spark, odd_data, tmp_path):
    games = inputs.load_game_totals(spark, odd_data)
    perturbed = games.withColumn(
        "hits", F.col("hits") + (F.col("mlb_season") == 2015).cast("int")
    )

    first = run_forecast(perturbed, STUDY, str(tmp_path), settings=SHALLOW)
    second = run_forecast(games, STUDY, str(tmp_path), settings=SHALLOW)

    assert collect_sorted(first, "batter", "predicted_value") == collect_sorted(
        second, "batter", "predicted_value"
    )
    assert collect_sorted(first, "residual") != collect_sorted(second, "residual")
    split_sizes = run_sql(odd_data, TRAINING_TABLE).to_pandas().split.value_counts()
    row_counts = [
        len(read_csv_rows(tmp_path / name)) for name in ("train", "test", "predictions")
    ]
    assert row_counts == [
        split_sizes["train"],
        split_sizes["test"],
        split_sizes["test"],
    ]


def one_game_seasons(spark, years):
    rows = [(year, "ann", dt.date(year, 4, 5), "G", 1, 1) for year in years]
    key_schema = "mlb_season int, batter string, game_date date, game_id string"
    schema = f"{key_schema}, hits int, strikeouts int"
    return create_df(spark, schema, rows)


def test_predictions_are_null_without_training_data(spark, tmp_path):
    forecast = run_forecast(one_game_seasons(spark, [2010, 2011]), STUDY, str(tmp_path))
    assert collect_sorted(
        forecast, "next_year_hits", "predicted_value", "residual"
    ) == [(1.0, None, None)]


def test_rerun_archives_stale_outputs(spark, tmp_path):
    def run_all(years, mode):
        games = one_game_seasons(spark, years)
        run_forecast(games, STUDY, str(tmp_path), mode=mode)
        run_linear_forecast(games, STUDY, str(tmp_path))
        forecast_next_period(games, STUDY, str(tmp_path))
        return {path.name for path in tmp_path.iterdir()}

    first = run_all([2010, 2011, 2012], "literal")
    second = run_all([2010], "entity")
    assert first - second == {"slump_detail", "null_counts", "coefficients", "model"}
    assert {path.name for path in tmp_path.glob("retired/*/*")} == first - second


def test_saved_model_is_overwritten_unless_it_contains_user_files(spark, tmp_path):
    games = one_game_seasons(spark, [2010, 2011])
    for _ in range(2):
        forecast_next_period(games, STUDY, str(tmp_path))
    (tmp_path / "model/stages/notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        forecast_next_period(games, STUDY, str(tmp_path))


def test_forecast_with_single_training_row(spark, tmp_path):
    forecast = run_forecast(
        one_game_seasons(spark, [2010, 2011, 2012]), STUDY, str(tmp_path)
    )
    assert collect_sorted(
        forecast, "next_year_hits", "predicted_value", "residual"
    ) == [(1.0, 1.0, 0.0)]


def test_strict_literal_mode_fails_on_unimputed_nulls_and_writes_diagnostics(
    spark, tmp_path
):
    games = one_game_seasons(spark, [2012, 2010, 2011])
    with pytest.raises(DataError, match="2 rows still lack"):
        run_forecast(games, STUDY, str(tmp_path), mode="literal", strict=True)

    counts = read_csv_rows(tmp_path / "null_counts")
    columns_with_nulls = {
        row["column_name"] for row in counts if row["nulls_after"] != "0"
    }
    assert columns_with_nulls == {"hits_slump_avg_len", "strikeouts_slump_avg_len"}
    for metric in STUDY.metrics:
        preview = read_csv_rows(tmp_path / "slump_detail" / metric)
        assert [row["mlb_season"] for row in preview] == ["2010", "2011", "2012"]
