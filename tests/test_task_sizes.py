"""The slump steps take more tasks for more sessions, not larger ones."""

import re

import pytest

from slumpcast import tasks
from slumpcast.operators import runs
from slumpcast.plans import datasets, forecasts, form, form_sql, supply
from tests.support import Stop, assert_matches_sql, get_physical_plan

SLUMP_QUERIES = [
    forecasts.forecast_next_season_literal,
    supply.part_training_table,
    form.slump_threshold_sweep,
    datasets.donor_means,
    datasets.imputation_null_counts,
    datasets.imputed_model_sets,
    datasets.incomplete_player_seasons,
    datasets.training_table_literal,
    form.slump_detail_literal,
    form.slump_detail_preview,
    form.slump_detail,
    form.slump_features_literal,
    form.slump_mode_comparison,
    form.longest_slumps,
    supply.supplier_forecast,
    supply.supplier_slump_features,
]


@pytest.mark.parametrize("query", SLUMP_QUERIES, ids=lambda query: query.__name__)
def test_the_number_of_tasks_follows_the_sessions(spark, odd_data, monkeypatch, query):
    def inspect(sessions, *_):
        assert sessions.rdd.getNumPartitions() >= sessions.count() > 8
        raise Stop("the windows would run on these partitions")

    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(runs, "expanding_means", inspect)
    with pytest.raises(Stop):
        query(spark, odd_data)


def test_literal_features_keep_those_tasks_and_their_result(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 20)
    features = form.slump_features_literal(spark, odd_data)
    below_the_ranks = get_physical_plan(features).rpartition("row_number()")[2]
    assert "REPARTITION_BY_NUM" in re.search(r"\bExchange .*", below_the_ranks)[0]
    assert_matches_sql(features, odd_data, form_sql.LITERAL_SLUMP_FEATURES)


def test_totals_are_summed_in_small_tasks(spark, monkeypatch, session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session_setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(tasks, "SHUFFLED_BYTES_PER_TASK", 1000)
    rows = spark.range(20_000).selectExpr("id % 10000 AS key")
    totals = tasks.materialize_in_small_tasks(rows.groupBy("key").count())
    assert totals.rdd.getNumPartitions() == 8
    assert rows.groupBy("key").count().rdd.getNumPartitions() == 1
