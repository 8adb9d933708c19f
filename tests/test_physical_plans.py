"""Check the physical plan properties that determine whether a query scales to much larger inputs."""

import re

import pytest

from slumpcast.operators.shape import filter_by_key
from slumpcast.panels import batting
from slumpcast.plans import form, inputs, reports, reports_sql, supply
from tests.support import assert_matches_sql, get_physical_plan


@pytest.fixture(autouse=True)
def plans_in_full(session_setting):
    session_setting("spark.sql.maxMetadataStringLength", "1000")


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def game_distribution(spark, data_dir):
    return batting.hit_distribution(inputs.load_dated_plays(spark, data_dir), "game")


@pytest.mark.parametrize(
    "query",
    [
        form.slump_detail,
        form.slump_detail_literal,
        game_distribution,
        supply.supplier_slump_features,
    ],
    ids=lambda query: query.__name__,
)
def test_no_single_partition_cross_join_or_python_udf(
    spark, odd_data, at_any_size, checkpointed_plans, query
):
    for plan in [get_physical_plan(query(spark, odd_data)), *checkpointed_plans]:
        assert not re.search(
            "SinglePartition|CartesianProduct|NestedLoop|Python|Pandas", plan
        )


def test_preparing_plays_neither_shuffles_nor_joins(spark, odd_data):
    assert not re.search(
        "Exchange|Join", get_physical_plan(inputs.prepared_plays(spark, odd_data))
    )


def test_game_id_filter_is_pushed_down(spark, odd_data):
    plan = get_physical_plan(
        filter_by_key(inputs.prepared_plays(spark, odd_data), "game_id", "AAA201004050")
    )
    assert re.search(r"PushedFilters: \[.*EqualTo\(game_id,AAA201004050\)", plan)


def test_game_totals_prune_columns_and_parse_dates_after_aggregation(spark, odd_data):
    plan = get_physical_plan(reports.player_game_totals(spark, odd_data))
    assert "struct<game_id:string,batter:string,event_type:int,hit_value:int>" in plan
    assert count_shuffles(plan) == 1
    assert plan.rindex("make_date") < plan.index("Exchange")


@pytest.mark.parametrize("query", [form.slump_features, form.slump_spells])
def test_slump_steps_for_all_metrics_share_one_shuffle_after_game_totals(
    spark, odd_data, checkpointed_plans, query
):
    final_plan = get_physical_plan(query(spark, odd_data))
    game_totals_plan, skew_detection_plan = checkpointed_plans
    assert "Sample" in skew_detection_plan
    assert count_shuffles(game_totals_plan) == count_shuffles(final_plan) == 1


def test_longest_slumps_applies_window_group_limit_before_shuffle(spark, odd_data):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(form.longest_slumps(spark, odd_data)),
    )


def test_adjusted_averages_scan_plays_twice(
    spark, odd_data, at_any_size, checkpointed_plans
):
    plays = inputs.prepared_plays(spark, odd_data)
    checkpointed_plans.clear()
    averages = batting.adjusted_averages(plays)
    plans = "\n".join([get_physical_plan(averages), *checkpointed_plans])
    assert len(re.findall(r"FileScan parquet .*/plays\.parquet", plans)) == 2
    assert_matches_sql(averages, odd_data, reports_sql.ADJUSTED_AVERAGES)
