"""The window-based and block-based strategies must both match a plain Python loop per group."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from slumpcast.operators import groups
from slumpcast.operators.groups import (
    LargeGroups,
    Percentile,
    SmallGroups,
    apply_with_skew_handling,
    rank_distinct_values,
)
from slumpcast.operators.skew import MAX_ROWS_PER_KEY
from tests.support import create_df, get_physical_plan, collect_sorted

RANDOM = random.Random(3)
GROUPS = {
    "hot": [RANDOM.choice([0, 0, 0, 1, 2, 7, -3]) for _ in range(201)],
    "rising": list(range(101)),
    "one": [5],
    "gappy": [None, None, 4, None, 1, None, None, None, 2, None],
}

parametrize_group_strategies = pytest.mark.parametrize(
    "way", [SmallGroups, LargeGroups]
)


@pytest.fixture
def rows(spark, as_if_huge):
    data = [
        (g, position, v)
        for g, values in GROUPS.items()
        for position, v in enumerate(values, 1)
    ]
    return create_df(
        spark, "g string, place int, v int", RANDOM.sample(data, len(data))
    )


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def compute_expected_rows(compute):
    return [
        (name, position, *compute(values, position))
        for name, values in sorted(GROUPS.items())
        for position in range(1, len(values) + 1)
    ]


@parametrize_group_strategies
def test_running_totals(rows, way):
    result = way(["g"]).running_totals(
        rows, ["place"], {"so_far": F.col("v")}, {"all": F.col("v")}
    )
    expected = compute_expected_rows(
        lambda values, position: (total(values[:position]), total(values))
    )
    assert collect_sorted(result, "g", "place", "so_far", "all") == expected


def test_running_total_without_group_keys(rows):
    result = LargeGroups([]).running_totals(
        rows, ["g", "place"], {"position": F.lit(1)}
    )
    positions = itertools.count(1)
    assert collect_sorted(result, "g", "place", "position") == compute_expected_rows(
        lambda *_: [next(positions)]
    )


def test_running_totals_shuffle_input_once(rows, checkpointed_plans):
    plan = get_physical_plan(
        LargeGroups(["g"]).running_totals(rows, ["place"], {"so_far": F.col("v")})
    )
    plan_above_scan = plan[: plan.index("Scan ExistingRDD")]
    assert len(re.findall(r"\bExchange ", plan_above_scan)) == 1
    assert "_block" in plan_above_scan and not any(
        "Exchange" in p for p in checkpointed_plans
    )


@pytest.mark.parametrize("max_bounds", [3, 1000])
def test_blocks_preserve_sort_order_of_edge_case_keys(
    spark, as_if_huge, monkeypatch, max_bounds
):
    monkeypatch.setattr(groups, "MAX_BLOCK_BOUNDS", max_bounds)
    names = [None, "", '"', "\\", "a", "é", "\U0001f600"]
    values = [None, -np.inf, -0.1, 1 / 3, 1e300, np.inf, np.nan]
    data = [
        (position, *key)
        for position, key in enumerate(itertools.product(names, values), 1)
    ]
    df = create_df(spark, "place long, name string, value double", data[::-1])
    result = LargeGroups([]).running_totals(
        df, ["name", "value"], {"position": F.lit(1)}
    )
    assert collect_sorted(result, "place", "position") == [
        (position, position) for position, *_ in data
    ]


@parametrize_group_strategies
@pytest.mark.parametrize("reach", [1, 7])
def test_look_back_spans_block_boundaries(rows, way, reach):
    def rolling_sum(window):
        return {"recent": F.sum("v").over(window.rowsBetween(-reach, 0))}

    result = way(["g"]).look_back(rows, "place", reach, rolling_sum)
    expected = compute_expected_rows(
        lambda values, position: [total(values[:position][-reach - 1 :])]
    )
    assert collect_sorted(result, "g", "place", "recent") == expected


@parametrize_group_strategies
def test_percentiles_interpolate_linearly(rows, way):
    percents = [0, 12.5, 15, 50, 85, 100]
    specs = {f"p{i}": Percentile("v", percent) for i, percent in enumerate(percents)}
    result = way(["g"]).with_percentiles(rows, specs)

    assert result.count() == rows.count()
    per_group = collect_sorted(
        result.select("g", *(f"{name}.value" for name in specs)).distinct()
    )
    assert [name for name, *_ in per_group] == sorted(GROUPS)
    for name, *percentiles in per_group:
        non_null = [value for value in GROUPS[name] if value is not None]
        assert percentiles == pytest.approx(np.percentile(non_null, percents))


@parametrize_group_strategies
def test_percentile_at_integer_rank_is_exact(rows, way):
    # In floating point, 100 * 0.29 is just under 29 and 100 * 0.55 just over 55.
    specs = {"low": Percentile("v", 29), "high": Percentile("v", 55)}
    result = way(["g"]).with_percentiles(rows.filter("g = 'rising'"), specs).first()
    assert (tuple(result.low), tuple(result.high)) == ((29, 29, 29), (55, 55, 55))


def test_tied_values_share_rank_range(spark, as_if_huge):
    df = create_df(spark, "g int, v int", [(1, v) for v in (5, 9, 5, None, 5, 2)])
    ranks = rank_distinct_values(df, ["g"], "v")
    assert collect_sorted(ranks) == [(1, 2, 0, 0, 5), (1, 5, 1, 3, 5), (1, 9, 4, 4, 5)]


def test_only_skewed_group_uses_block_strategy(spark):
    num_rows = 9 * MAX_ROWS_PER_KEY
    group_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100)

    def tag_strategy(df, strategy):
        return df.withColumn("way", F.lit(type(strategy).__name__))

    result = apply_with_skew_handling(
        spark.range(num_rows).select(group_key.alias("g")), ["g"], tag_strategy
    )

    assert collect_sorted(result.groupBy("way", F.col("g") == -1).count()) == [
        ("LargeGroups", True, num_rows // 3),
        ("SmallGroups", False, num_rows - num_rows // 3),
    ]
