"""The iterative solver must match a direct solution of the full least-squares problem."""

import re

import numpy as np
import pandas as pd
import pytest

from slumpcast.operators import effects
from slumpcast.operators.effects import compute_opponent_adjusted_rates
from slumpcast.plans.inputs_sql import DATED_PLAYS
from slumpcast.plans.reports import opponent_adjusted_hit_rates
from tests.support import create_df, run_sql, collect_sorted

COLUMNS = ["mlb_season", "batter", "pitcher", "hit_flag"]


def solve_directly(plays, penalty):
    rates = []
    for season, season_plays in plays.dropna().groupby("mlb_season"):
        batters = pd.get_dummies(season_plays.batter)
        pitchers = pd.get_dummies(season_plays.pitcher)
        design = np.hstack([batters, pitchers]).astype(float)
        mean = season_plays.hit_flag.mean()
        normal_matrix = design.T @ design + penalty * np.eye(design.shape[1])
        effects = np.linalg.solve(
            normal_matrix, design.T @ (season_plays.hit_flag - mean)
        )
        for batter, effect in zip(batters.columns, effects):
            hit_flags = season_plays.hit_flag[season_plays.batter == batter]
            rates.append(
                (season, batter, len(hit_flags), hit_flags.mean(), mean + effect)
            )
    return sorted(rates)


def assert_matches_direct_solution(rates, plays, penalty):
    actual = collect_sorted(rates)
    expected = solve_directly(plays, penalty)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0, abs=1e-9)


@pytest.mark.parametrize("tables", ["sample_data", "odd_data", "empty_data"])
def test_adjusted_hit_rates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    plays = run_sql(data_dir, DATED_PLAYS).select(COLUMNS).to_pandas()
    assert_matches_direct_solution(
        opponent_adjusted_hit_rates(spark, data_dir), plays, penalty=100
    )


def test_handles_disconnected_leagues_skewed_batter_and_hitless_season(
    spark, as_if_huge, checkpointed_plans
):
    rows = [(2010, "hot", f"p{i % 6}", int(i % (2 + i % 3) == 0)) for i in range(600)]
    rows += [(2010, f"b{i % 4}", f"q{i % 3}", int(i % 5 == 0)) for i in range(90)]
    rows += [(2010, "p0", "p0", 1), (2011, "hot", "p0", 0), (2011, "b0", "p1", 0)]
    plays = create_df(
        spark, "mlb_season int, batter string, pitcher string, hit_flag int", rows
    )

    rates = compute_opponent_adjusted_rates(plays, *COLUMNS, penalty=0.5)

    assert_matches_direct_solution(
        rates, pd.DataFrame(rows, columns=COLUMNS), penalty=0.5
    )
    assert sum("Sample" in plan for plan in checkpointed_plans) == 2
    iteration_plans = [
        plan for plan in checkpointed_plans if "InMemoryTableScan" in plan
    ]
    shuffle_pattern = r"Exchange .*\n(.*(Filter|Project) .*\n)*.*InMemoryTableScan"
    assert len(iteration_plans) > 2 and not any(
        re.search(shuffle_pattern, plan) for plan in iteration_plans
    )


def test_rejects_non_positive_penalty(spark):
    with pytest.raises(ValueError, match="positive penalty"):
        compute_opponent_adjusted_rates(spark.range(1), *COLUMNS, penalty=0)


def test_iterations_use_matchup_arrays_after_initial_hash_collision(
    spark, monkeypatch, checkpointed_plans
):
    original_hash = effects.F.xxhash64
    monkeypatch.setattr(
        effects.F, "xxhash64", lambda seed, *key: original_hash(*key) * seed
    )
    monkeypatch.setattr(effects, "EVENTS_PER_LIST", 4)
    rows = [
        (2010 + i % 2, f"b{i % 3}", f"p{i % 5}", int(i % 7 < 2)) for i in range(100)
    ]
    plays = create_df(
        spark, "mlb_season int, batter string, pitcher string, hit_flag int", rows
    )

    rates = compute_opponent_adjusted_rates(plays, *COLUMNS, penalty=100)

    assert_matches_direct_solution(
        rates, pd.DataFrame(rows, columns=COLUMNS), penalty=100
    )
    assert "inline(matchups" in checkpointed_plans[-1]
