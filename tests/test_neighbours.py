import random

import pytest

from slumpcast.operators import neighbours
from tests.support import create_df, collect_sorted

POINTS = "x bigint, y bigint"
CANDIDATES = "x bigint, y bigint, id int"


def run_nearest(spark, points, candidates, k):
    dfs = create_df(spark, POINTS, points), create_df(spark, CANDIDATES, candidates)
    return collect_sorted(
        neighbours.find_nearest_neighbours(*dfs, ["x", "y"], ["id"], k)
    )


def brute_force_nearest(points, candidates, k):
    return [
        (x, y, candidate_id, squared_distance)
        for x, y in set(points)
        for squared_distance, candidate_id in sorted(
            ((x - a) ** 2 + (y - b) ** 2, candidate_id)
            for a, b, candidate_id in candidates
        )[:k]
    ]


def test_grid_knn_matches_brute_force_with_ties_duplicates_and_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "LAST_SEARCHES", 2)
    rng = random.Random(3)
    coords = [(rng.randint(-9, 9), rng.randint(-9, 9)) for _ in range(260)]
    points = [*coords[:100], (0, 0), (0, 0), (10**6, -(10**6))]
    candidates = [
        (*coord, i) for i, coord in enumerate([*coords[100:], *[(0, 0)] * 80])
    ]
    actual = run_nearest(spark, [*points, (None, 1)], [*candidates, (1, None, -1)], 5)
    assert actual == sorted(brute_force_nearest(points, candidates, 5))


@pytest.mark.parametrize("candidates", [[], [(1, 1, 7), (1, 1, 8)]])
def test_returns_all_candidates_when_fewer_than_k(spark, monkeypatch, candidates):
    monkeypatch.setattr(neighbours, "LAST_SEARCHES", 0)
    points = [(0, 0), (1, 3)]
    assert run_nearest(spark, points, candidates, 5) == sorted(
        brute_force_nearest(points, candidates, 5)
    )
