"""Tests that the Bloom filter affects only which rows are shuffled, not the join result."""

import pytest

from slumpcast.operators import skew
from tests.support import create_df, collect_sorted


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_bloom_filter_join_matches_regular_join(
    spark, as_if_huge, monkeypatch, how, key_type
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", 1)
    keys = [*range(200), *[7] * 9, None, None]
    left = create_df(
        spark, "own string, key long", [(f"row {key}", key) for key in keys]
    )
    right = create_df(
        spark, f"key {key_type}, other int", [(k, 1) for k in [*range(20), 7, None]]
    )
    actual_df = skew.bloom_filter_join(left, right, ["key"], how)
    expected_df = left.join(right, "key", how)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted(
        actual_df
    ) == collect_sorted(expected_df)
