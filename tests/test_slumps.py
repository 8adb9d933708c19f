import datetime as dt
import itertools
import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from slumpcast import Mode, Rule, Study
from slumpcast.operators import runs, slumps
from slumpcast.operators.groups import SmallGroups
from slumpcast.panels.baseball import BATTER_SLUMPS, BATTERS
from tests.support import create_df, collect_sorted

HITS, STRIKEOUTS = BATTER_SLUMPS


def make_game_totals(spark, series):
    """Build game totals from (hits, strikeouts) pairs per (season, batter), two games per day."""
    rows = [
        (
            season,
            batter,
            dt.date(season, 4, 1) + dt.timedelta(game_index // 2),
            f"G{game_index % 2}",
            *totals,
        )
        for (season, batter), games in series.items()
        for game_index, totals in enumerate(games)
    ]
    key_schema = "mlb_season int, batter string, game_date date, game_id string"
    return create_df(spark, f"{key_schema}, hits bigint, strikeouts bigint", rows[::-1])


@pytest.fixture
def two_batters(spark):
    return make_game_totals(
        spark,
        {
            (2010, "A"): zip([0, 0, 0, 4, 1], [1, 0, 2, 0, 0]),
            (2010, "B"): zip([2, 0, 1, 0], [0, 1, 2, 1]),
        },
    )


def collect_ordered_column(detail, column):
    return [row[-1] for row in collect_sorted(detail, *BATTERS.keys, column)]


def test_slumps_are_computed_independently_per_series(two_batters):
    detail = slumps.slump_detail(two_batters, BATTERS, BATTER_SLUMPS)
    assert collect_ordered_column(detail, "hits_stdt") == [0, 0, 0, 1, 1, 2, 1, 1, 0.75]
    assert collect_ordered_column(detail, "hits_stdt_15pctl") == pytest.approx(
        [0] * 5 + [0.8625] * 4
    )
    assert collect_ordered_column(detail, "in_hits_slump") == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert collect_ordered_column(detail, "in_strikeouts_slump") == [
        1,
        0,
        1,
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    assert collect_sorted(
        slumps.slump_features(two_batters, BATTERS, BATTER_SLUMPS)
    ) == [
        (2010, "A", 5, 3, 1, 3, 3.0, 2, 2, 1.0),
        (2010, "B", 3, 4, 1, 1, 1.0, 1, 2, 2.0),
    ]


def test_literal_mode_expanding_means_do_not_reset_between_series(two_batters):
    detail = slumps.slump_detail(two_batters, BATTERS, BATTER_SLUMPS, "literal")
    assert collect_ordered_column(detail, "hits_stdt") == [
        0,
        0,
        0,
        1,
        1,
        7 / 6,
        1,
        1,
        8 / 9,
    ]
    assert collect_ordered_column(detail, "strikeouts_stdt_85pctl")[
        -1
    ] == pytest.approx(0.765278, abs=1e-6)
    assert collect_sorted(
        slumps.slump_features(two_batters, BATTERS, BATTER_SLUMPS, "literal")
    ) == [
        (2010, "A", 5, 3, 0, 0, None, 1, 1, 1.0),
        (2010, "B", 3, 4, 1, 1, 1.0, 1, 1, 1.0),
    ]


def test_duplicate_series_offsets_raise_instead_of_fanning_out(two_batters):
    offsets = runs.compute_series_offsets(two_batters, BATTERS, ["hits"])
    duplicated_offsets = offsets.union(offsets.filter("batter = 'B'"))
    series_groups = SmallGroups(BATTERS.series)
    with pytest.raises(SparkRuntimeException, match='would add rows .*"batter":"B"'):
        runs.expanding_means(
            two_batters, series_groups, BATTERS.order, ["hits"], duplicated_offsets
        ).count()


@pytest.fixture
def given_flags(spark):
    flags_by_batter = {"A": "11011101", "B": "11011", "C": "1"}
    rows = [
        (batter, game_index == 0, 0, int(flag))
        for batter, flags in flags_by_batter.items()
        for game_index, flag in enumerate(flags)
    ]
    base_schema = (
        f"{runs.POSITION} bigint, batter string, {runs.IS_FIRST} boolean, hits int"
    )
    numbered_rows = [(position, *row) for position, row in enumerate(rows, 1)]
    return create_df(spark, f"{base_schema}, {HITS.flag} int", numbered_rows)


def collect_run_ids_and_summary(runs_df):
    run_ids = " ".join(
        str(run_id or "-")
        for _, run_id in collect_sorted(runs_df, runs.POSITION, HITS.run_id)
    )
    return run_ids, collect_sorted(
        runs.run_summary(runs_df, ["batter"], [HITS]).drop("hits")
    )


def test_runs_are_counted_in_full_including_first_game(given_flags):
    series_groups = SmallGroups(["batter"])
    runs_df = runs.run_ids(
        runs.run_starts(given_flags, series_groups, [HITS]), series_groups, [HITS]
    )
    assert collect_run_ids_and_summary(runs_df) == (
        "1 1 - 2 2 2 - 3 1 1 - 2 2 1",
        [("A", 3, 6, 2.0), ("B", 2, 4, 2.0), ("C", 1, 1, 1.0)],
    )


def test_literal_runs_are_capped_at_two_games_and_span_batters(
    given_flags, at_any_size
):
    assert collect_run_ids_and_summary(runs.literal_run_ids(given_flags, [HITS])) == (
        "- - - 4 4 - - 8 8 - - 12 12 -",
        [("A", 2, 3, 1.5), ("B", 2, 3, 1.5), ("C", 0, 0, None)],
    )


def test_per_series_literal_run_summary_matches_global_computation(spark, at_any_size):
    patterns = [
        p for length in (1, 2, 3) for p in itertools.product((0, 1), repeat=length)
    ]
    series = [
        (1, 1),
        *itertools.chain.from_iterable(itertools.product(patterns, repeat=3)),
    ]
    rows = [
        (n, i == 0, 0, flag)
        for n, flags in enumerate(series)
        for i, flag in enumerate(flags)
    ]
    base_schema = f"{runs.POSITION} long, {runs.SERIES_NUMBER} long, {runs.IS_FIRST} boolean, hits int"
    numbered_rows = [(position, *row) for position, row in enumerate(rows, 1)]
    flagged_df = create_df(spark, f"{base_schema}, {HITS.flag} int", numbered_rows)
    keys = [runs.SERIES_NUMBER]

    per_series_df = runs.literal_ids_within(flagged_df, SmallGroups(keys), [HITS])
    expected_df = runs.run_summary(
        runs.literal_run_ids(flagged_df, [HITS]), keys, [HITS]
    )
    assert collect_sorted(
        runs.literal_run_summary(per_series_df, keys, [HITS])
    ) == collect_sorted(expected_df)


def compute_exact_flags(means, rule):
    sorted_means = sorted(means)
    rank = (len(means) - 1) * Fraction(rule.percentile) / 100
    lower = sorted_means[math.floor(rank)]
    upper = sorted_means[math.ceil(rank)]
    threshold = lower + (upper - lower) * (rank % 1)
    return [
        mean <= threshold if rule.direction == "low" else mean >= threshold
        for mean in means
    ]


def brute_force_run_counts(series, rule, mode):
    """Count the runs and games in runs for each series, using plain loops and exact fractions."""
    results, values, flags = [], [], []
    for key in sorted(series):
        if mode is Mode.ENTITY:
            values, flags = [], []
        game_indices = range(len(values), len(values) + len(series[key]))
        values += [hits for hits, _ in series[key]]
        flags += compute_exact_flags(
            [Fraction(sum(values[: i + 1]), i + 1) for i in game_indices], rule
        )
        if mode is Mode.ENTITY:
            results.append(
                (*key, sum(flag for flag, _ in itertools.groupby(flags)), sum(flags))
            )
        else:
            run_starts = {
                i for i in range(1, len(flags)) if flags[i] and not flags[i - 1]
            }
            run_ids = [
                start
                for i in game_indices
                for start in (i, i - 1)
                if flags[i] and start in run_starts
            ]
            results.append((*key, len(set(run_ids)), len(run_ids)))
    return results


@pytest.mark.parametrize("mode", list(Mode))
@settings(max_examples=5)
@given(
    series=st.dictionaries(
        st.tuples(st.sampled_from([2010, 2011]), st.text("aA é", max_size=2)),
        st.lists(st.tuples(st.integers(0, 3), st.just(0)), min_size=1, max_size=25),
        min_size=8,
    ),
    percentile=st.sampled_from([15, 0, 12.5, 50, 55, 85, 100]),
)
def test_features_match_brute_force_counts(
    spark, at_any_size, mode, series, percentile
):
    rules = [
        Rule("hits", percentile, "low"),
        Rule("hits", percentile, "high", kind="streak"),
    ]
    features = slumps.slump_features(
        make_game_totals(spark, series), BATTERS, rules, mode
    ).collect()
    for rule in rules:
        columns = BATTERS.series + rule.features[:2]
        actual = sorted(tuple(row[column] for column in columns) for row in features)
        assert actual == brute_force_run_counts(series, rule, mode)


def test_constant_series_yields_single_slump(spark):
    constant_df = make_game_totals(spark, {(2010, "A"): [(1, 2)] * 21})
    features = slumps.slump_features(constant_df, BATTERS, BATTER_SLUMPS)
    assert collect_sorted(features) == [(2010, "A", 21, 42, 1, 21, 21.0, 1, 21, 21.0)]


def test_null_metric_is_treated_as_zero(spark):
    null_hits_df = make_game_totals(
        spark, {(2010, "A"): [(None, 0), (3, 0)], (2010, "B"): [(None, 0)]}
    )
    detail = slumps.slump_detail(null_hits_df, BATTERS, BATTER_SLUMPS, Mode.LITERAL)
    assert collect_ordered_column(detail, "hits_stdt") == [0, 1.5, 1]


@pytest.mark.parametrize("mode", Mode)
def test_features_aggregate_rows_per_game_and_ignore_null_keys(two_batters, mode):
    df = two_batters.withColumn("hits", F.lit(None))
    df = df.union(two_batters.withColumn("strikeouts", F.lit(0)))
    for key in BATTERS.keys:
        df = df.union(two_batters.withColumn(key, F.lit(None)))
    expected = collect_sorted(
        slumps.slump_features(two_batters, BATTERS, BATTER_SLUMPS, mode, summed=True)
    )
    assert (
        collect_sorted(slumps.slump_features(df, BATTERS, BATTER_SLUMPS, mode))
        == expected
    )


def test_rate_profiles_compute_per_session_rates(two_batters):
    assert collect_sorted(
        slumps.rate_profiles(two_batters, BATTERS, BATTER_SLUMPS)
    ) == [
        (2010, "A", 5, 1.0, 0.6, 0.2, 0.4),
        (2010, "B", 4, 0.75, 1.0, 0.25, 0.25),
    ]


@pytest.mark.parametrize(
    ("percentile", "direction"),
    [
        (-1, "low"),
        (101, "high"),
        (None, "low"),
        (math.nan, "low"),
        (15, "down"),
        (15, None),
    ],
)
def test_rule_rejects_invalid_percentile_or_direction(percentile, direction):
    with pytest.raises(ValueError, match="must be"):
        Rule("hits", percentile, direction)


@pytest.mark.parametrize(
    ("rules", "mode", "complaint"),
    [
        ([Rule("walks", 15, "low")], "entity", "unknown metrics"),
        ([Rule("batter", 15, "low")], "entity", "unknown metrics"),
        ([], "entity", "at least one rule"),
        ([HITS, Rule("hits", 20, "low")], "entity", "no two"),
        ([HITS], "loose", "not a valid Mode"),
    ],
)
def test_slump_features_rejects_invalid_rules_or_mode(
    two_batters, rules, mode, complaint
):
    with pytest.raises(ValueError, match=complaint):
        slumps.slump_features(two_batters, BATTERS, rules, mode)


def test_study_target_must_be_one_of_its_metrics():
    with pytest.raises(ValueError, match="target"):
        Study(BATTERS, (STRIKEOUTS,), target="hits")
