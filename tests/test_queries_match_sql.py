"""Compare every query that can be expressed in SQL against its reference SQL."""

import pytest

from slumpcast.errors import DeliveryError
from slumpcast.plans import (
    datasets,
    datasets_sql,
    files,
    files_sql,
    forecasts,
    forecasts_sql,
    form,
    form_sql,
    inputs_sql,
    plays,
    plays_sql,
    reports,
    reports_sql,
    supply,
    supply_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_same_table, run_sql

SQL_BY_QUERY = {
    files.prepare_yearly_files: files_sql.PREPARED_LINES,
    files.combine_yearly_files: files_sql.COMBINED_YEARS,
    files.rejected_play_lines: files_sql.REJECTED_LINES,
    files.yearly_file_audit: files_sql.FILE_AUDIT,
    files.infer_field_types: files_sql.FIELD_TYPES,
    plays.prepare_plays: inputs_sql.PREPARED_PLAYS,
    plays.prepare_predecoded_plays: plays_sql.PREPARED_ARCHIVE,
    plays.prepared_csv_handoff: plays_sql.PLAYS_AFTER_CSV,
    plays.one_game_sample: plays_sql.ONE_GAME,
    plays.season_partitioned_store: plays_sql.GAME_SIZES,
    plays.stack_play_sources: plays_sql.STACKED_SOURCES,
    plays.event_code_coverage: plays_sql.CODE_COVERAGE,
    plays.repeated_play_keys: plays_sql.DUPLICATE_KEYS,
    reports.player_game_totals: inputs_sql.BATTER_GAMES,
    reports.player_season_totals: reports_sql.SEASON_TOTALS,
    reports.player_hit_types: reports_sql.HIT_TYPES,
    reports.pitcher_season_measures: reports_sql.PITCHER_MEASURES,
    reports.season_inventory: reports_sql.SEASON_INVENTORY,
    reports.player_hit_distribution: reports_sql.PLAYER_DISTRIBUTION,
    reports.game_hit_distribution: reports_sql.GAME_DISTRIBUTION,
    reports.caught_stealing_adjusted_average: reports_sql.ADJUSTED_AVERAGES,
    reports.roster_fanout_keys: reports_sql.ROSTER_FANOUT,
    reports.attach_roster_details: reports_sql.HITS_WITH_ROSTER,
    form.slump_features: form_sql.SLUMP_FEATURES,
    form.slump_features_literal: form_sql.LITERAL_SLUMP_FEATURES,
    form.slump_mode_comparison: form_sql.MODE_COMPARISON,
    form.hot_streak_features: form_sql.STREAK_FEATURES,
    form.pitcher_slump_features: form_sql.PITCHER_FEATURES,
    form.slump_detail: form_sql.SLUMP_DETAIL,
    form.slump_detail_literal: form_sql.LITERAL_SLUMP_DETAIL,
    form.slump_detail_preview: form_sql.DETAIL_PREVIEW,
    form.slump_spells: form_sql.SLUMP_SPELLS,
    form.longest_slumps: form_sql.LONGEST_SLUMPS,
    form.slump_threshold_sweep: form_sql.THRESHOLD_SWEEP,
    form.rolling_ten_game_form: form_sql.TEN_GAME_FORM,
    datasets.training_table: datasets_sql.TRAINING_TABLE,
    datasets.training_table_literal: datasets_sql.LITERAL_TRAINING_TABLE,
    datasets.incomplete_player_seasons: datasets_sql.INCOMPLETE_SEASONS,
    datasets.donor_means: datasets_sql.IMPUTATION_MEANS,
    datasets.imputed_model_sets: datasets_sql.IMPUTED_SETS,
    datasets.imputation_null_counts: datasets_sql.NULL_COUNTS,
    datasets.next_season_labels: datasets_sql.HISTORY_LABELS,
    datasets.feature_label_correlation: datasets_sql.LABEL_CORRELATIONS,
    forecasts.baseline_forecast_errors: forecasts_sql.NAIVE_FORECAST_ERRORS,
    forecasts.comparable_batters: forecasts_sql.COMPARABLE_BATTERS,
    upkeep.merge_play_corrections: upkeep_sql.CORRECTED_PLAYS,
    upkeep.refresh_corrected_features: upkeep_sql.CORRECTED_FEATURES,
    upkeep.add_new_season: upkeep_sql.UPDATED_SEASONS,
    supply.supplier_slump_features: supply_sql.SUPPLIER_FEATURES,
    supply.supplier_volume_distribution: supply_sql.SUPPLIER_DISTRIBUTION,
    supply.part_training_table: supply_sql.PART_TRAINING_TABLE,
}

QUERIES_REQUIRING_ALL_YEARS = [files.prepare_yearly_files, files.combine_yearly_files]

SIZE_DEPENDENT_QUERIES = [
    plays.prepare_plays,
    plays.event_code_coverage,
    plays.repeated_play_keys,
    reports.game_hit_distribution,
    reports.attach_roster_details,
    form.slump_features,
    form.slump_detail,
    form.slump_detail_literal,
    form.slump_spells,
    form.slump_threshold_sweep,
    form.rolling_ten_game_form,
    datasets.imputed_model_sets,
    datasets.feature_label_correlation,
    forecasts.baseline_forecast_errors,
    forecasts.comparable_batters,
    upkeep.merge_play_corrections,
    upkeep.refresh_corrected_features,
    supply.supplier_volume_distribution,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(result_of, sample_data, query):
    assert_same_table(
        result_of(query, sample_data), run_sql(sample_data, SQL_BY_QUERY[query])
    )


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(result_of, odd_data, query):
    expected = run_sql(odd_data, SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert_same_table(result_of(query, odd_data), expected)


@parametrize_queries(SIZE_DEPENDENT_QUERIES)
def test_large_input_code_path_matches_sql_on_edge_cases(
    result_of, odd_data, as_if_huge, query
):
    assert_same_table(
        result_of(query, odd_data), run_sql(odd_data, SQL_BY_QUERY[query])
    )


@parametrize_queries(
    [query for query in SQL_BY_QUERY if query not in QUERIES_REQUIRING_ALL_YEARS]
)
def test_matches_sql_on_empty_tables(result_of, empty_data, query):
    assert_same_table(
        result_of(query, empty_data), run_sql(empty_data, SQL_BY_QUERY[query])
    )


@parametrize_queries(QUERIES_REQUIRING_ALL_YEARS)
def test_missing_yearly_files_raise(spark, empty_data, query):
    with pytest.raises(DeliveryError, match="all2010.csv"):
        query(spark, empty_data)
