"""Check that table-wide totals are joined to each series without an extra sort of its sessions."""

import re

import pytest

from slumpcast.plans import datasets, datasets_sql, form, form_sql
from tests.support import assert_matches_sql, get_physical_plan

LITERAL_QUERIES = {
    datasets.imputation_null_counts: datasets_sql.NULL_COUNTS,
    datasets.imputed_model_sets: datasets_sql.IMPUTED_SETS,
    datasets.incomplete_player_seasons: datasets_sql.INCOMPLETE_SEASONS,
    datasets.training_table_literal: datasets_sql.LITERAL_TRAINING_TABLE,
    form.slump_detail_preview: form_sql.DETAIL_PREVIEW,
    form.slump_features_literal: form_sql.LITERAL_SLUMP_FEATURES,
    form.slump_mode_comparison: form_sql.MODE_COMPARISON,
}


@pytest.mark.parametrize("query", LITERAL_QUERIES, ids=lambda query: query.__name__)
def test_totals_too_large_to_broadcast_use_shuffled_hash_join(
    spark, odd_data, session_setting, checkpointed_plans, query
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = query(spark, odd_data)
    plans = "\n".join([get_physical_plan(result_df), *checkpointed_plans])
    join_strategies = re.findall(
        r"(\w+Join) \[mlb_season#\d+, batter#\d+\], .*LeftOuter", plans
    )
    assert set(join_strategies) == {"ShuffledHashJoin"}
    assert_matches_sql(result_df, odd_data, LITERAL_QUERIES[query])
