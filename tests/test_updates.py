import pytest
from pyspark.sql import functions as F

from slumpcast.jobs import updates
from slumpcast.plans import inputs
from slumpcast.plans.upkeep_sql import (
    CORRECTED_FEATURES,
    CORRECTED_PLAYS,
    UPDATED_SEASONS,
)
from slumpcast.sources.catalog import load
from slumpcast.sources.tables import read_table, list_period_partitions
from tests.support import assert_matches_sql, collect_sorted


@pytest.fixture
def corrections(spark, odd_data):
    return load(spark, odd_data, "play_corrections")


@pytest.fixture
def stored_plays(spark, odd_data, tmp_path):
    return updates.store_plays(load(spark, odd_data, "plays"), f"{tmp_path}/plays")


def test_late_arriving_corrections_do_not_overwrite_newer_ones(
    odd_data, stored_plays, corrections
):
    issued_seconds = F.unix_seconds("issued_at")
    is_latest = issued_seconds == corrections.agg(F.max(issued_seconds)).first()[0]
    updates.merge_corrections(stored_plays, corrections.filter(is_latest))
    updates.merge_corrections(stored_plays, corrections.filter(~is_latest))
    assert_matches_sql(stored_plays.read(), odd_data, CORRECTED_PLAYS)


def test_refresh_features_is_idempotent(spark, odd_data, corrections, tmp_path):
    plays, glossary = inputs.load_plays_and_glossary(spark, odd_data)
    features_table = updates.store_features(plays, glossary, f"{tmp_path}/features")
    for _ in range(2):
        updates.refresh_features(features_table, plays, corrections, glossary)
        assert_matches_sql(features_table.read(), odd_data, CORRECTED_FEATURES)


def test_refresh_features_scans_plays_once(
    spark,
    odd_data,
    corrections,
    tmp_path,
    as_if_huge,
    session_setting,
    checkpointed_plans,
):
    session_setting("spark.sql.maxMetadataStringLength", "1000")
    plays, glossary = inputs.load_plays_and_glossary(spark, odd_data)
    features_table = updates.store_features(plays, glossary, f"{tmp_path}/features")
    checkpointed_plans.clear()
    updates.refresh_features(features_table, plays, corrections, glossary)
    assert sum(plan.count("/plays.parquet") for plan in checkpointed_plans) == 1


def test_features_stay_in_sync_with_stored_plays_across_batches(
    spark, odd_data, stored_plays, corrections, tmp_path
):
    glossary = load(spark, odd_data, "event_glossary")
    features_table = updates.store_features(
        stored_plays.read(), glossary, f"{tmp_path}/features"
    )
    for predicate in ("correction_id >= 75", "correction_id < 75"):
        batch_df = corrections.filter(predicate)
        effective_corrections = updates.record_corrections(stored_plays, batch_df)
        updates.refresh_features(
            features_table, stored_plays.read(), effective_corrections, glossary
        )
        updates.merge_corrections(stored_plays, batch_df)
    assert_matches_sql(features_table.read(), odd_data, CORRECTED_FEATURES)


def test_refresh_features_rewrites_only_affected_batter_seasons(
    spark, odd_data, corrections, tmp_path
):
    plays, glossary = inputs.load_plays_and_glossary(spark, odd_data)
    features_table = updates.store_features(plays, glossary, f"{tmp_path}/features")
    reassigned_df = corrections.filter("game_id = 'ONE201406010'").withColumns(
        {"change_kind": F.lit("put"), "batter": F.lit("ann")}
    )

    updates.refresh_features(features_table, plays, reassigned_df, glossary)

    changes_df = read_table(spark, f"{features_table.path}/changes")
    assert collect_sorted(changes_df, "mlb_season", "batter", "_deleted") == [
        (2014, "ann", False),
        (2014, "one play only", True),
    ]


def test_incremental_season_upserts_match_full_rebuild(spark, odd_data, tmp_path):
    plays = inputs.prepared_plays(spark, odd_data)
    season_col = F.col("mlb_season")
    seasons_table = updates.store_seasons(
        plays.filter(~season_col.isin(2013, 2015)), f"{tmp_path}/seasons"
    )
    incorrect_plays = plays.filter(season_col == 2015).withColumn(
        "batter", F.upper("batter")
    )

    updates.upsert_season(seasons_table, incorrect_plays, 2015)
    for season in (2015, 2015, 2013):
        updates.upsert_season(seasons_table, plays.filter(season_col == season), season)

    rebuild_sql = f"SELECT * EXCLUDE (update_kind) FROM ({UPDATED_SEASONS})"
    assert_matches_sql(seasons_table.read(), odd_data, rebuild_sql)
    first_update_path = f"{seasons_table.path}/changes/table_version=1"
    assert list_period_partitions(spark, first_update_path, "mlb_season") == [
        2014,
        2015,
    ]
