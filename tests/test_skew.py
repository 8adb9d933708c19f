import pytest
from pyspark.sql import functions as F

from slumpcast.operators import skew
from tests.support import create_df, get_physical_plan, collect_sorted


@pytest.fixture
def left(spark):
    """Return a skewed DataFrame: a third of the rows have key 7 and another third a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 7).when(bucket == 1, F.col("id"))
    return spark.range(3_000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def right(spark):
    return create_df(
        spark, "key int, value string", [(key, f"v{key}") for key in (None, 4, 7, 9)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(left, right, at_any_size, how):
    assert collect_sorted(skew.skew_join(left, right, ["key"], how)) == collect_sorted(
        left.join(right, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    left, right, as_if_huge, session_setting
):
    session_setting("spark.sql.shuffle.partitions", "32")
    joined_df = skew.skew_join(left, right, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = joined_df.toPandas().task.value_counts()
    assert rows_per_task.sum() == 3_000
    assert rows_per_task.max() < 300


def test_keys_beyond_hot_key_limit_are_joined_normally(
    left, right, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert skew.find_hot_keys(left, ["key"]).count() == 1
    assert collect_sorted(skew.skew_join(left, right, ["key"])) == collect_sorted(
        left.join(right, "key", "left")
    )


@pytest.mark.parametrize(
    ("text", "broadcast"), [("short", True), ("long" * 250, False)]
)
def test_broadcasts_only_tables_within_size_limit(
    spark, left, monkeypatch, session_setting, text, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = skew.skew_join(
        left, create_df(spark, "key int, value string", [(7, text)]), ["key"]
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
