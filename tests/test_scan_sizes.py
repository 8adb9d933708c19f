"""Tests that input partition size is capped for tasks that scan and aggregate files."""

import pytest
from pyspark.sql import functions as F

from slumpcast import tasks

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    ("own", "limit"), [("1g", 1024), ("1KB", 2**30), ("1024", 2**30)]
)
def test_scan_uses_smaller_of_session_and_task_byte_limits(
    spark, tmp_path, monkeypatch, session_setting, own, limit
):
    path = str(tmp_path / "table")
    spark.range(6_000, numPartitions=6).write.parquet(path)
    session_setting("spark.sql.files.minPartitionNum", "1")
    session_setting(MAX_PARTITION_BYTES_KEY, own)
    monkeypatch.setattr(tasks, "SCANNED_BYTES_PER_TASK", limit, raising=False)
    partition_counts = spark.read.parquet(path).groupBy(F.spark_partition_id()).count()
    materialized_df = tasks.materialize_in_small_tasks(partition_counts)
    assert [row["count"] for row in materialized_df.collect()] == [1_000] * 6
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own
