import os
from types import SimpleNamespace

import pytest

from slumpcast import workspace
from slumpcast.parallel import run_concurrently
from slumpcast.plans.form import slump_detail_literal
from slumpcast.plans.form_sql import LITERAL_SLUMP_DETAIL
from tests.support import assert_matches_sql


class FakeSparkContext:
    """Minimal SparkContext fake for resolving the checkpoint directory."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session(master, settings):
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_output_path(cluster_session, "report").startswith(
        "hdfs:///shared/slumpcast/report-"
    )
    assert cluster_session.sparkContext.folder == "hdfs:///shared/"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session("yarn", {}))


def test_local_mode_creates_and_reuses_checkpoint_dir():
    local_session = session("local[2]", {})
    checkpoint_dir = workspace.get_checkpoint_dir(local_session)
    assert os.path.isdir(checkpoint_dir)
    assert workspace.get_checkpoint_dir(local_session) == checkpoint_dir
    assert workspace.new_output_path(local_session, "x") != workspace.new_output_path(
        local_session, "x"
    )


def test_materialize_uses_reliable_checkpoint(spark):
    materialized_df = workspace.materialize(spark.range(5))
    assert b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()
    assert materialized_df.count() == 5


def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, odd_data, as_if_huge
):
    detail = slump_detail_literal(spark, odd_data)

    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    assert_matches_sql(detail, odd_data, LITERAL_SLUMP_DETAIL)


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
