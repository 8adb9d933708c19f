"""Checkpoint and output storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.slumpcast.output.dir"

log = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where nothing names one, a single-machine session gets a temporary folder for the life of the
    process. A cluster does not, because its executors would each see a different folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="slumpcast-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = temp_dir
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path and log it so the output can be found later.

    The path is under the ``OUTPUT_SETTING`` directory if set, otherwise the checkpoint directory.
    """
    base_dir = (
        spark.conf.get(OUTPUT_SETTING, None) or f"{get_checkpoint_dir(spark)}/slumpcast"
    )
    path = f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    log.info("writing to %s", path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
