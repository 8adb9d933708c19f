"""Partition sizing that keeps per-task memory bounded regardless of table size.

Spark sizes tasks by compressed bytes. Panel rows compress to a few bytes each but take hundreds
of bytes in sorts and aggregations, so default-sized tasks would need gigabytes of memory.
"""

from __future__ import annotations

import math
import re
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slumpcast.functions import column
from slumpcast.sources.filesystem import total_size
from slumpcast.workspace import materialize

ROWS_PER_TASK = 200_000
SHUFFLED_BYTES_PER_TASK = 4 * 2**20
SCANNED_BYTES_PER_TASK = 16 * 2**20

_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block.

    The override is visible to jobs on other threads, so it must not affect query results. When
    blocks overlap, the first to enter sets the value and the last to exit restores the original.
    """
    key = spark, name
    with _lock:
        if not _override_ref_counts[key]:
            _original_settings[key] = spark.conf.get(name, None)
            spark.conf.set(name, str(value))
        _override_ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                if (original := _original_settings.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)


def materialize_in_small_tasks(df: DataFrame) -> DataFrame:
    """Materialize ``df``, coalescing shuffle partitions only up to ``SHUFFLED_BYTES_PER_TASK``.

    A scan task holds a partial aggregate for every group it reads, so its input is capped at
    ``SCANNED_BYTES_PER_TASK``, or one row group if that is larger. AQE can coalesce aggregation
    partitions but not split them, so the initial partition count is derived from the input size.
    """
    spark = df.sparkSession
    split_size_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    split_size = min(
        SCANNED_BYTES_PER_TASK, _parse_byte_size(spark.conf.get(split_size_key))
    )
    count_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current = int(
        spark.conf.get(count_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    required = math.ceil(total_size(spark, df.inputFiles()) / SHUFFLED_BYTES_PER_TASK)
    with (
        setting(spark, advisory_size_key, SHUFFLED_BYTES_PER_TASK),
        setting(spark, split_size_key, split_size),
        setting(spark, count_key, max(current, required)),
    ):
        return materialize(df)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Like :func:`materialize_in_small_tasks`, but stay lazy if the input files fit in one task."""
    if total_size(df.sparkSession, df.inputFiles()) <= SCANNED_BYTES_PER_TASK:
        return df
    return materialize_in_small_tasks(df)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp])?b?", size.strip().lower()).groups("b")
    return int(number) * 1024 ** "bkmgtp".index(unit)


def repartition_by_keys(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition by ``keys``, targeting ``ROWS_PER_TASK`` given the estimated row count ``rows``.

    Downstream windows, joins and aggregations on those keys then need no additional shuffle.
    """
    if rows <= ROWS_PER_TASK:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(rows / ROWS_PER_TASK)), *map(column, keys)
    )
