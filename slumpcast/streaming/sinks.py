"""Idempotent streaming sinks that apply each micro-batch exactly once, even if it is replayed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slumpcast.sources import filesystem, tables
from slumpcast.sources.keyed import KeyedTable
from slumpcast.tasks import setting

# State never expires and would outgrow the heap, so store it in RocksDB, which spills to disk.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and state store settings for a streaming query.

    Attributes:
        interval: the trigger interval, such as ``"1 minute"``. If omitted, the query stops after
            processing all available data.
        state_partitions: the number of state store partitions. Defaults to the session's shuffle
            partition count and cannot change after the query's first start.
    """

    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamSettings()


@dataclass(frozen=True)
class StreamingTable:
    """A stored table and the streaming queries that update it.

    ``held`` holds the session config overrides the running queries need; :meth:`stop` reverts them.
    """

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    held: ExitStack = field(default_factory=ExitStack)

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate, stopping all if one fails, and return the table."""
        try:
            active = list(self.queries)
            while active:
                active = [
                    query for query in active if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        with self.held:
            for query in self.queries:
                query.stop()


@contextmanager
def _state_store_conf(spark: SparkSession, settings: StreamSettings) -> Iterator[None]:
    """Temporarily apply state store settings to the session; a query copies them at startup."""
    overrides = {
        key: spark.conf.get(key, default) for key, default in STATE_DEFAULTS.items()
    }
    if settings.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _checkpoint_path(table_path: str) -> str:
    return f"{table_path}_progress"


def _checkpointed_writer(
    stream: DataFrame, path: str, settings: StreamSettings
) -> DataStreamWriter:
    """Return a stream writer whose checkpoint location is next to the table at ``path``."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.trigger(**trigger)
    return writer.option("checkpointLocation", _checkpoint_path(path))


def unsorted_appends(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which :func:`append_to` uses concurrent writers to avoid a sort.

    By default Spark first sorts each task's rows by the partition columns. Keep the context open
    for the lifetime of the query, because the file sink re-reads the setting for each micro-batch.
    """
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", tables.MAX_OPEN_FILES
    )


def append_to(
    stream: DataFrame,
    path: str,
    settings: StreamSettings,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides uncommitted files."""
    writer = _checkpointed_writer(stream, path, settings).partitionBy(*partition_by)
    # Each open file buffers a row group. The sink reads the row group size from the session
    # config, not from a writer option.
    with setting(stream.sparkSession, "parquet.block.size", tables.ROW_GROUP_BYTES):
        return writer.format("parquet").start(path)


def upsert_into(
    table: KeyedTable,
    updates: DataFrame,
    settings: StreamSettings,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, _batch_id: batch_df,
) -> StreamingTable:
    """Upsert each micro-batch of updated aggregates, using the batch ID as the table version.

    ``transform_batch`` maps a micro-batch and its ID to the rows to upsert. When it is called,
    the table contains all earlier batches and none of the current one.
    """
    checkpoint = _checkpoint_path(table.path)
    if table.latest_version() >= 0 and not filesystem.exists(table.spark, checkpoint):
        raise FileExistsError(
            f"{table.path} has rows, but without {checkpoint} it cannot go on"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.latest_version() == batch_id:
            # The batch is already merged, but it must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.merge(transform_batch(batch_df, batch_id), version=batch_id)

    with _QUERY_START_LOCK, _state_store_conf(updates.sparkSession, settings):
        writer = _checkpointed_writer(updates, table.path, settings).outputMode(
            "update"
        )
        return StreamingTable([writer.foreachBatch(upsert_batch).start()], table.read)
