"""Quarantine rejected rows for inspection instead of silently dropping them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slumpcast.errors import RejectedRowsError
from slumpcast.operators.shape import rebalance_partitions
from slumpcast.sources.tables import write_and_reload


def write_quarantine(rejected_rows: DataFrame, path: str) -> DataFrame:
    """Write rejected rows to a quarantine directory and read them back."""
    return write_and_reload(rebalance_partitions(rejected_rows), path)


def require_no_rejects(rejected_rows: DataFrame, path: str) -> None:
    """Raise :class:`RejectedRowsError` if the quarantine stored at ``path`` has any rows."""
    if count := rejected_rows.count():
        raise RejectedRowsError(f"{count} rows were rejected; they are in {path}")
