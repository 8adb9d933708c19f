"""Readers for the sidecars of the yearly play files: the column listing and the glossary."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpcast.errors import DeliveryError
from slumpcast.sources.tables import read_csv_text

MAX_FIELDS = 10_000


def _read_ordered_csv(spark: SparkSession, path: str, order_col: str) -> DataFrame:
    """Read an order-sensitive CSV, deriving ``order_col`` from file order if it is absent."""
    df = read_csv_text(spark, path, missing=())
    df = df.toDF(*(name.lower() for name in df.columns))
    if order_col in df.columns:
        return df.withColumn(order_col, F.col(order_col).cast("bigint"))
    if len(df.inputFiles()) > 1:
        raise DeliveryError(
            f"{path} is in several files, so it needs a {order_col} column"
        )
    return df.withColumn(order_col, F.monotonically_increasing_id() + 1)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing with one ``Description`` per field as ``field_no`` and ``description``."""
    return _read_ordered_csv(spark, path, "field_no").select("field_no", "description")


def read_glossary(spark: SparkSession, path: str) -> DataFrame:
    """Read a glossary mapping each ``code`` to an ``event`` label, with each row's ``entry_no``."""
    entries = _read_ordered_csv(spark, path, "entry_no")
    return entries.select(
        "entry_no", F.col("code").try_cast("int").alias("code"), "event"
    )


def field_names(listing: DataFrame) -> list[str]:
    """Return the descriptions in order, lowercased, with spaces and hyphens replaced by ``_``."""
    fields = listing.orderBy("field_no").take(MAX_FIELDS + 1)
    names = [re.sub("[ -]", "_", (field.description or "").lower()) for field in fields]
    if not 0 < len(names) <= MAX_FIELDS:
        raise DeliveryError(f"a listing must have 1 to {MAX_FIELDS} fields")
    if "" in names or len(set(names)) < len(names):
        raise DeliveryError(f"the listing has blank or repeated names: {names}")
    return names


def apply_column_listing(df: DataFrame, listing: DataFrame) -> DataFrame:
    """Rename the columns of a headerless table by position, using the listing."""
    names = field_names(listing)
    if len(names) != len(df.columns):
        raise DeliveryError(
            f"the listing has {len(names)} fields, the table {len(df.columns)}"
        )
    return df.toDF(*names)
