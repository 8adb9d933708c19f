"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from slumpcast.functions import column
from slumpcast.operators.sieve import build_bloom_filter
from slumpcast.workspace import materialize

MAX_ROWS_PER_KEY = 500_000
MAX_HOT_KEYS = 20_000
SAMPLED_ROWS_AT_LIMIT = 100

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_ROW, BYTES_PER_FIELD = 32, 8
SIEVE_WORDS = 2**21
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with over ``MAX_ROWS_PER_KEY`` rows, with a broadcast hint, or ``None``.

    ``_pieces`` is the number of tasks a key would fill. Counts are estimated from a small sample
    to avoid shuffling the table; they affect only partitioning, never results. Only the largest
    ``MAX_HOT_KEYS`` keys are returned: any other key holds less than ``1 / MAX_HOT_KEYS`` of the
    table, too little to cause a straggler.
    """
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / MAX_ROWS_PER_KEY)
    num_salts = F.ceil(F.count("*") / (fraction * MAX_ROWS_PER_KEY)).alias("_pieces")
    hot_keys = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_salts)
        .filter(F.col("_pieces") > 1)
    )
    top_keys = materialize(hot_keys.orderBy(F.desc("_pieces")).limit(MAX_HOT_KEYS))
    return None if top_keys.isEmpty() else F.broadcast(top_keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Check in one pass whether the estimated size of ``df`` is within ``MAX_BROADCAST_BYTES``."""
    row_bytes = F.lit(BYTES_PER_ROW + BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            row_bytes += F.zeroifnull(F.octet_length(column(field.name).cast("string")))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that handles skewed keys in ``left``.

    Unless the caller specifies ``small``, ``right`` is materialized and its size is estimated.
    A small ``right`` is broadcast. Otherwise each hot key of ``left``, including null, is salted
    across several tasks, and the matching rows of ``right`` are replicated for each salt.
    Detecting hot keys takes an extra pass over ``left``.
    """
    join_keys = list(on)
    if small is None:
        right = materialize(right)
        small = fits_broadcast(right)
    if small:
        return left.join(F.broadcast(right), join_keys, how)
    hot_keys = None if left.isStreaming else find_hot_keys(left, join_keys)
    if hot_keys is None:
        return left.join(right, join_keys, how)
    return (
        _salt_by_partition(left, hot_keys)
        .join(_replicate_for_salts(right, hot_keys), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def bloom_filter_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Perform a left or anti :func:`skew_join` where most rows of ``left`` have no match.

    If ``right`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only rows that pass the filter are shuffled. In that case ``left`` is read three times.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"how must be 'left' or 'left_anti', not {how!r}")
    if small is None:
        right = materialize(right)
        small = fits_broadcast(right)
    key_types_match = all(
        left.schema[key].dataType == right.schema[key].dataType for key in on
    )
    if small or not key_types_match:
        return skew_join(left, right, on, how, small)
    bloom_filter = build_bloom_filter(right, on, SIEVE_WORDS)
    joined = skew_join(
        left.join(*bloom_filter, "left_semi"), right, on, how, small=False
    )
    return joined.unionByName(
        left.join(*bloom_filter, "left_anti"), allowMissingColumns=True
    )


@contextmanager
def repeated_lookups(
    left: DataFrame, on: Sequence[str], small: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeated inner joins to a materialized ``left``, like :func:`skew_join`.

    Unless the right sides are ``small``, ``left`` is salted and partitioned once and cached for
    the duration of the context, so only the right sides are shuffled. Lost partitions are
    recomputed from storage.
    """
    join_keys = list(on)
    if small:
        yield lambda right: left.join(F.broadcast(right), join_keys)
        return
    hot_keys = find_hot_keys(left, join_keys)
    if hot_keys is not None:
        left, join_keys = _salt_by_partition(left, hot_keys), [*join_keys, "_salt"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_left = (
        left.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(right: DataFrame) -> DataFrame:
        return cached_left.join(
            right if hot_keys is None else _replicate_for_salts(right, hot_keys),
            join_keys,
        ).drop("_salt")

    try:
        # Populate the cache first; Spark does not know its partitioning until then.
        cached_left.count()
        yield join
    finally:
        cached_left.unpersist()


def _add_salt(
    df: DataFrame, hot: DataFrame, salt_fn: Callable[[Column], Column]
) -> DataFrame:
    join_keys = hot.drop("_pieces").columns
    hot_key_cols = [f"_hot_{key}" for key in join_keys]
    join_condition = [
        column(key).eqNullSafe(column(name))
        for key, name in zip(join_keys, hot_key_cols)
    ]
    joined = df.join(hot.toDF(*hot_key_cols, "_pieces"), join_condition, "left")
    num_salts = F.coalesce("_pieces", F.lit(1))
    return joined.withColumn("_salt", salt_fn(num_salts)).drop(*hot_key_cols, "_pieces")


def _salt_by_partition(df: DataFrame, hot: DataFrame) -> DataFrame:
    # Salt by partition id: unlike a row hash, it also spreads exact duplicates; unlike a random
    # number, it is stable across task retries.
    return _add_salt(df, hot, lambda num_salts: F.spark_partition_id() % num_salts)


def _replicate_for_salts(df: DataFrame, hot: DataFrame) -> DataFrame:
    return _add_salt(
        df, hot, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
