"""Use a Bloom filter to drop most rows with no join match before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slumpcast.operators.sieve import build_bloom_filter

# Maximum rows in the broadcast Bloom filter. Each holds two numbers, for 16 MB in total.
SIEVE_WORDS = 2**20


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` is in ``keys_df``, plus some false positives.

    Matching is null-safe. The false positive rate is about 1% at four million keys and rises as
    the filter saturates. The key must have the same type on both sides.
    """
    return df.join(*build_bloom_filter(keys_df, [key], SIEVE_WORDS), "left_semi")
