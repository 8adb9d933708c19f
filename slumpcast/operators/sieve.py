"""A broadcast Bloom filter that prunes most non-matching rows before a shuffle join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import column

BITS_PER_KEY = 3


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    """Return a table of at most ``words`` rows and a join condition matching every key in ``df``.

    This is a blocked Bloom filter (Putze et al., 2007): each key sets bits in one 64-bit word.
    The false positive rate is about 1% at four keys per word, and rises as the filter fills.
    The keys must have the same types on both sides of the join.
    """
    key_hash = F.xxhash64(*map(column, keys))
    word_index = F.pmod(key_hash, F.lit(words))
    bit_positions = (
        F.shiftright(key_hash, 32 + 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return F.broadcast(bloom_filter), might_contain
