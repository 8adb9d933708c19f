"""Partition a corpus into size-limited shards using extendible hashing.

A shard holds the documents whose id hashes share a bit prefix. All documents start in one bucket,
and a bucket splits on its next bit only when it exceeds the size limit, so other shards stay
stable as the corpus grows. A shard id is a leading 1 bit followed by the prefix: shard 1 splits
into shards 2 and 3.

The hash directory has one slot per prefix at its depth. Oversized slots point to a deeper
directory page, so a few huge documents do not repeatedly double the directory. The directory is
a regular DataFrame, and no Python runs on executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slumpcast.llm.columns import to_keyed_rows, text_or_empty
from slumpcast.operators.skew import skew_join
from slumpcast.workspace import materialize

SHARD_BYTES = 32 * 2**20
HASH_BITS = 62
# Extra depth per directory page, beyond what uniformly filled buckets would need.
SPARE_BITS = 3


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add a ``shard`` id column to the documents, replacing any existing column of that name.

    Each shard holds at most ``max_bytes`` of UTF-8 text, except that a document over the limit
    gets its own shard. Null text counts as zero bytes. Rows sharing an id, including a null id,
    are co-located if they fit in one shard and hashed individually otherwise. Empty input returns
    an empty result.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    rows = to_keyed_rows(docs, "doc_id").select(
        "row",
        _address(F.col("id_hash")).alias("address"),
        F.octet_length(text_or_empty("row.text")).alias("bytes"),
    )
    sizes = materialize(_aggregate_sizes(rows))
    needs_salting = (F.col("bytes") > max_bytes) & (F.col("rows") > 1)
    hot_keys = sizes.filter(needs_salting).select("address")
    if not hot_keys.isEmpty():
        # Salt by row position to split even exact duplicates. Materialize to keep the salt stable.
        salted_address = _address(
            F.xxhash64("address", F.monotonically_increasing_id())
        )
        salted = skew_join(rows, hot_keys, ["address"], "left_semi").withColumn(
            "address", salted_address
        )
        salted = materialize(salted)
        rows = skew_join(rows, hot_keys, ["address"], "left_anti").unionByName(salted)
        sizes = materialize(
            sizes.filter(~needs_salting).unionByName(_aggregate_sizes(salted))
        )

    rows = rows.withColumn("shard", F.lit(None).cast("long"))
    depth, n_pending = -1, 1
    while n_pending:
        total_bytes, n_keys = sizes.agg(
            F.zeroifnull(F.sum("bytes")), F.count("*")
        ).first()
        min_bits = math.ceil(
            math.log2(max(1, min(total_bytes / max_bytes, n_keys) / n_pending))
        )
        min_depth = depth + 1
        depth = min(max(depth, 0) + min_bits + SPARE_BITS, HASH_BITS)
        slot = F.shiftright("address", HASH_BITS - depth)
        page = materialize(
            _build_directory_page(
                sizes.withColumn("slot", slot), min_depth, depth, max_bytes
            )
        )
        rows = skew_join(rows.withColumn("slot", slot), page, ["slot"])
        rows = rows.withColumn("shard", F.coalesce("shard", "bucket")).drop(
            "slot", "bucket"
        )
        oversized = page.filter(F.col("bucket").isNull())
        n_pending = oversized.count()
        if n_pending:
            pending_sizes = skew_join(
                sizes.withColumn("slot", slot), oversized, ["slot"], "left_semi"
            )
            sizes = materialize(pending_sizes.drop("slot"))
    return rows.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard to the new directory ``path`` and return that table."""
    sharded = assign_shards(docs, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def shard_depth(shard: Column) -> Column:
    """Return the length in bits of the hash prefix shared by a shard's documents."""
    return F.length(F.bin(shard)) - 1


def _address(hash_col: Column) -> Column:
    """Prepend a 1 bit to the top ``HASH_BITS`` of a hash, so every prefix is a bucket id."""
    return F.shiftrightunsigned(hash_col, 64 - HASH_BITS) + 2**HASH_BITS


def _aggregate_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("address").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
    )


def _build_directory_page(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each ``slot`` of ``depth`` bits to its ``bucket``, or to null if it must split further.

    All buckets shallower than ``min_depth`` are already known to be oversized.
    """
    totals = [F.sum("bytes").alias("bytes"), F.sum("keys").alias("keys")]
    slots = sizes.withColumn("keys", F.lit(1)).groupBy("slot").agg(*totals)
    suffix_bits = F.col("below")
    buckets = (
        slots.withColumn(
            "below", F.explode(F.sequence(F.lit(0), F.lit(depth - min_depth)))
        )
        .groupBy(
            "below",
            F.call_function("shiftright", F.col("slot"), suffix_bits).alias("bucket"),
        )
        .agg(*totals)
    )

    def is_oversized(n_bytes: Column, n_keys: Column) -> Column:
        return (n_bytes > max_bytes) & (n_keys > 1)

    siblings = Window.partitionBy(F.shiftright("bucket", 1))
    parent_needs_split = is_oversized(
        F.sum("bytes").over(siblings), F.sum("keys").over(siblings)
    )
    needs_split = is_oversized(F.col("bytes"), F.col("keys"))
    candidates = buckets.withColumn(
        "reached", (suffix_bits == depth - min_depth) | parent_needs_split
    )
    first_slot = F.call_function("shiftleft", F.col("bucket"), suffix_bits)
    last_slot = first_slot + (
        F.call_function("shiftleft", F.lit(1).cast("long"), suffix_bits) - 1
    )
    return candidates.filter(
        F.col("reached") & (~needs_split | (suffix_bits == 0))
    ).select(
        F.explode(F.sequence(first_slot, last_slot)).alias("slot"),
        F.when(~needs_split, F.col("bucket")).alias("bucket"),
    )
