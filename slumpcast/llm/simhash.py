"""Detect near-duplicate documents with SimHash and an anchor-point similarity join.

The anchors are the codewords of a covering code: every bit string is within the covering radius
of one codeword, its *home anchor*. Each fingerprint is indexed at its home anchor (the build side)
and probes every anchor within that radius plus the distance threshold (the probe side), which
includes the home anchor of every similar fingerprint (Afrati et al., 2014).

A code over all 64 bits would either have too few anchors or need millions of probes. Instead, each
half of the fingerprint is covered separately by the Hamming code of length 31 (2**26 anchors,
radius 1), and the threshold is split between the halves: fingerprints within 4 bits are within 2
in the first half or within 1 in the second. This takes 172 probes per fingerprint and compares it
with about 1 in 400,000 fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slumpcast.llm.batches import map_texts
from slumpcast.llm.columns import ROW_KEY, to_keyed_rows, row_key
from slumpcast.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_spanning_forest,
)
from slumpcast.operators.skew import fits_broadcast, skew_join, bloom_filter_join
from slumpcast.workspace import materialize

SEED = 42
CODE_BITS, CHECK_BITS, COVERING_RADIUS = 31, 5, 1
MAX_DISTANCE = 6

# A skewed anchor is split into a grid of tiles, each with about this many build and probe rows.
TILE_RESIDENTS, TILE_VISITORS = 2**10, 2**18
CROWD_SAMPLE_ONE_IN = 64

BYTES_AT_ONCE = 2**20
_WHITESPACE = re.compile(rb"\s|\Z")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and group ``component_id``.

    A-Z are lowercased, words are split on ASCII whitespace, and shingles are weighted by
    frequency. A bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties
    yield 0. Text with too few words forms a single shingle; null or blank text has fingerprint
    zero and is matched like any other. Fingerprints within Hamming distance ``max_distance`` are
    connected. ``component_id`` is the smallest id in the connected component, and is null only if
    all of its ids are. Duplicate rows are preserved, and empty input returns an empty result.
    """
    doc_roots = materialize(_with_component_roots(docs, shingle_words, max_distance))
    # Materializing both sides lets Spark also split skewed groups that are too small to be salted.
    groups = skew_join(
        doc_roots, materialize(_select_canonical_docs(doc_roots)), ["root"], small=False
    )
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each :func:`near_duplicate_groups` group to one row, keeping the smallest id.

    Null ids sort last. Ties are broken by row content, so the result is deterministic.
    Documents without duplicates are not shuffled.
    """
    doc_roots = materialize(_with_component_roots(docs, shingle_words, max_distance))
    canonical_keys = _select_canonical_docs(doc_roots).select(
        *(f"first.{name}" for name in ROW_KEY)
    )
    key_counts = doc_roots.groupBy(*ROW_KEY).count()
    duplicate_keys = materialize(
        key_counts.join(
            canonical_keys.withColumn("first", F.lit(True)), ROW_KEY, "left"
        )
        .filter(F.isnull("first") | (F.col("count") > 1))
        .drop("count")
    )
    rows = to_keyed_rows(docs, "text")
    unique_rows = bloom_filter_join(
        rows, duplicate_keys, ROW_KEY, "left_anti", fits_broadcast(duplicate_keys)
    )
    tied_keys = duplicate_keys.filter("first")
    if tied_keys.isEmpty():
        return unique_rows.select("row.*")
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(tiebreaker))
    # Spark applies this limit in each task before the shuffle, however many duplicates a row has.
    ranked = skew_join(rows, tied_keys, ROW_KEY, "left_semi").withColumn(
        "place", row_number
    )
    return unique_rows.unionByName(
        ranked.filter(F.col("place") == 1).drop("place")
    ).select("row.*")


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's keys, ``fingerprint`` and ``root`` (min connected fingerprint)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.BinaryArray) -> list[list[int]]:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    texts = docs.select("doc_id", *row_key("text"), "text")
    fingerprints = materialize(
        map_texts(texts, compute_fingerprints, "fingerprint long")
    )
    roots = find_connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    doc_roots = skew_join(fingerprints, roots, ["fingerprint"], small=False)
    return doc_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _select_canonical_docs(doc_roots: DataFrame) -> DataFrame:
    """Return the id and keys of the canonical document for each ``root`` as ``first``."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    return doc_roots.groupBy("root").agg(F.min(sort_key).alias("first"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        end = _WHITESPACE.search(text, start + BYTES_AT_ONCE).end()
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:end].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles, start = n_shingles + len(hashes), end
    if words and not n_shingles:
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(words), SEED), signed=True)
    majority = np.packbits(2 * bit_counts > n_shingles, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges connecting all ``fingerprint`` values within ``max_distance``.

    Fingerprints are deduplicated first. Each task emits a spanning forest of its matching pairs,
    so a dense cluster yields about as many edges as it has members.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    spark = fingerprints.sparkSession
    # Rows fan out below, so fix the partition count to prevent coalescing into a few tasks.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = fingerprints.select("fingerprint").distinct()
    distinct = materialize(
        distinct.repartition(n_partitions, F.xxhash64("fingerprint"))
    )
    routes = F.broadcast(_build_routing_table(spark, max_distance))

    def route_to_anchors(df: DataFrame) -> DataFrame:
        halves = df.select(
            "fingerprint",
            F.inline(F.array(_compute_half_syndrome(0), _compute_half_syndrome(1))),
        )
        anchor = F.shiftleft("half", CODE_BITS) + F.col("bits").bitwiseXOR(
            F.col("flips")
        )
        routed = halves.join(routes, ["half", "syndrome"])
        return routed.select(anchor.alias("anchor"), "visiting", "fingerprint")

    def hash_bucket(salt: int, n_buckets: Column | int) -> Column:
        return F.pmod(F.xxhash64("fingerprint", F.lit(salt)), F.lit(n_buckets))

    def estimate_tile_count(condition: Column, capacity: int) -> Column:
        return F.greatest(
            F.ceil(F.count_if(condition) * CROWD_SAMPLE_ONE_IN / capacity), F.lit(1)
        )

    is_probe = F.col("visiting")
    skewed_anchors = (
        route_to_anchors(distinct.filter(hash_bucket(1, CROWD_SAMPLE_ONE_IN) == 0))
        .groupBy("anchor")
        .agg(
            estimate_tile_count(~is_probe, TILE_RESIDENTS).alias("rows"),
            estimate_tile_count(is_probe, TILE_VISITORS).alias("columns"),
        )
        .filter(F.col("rows") * F.col("columns") > 1)
    )
    # Replicate build records across a grid row and probes down a column: each pair shares one tile.
    n_rows = F.coalesce("rows", F.lit(1))
    n_cols = F.coalesce("columns", F.lit(1))
    replica_ids = F.sequence(F.lit(0), F.when(is_probe, n_rows).otherwise(n_cols) - 1)
    tile = F.when(is_probe, F.col("copy") * n_cols + hash_bucket(2, n_cols)).otherwise(
        hash_bucket(3, n_rows) * n_cols + F.col("copy")
    )
    sort_key = F.shiftleft("anchor", 31) + 2 * tile + is_probe.cast("long")
    partitioned = (
        skew_join(route_to_anchors(distinct), skewed_anchors, ["anchor"])
        .withColumn("copy", F.explode(replica_ids))
        .select(sort_key.alias("seat"), "fingerprint")
        .repartition(n_partitions, F.shiftright("seat", 1))
        .sortWithinPartitions("seat")
    )
    return partitioned.mapInArrow(
        partial(_find_edges_in_tiles, max_distance=max_distance), EDGE_SCHEMA
    )


def _compute_half_syndrome(half: int) -> Column:
    """Return one half's covered bits and their syndrome (XOR of the 1-based set bit positions)."""
    bits = F.shiftright("fingerprint", 32 * half).bitwiseAND(2**CODE_BITS - 1)
    syndrome = F.lit(0)
    for check_bit in range(CHECK_BITS):
        parity_mask = sum(
            1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check_bit & 1
        )
        syndrome += F.bit_count(bits.bitwiseAND(parity_mask)) % 2 * 2**check_bit
    return F.struct(
        F.lit(half).cast("long").alias("half"),
        bits.alias("bits"),
        syndrome.alias("syndrome"),
    )


def _build_routing_table(spark: SparkSession, max_distance: int) -> DataFrame:
    """Map each syndrome to the XOR masks that yield the home anchor and the anchors to probe."""
    routes = []
    for half, threshold in enumerate((max_distance // 2, (max_distance - 1) // 2)):
        for is_probe, radius in (
            (False, COVERING_RADIUS),
            (True, COVERING_RADIUS + threshold),
        ):
            for distance in range(radius + 1):
                for bits in combinations(range(CODE_BITS), distance):
                    syndrome = reduce(xor, (bit + 1 for bit in bits), 0)
                    routes.append(
                        (half, syndrome, sum(1 << bit for bit in bits), is_probe)
                    )
    names = ["half", "syndrome", "flips", "visiting"]
    return spark.createDataFrame(pa.table(list(zip(*routes)), names=names))


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare probe and build rows per tile, buffering only the build rows, which sort first."""

    def iter_matching_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        build_tiles = build_fingerprints = np.empty(0, np.int64)
        for batch in batches:
            sort_keys = batch["seat"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            tiles = sort_keys >> 1
            is_probe = sort_keys & 1 == 1
            in_current_tile = build_tiles == tiles[0]
            build_tiles = np.append(build_tiles[in_current_tile], tiles[~is_probe])
            build_fingerprints = np.append(
                build_fingerprints[in_current_tile], fingerprints[~is_probe]
            )
            probes = fingerprints[is_probe]
            cursor = np.searchsorted(build_tiles, tiles[is_probe], "left")
            end = np.searchsorted(build_tiles, tiles[is_probe], "right")
            while (is_active := cursor < end).any():
                if not is_active.all():
                    probes = probes[is_active]
                    cursor = cursor[is_active]
                    end = end[is_active]
                candidates = build_fingerprints[cursor]
                distance = np.bitwise_count((candidates ^ probes).view(np.uint64))
                match_idx = np.flatnonzero(
                    (distance <= max_distance) & (candidates < probes)
                )
                yield probes[match_idx], candidates[match_idx]
                cursor += 1

    return build_spanning_forest(iter_matching_pairs())
