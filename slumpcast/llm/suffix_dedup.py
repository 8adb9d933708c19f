"""Remove long duplicate substrings using a distributed suffix array.

The suffix array is sparse but has no false negatives. Every window of ``length`` bytes is
represented by one suffix inside it, its anchor, and identical windows select the same anchor.
About ``length / 2`` consecutive windows share an anchor and are shuffled together as a *run*.

1. Runs are range-partitioned by their anchors' leading bytes, using sampled splitters. Identical
   runs in the same chunk are marked as duplicates map-side, and only one copy is shuffled.
2. Each bucket sorts its suffixes with multikey quicksort and scans them for identical windows.
3. A hot prefix that equals several splitters is spread over all the buckets it spans, so frequent
   passages do not cause skew. The remaining windows are then compared individually across those
   buckets. This is expensive, so a prefix that fits in one bucket is not split.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from slumpcast.functions.columns import evaluated_once
from slumpcast.llm.batches import (
    iter_blocks,
    to_byte_buffer,
    map_texts,
    release_memory,
    from_byte_buffer,
)
from slumpcast.llm.columns import (
    ROW_KEY,
    find_span_gaps,
    to_keyed_rows,
    let,
    row_key,
    merge_spans_by_row,
    to_utf8_bytes,
)
from slumpcast.llm.suffix_sort import (
    LEADING_BYTES,
    group_windows_by_anchor,
    find_duplicate_windows,
)
from slumpcast.llm.word_repeats import find_repeated_word_spans
from slumpcast.operators.skew import bloom_filter_join
from slumpcast.workspace import materialize

MAX_LENGTH = 2048
BUCKET_BYTES = 32 * 2**20
# Caps the broadcast splitters at 128 MB. Past this limit (about 40 TB of text), buckets get larger.
MAX_BUCKETS = 2**22
MAX_SORT_TASKS = 2**17
SAMPLES_PER_BUCKET = 32
BUCKETS_PER_SAMPLE_TASK = 4096
RUNS_PER_CHUNK = 2**16
DIGEST_BYTES = 16
DIGEST_BUCKETS_PER_BUCKET = 4

_KEY_FIELDS = [(name, "i8") for name in ROW_KEY]
_RUN_DTYPE = np.dtype(
    [
        *_KEY_FIELDS,
        ("start", "i4"),
        ("windows", "i2"),
        ("before", "i2"),
        ("straddles", "?"),
    ]
)
_SPAN_TYPE = pa.struct([(name, pa.int64()) for name in (*ROW_KEY, "start", "end")])
# A payload holds either a bucket's runs and their compressed bytes, or confirmed duplicate spans.
_BUCKET_PAYLOAD_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "runs": pa.binary(),
        "data": pa.binary(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_repeats(
    docs: DataFrame, length: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Find the bytes in each document covered by a duplicate ``length``-byte substring.

    Text is compared as UTF-8 bytes, and null text is treated as empty. Matches never cross
    document boundaries, but may occur within one document and may overlap. Every occurrence is
    removed, including all copies in duplicate rows. Text shorter than ``length`` is unchanged.
    Empty input returns an empty result.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans: ``start``, ``end``),
    ``kept_bytes``, and ``kept_text``, which also drops partial characters at span boundaries.
    """
    return _with_repeats(docs, length, bucket_bytes).select(
        "row.doc_id", "n_bytes", "removed", "kept_bytes", "kept_text"
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    bucket_bytes: int = BUCKET_BYTES,
    size_column: str | None = None,
    words: int | None = None,
) -> DataFrame:
    """Replace each text with ``kept_text`` from :func:`find_repeats`, dropping rows this empties.

    Rows with nothing to remove are returned unchanged, even if their text is null or empty. In
    modified rows, ``size_column`` is set to the remaining character count, if that column exists.

    If ``words`` is set, duplicate word n-grams of that size are also removed, even if they are
    shorter than ``length`` bytes or differ in spacing. Both checks run on the original input.
    """
    is_unchanged = F.size("removed") == 0
    text = F.when(is_unchanged, F.col("row.text")).otherwise(F.col("kept_text"))
    deduplicated = _with_repeats(docs, length, bucket_bytes, words).select(
        "row", is_unchanged.alias("untouched"), evaluated_once(text).alias("text")
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if size_column in docs.columns:
        size = F.length("text").cast(docs.schema[size_column].dataType)
        updated_row = updated_row.withField(f"`{size_column}`", size)
    row = F.when(F.col("untouched"), F.col("row")).otherwise(updated_row)
    filtered = deduplicated.where(F.col("untouched") | (F.col("text") != ""))
    return filtered.select(row.alias("row")).select("row.*")


def _with_repeats(
    docs: DataFrame, length: int, bucket_bytes: int, words: int | None = None
) -> DataFrame:
    if not LEADING_BYTES <= length <= MAX_LENGTH:
        raise ValueError(
            f"length must be from {LEADING_BYTES} to {MAX_LENGTH}, not {length}"
        )
    spans = _find_repeated_spans(docs, length, bucket_bytes)
    if words is not None:
        spans = spans.unionByName(find_repeated_word_spans(docs, words))
    spans_by_doc = merge_spans_by_row(spans)
    rows = bloom_filter_join(to_keyed_rows(docs, "text"), spans_by_doc, ROW_KEY).select(
        "row",
        F.octet_length(to_utf8_bytes("row.text")).cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("removed"),
    )

    def extract_retained_segments(data: Column) -> Column:
        return F.transform(
            find_span_gaps(
                F.col("removed.start"), F.col("removed.end"), F.col("n_bytes")
            ),
            lambda gap: data.substr(gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            ),
        )

    def trim_partial_chars(segment: Column) -> Column:
        trimmed = F.btrim(
            F.make_valid_utf8(segment), F.lit("\N{REPLACEMENT CHARACTER}")
        )
        return F.when(F.is_valid_utf8(segment), segment).otherwise(trimmed)

    segments = let(to_utf8_bytes("row.text"), extract_retained_segments)
    return rows.withColumns(
        {
            "kept_bytes": F.array_join(segments, "").cast("binary"),
            "kept_text": F.array_join(F.transform(segments, trim_partial_chars), ""),
        }
    )


def _find_repeated_spans(docs: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Return spans (``ROW_KEY``, ``start``, ``end``) that together cover all duplicate windows."""
    texts = docs.where(F.octet_length("text") >= length).select(
        *row_key("text"), to_utf8_bytes().alias("text")
    )
    splitter_values = _sample_splitters(texts, length, bucket_bytes)
    splitters = docs.sparkSession.sparkContext.broadcast(splitter_values)
    n_buckets = len(splitter_values) + 1
    schema = from_arrow_schema(_BUCKET_PAYLOAD_SCHEMA)

    def sort_buckets(payloads: DataFrame, compare_bytes: int) -> DataFrame:
        def sort(bucket: pa.Table) -> pa.Table:
            result = _sort_bucket(
                bucket, compare_bytes, length, n_buckets * DIGEST_BUCKETS_PER_BUCKET
            )
            release_memory()
            return result

        partitioned = payloads.repartitionById(min(n_buckets, MAX_SORT_TASKS), "bucket")
        return partitioned.groupBy("bucket").applyInArrow(sort, schema)

    runs = texts.mapInArrow(
        partial(_partition_runs, splitters=splitters, length=length), schema
    )
    intra_bucket = materialize(sort_buckets(runs, length))
    cross_bucket = sort_buckets(
        intra_bucket.where(F.col("runs").isNotNull()), DIGEST_BYTES
    )
    return intra_bucket.union(cross_bucket).select(F.inline("spans"))


def _sample_splitters(texts: DataFrame, length: int, bucket_bytes: int) -> np.ndarray:
    """Sample sorted prefixes that range-partition runs into buckets of about ``bucket_bytes``."""
    windows_per_text = F.octet_length("text").cast("long") - length + 1
    n_texts, n_windows = texts.agg(
        F.count("*"), F.zeroifnull(F.sum(windows_per_text))
    ).first()
    n_runs = n_texts + 2 * n_windows / (length - LEADING_BYTES + 2)
    required_buckets = math.ceil((n_windows + n_runs * length) / bucket_bytes)
    n_buckets = min(
        max(required_buckets, texts.sparkSession.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )

    stride = F.lit(max(1, n_windows // (n_buckets * SAMPLES_PER_BUCKET))).cast("long")
    offset = F.pmod(F.xxhash64(*ROW_KEY), stride)
    sampled_windows = F.transform(
        F.sequence(offset, windows_per_text - 1, stride),
        lambda start: F.col("text").substr(start + 1, F.lit(length)),
    )

    def extract_anchor_prefixes(block: pa.BinaryArray) -> list[pa.Array]:
        data, bounds = to_byte_buffer(block)
        starts, _, anchor_offsets = group_windows_by_anchor(data, bounds, length)
        prefixes = _get_leading_bytes(data, starts + anchor_offsets)
        return [
            from_byte_buffer(
                prefixes.view(np.uint8), LEADING_BYTES * np.arange(len(block) + 1)
            )
        ]

    window_texts = texts.where(offset < windows_per_text).select(
        F.explode(sampled_windows).alias("text")
    )
    sample = materialize(
        map_texts(window_texts, extract_anchor_prefixes, "leading binary")
    )
    partitioned = sample.repartitionByRange(
        math.ceil(n_buckets / BUCKETS_PER_SAMPLE_TASK), "leading"
    )
    # Offset the counter by partition id so small partitions still contribute proportionally.
    position = (
        F.monotonically_increasing_id() + F.spark_partition_id()
    ) % SAMPLES_PER_BUCKET
    splitters = partitioned.sortWithinPartitions("leading").where(
        position == SAMPLES_PER_BUCKET - 1
    )
    return np.sort(
        np.array(splitters.toArrow()["leading"].to_pylist(), f"S{LEADING_BYTES}")
    )


def _get_leading_bytes(data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    n_positions = len(data) - LEADING_BYTES + 1
    return np.ndarray(n_positions, f"S{LEADING_BYTES}", data, strides=(1,))[anchors]


def _partition_runs(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast, length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into runs, and emit the distinct runs by bucket plus the spans of duplicates."""
    for block in iter_blocks(batches):
        data, bounds = to_byte_buffer(block["text"].cast(pa.binary()))
        raw = data.tobytes()
        run_arrays = group_windows_by_anchor(data, bounds, length)
        for offset in range(0, len(run_arrays[0]), RUNS_PER_CHUNK):
            starts, n_windows, anchor_offsets = (
                values[offset : offset + RUNS_PER_CHUNK] for values in run_arrays
            )
            text_idx = np.searchsorted(bounds, starts, "right") - 1
            runs = np.zeros(len(starts), _RUN_DTYPE)
            for name in ROW_KEY:
                runs[name] = block[name].to_numpy()[text_idx]
            runs["start"], runs["windows"], runs["before"] = (
                starts - bounds[text_idx],
                n_windows,
                anchor_offsets,
            )

            prefixes = _get_leading_bytes(data, starts + anchor_offsets)
            first_bucket = np.searchsorted(splitters.value, prefixes, "left")
            n_equal_splitters = (
                np.searchsorted(splitters.value, prefixes, "right") - first_bucket
            )
            n_salts = np.where(n_equal_splitters > 1, n_equal_splitters + 1, 1)
            runs["straddles"] = n_salts > 1
            # Salting by block offset spreads even exact duplicates and is stable across retries.
            buckets = (
                first_bucket
                + (runs["id_hash"] ^ runs["content_hash"] ^ starts) % n_salts
            )

            seen: dict[bytes, int] = {}
            extents = enumerate(
                zip(starts.tolist(), (starts + n_windows + length - 1).tolist())
            )
            first_occurrence = np.array(
                [seen.setdefault(raw[a:b], run) for run, (a, b) in extents]
            )
            distinct_idx = np.fromiter(seen.values(), np.int64)
            duplicate_runs = runs[np.bincount(first_occurrence)[first_occurrence] > 1]
            payloads = [
                _build_run_payloads(
                    buckets[distinct_idx], runs[distinct_idx], list(seen)
                ),
                _build_span_payload(
                    buckets[-1], duplicate_runs, 0, duplicate_runs["windows"], length
                ),
            ]
            yield from pa.concat_tables(payloads).to_batches()


def _build_run_payloads(
    buckets: np.ndarray, runs: np.ndarray, contents: list[bytes]
) -> pa.Table:
    order = np.argsort(buckets, kind="stable")
    bucket_ids, group_starts = np.unique(buckets[order], return_index=True)
    groups = [order[a:b] for a, b in pairwise([*group_starts, len(order)])]
    compress = zstandard.ZstdCompressor(level=1).compress
    data = [
        compress(b"".join([contents[run] for run in group.tolist()]))
        for group in groups
    ]
    run_metadata = [runs[group].tobytes() for group in groups]
    return pa.table(
        [bucket_ids, run_metadata, data, [None] * len(groups)],
        schema=_BUCKET_PAYLOAD_SCHEMA,
    )


def _build_span_payload(
    bucket: int,
    runs: np.ndarray,
    start_window: np.ndarray | int,
    end_window: np.ndarray,
    length: int,
) -> pa.Table:
    """Build a payload of merged spans covering ``[start_window, end_window)`` of each run."""
    starts = runs["start"].astype(np.int64) + start_window
    ends = runs["start"].astype(np.int64) + end_window + length - 1
    order = np.lexsort([starts, *(runs[name] for name in ROW_KEY)])
    keys = runs[ROW_KEY][order]
    starts = starts[order]
    ends = ends[order]
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > ends[:-1])
    group_starts = np.flatnonzero(is_new_span)
    fields = [*(keys[name][group_starts] for name in ROW_KEY), starts[group_starts]]
    spans = pa.StructArray.from_arrays(
        [*fields, np.maximum.reduceat(ends, group_starts)], type=_SPAN_TYPE
    )
    span_list = pa.ListArray.from_arrays([0, len(spans)], spans)
    return pa.table(
        [[bucket], [None], [None], span_list], schema=_BUCKET_PAYLOAD_SCHEMA
    )


def _sort_bucket(
    payloads: pa.Table, compare_bytes: int, length: int, digest_buckets: int
) -> pa.Table:
    """Return a bucket's duplicate spans, plus payloads for windows needing a cross-bucket check.

    Each window represents ``length`` bytes of text and is compared on ``compare_bytes`` bytes:
    the full ``length`` in the intra-bucket pass, or the digest size in the cross-bucket pass.
    """
    span_payloads = payloads.filter(payloads["runs"].is_null())
    if len(span_payloads) == len(payloads):
        return span_payloads
    runs = np.frombuffer(b"".join(payloads["runs"].drop_null().to_pylist()), _RUN_DTYPE)
    decompress = zstandard.ZstdDecompressor().decompress
    raw = b"".join(
        decompress(data.as_buffer()) for data in payloads["data"].drop_null()
    )
    n_windows = runs["windows"].astype(np.int64)
    anchor_offsets = runs["before"].astype(np.int64)
    sizes = n_windows + compare_bytes - 1
    starts = np.cumsum(sizes) - sizes
    candidates, is_duplicate, is_representative = find_duplicate_windows(
        np.frombuffer(raw, np.uint8),
        starts,
        n_windows,
        anchor_offsets,
        compare_bytes,
        runs["straddles"],
    )
    runs, starts = runs[candidates], starts[candidates]

    row, bounds = np.nonzero(np.diff(is_duplicate, prepend=False, append=False))
    results = [
        span_payloads,
        _build_span_payload(0, runs[row[::2]], bounds[::2], bounds[1::2], length),
    ]

    cross_bucket_idx = np.flatnonzero(runs["straddles"])
    for chunk in np.array_split(
        cross_bucket_idx, 1 + len(cross_bucket_idx) * length // (8 * RUNS_PER_CHUNK)
    ):
        row, window = np.nonzero(is_representative[chunk])
        digests = [
            hashlib.sha256(raw[start : start + length]).digest()[:DIGEST_BYTES]
            for start in (starts[chunk[row]] + window).tolist()
        ]
        digest_runs = runs[chunk[row]]
        digest_runs["start"] += window
        digest_runs["windows"], digest_runs["before"], digest_runs["straddles"] = (
            1,
            0,
            False,
        )
        buckets = np.frombuffer(b"".join(digests), np.uint32)[:: DIGEST_BYTES // 4]
        results.append(
            _build_run_payloads(buckets % digest_buckets, digest_runs, digests)
        )
    return pa.concat_tables(results)
