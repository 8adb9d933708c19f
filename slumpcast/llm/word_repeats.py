"""Find duplicate word n-grams, regardless of their length in bytes.

1. Each window of ``words`` words gets an anchor (minimizer): the lowest hash of any n-gram half
   its length within it. Equal windows have the same anchor. Consecutive windows sharing an anchor
   form a *run*, and only one small row per run is shuffled, without the text.
2. A window can be a duplicate only if its anchor is. Windows in these candidate runs are compared
   individually by their SHA-256 digest, truncated to 128 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from slumpcast.llm.batches import (
    iter_blocks,
    to_byte_buffer,
    dictionary_encode_segments,
)
from slumpcast.llm.columns import ROW_KEY, row_key, merge_spans_by_row, to_utf8_bytes
from slumpcast.llm.sieve import prefilter_by_keys
from slumpcast.operators.skew import skew_join, bloom_filter_join
from slumpcast.workspace import materialize

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_POSITION_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# start and end are word offsets for runs, and byte offsets for windows.
_RUN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*ROW_KEY, "start", "end", "anchor")]
)
_WINDOW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*ROW_KEY, "start", "end", *_DIGEST_COLUMNS)]
)


def find_repeated_word_spans(docs: DataFrame, words: int) -> DataFrame:
    """Return ``ROW_KEY`` and ``start``/``end`` byte offsets of each repeated ``words``-word window.

    Words are split on ASCII whitespace, ignoring its type and amount. Matching is case-sensitive.
    """
    if words < 1:
        raise ValueError("a passage needs at least one word")
    texts = docs.where(F.octet_length("text") >= 2 * words - 1).select(
        *row_key("text"), to_utf8_bytes().alias("text")
    )
    runs = texts.mapInArrow(
        partial(_iter_anchored_runs, words=words), from_arrow_schema(_RUN_SCHEMA)
    )
    spans = merge_spans_by_row(_find_duplicate_rows(runs, ["anchor"]))
    candidates = bloom_filter_join(texts, spans, ROW_KEY).where(
        F.col("spans").isNotNull()
    )
    windows = candidates.mapInArrow(
        partial(_hash_windows, words=words), from_arrow_schema(_WINDOW_SCHEMA)
    )
    return _find_duplicate_rows(windows, _DIGEST_COLUMNS)


def _find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur more than once, dropping the key columns."""
    persisted = materialize(df)
    dup_keys = materialize(
        persisted.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    )
    candidates = prefilter_by_keys(persisted, dup_keys, keys[0])
    return skew_join(candidates, dup_keys, keys, "left_semi", small=False).drop(*keys)


def _hash_words(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one hash per word, and the word offset of each text followed by the end offset."""
    data, offsets = to_byte_buffer(texts)
    is_space = _IS_SPACE[data]
    segments, indices, offsets = dictionary_encode_segments(
        data, offsets, np.roll(is_space, 1) & ~is_space
    )
    stripped = [segment.strip() for segment in segments.to_pylist()]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, stripped), np.uint64)
    is_word = np.fromiter(map(bool, stripped), bool)[indices]
    return hashes[indices[is_word]], np.append(0, np.cumsum(is_word))[offsets]


def _iter_anchored_runs(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = max(1, words // 2)
    for block in iter_blocks(batches):
        hashes, offsets = _hash_words(block["text"].cast(pa.binary()))
        if len(hashes) < words:
            continue
        for step in _doubling_steps(anchor_words):
            hashes = ((hashes[:-step] >> 17) + hashes[step:]) * _HASH_MULTIPLIER
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(words - anchor_words + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        window_ends = np.maximum(offsets[1:] - words + 1, offsets[:-1])
        changes = 1 + np.flatnonzero(minimizers[1:] != minimizers[:-1])
        splits = np.unique(np.concatenate([changes, offsets, window_ends]))
        text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
        in_bounds = splits[:-1] < window_ends[text_idx]
        starts, ends, text_idx = (
            splits[:-1][in_bounds],
            splits[1:][in_bounds],
            text_idx[in_bounds],
        )
        keys = [block[name].to_numpy()[text_idx] for name in ROW_KEY]
        spans = [starts - offsets[text_idx], ends + words - 1 - offsets[text_idx]]
        anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
        yield pa.record_batch([*keys, *spans, anchors], schema=_RUN_SCHEMA)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shift for each pass of a doubling reduction over a sliding window of ``width``."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _hash_windows(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        windows = [
            chunk
            for row in block.to_pylist()
            for chunk in _iter_span_windows(row, words)
        ]
        yield pa.record_batch(list(np.hstack(windows)), schema=_WINDOW_SCHEMA)


def _iter_span_windows(row: dict, words: int) -> Iterator[np.ndarray]:
    """Yield the ``_WINDOW_SCHEMA`` columns for all windows in each of a row's word ``spans``."""
    text = row["text"]
    is_space = _IS_SPACE[np.frombuffer(text, np.uint8)]
    word_bounds = np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(
        -1, 2
    )
    for span in row["spans"]:
        starts, ends = word_bounds[span["start"] : span["end"]].T
        span_words = text[starts[0] : ends[-1]].split()
        count = len(span_words) - words + 1
        digests = b"".join(
            hashlib.sha256(b" ".join(span_words[i : i + words])).digest()[:16]
            for i in range(count)
        )
        keys = [np.full(count, row[name], np.int64) for name in ROW_KEY]
        digest_cols = np.frombuffer(digests, "<i8").reshape(count, 2).T
        yield np.vstack([*keys, starts[:count], ends[words - 1 :], digest_cols])
