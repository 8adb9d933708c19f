"""Utilities for processing text on executors in size-bounded Arrow blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slumpcast.llm.columns import to_utf8_bytes

BLOCK_BYTES = 8 * 2**20


def map_texts(
    docs: DataFrame, map_fn: Callable[[pa.BinaryArray], Sequence], columns: str
) -> DataFrame:
    """Replace ``text`` with the ``columns`` that ``map_fn`` computes for each block of texts.

    A block contains whole, non-null texts as UTF-8 bytes, and exceeds ``BLOCK_BYTES`` by at most
    one text. The other columns of ``docs`` are passed through.
    """
    passthrough_df = docs.drop("text")
    schema = StructType([*passthrough_df.schema, *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            *passthrough_arrays, texts = block.columns
            output_arrays = map_fn(texts.cast(pa.binary()))
            yield pa.record_batch(
                [*passthrough_arrays, *output_arrays], schema=arrow_schema
            )

    return docs.select(
        *passthrough_df.columns, to_utf8_bytes().alias("text")
    ).mapInArrow(map_blocks, schema)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks from a task's batches, releasing unused memory after each block."""
    for batch in batches:
        for block in split_batch(batch):
            yield block
            release_memory()


def release_memory() -> None:
    """Release unused memory held by Arrow and the C allocator to the OS.

    Workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose texts start within ``BLOCK_BYTES`` of each other."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(sizes)]
    ):
        yield batch.slice(start, end - start)


def to_byte_buffer(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the ``len(values) + 1`` offsets."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Dictionary-encode text segments so that duplicates are processed only once.

    Texts are split before each byte flagged in ``split_mask``. Returns the distinct segments,
    the texts as a sequence of dictionary indices, and the text offsets into that sequence.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    segments = from_byte_buffer(data, segment_offsets).dictionary_encode()
    return (
        segments.dictionary,
        segments.indices.to_numpy(),
        np.searchsorted(segment_offsets, offsets),
    )
