"""Pack documents into training sequences using best-fit decreasing vector bin packing.

Each sequence has limits on tokens, documents and attention cost (the sum of its chunks' squared
lengths). Chunks are placed longest first, each into the sequence that satisfies all limits and is
left with the smallest weighted norm of remaining capacity.

Chunks that fill a whole sequence are not shuffled. The rest are hash-partitioned into groups of a
fixed target size and packed independently; each group mirrors the corpus's length distribution.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import column
from slumpcast.llm.columns import let
from slumpcast.llm.token_ids import ID_BYTES, tokenize
from slumpcast.workspace import materialize

GROUP_PIECES = 8192
MAX_TASKS = 2**16


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits and the weight given to unused capacity in each dimension.

    The attention limit defaults to the cost of one full-length chunk. With the default weights,
    remaining tokens determine the best fit whenever they differ by more than one or two.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if min(self.limits) < 1 or min(self.weights) < 0:
            raise ValueError("capacities must be positive, and weights not negative")

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds the capacity.

    Every chunk after a document's first has the maximum length. Null or empty text yields one chunk
    containing only ``end_id``. Duplicate rows yield duplicate chunks, and empty input yields none.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length``, and ``ids`` encoded as little-endian unsigned 32-bit integers.
    """
    max_length = capacity.longest_piece

    def split_into_chunks(ids: Column) -> Column:
        n_tokens = (F.octet_length(ids) / ID_BYTES).cast("int")

        def build_chunk(end: Column, index: Column) -> Column:
            start = F.greatest(end - max_length, F.lit(0))
            return F.struct(
                index.alias("piece"),
                start.cast("long").alias("start"),
                (end - start).cast("long").alias("length"),
                ids.substr(ID_BYTES * start + 1, ID_BYTES * (end - start)).alias("ids"),
            )

        return F.transform(
            F.sequence((n_tokens - 1) % max_length + 1, n_tokens, F.lit(max_length)),
            build_chunk,
        )

    terminated_ids = F.concat("ids", F.lit(end_id.to_bytes(ID_BYTES, "little")))
    return tokenize(docs, tokenizer_file).select(
        "doc_id", F.inline(let(terminated_ids, split_into_chunks))
    )


def pack_chunks(
    pieces: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Existing columns with these names are overwritten; all others pass through. Offsets are
    contiguous from 0, and ties go to the earliest sequence. Both columns are null if the length
    is null, less than 1 or too large for any sequence. Empty input gives an empty result.
    """
    length, row_id = F.col("length"), F.col("serial")
    # Materialize to keep the row IDs stable. They distinguish even exact duplicates.
    rows = materialize(
        pieces.select(
            F.struct(*map(column, pieces.columns)).alias("row"),
            length.cast("long"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    needs_packing = F.coalesce(length.between(1, capacity.longest_piece), F.lit(False))
    needs_packing &= length < capacity.tokens
    fills_sequence = (length == capacity.tokens) & (length <= capacity.longest_piece)
    passthrough_rows = rows.filter(~needs_packing).withColumns(
        {
            "sequence_id": F.when(fills_sequence, row_id),
            "offset": F.when(fills_sequence, 0).cast("long"),
        }
    )

    def pack_group(group: pa.Table) -> pa.Table:
        longest_first = [("length", "descending"), ("serial", "ascending")]
        group = group.drop_columns("group").sort_by(longest_first)
        first_chunks, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        assigned = group.append_column(
            "sequence_id", group["serial"].take(first_chunks)
        )
        return assigned.append_column("offset", pa.array(offsets))

    rows_to_pack = rows.filter(needs_packing)
    n_groups = max(1, math.ceil(rows_to_pack.count() / GROUP_PIECES))
    packed = (
        rows_to_pack.withColumn(
            "group", F.pmod(F.xxhash64(row_id), F.lit(n_groups)).cast("int")
        )
        .repartitionById(min(n_groups, MAX_TASKS), "group")
        .groupBy("group")
        .applyInArrow(pack_group, passthrough_rows.schema)
    )
    row = F.col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, F.col(name))
    return passthrough_rows.unionByName(packed).select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id``, listing their ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces", F.lit(b""), lambda ids, chunk: F.concat(ids, chunk["ids"])
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Assign chunks to bins by best fit, in input order.

    Returns, for each chunk, the index of the first chunk in its bin and its own token offset.
    """
    n_chunks = len(lengths)
    free_tokens, free_docs, free_attention = (
        np.full(n_chunks, limit) for limit in capacity.limits
    )
    token_weight, doc_weight, attention_weight = np.divide(
        capacity.weights, capacity.limits
    )
    # Weighted L1 norm of each bin's remaining capacity. A chunk reduces it equally for any bin.
    residual = np.zeros(n_chunks)
    first_chunks, bins, offsets = np.zeros((3, n_chunks), np.int64)
    n_bins = 0
    for i, length in enumerate(lengths.tolist()):
        cost = length * length
        fits = (
            (free_tokens[:n_bins] >= length)
            & (free_docs[:n_bins] > 0)
            & (free_attention[:n_bins] >= cost)
        )
        candidates = np.flatnonzero(fits)
        if len(candidates):
            best = candidates[residual[candidates].argmin()]
        else:
            best, first_chunks[n_bins], n_bins = n_bins, i, n_bins + 1
        bins[i], offsets[i] = best, capacity.tokens - free_tokens[best]
        free_tokens[best] -= length
        free_docs[best] -= 1
        free_attention[best] -= cost
        residual[best] = (
            token_weight * free_tokens[best]
            + doc_weight * free_docs[best]
            + attention_weight * free_attention[best]
        )
    return first_chunks[bins], offsets
