"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
that two texts share, normalized so that self-similarity is 1. N-grams are mapped to features by an
18-bit hash. A one-vs-rest kernel ridge regression is fitted in the span of a few landmark texts
(the Nystrom method), using partial sums computed on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slumpcast.errors import DataError
from slumpcast.llm.batches import map_texts
from slumpcast.workspace import materialize

FEATURE_HASH_BITS = 18
CHARACTERS_PER_CHUNK = 2**16
# Upper bound on dense matrix size, regardless of the number of texts and n-grams.
MAX_MATRIX_CELLS = 2**22
TEXTS_PER_TASK = 1000

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    A text's decision values are its kernel values against the landmarks times the dual
    coefficients. Since the kernel is a dot product of presence vectors, the product of landmarks
    and coefficients is precomputed: ``weights`` has one row per entry in ``slots``, the feature
    indexes of the landmarks' n-grams.
    """

    languages: tuple[str, ...]
    max_gram: int
    slots: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    max_gram: int = 4,
    landmarks: int = 256,
    ridge: float = 1e-4,
    max_texts_per_language: int = 2000,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Up to ``max_texts_per_language`` distinct, untruncated texts per language are sampled by hash,
    so duplicates and row order do not affect the result. Languages are weighted equally and share
    the ``landmarks`` budget, which must allow at least one per language. If there are no usable
    rows, the model has no languages.
    """
    if min(max_gram, landmarks, max_texts_per_language) < 1 or ridge <= 0:
        raise ValueError("all settings must be positive")
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"), "text")
    counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct("draw"))
    text_counts = dict(counts_df.limit(landmarks + 1).collect())
    if len(text_counts) > landmarks:
        raise DataError(f"there are more languages than the {landmarks} landmarks")
    languages = tuple(sorted(text_counts))
    if not languages:
        return LanguageModel(
            (), max_gram, np.empty(0, np.int64), np.empty((0, 0), np.float32)
        )

    sample = _sample_per_language(
        labelled, text_counts, max_texts_per_language, max_gram
    )
    sample_sizes = dict(sample.groupBy("lang").count().collect())
    landmark_rows = (
        sample.orderBy("rank", "lang").limit(landmarks).select("grams").collect()
    )
    landmark_bits = np.array(
        [np.frombuffer(row.grams, np.uint8) for row in landmark_rows]
    )
    slots = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(landmark_bits)))
    broadcast_landmarks = docs.sparkSession.sparkContext.broadcast(landmark_bits)

    def compute_normal_equation_sums(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by([("lang", "ascending"), ("rank", "ascending")])
        labels = partition["lang"].to_pylist()
        text_bits = np.array(
            [np.frombuffer(row.as_buffer(), np.uint8) for row in partition["grams"]]
        )
        kernel = _compute_kernel(text_bits, broadcast_landmarks.value, slots)
        targets = np.where(
            np.array(labels, object)[:, None] == np.array(languages, object), 1, -1
        )
        weighted = kernel.T / [sample_sizes[label] * len(languages) for label in labels]
        sums = weighted @ np.hstack([kernel, targets])
        return pa.table({"part": partition["part"][:1], "sums": [sums.tobytes()]})

    n_partitions = math.ceil(sum(sample_sizes.values()) / TEXTS_PER_TASK)
    partial_sums = (
        sample.withColumn("part", F.col("rank") % n_partitions)
        .repartitionById(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(compute_normal_equation_sums, "part int, sums binary")
    )
    sums = sum(
        np.frombuffer(row.sums).reshape(len(landmark_bits), -1)
        for row in sorted(partial_sums.collect())
    )
    gram_matrix, moments = np.hsplit(sums, [len(landmark_bits)])
    dual_coefs = np.linalg.lstsq(
        gram_matrix + ridge * _compute_kernel(landmark_bits, landmark_bits, slots),
        moments,
        rcond=None,
    )[0]
    scaled_coefs = dual_coefs / _compute_norms(landmark_bits)[:, None]
    weights = np.vstack(
        [
            _unpack_columns(landmark_bits, chunk).T @ scaled_coefs
            for chunk in _chunk_indexes(slots, landmark_bits)
        ]
    )
    return LanguageModel(languages, max_gram, slots, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its text alone.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the highest decision value rescaled from -1..1
    and clipped to 0..1. Ties go to the first language in ``model.languages``. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model has no languages. Duplicate
    rows are preserved, and empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )
    labels = np.array([*model.languages, "und"], object)
    max_gram = model.max_gram

    def predict_batch(texts: pa.BinaryArray) -> list[np.ndarray]:
        slots, weights = broadcast_model.value
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        rows_with_letters = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in decoded]
        )
        for rows in _chunk_indexes(rows_with_letters, slots) if len(slots) else ():
            presence = np.empty((len(rows), len(slots)), np.float32)
            n_grams = np.empty(len(rows))
            for i, row in enumerate(rows):
                vector = _build_presence_vector(decoded[row], max_gram)
                presence[i], n_grams[i] = vector.take(slots), np.count_nonzero(vector)
            decision_values = presence @ weights / np.sqrt(n_grams)[:, None]
            predictions[rows] = decision_values.argmax(axis=1)
            scores[rows] = np.clip((decision_values.max(axis=1) + 1) / 2, 0, 1)
        return [labels[predictions], scores]

    return map_texts(
        docs.select("doc_id", "text"), predict_batch, "lang_pred string, score double"
    )


def _sample_per_language(
    labelled: DataFrame, text_counts: dict[str, int], limit: int, max_gram: int
) -> DataFrame:
    """Sample the lowest-hash texts per language as ``lang``, ``rank`` and bit-packed ``grams``."""
    # Downsample first, with a generous margin, to bound the number of texts to rank.
    fractions = [
        (F.lit(lang), F.lit((1.5 * limit + 30) / n)) for lang, n in text_counts.items()
    ]
    fraction = F.create_map(*(part for pair in fractions for part in pair))[
        F.col("lang")
    ]
    downsampled = labelled.filter(F.col("draw") / 2.0**63 <= fraction).distinct()

    def featurize_batch(texts: pa.BinaryArray) -> list[list[bytes]]:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return [
            [
                np.packbits(_build_presence_vector(text, max_gram)).tobytes()
                for text in decoded
            ]
        ]

    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("rank")
    ranked = downsampled.select("lang", rank, "text").filter(F.col("rank") <= limit)
    expected_rows = sum(min(n, limit) for n in text_counts.values())
    repartitioned = ranked.repartition(math.ceil(expected_rows / TEXTS_PER_TASK))
    return materialize(map_texts(repartitioned, featurize_batch, "grams binary"))


def _build_presence_vector(text: str, max_gram: int) -> np.ndarray:
    """Hash the n-grams of the lowercased, space-padded text into a boolean feature vector."""
    padded = f" {text.lower()} "
    vector = np.zeros(2**FEATURE_HASH_BITS, bool)
    for start in range(0, len(padded), CHARACTERS_PER_CHUNK):
        chunk = padded[start : start + CHARACTERS_PER_CHUNK + max_gram - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(max_gram):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            vector[(hashes >> 32 - FEATURE_HASH_BITS).astype(np.intp)] = True
    return vector


def _chunk_indexes(indexes: np.ndarray, other_axis: Sequence) -> Iterator[np.ndarray]:
    """Split ``indexes`` so that each chunk-by-``other_axis`` matrix fits ``MAX_MATRIX_CELLS``."""
    chunk_size = max(1, MAX_MATRIX_CELLS // len(other_axis))
    return (
        indexes[start : start + chunk_size]
        for start in range(0, len(indexes), chunk_size)
    )


def _unpack_columns(packed: np.ndarray, slots: np.ndarray) -> np.ndarray:
    masks = (0x80 >> (slots & 7)).astype(np.uint8)
    return (packed[:, slots >> 3] & masks != 0).astype(np.float32)


def _compute_norms(packed: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bitwise_count(packed).sum(axis=1))


def _compute_kernel(
    text_bits: np.ndarray, landmark_bits: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Compute the kernel matrix between bit-packed presence vectors.

    Only ``slots``, the features present in the landmarks, can contribute to the dot products.
    """
    dot_products = np.zeros((len(text_bits), len(landmark_bits)))
    for chunk in _chunk_indexes(slots, max(text_bits, landmark_bits, key=len)):
        dot_products += (
            _unpack_columns(text_bits, chunk) @ _unpack_columns(landmark_bits, chunk).T
        )
    return dot_products / np.outer(
        _compute_norms(text_bits), _compute_norms(landmark_bits)
    )
