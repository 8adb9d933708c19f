"""Token counting with a unigram model, segmenting each shared prefix only once.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
the distinct pre-tokens of a block of texts into a trie, computes the forward score once per node,
and reads each pre-token's count from its terminal node. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from slumpcast.llm.batches import to_byte_buffer, dictionary_encode_segments, map_texts

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_PRE_TOKEN_BYTES = 1024
# Byte fallback: an out-of-vocabulary byte is one token, scored this far below the rarest piece.
FALLBACK_PENALTY = 10.0
# Scores are summed as fixed-point integers (millionths) so that ties are exact.
SCORE_SCALE = 10**6


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Load a SentencePiece model's regular pieces and log probabilities, decoding space markers.

    Unigram scores are already log probabilities. BPE scores are only integer ranks, so their
    probabilities are estimated using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    ids.sort(key=model.get_score, reverse=True)
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        total = math.fsum(1 / rank for rank in ranks)
        scores = [-math.log(rank * total) for rank in ranks]
    return {
        model.id_to_piece(i).replace(SPACE_MARK, " "): s for i, s in zip(ids, scores)
    }


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_pre_tokens``, ``n_tokens`` and ``log_prob`` per document.

    ``vocabulary`` maps pieces to log probabilities. Each text is prefixed with a space and split
    into pre-tokens before each run of spaces, around each line feed, and at the first character
    after every ``MAX_PRE_TOKEN_BYTES`` of an unsplit segment. Each pre-token gets its most likely
    segmentation, with ties broken by fewest tokens. Null and empty texts yield zero for every
    metric. Duplicate rows are preserved, and empty input returns no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        vars(_VocabularyAutomaton.of(vocabulary))
    )

    def count_batch(texts: pa.BinaryArray) -> list[np.ndarray]:
        sizes = pc.binary_length(texts)
        prefixed = pc.if_else(
            pc.equal(sizes, 0), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
        )
        data, offsets = to_byte_buffer(prefixed)
        pre_tokens, indices, offsets = dictionary_encode_segments(
            data, offsets, _find_pre_token_starts(data, offsets)
        )
        counts, scores = _segment(pre_tokens, _VocabularyAutomaton(**model.value))

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values[indices]))[offsets])

        return [
            sizes,
            np.diff(offsets),
            sum_per_text(counts),
            sum_per_text(scores) / SCORE_SCALE,
        ]

    output_schema = "n_bytes long, n_pre_tokens long, n_tokens long, log_prob double"
    return map_texts(docs.select("doc_id", "text"), count_batch, output_schema)


@dataclass(frozen=True)
class _VocabularyAutomaton:
    """Byte-level automaton for a vocabulary, where ``edges[i]`` transitions to state ``i + 1``."""

    edges: np.ndarray
    is_piece: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, vocabulary: Mapping[str, float]) -> _VocabularyAutomaton:
        fallback = min(vocabulary.values(), default=0.0) - FALLBACK_PENALTY
        scores = {bytes([byte]): fallback for byte in range(256)}
        scores |= {piece.encode(): score for piece, score in vocabulary.items()}
        prefixes = {piece[: size + 1] for piece in scores for size in range(len(piece))}
        # Ordering prefixes by length, then by value, keeps the edge array sorted.
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        state_ids = {prefix: i for i, prefix in enumerate([b"", *ordered])}
        return cls(
            np.array([state_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in ordered]),
            np.array([prefix in scores for prefix in ordered]),
            np.array(
                [round(scores.get(prefix, 0) * SCORE_SCALE) for prefix in ordered]
            ),
        )


def _find_pre_token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_start = is_newline.copy()
    is_start[1:] |= is_newline[:-1] | is_space[1:] & ~is_space[:-1]
    is_start[offsets[offsets < len(data)]] = True
    splits = np.append(np.flatnonzero(is_start), len(data))
    for segment in np.flatnonzero(np.diff(splits) > MAX_PRE_TOKEN_BYTES):
        start, end = splits[segment], splits[segment + 1]
        char_pos = np.flatnonzero(data[start:end] & 0xC0 != 0x80)
        is_start[
            start + char_pos[np.diff(char_pos // MAX_PRE_TOKEN_BYTES, prepend=0) > 0]
        ] = True
    return is_start


def _segment(
    pre_tokens: pa.BinaryArray, vocab: _VocabularyAutomaton
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pre-token's token count and Viterbi score, building a trie level by level.

    Each node tracks its *partial matches*: the suffixes of its path that are prefixes of a piece.
    A match holds the automaton state, plus the forward score and token count where it started.
    """
    data, offsets = to_byte_buffer(pre_tokens)
    lengths = np.diff(offsets)
    terminal_counts, terminal_scores = np.zeros((2, len(lengths)), np.int64)
    active = np.arange(len(lengths))
    node_idx = np.zeros(len(lengths), np.int64)
    match_offsets = np.array([0, 1])
    state, score, count = np.zeros((3, 1), np.int64)
    for depth in range(lengths.max(initial=0)):
        edges = node_idx << 8 | data[offsets[active] + depth]
        nodes, node_idx = np.unique(edges, return_inverse=True)
        node_range = np.arange(len(nodes))

        # Each node inherits the parent's matches that can be extended by its byte.
        parent_start = match_offsets[nodes >> 8]
        n_matches = np.diff(match_offsets)[nodes >> 8]
        owner = np.repeat(node_range, n_matches)
        match = (
            np.arange(len(owner))
            + (parent_start + n_matches - np.cumsum(n_matches))[owner]
        )
        edge_keys = state[match] << 8 | nodes[owner] & 0xFF
        edge = np.minimum(np.searchsorted(vocab.edges, edge_keys), len(vocab.edges) - 1)
        valid_idx = np.flatnonzero(vocab.edges[edge] == edge_keys)
        owner = owner[valid_idx]
        match = match[valid_idx]
        edge = edge[valid_idx]
        score, count = score[match], count[match]

        # Every single byte is a piece, so each node has at least one complete match.
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        totals = np.where(
            vocab.is_piece[edge], score + vocab.scores[edge], np.iinfo("i8").min
        )
        best_score = np.maximum.reduceat(totals, starts)
        best_count = (
            np.minimum.reduceat(
                np.where(totals == best_score[owner], count, depth), starts
            )
            + 1
        )

        is_terminal = lengths[active] == depth + 1
        terminal_counts[active[is_terminal]] = best_count[node_idx[is_terminal]]
        terminal_scores[active[is_terminal]] = best_score[node_idx[is_terminal]]
        active = active[~is_terminal]
        node_idx = node_idx[~is_terminal]

        state = np.insert(edge + 1, starts, 0)
        score = np.insert(score, starts, best_score)
        count = np.insert(count, starts, best_count)
        match_offsets = np.append(starts + node_range, len(state))
    return terminal_counts, terminal_scores
