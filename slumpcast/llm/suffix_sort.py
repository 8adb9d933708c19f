"""Suffix sampling and sorting over a byte array, within a single task."""

from __future__ import annotations

import numpy as np

LEADING_BYTES = 32

_WINDOWS_PER_CHUNK = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Strings are compared seven bytes at a time. The eighth byte of each sort key holds the string's
# remaining length, capped at eight, so that a prefix sorts before any longer string it matches.
_LETTER_BYTES = 7
_LETTER_MASKS = np.array(
    [2**64 - 256 ** (8 - min(n, _LETTER_BYTES)) for n in range(9)], np.uint64
)


def group_windows_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the ``length``-byte windows of concatenated texts into runs that share an anchor.

    A window's *anchor* is its minimizer: the position whose ``LEADING_BYTES`` have the lowest
    hash. It depends only on the window's content, so equal windows have their anchors at the same
    relative offset. For each run of consecutive windows with the same anchor, returns the start
    position, the window count, and the anchor's offset from the start of the run.
    """
    n_windows = len(data) - length + 1
    if n_windows <= 0:
        return (np.empty(0, np.int64),) * 3
    changes, anchors = [], []
    for start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        minimizers = _find_minimizers(
            data[start : start + _WINDOWS_PER_CHUNK + length - 1], length
        )
        change_idx = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        changes.append(start + change_idx)
        anchors.append(
            start + (minimizers[change_idx] & _POSITION_MASK).astype(np.int64)
        )
    anchors, first_idx = np.unique(np.concatenate(anchors), return_index=True)
    changes = np.concatenate(changes)[first_idx]

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    splits = np.unique(np.concatenate([changes, offsets, window_ends]))
    within_text = (
        splits[:-1] < window_ends[np.searchsorted(offsets, splits[:-1], "right") - 1]
    )
    starts = splits[:-1][within_text]
    window_counts = np.diff(splits)[within_text]
    return (
        starts,
        window_counts,
        anchors[np.searchsorted(changes, starts, "right") - 1] - starts,
    )


def _find_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash (high bits) packed with its first position (low bits)."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _HASH_MULTIPLIER
    for width in (8, 16):
        hashes = ((hashes[:-width] >> 17) + hashes[width:]) * _HASH_MULTIPLIER
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    n_candidates = length - LEADING_BYTES + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return minimizers


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort substrings of ``data``; return the sort order and longest common prefix (LCP) array.

    Each partition is split three ways around a pivot, using the sort key at its current depth.
    Only strings equal to the pivot advance to the next key (Bentley and Sedgewick, 1997). Each
    step is vectorized across all unsorted partitions. LCPs are relative to the preceding string.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def get_sort_keys(indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        n_bytes = np.minimum(lengths[indices] - depths, 8)
        return words[starts[indices] + depths] & _LETTER_MASKS[
            n_bytes
        ] | n_bytes.astype(np.uint64)

    count = len(starts)
    order = np.arange(count)
    depth = np.zeros(count, np.int64)
    lcp = np.zeros(count, np.int64)
    is_boundary = np.zeros(count + 1, bool)
    is_boundary[[0, count]] = True
    rng = np.random.default_rng(0)
    active = np.arange(count)
    while len(active):
        keys = get_sort_keys(order[active], depth[active])
        partition_starts = np.flatnonzero(is_boundary[active])
        sizes = np.diff(partition_starts, append=len(active))
        pivot = np.repeat(keys[partition_starts + rng.integers(sizes)], sizes)
        buckets = (
            np.repeat(3 * partition_starts, sizes) + (keys >= pivot) + (keys > pivot)
        )
        sort_idx = np.argsort(buckets, kind="stable")
        order[active], keys, buckets = (
            order[active[sort_idx]],
            keys[sort_idx],
            buckets[sort_idx],
        )

        splits = active[(np.diff(buckets, prepend=-1) > 0) & ~is_boundary[active]]
        is_boundary[splits], lcp[splits] = True, depth[splits]
        equals_pivot = keys == pivot
        has_more = keys & 0xFF == 8
        depth[active[equals_pivot & has_more]] += _LETTER_BYTES
        is_singleton = is_boundary[active] & is_boundary[active + 1]
        active = active[~(is_singleton | equals_pivot & ~has_more)]

    # Adjacent strings match up to the last key compared, and may share leading bytes of that key.
    key_depth = np.where(is_boundary[1:count], lcp[1:], depth[1:])
    prev = get_sort_keys(order[:-1], key_depth)
    curr = get_sort_keys(order[1:], key_depth)
    n_equal = ((prev ^ curr)[:, None] & _LETTER_MASKS[1:8] == 0).sum(axis=1)
    lcp[1:] = key_depth + np.minimum(
        n_equal, np.minimum(prev & 0xFF, curr & 0xFF).astype(np.int64)
    )
    return order, lcp


def find_duplicate_windows(
    data: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    anchor_offsets: np.ndarray,
    length: int,
    is_required: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find duplicate windows in the runs produced by :func:`group_windows_by_anchor`.

    Two windows that start ``d`` bytes before their anchors are equal if and only if the suffixes
    at the anchors share ``length - d`` bytes and the reversed prefixes share ``d``. After sorting,
    each condition holds over contiguous ranges.

    Returns the indices of runs that are flagged in ``is_required`` or may contain duplicates, and
    two boolean matrices with one row per returned run and one column per window: whether the
    window has a duplicate, and whether it is the first in its group of equal windows.
    """
    anchors = starts + anchor_offsets
    order, lcp = multikey_quicksort(
        data, anchors, window_counts + length - 1 - anchor_offsets
    )
    max_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
    candidates = np.flatnonzero(
        (max_lcp >= length - anchor_offsets[order]) | is_required[order]
    )
    runs = order[candidates]
    is_duplicate = np.zeros((len(runs), window_counts.max()), bool)
    is_first = np.zeros_like(is_duplicate)
    if len(runs) == 0:
        return runs, is_duplicate, is_first

    lcp = np.minimum.reduceat(
        lcp[: candidates[-1] + 1], np.append(0, candidates[:-1] + 1)
    )
    anchor_offsets = anchor_offsets[runs]
    window_counts = window_counts[runs]
    rev_order, rev_lcp = multikey_quicksort(
        data[::-1], len(data) - anchors[runs], anchor_offsets
    )
    rev_rank = np.argsort(rev_order)
    for distance in range(anchor_offsets.max() + 1):
        window_idx = anchor_offsets - distance
        rows = np.flatnonzero((window_idx >= 0) & (window_idx < window_counts))
        suffix_group = np.cumsum(lcp < length - distance)[rows]
        prefix_group = np.cumsum(rev_lcp < distance)[rev_rank[rows]]
        _, first_idx, group_ids, group_sizes = np.unique_all(
            suffix_group << 32 | prefix_group
        )
        is_duplicate[rows, window_idx[rows]] = group_sizes[group_ids] > 1
        is_first[rows[first_idx], window_idx[rows[first_idx]]] = True
    return runs, is_duplicate, is_first
