"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter

import xxhash


def alphanumeric_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def remove_duplicate_spans(texts, length):
    """Return the removed duplicate spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]

    def hash_windows(data):
        return [hash(data[i : i + length]) for i in range(len(data) - length + 1)]

    hashes_per_text = [hash_windows(data) for data in encoded]
    hash_counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    results = []
    for data, hashes in zip(encoded, hashes_per_text):
        mask = bytearray(len(data))
        for i, window_hash in enumerate(hashes):
            if hash_counts[window_hash] > 1:
                mask[i : i + length] = b"\1" * length
        remaining = b"".join(
            data[gap.start() : gap.end()] for gap in re.finditer(b"\0+", mask)
        )
        results.append(([run.span() for run in re.finditer(b"\1+", mask)], remaining))
    return results


def simhash(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    ]
    return int("".join(bits) or "0", 2)


def connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(set(nodes)):
        frontier = [] if root in roots else [root]
        roots.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbors = {
                other for other in nodes if other not in roots and has_edge(node, other)
            }
            roots |= dict.fromkeys(neighbors, root)
            frontier += neighbors
    return roots


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
