import random
from collections import Counter
from itertools import combinations

import pytest

from slumpcast.llm import components, queries, simhash
from slumpcast.llm.components import find_connected_components
from slumpcast.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import row_counts, generate_text, read_rows
from tests.support import create_df, collect_sorted


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def assert_links_match_brute_force(spark, fingerprints, max_distance):
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = collect_sorted(find_near_duplicate_edges(fingerprints_df, max_distance))
    undirected_edges = {*edges, *(edge[::-1] for edge in edges)}
    actual = brute_force.connected_components(
        fingerprints, lambda *pair: pair in undirected_edges
    )
    assert actual == brute_force.connected_components(
        fingerprints, brute_force.within_hamming_distance(max_distance)
    )
    return edges


def test_near_duplicates_match_brute_force(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    roots = brute_force.connected_components(
        [value for _, value in fingerprints], brute_force.within_hamming_distance(4)
    )
    min_id_by_root = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_id_by_root.setdefault(roots[value], doc_id)
    expected = Counter(
        (i, f"{value:016x}", min_id_by_root.get(roots[value]))
        for i, value in fingerprints
    )
    assert row_counts(queries.near_duplicates(spark, any_corpus)) == expected


@pytest.mark.parametrize("size", [1, 2, 4, 9])
@pytest.mark.parametrize("n_words", [0, 1, 3, 4, 5, 200])
def test_chunked_fingerprint_matches_brute_force(monkeypatch, size, n_words):
    monkeypatch.setattr(simhash, "BYTES_AT_ONCE", 7)
    text = generate_text(size, n_words).replace(" ", " \n" * 5, 2)
    assert simhash._compute_simhash(text.encode(), size) == to_signed_int64(
        brute_force.simhash(text, size)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 4, 6])
def test_anchors_find_exactly_the_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = []
    for n in range(320):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), max(0, max_distance + 1 - n % 3))
        )
        fingerprints += [value := rng.getrandbits(64), value ^ flip_mask]
    assert_links_match_brute_force(spark, fingerprints, max_distance)


def test_skewed_anchors_are_tiled_without_losing_edges(
    spark, monkeypatch, session_setting
):
    monkeypatch.setattr(simhash, "CROWD_SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(simhash, "TILE_RESIDENTS", 40)
    monkeypatch.setattr(simhash, "TILE_VISITORS", 150)
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "33")
    # All fingerprints share their low 32 bits; each pair's high bits differ too much to match on.
    rng = random.Random(1)
    high_halves = [rng.getrandbits(32) for _ in range(200)]
    fingerprints = [
        (half ^ mask) << 32 | 12345 for half in high_halves for mask in (0, 0b1111)
    ]
    assert_links_match_brute_force(spark, fingerprints, 4)


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [1 << a | 1 << b for a, b in combinations(range(0, 64, 2), 2)]
    edges = assert_links_match_brute_force(spark, fingerprints, 4)
    assert len(edges) <= 8 * len(fingerprints)


def test_connected_components_of_long_paths_and_large_stars(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 8)
    path = random.Random(0).sample(range(100, 140), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(node, -5) for node in range(60)] + [(-5, -9), (-5, -9)]
    components_df = find_connected_components(
        create_df(spark, components.EDGE_SCHEMA, edges)
    )
    expected = dict.fromkeys([-9, -5, *range(60)], -9) | dict.fromkeys(path, 100)
    assert collect_sorted(components_df) == sorted(expected.items())


def test_keeps_exactly_one_row_per_duplicate_cluster(spark):
    article = generate_text("article", 900)
    note = generate_text("note", 50)
    null_id_text = generate_text("nameless", 50)
    expected = [
        (None, null_id_text, "a"),
        (2, article, "b"),
        (4, note, "c"),
        (7, None, "d"),
    ]
    duplicates = [
        (None, article, "e"),
        (3, article + " more", "f"),
        (8, "", "g"),
        (4, note, "h"),
    ]
    docs_df = create_df(
        spark,
        "doc_id long, text string, place string",
        duplicates + expected + expected,
    )
    assert collect_sorted(drop_near_duplicates(docs_df)) == expected
    assert drop_near_duplicates(docs_df.drop("place")).count() == len(expected)
