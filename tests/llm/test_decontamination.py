import random

import pytest

from slumpcast.llm import decontamination, queries, queries_sql
from slumpcast.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.brute_force import alphanumeric_words
from tests.llm.corpora import documents, generate_text, run_sql
from tests.support import assert_same_table, create_df, collect_sorted


def items(spark, texts):
    return create_df(spark, "item_id long, text string", list(enumerate(texts)))


def overlap(text, item_texts, window):
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(alphanumeric_words, item_texts)):
        width = min(window, len(item))
        windows = [
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if width
        ]
        for start in range(len(words)):
            if words[start : start + width] in windows:
                matched_positions |= set(range(start, start + width))
                matched_item_ids.add(item_id)
    return sorted(matched_positions), sorted(matched_item_ids)


def test_benchmark_overlap_matches_sql(spark, any_corpus):
    expected = run_sql(any_corpus, queries_sql.BENCHMARK_OVERLAP)
    assert_same_table(queries.benchmark_overlap(spark, any_corpus).toArrow(), expected)


@pytest.mark.parametrize(("window", "gram"), [(10, 7), (8, 2), (16, 3)])
def test_finds_all_windows_despite_hash_ties_and_block_boundaries(
    spark, monkeypatch, at_any_size, window, gram
):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 32)
    rng = random.Random(window)

    def random_text(n_words):
        return " ".join(rng.choices(["a", "A", "b"], k=n_words))

    texts = [random_text(rng.randint(0, 90)) for _ in range(60)]
    item_texts = [
        random_text(n_words) for n_words in (0, 6, window - 1, window, window + 1, 45)
    ]
    texts += [
        f"{random_text(n)} {item_texts[-1][n:]} {item_texts[n % 5]}"
        for n in range(0, 70, 3)
    ]
    contamination_df = find_contamination(
        documents(spark, texts), items(spark, item_texts), window, gram
    )
    actual = [
        ([position for span in row.spans for position in range(*span)], row.item_ids)
        for row in sorted(contamination_df.collect())
    ]
    assert actual == [overlap(text, item_texts, window) for text in texts]


def test_drops_only_documents_matching_a_full_window(spark):
    words = generate_text("item", 30).split()
    rows = [
        (None, None, "a"),
        (1, "x " + " ".join(words[5:14]) + " y", "nine words"),
        (1, "x " + " ".join(words[5:15]) + " y", "ten words"),
    ]
    docs_df = create_df(spark, "doc_id long, text string, item_id string", rows + rows)
    clean_df = drop_contaminated(docs_df, items(spark, [" ".join(words)]))
    assert collect_sorted(clean_df) == [rows[0], rows[0], rows[1], rows[1]]
