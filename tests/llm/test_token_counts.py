import math
import re
from functools import cache

import pytest
from tokenizers.models import Unigram

from slumpcast.llm import batches, queries, token_counts
from slumpcast.llm.token_counts import count_tokens, read_vocabulary
from tests.llm.corpora import (
    row_counts,
    documents,
    generate_text,
    read_rows,
    tokenizer_file,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE))


def pre_tokenize(text):
    for segment in re.findall(r"\n| *[^ \n]+| +", f" {text}" if text else ""):
        parts, byte_offset = {}, 0
        for character in segment:
            parts.setdefault(
                byte_offset // token_counts.MAX_PRE_TOKEN_BYTES, []
            ).append(character)
            byte_offset += len(character.encode())
        yield from ("".join(part).encode() for part in parts.values())


def make_reference_counter(vocabulary):
    """Build a reference token counter that runs Viterbi on each pre-token independently."""
    scores = {bytes([byte]): min(vocabulary.values()) - 10 for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in vocabulary.items()}
    max_piece_len = max(map(len, scores))

    @cache
    def run_viterbi(word):
        best = [(0, 0)]
        for end in range(1, len(word) + 1):
            starts = [
                i
                for i in range(max(0, end - max_piece_len), end)
                if word[i:end] in scores
            ]
            costs = ((best[i][0] - round(scores[word[i:end]] * 1e6), i) for i in starts)
            best.append(min((cost, best[i][1] + 1) for cost, i in costs))
        return best[-1]

    def count(text):
        best_paths = [run_viterbi(word) for word in pre_tokenize(text)]
        total_cost = sum(cost for cost, _ in best_paths)
        n_tokens = sum(n for _, n in best_paths)
        return len((text or "").encode()), len(best_paths), n_tokens, -total_cost / 1e6

    return count


def test_token_counts_match_viterbi_on_each_pre_token(spark, any_corpus, vocabulary):
    count = make_reference_counter(vocabulary)
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    actual = row_counts(queries.token_counts(spark, any_corpus))
    assert actual == type(actual)((doc_id, *count(text)) for doc_id, text in rows)


def test_token_counts_match_unigram_tokenizer_on_full_texts(
    spark, monkeypatch, vocabulary
):
    monkeypatch.setattr(batches, "BLOCK_BYTES", 500)
    model = Unigram([("<unk>", -99.0), *vocabulary.items()], unk_id=0)
    texts = [
        generate_text(n, 40) + "  The quick   brown fox, again. " for n in range(40)
    ]
    counts = collect_sorted(
        count_tokens(documents(spark, texts), vocabulary), "doc_id", "n_tokens"
    )
    assert [n for _, n in counts] == [len(model.tokenize(f" {text}")) for text in texts]


def test_segmentation_prefers_highest_likelihood_then_fewest_tokens(spark):
    vocabulary = {" ": -1.0, "a": -1.0, "b": -1.0, "aa": -2.0, "bb": -2.5}
    counts_df = count_tokens(documents(spark, ["aa", "bb", "\xe9"]), vocabulary)
    expected = [(0, 2, -3.0), (1, 3, -3.0), (2, 3, -26.0)]
    assert collect_sorted(counts_df, "doc_id", "n_tokens", "log_prob") == expected


def test_ranked_piece_probabilities_sum_to_one(vocabulary):
    assert math.fsum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    assert vocabulary[" the"] > vocabulary[" Device"] and "<s>" not in vocabulary
