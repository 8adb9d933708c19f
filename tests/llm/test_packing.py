import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from slumpcast.llm import packing, queries
from slumpcast.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from slumpcast.llm.token_ids import tokenize
from tests.llm.corpora import documents, generate_text, read_rows, tokenizer_file
from tests.support import create_df, collect_sorted

BYTE_BPE = queries.PACKING_TOKENIZER


def encode_texts(texts, tokenizer_name=BYTE_BPE):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_pieces(rows):
    chunk_counts = Counter()
    for (doc_id, _), ids in zip(rows, encode_texts([text for _, text in rows])):
        ids = np.array([*ids, 2], "<u4")
        ends = sorted(range(len(ids), 0, -1024))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunk_counts[
                doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    return chunk_counts


def validate_sequences(rows, capacity=SequenceCapacity()):
    """Assert that each sequence is contiguous and within capacity, and return its chunk lengths."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    for lengths in sequences.values():
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(used <= limit for used, limit in zip(usage, capacity.limits))
    return list(sequences.values())


def test_packed_chunks_match_tokenizer_and_packing_is_near_optimal(spark, any_corpus):
    packed_rows = queries.packed_pieces(spark, any_corpus).collect()
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(rows)
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 1024)
    assert len(validate_sequences(packed_rows)) <= math.ceil(1.01 * min_sequences)


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_arbitrary_text(spark, name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r  ",
        "'s",
        "'ll",
        "a",
        "Z",
        "the",
        "7",
        ".",
        "<",
        "<|endoftext|>",
        "\x85",
    ]
    fragments += ["\xa0", "\xe9", "’", " ", "　", "漢", "￿", "\U0001f600", "\0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    characters = map(chr, [*range(0x600), *range(0x2000, 0x2070)])
    texts += [f"a{c}a {c}{c}1{c}. {c} \n{c}\n" for c in characters] + [None]
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    texts += [tokenizer.decode(rng.choices(range(50_000), k=100)) for _ in range(500)]
    actual = collect_sorted(tokenize(documents(spark, texts), tokenizer_file(name)))
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in actual] == encode_texts(
        texts, name
    )


@pytest.mark.parametrize(
    ("capacity", "bins"),
    [
        (SequenceCapacity(12), [0, 1, 1, 1]),
        (SequenceCapacity(12, weights=(0, 0, 1)), [0, 1, 1, 0]),
        (SequenceCapacity(12, documents=2), [0, 1, 1, 0]),
        (SequenceCapacity(20, attention=64), [0, 1, 1, 1]),
        (SequenceCapacity(20), [0, 0, 0, 0]),
    ],
)
def test_each_limit_and_weight_affects_bin_assignment(capacity, bins):
    assert pack_best_fit(np.array([8, 5, 5, 2]), capacity)[0].tolist() == bins


def test_packing_respects_limits_with_many_groups_and_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    capacity = SequenceCapacity(tokens=100, documents=4, attention=3000)
    rng = random.Random(0)
    rows = [(rng.randint(1, 54), "x", n) for n in range(400)] + [(3, "y", None)] * 200
    unpackable_rows = [(None, "z", 0), (0, "z", 0), (55, "z", 0), (100, "z", 0)]
    chunks_df = create_df(
        spark, "length int, offset string, serial int", rows + unpackable_rows
    )
    packed_rows = pack_chunks(chunks_df, capacity).collect()
    assigned_rows = [row for row in packed_rows if row.sequence_id is not None]
    assert Counter((row.length, row.serial) for row in assigned_rows) == Counter(
        r[::2] for r in rows
    )
    assert len(packed_rows) == len(rows + unpackable_rows)
    validate_sequences(assigned_rows, capacity)


def test_assembled_sequences_keep_every_document_intact(spark):
    texts = [generate_text(n, n % 9) for n in range(40)]
    capacity = SequenceCapacity(tokens=64)
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), tokenizer_file(BYTE_BPE), 50256, capacity
    )
    tokens_by_doc = {}
    for sequence in assemble_sequences(pack_chunks(chunks_df, capacity)).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        tokens_by_doc |= {
            doc_id: chunk.tolist() for doc_id, chunk in zip(sequence.doc_ids, chunks)
        }
    assert tokens_by_doc == {
        n: [*ids, 50256] for n, ids in enumerate(encode_texts(texts))
    }
