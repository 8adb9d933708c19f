"""Encode texts as token ids using a ``tokenizers`` file.

Byte-level BPE never merges across a word boundary, so each distinct word in a block of texts is
encoded once. Ordinary words take a fast path through tiktoken with the file's vocabulary, which
produces the same ids several times faster. All other words, and all other tokenizer types, fall
back to ``tokenizers``.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from slumpcast.llm.batches import (
    to_byte_buffer,
    dictionary_encode_segments,
    map_texts,
    from_byte_buffer,
)

ID_BYTES = 4

# Split pattern used by the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Fast-path words must be short, contain no special token, and use only characters whose classes
# are stable across Unicode versions.
_ORDINARY_CHARACTERS = r"^[\x00-\x3B\x3D-\x{04FF}\x{2010}-\x{2027}]*$"
_MAX_ORDINARY_BYTES = 256
_SEPARATOR = chr(0xFFFF)


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per document, with token ids packed as little-endian uint32.

    No special tokens are added, but those already in a text are recognised. The tokenizer file is
    read on the driver. A null text yields no ids, and malformed UTF-8 is decoded as U+FFFD.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sc = docs.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(tokenizer)
    tiktoken_bc = sc.broadcast(_to_tiktoken_encoding(tokenizer))

    def encode_fallback(texts: pa.BinaryArray) -> pa.BinaryArray:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        encoded = (
            tokenizer_bc.value.encode(text, add_special_tokens=False)
            for text in decoded
        )
        return pa.array(
            [np.array(enc.ids, "<u4").tobytes() for enc in encoded], pa.binary()
        )

    def encode_batch(texts: pa.BinaryArray) -> list[pa.BinaryArray]:
        if tiktoken_bc.value is None:
            return [encode_fallback(texts)]
        data, offsets = to_byte_buffer(texts)
        words, indices, offsets = dictionary_encode_segments(
            data, offsets, _find_word_starts(data)
        )
        use_fast = pc.and_(
            pc.less_equal(pc.binary_length(words), _MAX_ORDINARY_BYTES),
            pc.match_substring_regex(words.view(pa.string()), _ORDINARY_CHARACTERS),
        ).to_numpy(zero_copy_only=False)
        fallback_ids = encode_fallback(words.filter(~use_fast))
        encoded = pa.concat_arrays(
            [fallback_ids, _encode_words(words.filter(use_fast), tiktoken_bc.value)]
        )
        positions = (
            np.where(
                use_fast, len(fallback_ids) + np.cumsum(use_fast), np.cumsum(~use_fast)
            )
            - 1
        )
        ids, word_offsets = to_byte_buffer(encoded.take(positions[indices]))
        return [from_byte_buffer(ids, word_offsets[offsets])]

    return map_texts(docs.select("doc_id", "text"), encode_batch, "ids binary")


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to tiktoken; otherwise return None."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported)
        or config["normalizer"] is not None
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(
            added["lstrip"]
            or added["rstrip"]
            or not re.fullmatch(r"<\S*", added["content"])
            for added in config["added_tokens"]
        )
    ):
        return None
    # The file stores printable bytes unchanged and maps the rest to code points from U+0100 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_map = {chr(byte): byte for byte in printable}
    byte_map |= {
        chr(0x100 + n): b for n, b in enumerate(sorted({*range(256)} - {*printable}))
    }
    vocabulary = model["vocab"]
    merged = [left + right for left, right in model["merges"]]
    in_merge_order = all(vocabulary[a] < vocabulary[b] for a, b in pairwise(merged))
    if not (in_merge_order and byte_map.keys() <= vocabulary.keys()):
        return None
    ranks = {
        bytes(map(byte_map.get, token)): vocabulary[token]
        for token in [*byte_map, *merged]
    }
    special = {_SEPARATOR: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of pre-tokenizer boundaries where both sides can be encoded independently."""
    is_space = data == ord(" ")
    is_visible = (data > ord(" ")) & (data < 0x7F)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_start = np.zeros(len(data), bool)
    is_start[1:] = (is_space | (data == ord("\n")))[1:] & is_visible[:-1]
    is_start[:-1] |= is_space[:-1] & is_letter[1:]
    return is_start


def _encode_words(words: pa.BinaryArray, encoding: tiktoken.Encoding) -> pa.BinaryArray:
    """Encode all words in one call, appending a separator token to each to prevent merges."""
    delimited, _ = to_byte_buffer(
        pc.binary_join_element_wise(words, b"", _SEPARATOR.encode())
    )
    ids = encoding.encode_to_numpy(delimited.tobytes().decode(), allowed_special="all")
    is_separator = ids == encoding.max_token_value
    ends = np.flatnonzero(is_separator) - np.arange(len(words))
    return from_byte_buffer(
        ids[~is_separator].astype("<u4"), ID_BYTES * np.append(0, ends)
    )
