"""Detect the licenses declared in a text and score how restrictive they are.

An Aho-Corasick automaton matches all notice phrases and SPDX tags in a single pass over a text's
words. The expression after a tag is parsed with the shunting-yard algorithm. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slumpcast.llm.batches import map_texts

SPDX_TAG = "spdx license identifier"

# Maps each notice phrase to its license label.
LICENSE_NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "released into the public domain": "public-domain",
    "cc0 1 0": "cc0",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}

# Restriction score per license family, from 0 (unrestricted) to 1 (no use permitted).
RESTRICTION_SCORES = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], 0.0),
    **dict.fromkeys(["mit", "isc", "bsd", "zlib", "apache", "bsl", "cc-by"], 0.2),
    **dict.fromkeys(["mpl", "epl", "lgpl"], 0.4),
    **dict.fromkeys(["gpl", "gfdl", "cc-by-sa"], 0.6),
    "agpl": 0.7,
    **dict.fromkeys(["cc-by-nd", "cc-by-nc"], 0.9),
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION_SCORE = 1.0
EXCEPTION_DISCOUNT = 0.1
MALFORMED = "malformed-expression"

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_EXPRESSION = re.compile(rb"[ \t]*:([A-Za-z0-9.+()\t -]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?")
_WORD_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

_FINDINGS_SCHEMA = """
    n_words long,
    findings array<struct<word long, kind string, found string, labels array<string>, score double>>
"""


class LicenseTerms(NamedTuple):
    """License labels and their combined restriction score."""

    labels: list[str]
    score: float


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = LICENSE_NOTICES
) -> DataFrame:
    """Scan each document for license notices and SPDX tags.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    occurrence of a phrase as consecutive words is a finding, including overlapping ones. A finding
    has its 0-based ``word`` offset, its ``kind`` (``notice`` or ``tag``), the matched phrase or
    expression (``found``), and its own ``labels`` and ``score``.

    Returns ``doc_id``, ``n_words``, ``findings``, their distinct sorted ``labels``, and the
    ``score`` of the most restrictive finding. Documents without findings, including null or empty
    text, score 0. Duplicate rows are preserved, and empty input gives an empty result.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in [*notices.items(), (SPDX_TAG, None)]:
        key, _ = _normalize_words(phrase.encode())
        if not key.strip(" "):
            raise ValueError(f"the phrase {phrase!r} has no words")
        automaton.add_word(key, (len(key), phrase, label))
    automaton.make_automaton()

    def scan_batch(texts: pa.BinaryArray) -> list[list]:
        word_counts, findings = [], []
        for text in texts.to_pylist():
            normalized, keep_mask = _normalize_words(text)
            word_counts.append(normalized.count(" ") - 1)
            findings.append(
                list(_iter_findings(text, normalized, keep_mask, automaton))
            )
        return [word_counts, findings]

    return map_texts(
        docs.select("doc_id", "text"), scan_batch, _FINDINGS_SCHEMA
    ).withColumns(
        {
            "labels": F.sort_array(F.array_distinct(F.flatten("findings.labels"))),
            "score": F.coalesce(F.array_max("findings.score"), F.lit(0.0)),
        }
    )


def _normalize_words(text: bytes) -> tuple[str, np.ndarray]:
    """Normalize text to ASCII-lowercased words, each surrounded by single spaces.

    Returns the normalized text and a mask of the bytes retained from the space-padded input.
    """
    data = np.frombuffer(b" " + text.translate(_WORD_BYTES) + b" ", np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    return data[keep_mask].tobytes().decode("latin-1"), keep_mask


def _iter_findings(
    text: bytes,
    normalized: str,
    keep_mask: np.ndarray,
    automaton: ahocorasick.Automaton,
) -> Iterator[tuple]:
    matches = [
        (end - size + 1, end, *payload)
        for end, (size, *payload) in automaton.iter(normalized)
    ]
    word_index = 0
    prev_start = 0
    source_offsets = None
    for start, end, phrase, label in sorted(matches):
        word_index = word_index + normalized.count(" ", prev_start, start)
        prev_start = start
        if label is not None:
            yield word_index, "notice", phrase, [label], get_restriction_score(label)
            continue
        source_offsets = (
            np.flatnonzero(keep_mask) - 1 if source_offsets is None else source_offsets
        )
        if expression_match := _EXPRESSION.match(text, source_offsets[end]):
            expression = expression_match[1].decode().strip("\t .-")
            yield word_index, "tag", expression, *evaluate_expression(expression)


def get_restriction_score(label: str) -> float:
    """Return the score of the label's most specific license family, e.g. ``gpl`` for ``gpl-3``."""
    families = [
        family for family in RESTRICTION_SCORES if f"{label}-".startswith(f"{family}-")
    ]
    return (
        RESTRICTION_SCORES[max(families, key=len)]
        if families
        else UNKNOWN_RESTRICTION_SCORE
    )


def evaluate_expression(expression: str) -> LicenseTerms:
    """Evaluate an SPDX expression such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``.

    ``OR`` takes the lower restriction score and ``AND`` the higher. ``WITH`` has the highest
    precedence and discounts the score of a known license. Parsing is case-insensitive. Unknown
    licenses and malformed expressions get the maximum score; the latter are labelled ``MALFORMED``.
    """
    # Identifiers stay unscored until their operator shows whether they are licenses or exceptions.
    stack: list[str | float] = []
    labels: set[str] = set()

    def resolve_score(operand: str | float) -> float:
        if isinstance(operand, float):
            return operand
        label = re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", operand, count=1)
        labels.add(label)
        return get_restriction_score(label)

    try:
        for token in _to_postfix(_TOKEN.findall(expression.lower())):
            if token not in _PRECEDENCE:
                stack.append(token)
                continue
            right, left = stack.pop(), stack.pop()
            if token != "with":
                stack.append(
                    (min if token == "or" else max)(
                        resolve_score(left), resolve_score(right)
                    )
                )
            elif isinstance(left, str) and isinstance(right, str):
                discount = EXCEPTION_DISCOUNT * (
                    resolve_score(left) < UNKNOWN_RESTRICTION_SCORE
                )
                stack.append(max(0.0, round(resolve_score(left) - discount, 6)))
            else:
                raise ValueError("WITH joins one licence and one exception")
    except ValueError:
        return LicenseTerms([MALFORMED], UNKNOWN_RESTRICTION_SCORE)
    overall_score = resolve_score(stack.pop())
    return LicenseTerms(sorted(labels), overall_score)


def _to_postfix(tokens: list[str]) -> Iterator[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm.

    Raises ``ValueError`` unless the tokens form exactly one complete expression.
    """
    operator_stack: list[str] = []
    expect_operand = True
    for token in tokens:
        if expect_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"{token} is out of place")
        if token == "(":
            operator_stack.append(token)
        elif expect_operand:
            yield token
            expect_operand = False
        else:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], -1
            ) >= _PRECEDENCE.get(token, 0):
                yield operator_stack.pop()
            if token != ")":
                operator_stack.append(token)
                expect_operand = True
            elif not operator_stack:
                raise ValueError("no bracket is open")
            else:
                operator_stack.pop()
    if expect_operand or "(" in operator_stack:
        raise ValueError("the expression is unfinished")
    yield from reversed(operator_stack)
