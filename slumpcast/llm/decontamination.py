"""Detect benchmark contamination in training documents using winnowing.

Both sides hash every n-gram of ``gram`` words and keep only the minimum hash in each ``window`` of
words (Schleimer et al., 2003), so a shared window yields the same fingerprint on both sides. The
sides are joined on fingerprint and each candidate match is extended word by word in both
directions, so fingerprint collisions do not affect the result. No Python runs on executors.

Benchmark fingerprints are broadcast if they fit. Otherwise a fixed-size prefilter is broadcast,
and only the training fingerprints that pass it are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.llm.columns import (
    NON_ALPHANUMERIC,
    ROW_KEY,
    ascii_lower,
    to_keyed_rows,
    let,
    row_key,
    split_words,
    text_or_empty,
    merge_spans_by_row,
)
from slumpcast.llm.sieve import prefilter_by_keys
from slumpcast.operators.skew import fits_broadcast, skew_join
from slumpcast.workspace import materialize

# Texts are winnowed in overlapping blocks.
BLOCK_WORDS = 4096
# Longer windows are fingerprinted by a prefix of this many words. This causes no false negatives
# and keeps the generated code short.
MAX_WINNOWED_WORDS = 15
# Low bits of each hash that store its position in the window while the minimum is selected.
POSITION_BITS = 4


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Find where each document shares ``window`` consecutive words with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. An item shorter than ``window`` must match in full;
    text that is null or has no words never matches. Rows sharing an ``item_id`` count as one item.
    An item with a null id contributes to ``spans`` but not ``item_ids``. Duplicate documents are
    preserved, and either input may be empty.

    Returns ``doc_id``, ``n_words``, merged ``spans`` (``start`` and ``end`` as 0-based word
    offsets) and sorted ``item_ids``. ``gram`` only affects performance, trading the number of
    fingerprints against the number of false-positive candidates.
    """
    overlaps = _find_overlap_spans(docs, benchmark, window, gram)
    spans_by_doc = merge_spans_by_row(
        overlaps, F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    word_counts = docs.select(
        "doc_id",
        *row_key("text"),
        F.size(_tokenize_text()).cast("long").alias("n_words"),
    )
    match_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return skew_join(word_counts, spans_by_doc, ROW_KEY).select(
        "doc_id", "n_words", *match_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Return the documents for which :func:`find_contamination` finds no match."""
    contaminated = (
        _find_overlap_spans(docs, benchmark, window, gram).select(*ROW_KEY).distinct()
    )
    return skew_join(
        to_keyed_rows(docs, "text"), contaminated, ROW_KEY, "left_anti"
    ).select("row.*")


def _tokenize_text() -> Column:
    return split_words(text_or_empty(), NON_ALPHANUMERIC)


def _find_overlap_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return spans covering all shared windows: ``ROW_KEY``, ``item_id``, ``start`` and ``end``."""
    if not (1 <= window <= BLOCK_WORDS // 2 and gram >= 1):
        raise ValueError(
            f"window must be from 1 to {BLOCK_WORDS // 2}, and gram at least 1"
        )
    max_width = min(window, MAX_WINNOWED_WORDS)
    lookback = max(max_width - gram, 0)
    items = benchmark.select("item_id", _tokenize_text().alias("words")).filter(
        F.size("words") > 0
    )
    items = items.withColumn("needed", F.least(F.size("words"), F.lit(window)))
    # Short items use their own length as the window width.
    item_width = F.least("needed", F.lit(max_width))
    widths = sorted(
        row[0] for row in items.select(item_width).distinct().collect()
    ) or [max_width]

    item_fingerprints = _winnow_fingerprints(
        items, widths, gram, window, lookback, only=item_width
    )
    item_fingerprints = item_fingerprints.select(
        "fingerprint", "item_id", "needed", F.col("context").alias("expected")
    )
    item_fingerprints = materialize(item_fingerprints.distinct())
    tokenized = docs.select(*row_key("text"), _tokenize_text().alias("words"))
    doc_fingerprints = _winnow_fingerprints(tokenized, widths, gram, window, lookback)
    can_broadcast = fits_broadcast(item_fingerprints)
    if not can_broadcast:
        doc_fingerprints = materialize(
            prefilter_by_keys(doc_fingerprints, item_fingerprints, "fingerprint")
        )
    candidates = skew_join(
        doc_fingerprints, item_fingerprints, ["fingerprint"], "inner", can_broadcast
    )

    def count_leading_matches(flags: Column) -> Column:
        return F.array_position(F.array_append(flags, False), False) - 1

    def extend_match(word_matches: Column) -> Column:
        start = F.col("place") - count_leading_matches(
            F.reverse(F.slice(word_matches, 1, lookback))
        )
        end = F.col("place") + count_leading_matches(
            F.slice(word_matches, lookback + 1, window)
        )
        spans = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.filter(
            spans, lambda span: span["end"] - span["start"] >= F.col("needed")
        )

    def is_same_word(left: Column, right: Column) -> Column:
        return F.coalesce(ascii_lower(left) == ascii_lower(right), F.lit(False))

    spans = let(F.zip_with("context", "expected", is_same_word), extend_match)
    return candidates.select(*ROW_KEY, "item_id", F.inline(spans))


def _winnow_fingerprints(
    tokenized: DataFrame,
    widths: Sequence[int],
    gram: int,
    window: int,
    lookback: int,
    only: Column | None = None,
) -> DataFrame:
    """Winnow ``words`` at all window ``widths``, or at the per-row width given by ``only``.

    Returns each ``fingerprint`` with its word offset in the text (``place``) and a ``context`` of
    ``lookback`` words before that offset and ``window`` words starting at it. Positions before
    the start of the block are padded with nulls.

    Windows are temporarily exploded into rows because, unlike higher-order array functions, this
    compiles to a single loop.
    """
    passthrough_cols = [name for name in tokenized.columns if name != "words"]
    window_start = F.col("at")
    block_start = F.col("first")
    packed_hash = F.col("mark")
    position_mask = 2**POSITION_BITS - 1

    def hash_ngram(size: int, offset: int) -> Column:
        hashes = (F.col(f"hash{i}") for i in range(offset, offset + size))
        combined = reduce(lambda acc, x: F.shiftleft(acc, 1).bitwiseXOR(x), hashes)
        return combined.bitwiseAND(~position_mask).bitwiseOR(offset)

    def find_min_hash(width: int, start: int) -> Column:
        return F.least(
            *(hash_ngram(gram, start + step) for step in range(width - gram + 1))
        )

    def select_fingerprint(width: int) -> Column:
        should_emit = window_start + width <= F.size("hashes")
        if only is not None:
            should_emit &= only == width
        if width > gram:
            should_emit &= (window_start == 0) | (
                F.col(f"own{width}") != F.col(f"previous{width}")
            )
        return F.when(should_emit, F.col(f"own{width}"))

    # Offsets are relative to the start of the previous window, one word before this one.
    minima = {
        f"own{n}": find_min_hash(n, 1) if n > gram else hash_ngram(n, 1) for n in widths
    }
    minima |= {f"previous{n}": find_min_hash(n, 0) for n in widths if n > gram}
    # Unicode lowercasing is faster than ascii_lower. Match extension discards the extra candidates.
    hashes = F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    padded = F.concat(F.array_repeat(F.lit(None).cast("string"), lookback), "words")
    hash_cols = {
        f"hash{n}": F.zeroifnull(F.get("hashes", window_start + n - 1))
        for n in range(widths[-1] + 1)
    }
    block_starts = F.sequence(
        F.lit(0), F.size("words"), F.lit(BLOCK_WORDS - window + 1)
    )
    position = window_start - 1 + packed_hash.bitwiseAND(position_mask).cast("int")
    return (
        tokenized.withColumn("first", F.explode(block_starts))
        .withColumn("words", F.slice("words", block_start + 1, BLOCK_WORDS))
        .select(
            *passthrough_cols, "first", padded.alias("padded"), hashes.alias("hashes")
        )
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("hashes"))))
        .withColumns(hash_cols)
        .withColumns(minima)
        .withColumn("mark", F.explode(F.array(*map(select_fingerprint, widths))))
        .filter(packed_hash.isNotNull())
        .select(
            *passthrough_cols,
            F.shiftright(packed_hash, POSITION_BITS).alias("fingerprint"),
            (block_start + position).alias("place"),
            F.slice("padded", position + 1, lookback + window).alias("context"),
        )
    )
