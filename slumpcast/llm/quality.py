"""Rule-based quality filtering for documents and their source hosts.

If a host's failure rate is too high, all its documents are rejected, even those that pass the
rules. To avoid rejecting small hosts by chance, each failure rate is shrunk towards the mean
across hosts, using a beta prior fitted to all hosts. No Python runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.llm.columns import (
    ROW_KEY,
    WHITESPACE,
    to_keyed_rows,
    let,
    merge_spans,
    row_key,
    reduce_sliding_windows,
    split_words,
    text_or_empty,
    sum_span_lengths,
)
from slumpcast.operators.skew import skew_join, bloom_filter_join
from slumpcast.workspace import materialize

SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"

# Bounds on the prior's strength, as a pseudo-count of documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. A value equal to a threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_word_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    max_capital_percent: int = 60
    max_host_failure_rate: float = 0.5


def judge_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's quality metrics, failed rules, host status and ``kept`` flag.

    Words are split on ASCII whitespace; null text has no words. The metrics are ``n_words``,
    ``word_chars`` (code points), ``n_symbols``, ``n_capitals``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in an n-gram that
    occurs more than once). ``base_failed`` flags texts that are too short or too repetitive;
    ``failed_rules`` lists every rule that failed.

    The ``host`` column holds a URL or hostname; case and a leading ``www.`` are ignored.
    A document is kept if it passes all rules and ``host_rejected`` is false. Documents without a
    host skip the host check. Duplicate rows each count, and empty input gives an empty result.
    """
    return _apply_quality_rules(docs, host, rules).drop(*ROW_KEY)


def keep_good_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that :func:`judge_documents` marks as ``kept``."""
    rejected_keys = (
        _apply_quality_rules(docs, host, rules)
        .filter(~F.col("kept"))
        .select(*ROW_KEY)
        .distinct()
    )
    keyed_rows = to_keyed_rows(docs, "text", host)
    return bloom_filter_join(keyed_rows, rejected_keys, ROW_KEY, "left_anti").select(
        "row.*"
    )


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed`` flags by ``host`` into ``host_failure_rate`` and ``host_rejected``.

    The beta prior is fitted by the method of moments, weighting hosts equally so that one large
    host cannot dominate. Its strength depends on the variance between hosts beyond sampling noise.
    """
    host_counts = materialize(
        outcomes.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    rate = F.col("failures") / F.col("documents")
    moments = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    mean, variance, mean_inverse_count = (value or 0.0 for value in moments)
    bernoulli_variance = mean * (1 - mean)
    excess_variance = variance - bernoulli_variance * mean_inverse_count
    fitted_strength = (
        (bernoulli_variance - variance) / excess_variance
        if excess_variance > 1e-12
        else MAX_PRIOR_STRENGTH
    )
    strength = min(max(fitted_strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)
    smoothed_rate = (F.col("failures") + mean * strength) / (
        F.col("documents") + strength
    )
    return host_counts.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        (smoothed_rate > max_failure_rate).alias("host_rejected"),
    )


def _apply_quality_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    text = text_or_empty()
    hostname = F.lower(F.coalesce(F.try_parse_url(host, F.lit("HOST")), F.trim(host)))
    tokenized = docs.select(
        "doc_id",
        *row_key("text", host),
        F.nullif(F.regexp_replace(hostname, r"^www\.", ""), F.lit("")).alias("host"),
        split_words(text, WHITESPACE).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        (F.size(F.split(text, SYMBOLS)) - 1).alias("n_symbols"),
        (F.size(F.split(text, CAPITALS)) - 1).alias("n_capitals"),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_capitals": F.col("n_capitals"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), rules.repeat_window),
    }
    metric_cols = [expr.cast("long").alias(name) for name, expr in metrics.items()]
    doc_metrics = materialize(
        tokenized.select("doc_id", *ROW_KEY, "host", *metric_cols)
    )

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    failure_conditions = {
        "short": F.col("n_words") < rules.min_words,
        "repetitive": exceeds_percent(
            "n_repeat_words", rules.max_repeat_word_percent, "n_words"
        ),
        "symbols": exceeds_percent(
            "n_symbols", rules.max_symbols_per_100_words, "n_words"
        ),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", rules.max_dup_line_percent, "n_lines"
        ),
        "capitals": exceeds_percent(
            "n_capitals", rules.max_capital_percent, "word_chars"
        ),
    }
    failed_rules = F.array(
        *(F.when(condition, rule) for rule, condition in failure_conditions.items())
    )
    doc_results = doc_metrics.withColumns(
        {
            "base_failed": failure_conditions["short"]
            | failure_conditions["repetitive"],
            "failed_rules": F.array_compact(failed_rules),
        }
    )
    failed = F.size("failed_rules") > 0
    host_results = evaluate_hosts(
        doc_results.select("host", failed.alias("failed")), rules.max_host_failure_rate
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return skew_join(doc_results, host_results, ["host"]).select(
        *doc_results.columns,
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        (~failed & ~host_rejected).alias("kept"),
    )


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams of ``window`` words, compared by 64-bit hash."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash = F.get(sorted_entries, i - 1)["hash"]
            next_hash = F.get(sorted_entries, i + 1)["hash"]
            return entry["hash"].eqNullSafe(prev_hash) | entry["hash"].eqNullSafe(
                next_hash
            )

        return F.filter(sorted_entries, is_duplicate)["at"]

    def count_covered_words(starts: Column) -> Column:
        ends = F.transform(starts, lambda start: start + window)
        return sum_span_lengths(merge_spans(starts, ends, F.size(words)))

    def count_from_hashes(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))
        )
        n_repeated = let(
            let(F.sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            n_repeated
        )

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return let(
        reduce_sliding_windows(word_hashes, window, F.xxhash64), count_from_hashes
    )
