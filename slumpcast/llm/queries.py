"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html)
and ``benchmark`` (item_id, text). Tokenizer files are loaded from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpcast.llm.columns import text_or_empty, sum_span_lengths
from slumpcast.llm.decontamination import find_contamination
from slumpcast.llm.language import fit_language_model, identify_languages
from slumpcast.llm.licenses import scan_licenses
from slumpcast.llm.packing import tokenize_and_chunk, pack_chunks
from slumpcast.llm.quality import judge_documents
from slumpcast.llm.sharding import shard_depth, write_shards
from slumpcast.llm.simhash import near_duplicate_groups
from slumpcast.llm.suffix_dedup import find_repeats
from slumpcast.llm.token_counts import count_tokens, read_vocabulary
from slumpcast.llm.warc import read_records, write_archives
from slumpcast.sources.catalog import get_table_path
from slumpcast.workspace import new_output_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
BASE_LICENSE_PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_checksummed_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk documents for 1,024-token sequences and add an ``ids_crc32`` checksum per chunk."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _join_distinct_values(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on duplicate 400-byte substrings and a hash of the kept bytes."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using a unigram model with a 32,000-piece vocabulary."""
    vocabulary = read_vocabulary(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, read them back and return each record's metadata."""
    output_dir = new_output_path(spark, "web-archive")
    index = write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return read_records(index, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of up to 32 MB of text and return their shard assignments."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"), new_output_path(spark, "shards")
    )
    return shards.select(
        "doc_id",
        "shard",
        shard_depth(F.col("shard")).alias("depth"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of up to 1,024 tokens and return their positions."""
    chunks = build_checksummed_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(chunks.drop("ids"))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base notice positions, license labels and restrictiveness score."""
    base_notices = F.filter(
        "findings",
        lambda x: (x["kind"] == "notice") & x["found"].isin(BASE_LICENSE_PHRASES),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        _join_distinct_values(F.flatten(base_notices["labels"])).alias("base_labels"),
        _join_distinct_values(F.col("labels")).alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of words covered by benchmark 10-grams and of matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        sum_span_lengths(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_distinct_values(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and smoothed host failure rate."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
