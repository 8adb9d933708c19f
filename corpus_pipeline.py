"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. Its result is
checkpointed as Parquet on shared storage, so an executor failure only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slumpcast.llm.decontamination import drop_contaminated
from slumpcast.llm.packing import pack_chunks
from slumpcast.llm.quality import keep_good_documents
from slumpcast.llm.queries import build_checksummed_chunks, read_table
from slumpcast.llm.simhash import drop_near_duplicates
from slumpcast.llm.suffix_dedup import remove_repeats
from slumpcast.workspace import new_output_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty text) or have a rejected source."""
    return keep_good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 400+ bytes or 51+ words, drop emptied rows, update ``n_chars``."""
    return remove_repeats(docs, length=400, size_column="n_chars", words=51)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    packed = pack_chunks(build_checksummed_chunks(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("suffix_array_dedup", substring_dedup),
    ("benchmark_decontamination", decontamination),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The result is empty if every row is dropped."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_output_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
