"""Apply one corpus operator to a Parquet table, and write the result to a new folder."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from slumpcast.errors import DataError
from slumpcast.llm.decontamination import drop_contaminated, find_contamination
from slumpcast.llm.language import fit_language_model, identify_languages
from slumpcast.llm.licenses import scan_licenses
from slumpcast.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from slumpcast.llm.quality import judge_documents, keep_good_documents
from slumpcast.llm.sharding import SHARD_BYTES, write_shards
from slumpcast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from slumpcast.llm.suffix_dedup import find_repeats, remove_repeats
from slumpcast.llm.token_counts import count_tokens, read_vocabulary
from slumpcast.llm.warc import index_archives, read_records, write_archives
from slumpcast.session import build_session
from slumpcast.sources import filesystem


def _filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that pass the quality rules and whose host is not rejected."""
    operator = judge_documents if args.report else keep_good_documents
    operator(spark.read.parquet(args.input), args.host).write.parquet(args.output)


def _near_dedup(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each group of exact or near duplicates."""
    operator = near_duplicate_groups if args.report else drop_near_duplicates
    docs = spark.read.parquet(args.input)
    operator(docs, args.shingle_words, args.max_distance).write.parquet(args.output)


def _substring_dedup(spark: SparkSession, args: Namespace) -> None:
    """Remove long substrings that occur more than once."""
    docs = spark.read.parquet(args.input)
    if args.report:
        result = find_repeats(docs, args.length).select("doc_id", "n_bytes", "removed")
    else:
        result = remove_repeats(docs, args.length, size_column=args.size_column)
    result.write.parquet(args.output)


def _decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that overlap with a benchmark item."""
    operator = find_contamination if args.report else drop_contaminated
    docs = spark.read.parquet(args.input)
    benchmark = spark.read.parquet(args.benchmark)
    operator(docs, benchmark, args.window).write.parquet(args.output)


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenize the documents and pack them into training sequences."""
    capacity = SequenceCapacity(tokens=args.tokens)
    chunks = tokenize_and_chunk(
        spark.read.parquet(args.input), args.tokenizer, args.end_id, capacity
    )
    assemble_sequences(pack_chunks(chunks, capacity)).write.parquet(args.output)


def _count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Count each document's tokens under a unigram model."""
    docs = spark.read.parquet(args.input)
    count_tokens(docs, read_vocabulary(args.pieces)).write.parquet(args.output)


def _identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier on labelled texts and predict each document's language."""
    model = fit_language_model(spark.read.parquet(args.labelled))
    identify_languages(spark.read.parquet(args.input), model).write.parquet(args.output)


def _scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """List the licences that each document declares."""
    scan_licenses(spark.read.parquet(args.input)).write.parquet(args.output)


def _shard(spark: SparkSession, args: Namespace) -> None:
    """Write the documents as shards of limited size."""
    write_shards(spark.read.parquet(args.input), args.output, args.max_bytes)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages to web archives with an index."""
    write_archives(spark.read.parquet(args.input), args.output)


def _index(spark: SparkSession, args: Namespace) -> None:
    """Index a folder of web archives without moving them."""
    index_archives(spark, args.input, args.output)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract selected records from the output of 'archive' or 'index'."""
    index_df = spark.read.parquet(f"{args.input}/index").filter(args.where)
    read_records(index_df, args.input).write.parquet(args.output)


OPTIONS = {
    "input": {"help": "what to read"},
    "output": {"help": "a folder that does not exist yet"},
    "--report": {
        "action": "store_true",
        "help": "write the findings instead of what is kept",
    },
    "--host": {"default": "source", "help": "column with a URL or a host's name"},
    "--shingle-words": {"type": int, "default": 4},
    "--max-distance": {
        "type": int,
        "default": 4,
        "help": "bits in which near copies may differ",
    },
    "--length": {"type": int, "default": 400, "help": "bytes that a passage needs"},
    "--size-column": {"help": "column that gets the number of characters left"},
    "--benchmark": {"required": True, "help": "Parquet table with item_id and text"},
    "--window": {
        "type": int,
        "default": 10,
        "help": "consecutive words that make a quotation",
    },
    "--tokenizer": {"required": True, "help": "JSON file for the tokenizers library"},
    "--end-id": {
        "required": True,
        "type": int,
        "help": "token id that closes a document",
    },
    "--tokens": {
        "type": int,
        "default": SequenceCapacity.tokens,
        "help": "length of a sequence",
    },
    "--pieces": {"required": True, "help": "SentencePiece model file"},
    "--labelled": {"required": True, "help": "Parquet table with text and lang"},
    "--max-bytes": {
        "type": int,
        "default": SHARD_BYTES,
        "help": "bytes of text in a shard",
    },
    "--where": {
        "default": "true",
        "help": "SQL condition on the index, such as on url",
    },
}

COMMANDS = {
    "quality": (_filter_quality, "--report --host"),
    "near-dedup": (_near_dedup, "--report --shingle-words --max-distance"),
    "substring-dedup": (_substring_dedup, "--report --length --size-column"),
    "decontaminate": (_decontaminate, "--report --benchmark --window"),
    "pack": (_pack, "--tokenizer --end-id --tokens"),
    "count-tokens": (_count_tokens, "--pieces"),
    "languages": (_identify_languages, "--labelled"),
    "licenses": (_scan_licenses, ""),
    "shard": (_shard, "--max-bytes"),
    "archive": (_archive, ""),
    "index": (_index, ""),
    "extract": (_extract, "--where"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="slumpcast.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in ["input", "output", *options.split()]:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 on a data error or an existing output path."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    try:
        # Fail fast, since operators do most of their work before writing.
        if filesystem.exists(spark, args.output):
            raise FileExistsError(f"{args.output} exists already")
        args.action(spark, args)
    except (DataError, FileExistsError) as error:
        print(f"slumpcast.llm: {error}", file=sys.stderr)
        return 1
    return 0
