"""Read and write tables as CSV with a header, or as Parquet partitioned by period."""

from __future__ import annotations

import csv
import re
from collections.abc import Collection, Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from slumpcast.errors import DeliveryError
from slumpcast.functions import MISSING_TOKENS, column, null_if_token
from slumpcast.sources import filesystem
from slumpcast.sources.inference import infer_types
from slumpcast.tasks import setting

FORMATS = ("csv", "parquet")

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
CSV_ROWS_PER_FILE = 1_000_000

# Maximum concurrent partition writers per task. Each writer buffers one row group.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 16 * 2**20

# Part files, success markers, Parquet summary files, the preparation manifest, and checksums.
_TABLE_FILE = re.compile(
    r"part-\d.*|_SUCCESS|(_common)?_metadata|_prepared_from\.json|\..*\.crc"
)
# Directory for rows with a null period. Readers skip names that start with an underscore.
_NULL_PERIOD_FOLDER = "_no_period"
_PARTITION_FOLDER = re.compile(rf"\w+=.*|{_NULL_PERIOD_FOLDER}")
_STAGING_FOLDER = re.compile(r"_temporary|\.spark-staging-.*")


def _find_non_table_paths(
    spark: SparkSession, path: str, nested: bool
) -> Iterator[str]:
    for name, is_dir in filesystem.list_entries(spark, path).items():
        if is_dir and _STAGING_FOLDER.fullmatch(name):
            continue
        if is_dir and (nested or _PARTITION_FOLDER.fullmatch(name)):
            yield from (
                f"{name}/{p}"
                for p in _find_non_table_paths(spark, f"{path}/{name}", nested)
            )
        elif is_dir or not _TABLE_FILE.fullmatch(name):
            yield name


def require_replaceable(spark: SparkSession, path: str, nested: bool = False) -> None:
    """Check that ``path`` is unused or contains only a table (or table directories, if ``nested``).

    Raises:
        FileExistsError: if ``path`` is a file or contains anything Spark would not have written.
    """
    if unexpected_path := next(_find_non_table_paths(spark, path, nested), None):
        raise FileExistsError(
            f"{path} holds {unexpected_path}, so it is not a table to replace"
        )


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` has no unrelated files."""
    require_replaceable(df.sparkSession, path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def archive_stale_outputs(
    spark: SparkSession, output_dir: str, names: Collection[str]
) -> None:
    """Move stale outputs of earlier runs to ``retired/`` so they are not mistaken for current ones.

    Nothing is deleted. Directories without a committed table are left in place, since they may
    not belong to the job.
    """
    now = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    for name in names:
        markers = (
            f"{output_dir}/{name}/{marker}" for marker in ("_SUCCESS", "*/_SUCCESS")
        )
        if any(filesystem.glob_paths(spark, marker) for marker in markers):
            filesystem.move(
                spark, f"{output_dir}/{name}", f"{output_dir}/retired/{now}/{name}"
            )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing table."""
    writer = safe_overwrite_writer(df, path).options(
        **CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE
    )
    writer.csv(path, header=True, lineSep="\n")


def read_csv_text(
    spark: SparkSession, path: str, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Read CSV with a header as string columns, converting the ``missing`` tokens to null.

    The job fails if a file's header differs from the first file's. Blank or duplicate column
    names, common in spreadsheet exports, become ``_c<position>``; such headers are not validated.
    """
    first_row = spark.read.text(path, lineSep="\n").first()
    if first_row is None:
        raise DeliveryError(f"{path} has no header")
    header = next(csv.reader([first_row.value]))
    names = [n if n and n not in header[:i] else f"_c{i}" for i, n in enumerate(header)]
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=names != header
    )
    if not first_row.value.endswith("\r"):
        # Auto-detecting the line separator would also normalize line breaks inside values.
        reader = reader.option("lineSep", "\n")
    if "" not in missing:
        # Use a non-empty null sentinel to preserve quoted empty strings.
        reader = reader.option("nullValue", "\0null\0")
    schema = StructType([StructField(name, StringType()) for name in names])
    raw_df = reader.csv(path, schema, header=True)
    return raw_df.select(*(null_if_token(name, missing).alias(name) for name in names))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV with a header. Without a schema, one extra pass infers the numeric columns.

    Raises:
        DeliveryError: if the header does not match ``schema``.
    """
    raw_df = read_csv_text(spark, path, missing)
    names = raw_df.columns
    if schema is None:
        inferred = infer_types(raw_df, names).take(len(names))
        types = {
            row.field_name: row.inferred_type.replace("empty", "string")
            for row in inferred
        }
    elif names == schema.names:
        types = {field.name: field.dataType for field in schema}
    else:
        raise DeliveryError(f"{path} has the header {names}, not {schema.names}")
    return raw_df.select(
        *(column(name).cast(types[name]).alias(name) for name in names)
    )


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a table in one of ``FORMATS``, overwriting any existing table."""
    if file_format == "csv":
        write_csv(df, path)
    else:
        safe_overwrite_writer(df, path).save(path, file_format)


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table in one of ``FORMATS``, using the column order of ``schema`` if given."""
    if file_format == "csv":
        return read_csv(spark, path, schema)
    df = spark.read.load(path, file_format, schema)
    return df if schema is None else df.select(*map(column, schema.names))


def write_and_reload(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a table and read it back unchanged, so downstream steps do not recompute it."""
    write_table(df, path, file_format)
    if file_format == "csv":
        return read_csv(df.sparkSession, path, df.schema, missing=())
    return read_table(df.sparkSession, path, file_format, df.schema)


def write_partitioned(
    spark: SparkSession, writer: DataFrameWriter, path: str, columns: Sequence[str]
) -> None:
    """Write Parquet partitioned by ``columns``, using concurrent writers to avoid a sort.

    By default Spark first sorts each task's rows by the partition columns. Here it sorts only
    the rows that remain once a task has ``MAX_OPEN_FILES`` files open.
    """
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES):
        writer.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            *columns
        ).parquet(path)


def write_by_period(df: DataFrame, path: str, period: str) -> DataFrame:
    """Like :func:`write_and_reload`, but write Parquet partitioned by period.

    Rows are not repartitioned first, so each task writes its own files for every period it holds.
    """
    write_partitioned(df.sparkSession, safe_overwrite_writer(df, path), path, [period])
    if not any(filesystem.list_entries(df.sparkSession, path).values()):
        # Empty input produces no partitions, so write an empty file to preserve the schema.
        write_table(df.limit(0), path)
    return read_table(df.sparkSession, path, schema=df.schema)


def write_non_null_periods(
    df: DataFrame, path: str, period: str
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`write_by_period`, but exclude rows with a null period from the table.

    Returns the table and the excluded rows, both from a single pass over ``df``.
    """
    spark = df.sparkSession
    written_df = write_by_period(df, path, period)
    null_partition = f"{period}=__HIVE_DEFAULT_PARTITION__"
    if not filesystem.exists(spark, f"{path}/{null_partition}"):
        return written_df, written_df.limit(0)
    null_path = f"{path}/{_NULL_PERIOD_FOLDER}/{null_partition}"
    filesystem.move(spark, f"{path}/{null_partition}", null_path)
    if not list_period_partitions(spark, path, period):
        df.limit(0).write.parquet(path, mode="append")
    return read_table(spark, path, schema=df.schema), read_table(
        spark, null_path, schema=df.schema
    )


def overwrite_period_partitions(df: DataFrame, path: str, period: str) -> None:
    """Overwrite the period partitions present in ``df``, leaving the others untouched."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    write_partitioned(df.sparkSession, writer, path, [period])


def list_period_partitions(spark: SparkSession, path: str, period: str) -> list[int]:
    """Return the period partition values in ascending order, without reading any data."""
    partition_dirs = filesystem.glob_paths(spark, f"{path}/{period}=[0-9]*")
    return sorted(
        int(partition_dir.rpartition("=")[2]) for partition_dir in partition_dirs
    )


def read_periods(
    spark: SparkSession,
    path: str,
    period: str,
    wanted: Collection[int],
    schema: StructType,
) -> DataFrame:
    """Read the ``wanted`` period partitions without listing the other partition directories."""
    partition_dirs = [f"{path}/{period}={value}" for value in wanted]
    df = spark.read.schema(schema).option("basePath", path).parquet(*partition_dirs)
    return df.select(*map(column, schema.names))
