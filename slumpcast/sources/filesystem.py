"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, unambiguous across libraries and machines."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entries(spark: SparkSession, path: str) -> dict[str, bool]:
    """Return ``{name: is_directory}`` for a directory's entries, or for a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {status.getPath().getName(): status.isDirectory() for status in statuses}


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source), (_, destination) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive size in bytes and the modification time of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return size, fs.getFileStatus(hadoop_path).getModificationTime()


def total_size(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size in bytes of the files at ``uris``, listing each directory once."""
    names_by_dir = defaultdict(set)
    for uri in uris:
        directory, _, name = unquote(uri).rpartition("/")
        names_by_dir[f"{directory}/"].add(name)
    size = 0
    for directory, names in names_by_dir.items():
        fs, hadoop_path = _get_fs_and_path(spark, directory)
        statuses = fs.listStatus(hadoop_path)
        size += sum(
            status.getLen()
            for status in statuses
            if status.getPath().getName() in names
        )
    return size


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
