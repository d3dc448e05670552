"""Helpers for directory listings and small marker files on any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import unquote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for accessing a URI without the JVM. Maps s3a and s3n to s3."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _glob_statuses(spark: SparkSession, folder: str, pattern: str) -> dict:
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{literal(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = fs.globStatus(hadoop_path) or ()
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]): status
        for status in statuses
    }


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
    return sorted(_glob_statuses(spark, folder, pattern))


def sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file under ``folder`` that matches ``pattern``, keyed by relative path."""
    return {
        path: status.getLen()
        for path, status in _glob_statuses(spark, folder, pattern).items()
    }


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_head_bytes(spark: SparkSession, uri: str, size: int) -> bytes:
    """Return the first ``size`` bytes of a file, decompressed if its extension matches a compression codec."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codecs.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file written by this run to its final path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Cannot rename {path} to {new_path}")


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary directory created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_temp_dir_at_exit(spark: SparkSession, path: str) -> None:
    """Register a temporary directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
