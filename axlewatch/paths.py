"""Path helpers for any Hadoop-compatible file system. None modifies or deletes an existing file."""

import os
import uuid
from collections.abc import Sequence
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def contains_only_matching(
    spark: SparkSession, path: str, patterns: Sequence[str]
) -> bool:
    """Return whether `path` is missing or is a directory whose entries all match the globs."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    matches = _glob(spark, path, f"{{{','.join(patterns)}}}")
    return len(matches) == len(fs.listStatus(hadoop_path))


def list_matching_names(
    spark: SparkSession, path: str, patterns: Sequence[str]
) -> set[str]:
    """Return the names of the entries in `path` that match any of the globs."""
    return {
        status.getPath().getName()
        for glob in patterns
        for status in _glob(spark, path, glob)
    }


def has_match(spark: SparkSession, path: str, pattern: str) -> bool:
    return len(_glob(spark, path, pattern)) > 0


def count_entries(spark: SparkSession, path: str) -> int:
    """Count the files and directories directly under `path`; return 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    if is_local_path(spark, path):
        return len(os.listdir(to_local_path(spark, path)))
    return len(fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file. Return False if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return True
    if not fs.exists(hadoop_path):
        raise OSError(f"{path} could not be created")
    return False


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths, once fully qualified, are equal or one contains the other."""

    def qualify(path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    shorter, longer = sorted(map(qualify, (path_a, path_b)), key=len)
    return longer.startswith(shorter)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified, percent-encoded URI for readers outside Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_local_path(spark: SparkSession, path: str) -> bool:
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def to_local_path(spark: SparkSession, path: str) -> Path:
    """Resolve a local path or file URI to an absolute `Path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return Path(fs.makeQualified(hadoop_path).toUri().getPath())


def supports_unicode_names(spark: SparkSession, path: str) -> bool:
    """Return False for a local path if the JVM was started without a UTF-8 locale."""
    encoding = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    return encoding == "UTF-8" or not is_local_path(spark, path)


def _glob(spark: SparkSession, path: str, pattern: str) -> Sequence:
    fs, glob = _resolve_hadoop_path(spark, f"{path}/{pattern}")
    return fs.globStatus(glob) or ()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
