"""Path and listing utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Empty marker file that Spark creates when a write completes.
_SUCCESS = "_SUCCESS"


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI or a plain path."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and any missing parents, and return its qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(path, _SUCCESS))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create a ``_SUCCESS`` marker in a folder produced by multiple writes."""
    fs, marker_path = _resolve_hadoop_path(spark, join(path, _SUCCESS))
    fs.createNewFile(marker_path)


def list_complete_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of matching subfolders that have a ``_SUCCESS`` marker."""
    return [name for name, _ in glob_path_parts(spark, folder, join(pattern, _SUCCESS))]


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of entries in ``folder`` that match a glob pattern."""
    return [name for (name,) in glob_path_parts(spark, folder, pattern)]


def glob_path_parts(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the sorted matches of a multi-level glob as path components relative to ``folder``."""
    fs, glob_path = _resolve_hadoop_path(spark, join(folder, pattern))
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return sorted(path.split("/")[-1 - pattern.count("/") :] for path in paths)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def from_uri(uri: str) -> str:
    """Convert a Spark file URI (``file:/a`` or ``file:///a``) to a glob-escaped reader path."""
    return escape_glob(unquote(uri.replace(":///", ":/", 1)))


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
