"""Path and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert the path to a URI that Python workers can open with PyArrow."""
    return quote(qualify_path(spark, path).replace("s3a://", "s3://", 1), safe="/:@")


def resolve_pyarrow_filesystem(
    spark: SparkSession, path: str
) -> tuple[FileSystem, str]:
    """Return a PyArrow file system that can be passed to Python workers, and the path within it."""
    return FileSystem.from_uri(to_pyarrow_uri(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the path."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary directory and delete it when the ``with`` block exits."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _locate(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    filesystem, hadoop_path = _locate(spark, path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    filesystem, hadoop_path = _locate(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return file.readAllBytes().decode()
