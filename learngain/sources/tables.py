"""Read the Parquet tables of a data folder, each stored as a file or folder named ``<name>.parquet``."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from learngain.distributed import filesystem

# A copied file can keep its original modification time, and the stream must not skip it as too old.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(f"{data_folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    return stream_parquet(spark, f"{data_folder}/{name}.parquet", schema)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a Parquet file or folder, reading each file exactly once as it arrives."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"The table {path} does not exist.")
    # A streaming source path must be a folder or a glob. The braces make it a glob, which can match a single file.
    folder, name = posixpath.split(path.rstrip("/"))
    glob_pattern = posixpath.join(folder, f"{{{name}}}")
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(glob_pattern)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``ValueError`` listing the missing columns."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}.")
    return df
