"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from learngain.distributed.filesystem import own_folder

_CHECKPOINT_OPTION = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_checkpoint_dir_lock = threading.Lock()
_shuffle_cleanup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the option unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_OPTION, None)
            if not configured_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
                raise ValueError(
                    f"Set {_CHECKPOINT_OPTION} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="learngain-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a checkpoint subdirectory and deletes it on exit."""
    return own_folder(spark, f"{get_checkpoint_dir(spark)}/{prefix}")


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that a plan reads several times.

    Upstream shuffle files are cleaned up immediately, since they are no longer needed for recomputation.
    """
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    # Spark reads this option when a DataFrame is created, so enable it only for that step.
    with _shuffle_cleanup_lock:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_OPTION)
        spark.conf.set(_SHUFFLE_CLEANUP_OPTION, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_OPTION, previous_value)
    return df_with_cleanup.checkpoint()


def materialise_iteration(df: DataFrame) -> DataFrame:
    """Checkpoint with :func:`materialise` and reset the plan statistics, for iterative self-joins.

    A checkpoint retains Spark's size estimate, whose digit count would double each iteration until planning stalls.
    """
    checkpointed_jdf = materialise(df)._jdf
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.javaRDD(), checkpointed_jdf.schema()
        ),
        spark,
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
