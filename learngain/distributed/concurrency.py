"""Improve cluster utilisation through concurrent jobs and repartitioning."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before any exception is raised, so none is left writing in the background.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inherit_job_group(job)) for job in jobs]
    return [future.result() for future in futures]


def spread_out(rows: DataFrame) -> DataFrame:
    """Repartition round-robin before a step that is far more expensive than its input size suggests to Spark."""
    spark = rows.sparkSession
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(n_shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
