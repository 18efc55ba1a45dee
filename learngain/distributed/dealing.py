"""Repartition before a high-cardinality aggregation, which has almost as many groups as rows.

Spark would otherwise run a partial aggregation in each scan task. That barely reduces the data, and buffers or spills
every row of a file split, which can mean tens of millions of rows for well-compressed input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

PARTITION_KEY = "_hand"
ROWS_PER_TASK = 250_000
_N_BUCKETS = 16_384


def repartition_by_row_count(
    df: DataFrame, partition_cols: Sequence[str], split_by: str
) -> DataFrame:
    """Repartition ``df``, deriving the partition count from its row count to keep partitions small.

    Rows with equal ``partition_cols`` are co-located so that repeated strings compress well. To avoid skew, keys are
    salted with a hash of ``split_by``, using as many salt values as the most frequent key needs. Grouping by
    ``partition_cols``, the added ``PARTITION_KEY`` column and any other columns needs no further shuffle.
    """
    n_rows, max_split_rows, max_bucket_rows = _collect_row_counts(df, partition_cols)
    n_partitions = _choose_partition_count(df.sparkSession, n_rows, max_split_rows)
    salt = F.pmod(
        F.xxhash64(split_by), F.lit(max(1, math.ceil(max_bucket_rows / ROWS_PER_TASK)))
    )
    return df.withColumn(PARTITION_KEY, salt).repartition(
        n_partitions, *partition_cols, PARTITION_KEY
    )


def _collect_row_counts(df: DataFrame, partition_cols: Sequence[str]) -> Row:
    """Return the row counts of ``df``, its largest input split and its largest ``partition_cols`` hash bucket."""
    bucket = F.pmod(F.xxhash64(*partition_cols), F.lit(_N_BUCKETS))
    return (
        df.groupBy(F.spark_partition_id().alias("split"), bucket.alias("bucket"))
        .count()
        .groupingSets([["split"], ["bucket"]], "split", "bucket")
        .agg(F.sum("count").alias("size"))
        .selectExpr(
            "sum(size) FILTER (WHERE split IS NOT NULL) AS n_rows",
            "max(size) FILTER (WHERE split IS NOT NULL) AS largest_split",
            "max(size) FILTER (WHERE bucket IS NOT NULL) AS largest_bucket",
        )
        .fillna(0)
        .first()
    )


def _choose_partition_count(
    spark: SparkSession, n_rows: int, max_split_rows: int
) -> int:
    """Target one partition per ``ROWS_PER_TASK`` rows, unless that costs the scan more memory than it saves.

    Above Spark's shuffle bypass merge threshold, a scan task buffers its whole split instead of streaming it.
    That is only worthwhile if the largest split has fewer rows than each partition would have at the threshold.
    """
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_rows / ROWS_PER_TASK),
    )
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return (
        min(n_partitions, bypass_threshold)
        if max_split_rows * bypass_threshold > n_rows
        else n_partitions
    )
