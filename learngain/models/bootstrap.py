"""Percentile bootstrap confidence intervals for each session's mean score gain.

Each session's score changes are aggregated into a histogram and hash-partitioned into shards. A resample first
allocates its draws across shards, then across the values within each shard's task. This two-stage multinomial
sampling is exactly equivalent to sampling with replacement, and no task needs to hold a whole session.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.concurrency import spread_out
from learngain.distributed.lookup import LookupTable

VALUES_PER_SHARD = 4096
_MAX_SHARDS = 1024
_COUNTS_IN_MEMORY = 2**22


def bootstrap_gain_interval(
    enrolments: DataFrame,
    level: float = 0.95,
    n_resamples: int = 5000,
    min_pairs: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the exact mean score change and its confidence interval per session with at least ``min_pairs`` pairs."""
    histogram = materialise(
        enrolments.filter("score_change IS NOT NULL")
        .groupBy("session", "score_change")
        .count()
    )
    session_stats = LookupTable.of(
        histogram.groupBy("session")
        .agg(
            F.expr("sum(count) AS n_pairs"),
            F.expr("sum(score_change * count) / sum(count) AS mean_change"),
            F.expr(
                f"least(ceil(count(*) / {VALUES_PER_SHARD}), {_MAX_SHARDS}) AS n_shards"
            ),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )
    sharded_histogram = session_stats.join_onto(
        histogram, ["session"], spread_by=["score_change"]
    ).withColumn("shard", F.expr("pmod(xxhash64(score_change), n_shards)"))
    tail_probability = (1 - level) / 2
    intervals = (
        _compute_shard_totals(sharded_histogram, n_resamples, seed)
        .groupBy("session", "resample")
        .agg(F.sum("total").alias("total"))
        .groupBy("session")
        .agg(
            F.percentile("total", [tail_probability, 1 - tail_probability]).alias(
                "bounds"
            )
        )
    )
    return session_stats.table.join(intervals, "session").selectExpr(
        "session",
        "n_pairs",
        "mean_change",
        "bounds[0] / n_pairs AS ci_low",
        "bounds[1] / n_pairs AS ci_high",
    )


def _compute_shard_totals(
    sharded_histogram: DataFrame, n_resamples: int, seed: int
) -> DataFrame:
    """Return the ``total`` of the sampled values for each shard and ``resample``."""

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            values, counts = np.array(
                [
                    (entry["score_change"], entry["count"])
                    for entry in shard["histogram"]
                ]
            ).T
            shard_sizes = {entry["shard"]: entry["size"] for entry in shard["siblings"]}
            n_pairs = sum(shard_sizes.values())
            # A session's shards share a seed, so each computes the same allocation and selects its own column.
            session_seed = [seed, zlib.crc32(shard["session"].encode())]
            shard_weights = np.array(list(shard_sizes.values())) / n_pairs
            draws_per_shard = np.random.default_rng(session_seed).multinomial(
                n_pairs, shard_weights, n_resamples
            )
            n_draws = draws_per_shard[:, list(shard_sizes).index(shard["shard"])]

            rng = np.random.default_rng([*session_seed, 1 + shard["shard"]])
            chunks = np.array_split(
                n_draws, 1 + n_resamples * len(values) // _COUNTS_IN_MEMORY
            )
            totals = [
                (rng.multinomial(chunk, counts / counts.sum()) * values).sum(axis=1)
                for chunk in chunks
            ]
            yield pa.record_batch(
                {"session": [shard["session"]], "totals": [np.concatenate(totals)]}
            )

    shards = sharded_histogram.groupBy("session", "shard").agg(
        F.expr("sum(count) AS size"),
        F.expr("sort_array(collect_list(struct(score_change, count))) AS histogram"),
    )
    session_shard_sizes = shards.groupBy("session").agg(
        F.expr("sort_array(collect_list(struct(shard, size))) AS siblings")
    )
    return (
        shards.join(session_shard_sizes, "session")
        .transform(spread_out)
        .mapInArrow(resample, "session string, totals array<double>")
        .select("session", F.posexplode("totals").alias("resample", "total"))
    )
