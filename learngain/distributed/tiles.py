"""Distribute pairwise comparisons within a group without shuffling the whole group to one task.

Each group is split into blocks, and each pair of blocks forms a tile. Two rows from different blocks share
exactly one tile; two rows from the same block are compared in the tile that pairs the block with itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.distributed.lookup import N_SHARDS, SaltedJoin

TILE_KEYS = ["low_block", "high_block"]


def replicate_to_tiles(df: DataFrame, block: Column, n_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with each of the first ``n_blocks`` blocks."""
    other_block = F.explode(
        F.sequence(F.lit(0).cast("bigint"), n_blocks.cast("bigint") - 1)
    )
    return (
        df.select(
            "*", block.cast("bigint").alias("block"), other_block.alias("_partner")
        )
        .selectExpr(
            "*",
            "least(block, _partner) AS low_block",
            "greatest(block, _partner) AS high_block",
        )
        .drop("_partner")
    )


def tile_groups(
    df: DataFrame, group_keys: Sequence[str], spread_by: Sequence[str], block_size: int
) -> DataFrame:
    """Split each group into blocks of about ``block_size`` rows and replicate each row to all of its tiles."""
    with_counts = SaltedJoin(df, group_keys, block_size).counted(df)
    return replicate_to_tiles(
        with_counts, F.pmod(F.xxhash64(*spread_by), F.col(N_SHARDS)), F.col(N_SHARDS)
    ).drop(N_SHARDS)
