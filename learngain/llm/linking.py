"""Shared helpers for text and vector near-duplicate detection: tiled comparison and cluster id assignment."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.lookup import SaltedJoin, LookupTable
from learngain.distributed.tiles import TILE_KEYS, replicate_to_tiles

_MIN_ROWS_PER_BLOCK = 32


def tile_unmatched_nodes(
    nodes: DataFrame, group_keys: Sequence[str], block_fraction: Column
) -> DataFrame:
    """Tile each group to cover every pair of nodes in which at least one is unmatched (``is_stray``).

    ``block_fraction`` is the fraction of a block that a node occupies. A small set of unmatched nodes is cheap to
    replicate, so in that case the matched nodes are split into similarly small blocks.
    """
    is_unmatched = F.col("is_stray")
    unmatched_size, matched_size = (
        F.sum(F.when(cond, block_fraction).otherwise(0))
        for cond in (is_unmatched, ~is_unmatched)
    )
    min_matched_blocks = F.expr(
        f"count_if(NOT is_stray) / greatest(count_if(is_stray), {_MIN_ROWS_PER_BLOCK})"
    )
    block_counts = nodes.groupBy(*group_keys).agg(
        F.ceil(unmatched_size).alias("n_stray_blocks"),
        F.ceil(F.greatest(matched_size, min_matched_blocks)).alias("n_other_blocks"),
    )
    joined_df = LookupTable.of(block_counts.filter("n_stray_blocks > 0")).join_onto(
        nodes, group_keys, spread_by=["node"]
    )
    block_sql = "if(is_stray, pmod(xxhash64(node), n_stray_blocks), n_stray_blocks + pmod(xxhash64(node), n_other_blocks))"
    return replicate_to_tiles(
        joined_df,
        F.expr(block_sql),
        F.expr("n_stray_blocks + if(is_stray, n_other_blocks, 0)"),
    )


def compare_tiles(
    tiled_df: DataFrame,
    group_keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the two blocks of each tile. For diagonal tiles, both arguments are the same object."""

    def compare_blocks(tile: pa.Table) -> pa.Table:
        is_low = pc.equal(tile["block"], tile["low_block"])
        if tile["low_block"][0] == tile["high_block"][0]:
            return compare(tile, tile)
        return compare(tile.filter(is_low), tile.filter(pc.invert(is_low)))

    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiled_df.repartition(n_partitions, *group_keys, *TILE_KEYS)
        .groupBy(*group_keys, *TILE_KEYS)
        .applyInArrow(compare_blocks, schema)
    )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``left``, followed by ``right``.

    One edge from each node to its root preserves connectivity, however many edges ``adjacency`` contains.
    """
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    edges = np.stack([node_indices[rows], node_indices[len(left) + columns]])
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    return nodes[root[node_indices]]


def add_cluster_ids(nodes: DataFrame, salt_column: str) -> DataFrame:
    """Add ``class_id``, the minimum ``first_id`` per ``component``. ``salt_column`` identifies rows for salting."""
    nodes = materialise(nodes)
    cluster_ids = nodes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return SaltedJoin(nodes, ["component"]).join(nodes, cluster_ids, [salt_column])
