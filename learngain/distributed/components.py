"""Connected components by iterative graph contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.lookup import LookupTable

# Duplicate clusters are mostly star graphs, which these passes contract in one step. They do little for chains.
_STAR_PASSES = (0, 2)

# Reduce the number of tasks and output files as the graph shrinks with each pass.
_MIN_EDGES_PER_TASK = 10_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, spread_by: Sequence[str] = ("node",)
) -> DataFrame:
    """Add a ``component`` column to ``nodes`` with the representative ``node`` of each connected component.

    ``edges`` has two node columns; putting hub nodes in the first reduces the number of passes. Most passes
    merge each node into its minimum-hash neighbour, using a new seed each time. This shrinks even a long
    chain by a constant factor, so the number of passes is logarithmic in the size of the largest component.
    If many rows share a node, set ``spread_by`` to columns that distinguish them, for use in salting.
    """
    edges = materialise(edges.toDF("a", "b").filter("a != b"))
    mappings: list[LookupTable] = []
    while n_edges := edges.count():
        n_partitions = n_edges // _MIN_EDGES_PER_TASK + 1
        edges = edges.coalesce(n_partitions)
        mapping_df = (
            _contract_stars(edges)
            if len(mappings) in _STAR_PASSES
            else _contract_random_neighbours(edges, len(mappings))
        )
        mapping = LookupTable.of(mapping_df.coalesce(n_partitions))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, ["b"]), "b", mapping, ["a"]
        )
        edges = materialise(
            contracted.filter("a != b").distinct().coalesce(n_partitions)
        )
        mappings.append(mapping)

    # Compose the mappings in reverse, starting with the smallest, so the full node table is joined only once.
    while len(mappings) > 1:
        next_mapping = mappings.pop()
        mappings[-1] = LookupTable.of(
            _relabel_nodes(mappings[-1].table, "merged", next_mapping, ["member"])
        )
    labelled = nodes.withColumn("component", F.col("node"))
    return (
        _relabel_nodes(labelled, "component", mappings[0], spread_by)
        if mappings
        else labelled
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest source of its incoming edges, or to itself if it has none."""
    endpoints = edges.selectExpr("stack(2, b, a, a, NULL) AS (member, hub)")
    return endpoints.groupBy("member").agg(
        F.expr("coalesce(min(hub), member) AS merged")
    )


def _contract_random_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (member, neighbour)"
    )
    return neighbours.groupBy("member").agg(
        F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS merged")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping: LookupTable, spread_by: Sequence[str]
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, leaving unmapped nodes unchanged."""
    representatives = mapping.select(
        F.col("member").alias(node_col), F.col("merged").alias("_successor")
    )
    joined = representatives.join_onto(df, [node_col], spread_by, "left")
    return joined.withColumn(node_col, F.coalesce("_successor", node_col)).select(
        *df.columns
    )
