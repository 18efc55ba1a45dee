"""Near-duplicate text clustering: BagMinHash LSH generates candidates, and exact multiset Jaccard verifies them.

Two texts that share a bucket and meet the threshold always end up in the same cluster, without enumerating all
pairs in the bucket:

1. Deduplicate identical texts into a single node.
2. Compare each bucket's members with its representative (``leader``), the most central member. This clusters a
   group of near-duplicates in linear time.
3. A member outside its representative's cluster is unmatched (``is_stray``), but may still match another member.
   That requires enough shingles in common with other clusters, so counting them prunes texts that only share
   boilerplate.
4. Compare the remaining unmatched nodes exactly with every node in their neighbourhood, block by block.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.components import connected_components
from learngain.distributed.lookup import SaltedJoin
from learngain.distributed.ranking import get_top_n_rows
from learngain.llm.arrays import lengths_to_row_indices
from learngain.llm.bag_minhash import ShingleBags
from learngain.llm.batches import map_arrow_column
from learngain.llm.linking import (
    compare_tiles,
    find_component_roots,
    tile_unmatched_nodes,
    add_cluster_ids,
)
from learngain.llm.words import text_or_empty

_PAIRS_PER_SHARD = 256
_TEXTS_PER_BLOCK = 1024
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class MinHashSettings:
    """Texts match if the weighted Jaccard of their ``shingle_words``-word shingle bags is at least ``threshold``.

    A pair with similarity s shares no bucket with probability ``(1 - s**band_size) ** n_bands``: three in a million
    at the default threshold. ``block_shingles`` limits how much one task compares and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.n_bands, self.band_size, self.block_shingles
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )


def cluster_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` (the two are equal).

    Texts are never truncated. A text shorter than one shingle matches only texts with identical words, and null,
    empty and blank texts form a single cluster. Duplicate rows get the same result. Rows that share an id are each
    clustered by their own text. A row with a null id is clustered too, but is kept only if every id in its cluster
    is null. Empty input returns an empty result.
    """
    rows, nodes = _cluster_documents(documents, settings)
    clustered = SaltedJoin(rows, ["digest"]).join(
        rows, nodes.select("digest", "class_id"), spread_by=["row_id"]
    )
    return clustered.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")


def remove_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row with the smallest id per :func:`cluster_near_duplicates` cluster, with the input columns."""
    _, nodes = _cluster_documents(documents, settings)
    min_id_nodes = nodes.filter("first_id <=> class_id").groupBy("component")
    keys_to_keep = min_id_nodes.agg(
        F.min(_row_key(F.col("first_id"), F.col("digest"))).alias("key")
    )
    keyed = documents.select(
        F.struct("*").alias("row"),
        _row_key(F.col("doc_id"), _text_digest()).alias("key"),
    )
    deduplicated = get_top_n_rows(keyed, 1, ["key"], per=["key"])
    return deduplicated.join(keys_to_keep.hint("merge"), "key", "left_semi").select(
        "row.*"
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _row_key(doc_id: Column, digest: Column) -> Column:
    """Build a null-safe join key as a struct of the document id and text digest."""
    return F.struct(doc_id.cast("bigint").alias("doc_id"), digest.alias("digest"))


def _cluster_documents(
    documents: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and each digest's ``first_id``, ``component`` and ``class_id``."""

    def compute_lsh_buckets(texts: pa.Array) -> list[pa.Array]:
        return [
            ShingleBags(texts, settings.shingle_words).band_buckets(
                settings.n_bands, settings.band_size
            )
        ]

    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        _text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )
    bucketed = map_arrow_column(
        texts, "text", compute_lsh_buckets, "buckets array<bigint>"
    )
    rows = materialise(bucketed.withColumn("row_id", F.monotonically_increasing_id()))
    nodes = materialise(
        rows.groupBy("digest", "buckets").agg(
            F.expr("min(doc_id) AS first_id"), F.expr("min(row_id) AS node")
        )
    )
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_join = SaltedJoin(entries, ["bucket"])
    members = _get_bucket_members(entries, bucket_join)
    bags = _build_shingle_bags(
        texts, nodes.join(members, "node", "left_semi"), settings
    )

    clusters = materialise(
        connected_components(
            nodes.drop("buckets"), _link_to_representatives(members, bags, settings)
        )
    )
    mixed_members = _get_mixed_bucket_members(
        members, clusters.select("node", "component"), bucket_join
    )
    cluster_edges = _link_unmatched_nodes(mixed_members, bags, bucket_join, settings)
    cluster_nodes = clusters.selectExpr("digest", "first_id", "component AS node")
    return rows.drop("buckets"), add_cluster_ids(
        connected_components(cluster_nodes, cluster_edges, ["digest"]), "digest"
    )


def _get_bucket_members(entries: DataFrame, bucket_join: SaltedJoin) -> DataFrame:
    """Return the entries of multi-node buckets. The ``leader`` is the member with the most collisions overall."""
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.expr("count(*) - 1 AS n_mates"))
        .filter("n_mates > 0")
    )
    centrality = F.sum("n_mates").over(Window.partitionBy("node"))
    members = materialise(
        bucket_join.join(entries, shared_buckets, spread_by=["node"]).withColumn(
            "n_mates", centrality
        )
    )
    representatives = members.groupBy("bucket").agg(
        F.expr("max_by(node, struct(n_mates, node)) AS leader")
    )
    return materialise(
        bucket_join.join(members.drop("n_mates"), representatives, spread_by=["node"])
    )


def _build_shingle_bags(
    texts: DataFrame, nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compute ``shingles`` for the given nodes, numbering each occurrence of a repeated shingle."""

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        return [ShingleBags(batch, settings.shingle_words).numbered_copies()]

    node_keys = nodes.select(
        "node", _row_key(F.col("first_id"), F.col("digest")).alias("key")
    )
    node_texts = texts.select(
        _row_key(F.col("doc_id"), F.col("digest")).alias("key"), "text"
    ).join(node_keys, "key")
    deduplicated = node_texts.select("node", "text").dropDuplicates(["node"])
    return materialise(
        map_arrow_column(
            deduplicated, "text", compute_shingles, "shingles array<bigint>"
        )
    )


def _link_to_representatives(
    members: DataFrame, bags: DataFrame, settings: MinHashSettings
) -> DataFrame:
    pairs = materialise(
        members.filter("node != leader").select("leader", "node").distinct()
    )
    representative_bags = bags.selectExpr(
        "node AS leader", "shingles AS leader_shingles"
    )
    return (
        SaltedJoin(pairs, ["leader"], _PAIRS_PER_SHARD)
        .join(
            pairs.join(bags.hint("merge"), "node"),
            representative_bags,
            spread_by=["node"],
        )
        .selectExpr(
            "leader",
            "node",
            "size(shingles) + size(leader_shingles) AS n_both",
            "explode(array(size(array_intersect(shingles, leader_shingles)))) AS n_common",
        )
        .filter(
            F.expr("if(n_both = 0, 1D, n_common / (n_both - n_common))")
            >= settings.threshold
        )
        .select("leader", "node")
    )


def _link_unmatched_nodes(
    mixed_members: DataFrame,
    bags: DataFrame,
    bucket_join: SaltedJoin,
    settings: MinHashSettings,
) -> DataFrame:
    """Find edges between clusters that the comparison with bucket representatives missed."""
    candidates = mixed_members.groupBy("node", "component").agg(
        F.expr("any(is_stray) AS is_stray")
    )
    candidates = materialise(candidates.join(bags.hint("merge"), "node"))
    remaining = materialise(
        mixed_members.join(
            _find_unlinkable_nodes(candidates, settings.threshold).hint("merge"),
            "node",
            "left_anti",
        )
    )
    unmatched = remaining.filter("is_stray")
    if unmatched.isEmpty():
        return unmatched.select("leading", "component")

    neighbourhoods = _group_unresolved_clusters(
        bucket_join.join(
            remaining, unmatched.select("bucket").distinct(), ["node"], "left_semi"
        )
    )
    block_fraction = F.expr(
        f"least(1D, greatest(size(shingles) / {settings.block_shingles}, 1 / {_TEXTS_PER_BLOCK}))"
    )
    tiled = tile_unmatched_nodes(
        materialise(candidates.join(neighbourhoods.hint("merge"), "node")),
        ["neighbourhood"],
        block_fraction,
    )
    compare = partial(_find_cluster_edges, threshold=settings.threshold)
    return compare_tiles(
        tiled, ["neighbourhood"], compare, "hub bigint, component bigint"
    ).distinct()


def _get_mixed_bucket_members(
    members: DataFrame, clusters: DataFrame, bucket_join: SaltedJoin
) -> DataFrame:
    """Return members of buckets spanning several clusters; ``is_stray`` flags those outside the representative's."""
    clustered = materialise(members.join(clusters.hint("merge"), "node"))
    mixed_buckets = (
        clustered.groupBy("bucket")
        .agg(
            F.expr("max(if(node = leader, component, NULL)) AS leading"),
            F.expr("min(component) != max(component) AS is_mixed"),
        )
        .filter("is_mixed")
    )
    mixed_members = bucket_join.join(clustered, mixed_buckets, spread_by=["node"])
    return materialise(
        mixed_members.selectExpr(
            "bucket", "node", "component", "leading", "component != leading AS is_stray"
        )
    )


def _find_unlinkable_nodes(candidates: DataFrame, threshold: float) -> DataFrame:
    """Find unmatched nodes that share too small a fraction of shingles with other clusters to reach the threshold."""
    node_shingles = candidates.selectExpr(
        "node", "component", "is_stray", "explode(shingles) AS shingle"
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(F.expr("min(component) != max(component) AS spans"))
        .filter("spans")
    )
    unmatched_shingles = node_shingles.filter("is_stray")
    flagged = SaltedJoin(unmatched_shingles, ["shingle"]).join(
        unmatched_shingles, shared_shingles, spread_by=["node"], how="left"
    )
    overlap_ratios = flagged.groupBy("node").agg(
        F.expr("count(spans) / count(*) AS share")
    )
    return overlap_ratios.filter(F.col("share") < threshold).select("node")


def _group_unresolved_clusters(unresolved_members: DataFrame) -> DataFrame:
    """Group the members of buckets with unmatched nodes. Clusters these buckets connect share a ``neighbourhood``."""
    entries = materialise(unresolved_members)
    nodes = entries.selectExpr("node AS text", "component AS node").distinct()
    components = connected_components(
        nodes, entries.select("leading", "component").distinct(), ["text"]
    )
    return components.selectExpr("text AS node", "component AS neighbourhood")


def _find_cluster_edges(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Return edges connecting the clusters of all matching texts across two blocks."""
    sizes = [
        pc.list_value_length(side["shingles"]).to_numpy().astype(np.int64)
        for side in (left, right)
    ]
    n_common = _count_shared_shingles(
        [pc.list_flatten(side["shingles"]).to_numpy() for side in (left, right)], sizes
    )
    is_match = n_common / (np.add.outer(*sizes) - n_common) >= threshold
    components = [side["component"].to_numpy() for side in (left, right)]
    edges = np.stack(
        [find_component_roots(*components, is_match), np.concatenate(components)]
    )
    roots, targets = np.unique(edges[:, edges[0] != edges[1]], axis=1)
    return pa.table({"hub": roots, "component": targets})


def _count_shared_shingles(
    shingles: list[np.ndarray], sizes: list[np.ndarray]
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right bags by multiplying binary incidence matrices."""
    common = np.intersect1d(*shingles)
    column_indices = [
        pc.index_in(side, pa.array(common)).fill_null(-1).to_numpy()
        for side in shingles
    ]
    row_indices = [lengths_to_row_indices(side) for side in sizes]

    def build_incidence_matrix(side: int, start: int) -> np.ndarray:
        matrix = np.zeros(
            (len(sizes[side]), min(_SHINGLES_PER_PRODUCT, len(common) - start)),
            np.float32,
        )
        in_chunk = np.flatnonzero(
            (column_indices[side] >= start)
            & (column_indices[side] < start + _SHINGLES_PER_PRODUCT)
        )
        matrix[row_indices[side][in_chunk], column_indices[side][in_chunk] - start] = 1
        return matrix

    products = (
        build_incidence_matrix(0, start) @ build_incidence_matrix(1, start).T
        for start in range(0, len(common), _SHINGLES_PER_PRODUCT)
    )
    return sum(products, np.zeros((len(sizes[0]), len(sizes[1]))))
