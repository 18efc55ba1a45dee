"""Near-duplicate embedding detection with a pivot-permutation index (Tellez, Chavez and Navarro, SISAP 2011).

Similar vectors rank a set of reference points, the pivots, in nearly the same order. Each vector is represented by
its nearest pivots in order (its permutation) and added to the posting lists of the first few. Two vectors in the
same list are candidates if their permutations share enough pivots, and candidates are verified by exact cosine
similarity. The number of pivots required depends on the size and distribution of the data, so it is tuned on a sample.

Identical vectors are indexed once. Vectors within half the threshold angle of the same pivot all match each other,
so matches in such a pivot group (``family``) are counted without comparisons. Posting lists are compared block by
block, and each task returns a match count and one edge per vector instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learngain.distributed.checkpoints import materialise
from learngain.distributed.components import connected_components
from learngain.distributed.lookup import SaltedJoin
from learngain.llm.arrays import build_list_column
from learngain.llm.linking import (
    compare_tiles,
    find_component_roots,
    tile_unmatched_nodes,
    add_cluster_ids,
)
from learngain.llm.vectors import (
    to_scaled_matrix,
    normalise_rows,
    sample_rows,
    nullify_invalid_vectors,
)

_EDGE_SCHEMA = "hub bigint, node bigint, n_linked bigint"
_SCORES_PER_BATCH = 2**22
_ROUNDING_MARGIN = 1e-5

# Below this size, comparing a group's vectors is cheaper than handling the group separately.
_MIN_PIVOT_GROUP_SIZE = 32


@dataclass(frozen=True)
class PivotSettings:
    """Vectors match if their cosine similarity is at least ``threshold``.

    Each vector is represented by its ``n_described`` nearest pivots and indexed under the first ``n_filed``;
    candidates must share ``min_shared`` pivots. The first two settings are increased until matches for ``n_trials``
    sampled vectors reach the target ``recall``. Pivots come from a sample that grows with the square root of the
    vector count, up to ``max_pivots``. Only these samples and one match per trial are collected to the driver.
    ``block_rows`` does not affect the result.
    """

    threshold: float = 0.95
    n_described: int = 24
    n_filed: int = 8
    min_shared: int = 6
    max_pivots: int = 32_768
    block_rows: int = 512
    recall: float = 0.99
    n_trials: int = 2000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 1 <= min(
            self.n_filed, self.max_pivots, self.block_rows
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )
        if not 0 < self.recall <= 1 or self.n_trials < 1:
            raise ValueError(
                "The recall must lie in (0, 1], and be measured on at least one trial."
            )
        if max(self.n_filed, self.min_shared) > self.n_described:
            raise ValueError("Neither n_filed nor min_shared may exceed n_described.")


def find_embedding_duplicates(
    embeddings: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` (the number of other rows it matches), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and the row with that id is kept. Every match
    meets the threshold in double precision. The index can miss matches, so it is tuned to a target recall (99 percent
    by default) on the hardest matches of a sample. This is an estimate over the whole table: recall may be lower for
    a group of vectors too small to be sampled.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. Vectors of different
    lengths never match. Duplicate rows count as separate vectors. A row with a null id is clustered too, but is kept
    only if every id in its component is null. Empty input returns an empty result.
    """
    rows = materialise(
        nullify_invalid_vectors(embeddings).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    nodes = materialise(
        rows.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(
            F.expr("min(row_id) AS node"),
            F.expr("min(vec_id) AS first_id"),
            F.expr("count(*) AS n_copies"),
        )
    )
    pivots = _choose_pivots(nodes, settings)
    settings = _tune_for_recall(nodes.select("vector"), pivots, settings)
    indexed_nodes = materialise(
        _add_pivot_permutations(nodes.drop("first_id"), pivots, settings)
    )
    edges = materialise(_find_similarity_edges(indexed_nodes, settings))

    degrees = edges.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    clusters = add_cluster_ids(
        connected_components(
            nodes.drop("vector"), edges.select("hub", "node").distinct()
        ),
        "node",
    )
    vector_clusters = nodes.select("node", "vector").join(
        clusters.join(degrees, "node", "left").hint("merge"), "node"
    )
    return (
        SaltedJoin(rows, ["vector"])
        .join(rows, vector_clusters, spread_by=["row_id"], how="left")
        .selectExpr(
            "vec_id",
            "coalesce(n_copies - 1, 0) + coalesce(n_linked, 0) AS n_links",
            "coalesce(class_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _choose_pivots(nodes: DataFrame, settings: PivotSettings) -> np.ndarray:
    """Choose pivots at least twice the threshold angle apart, from sampled vectors centred on their near-duplicates.

    If a group of near-duplicates contained many pivots, its members would rank them at random and be split up.
    """
    sample_size = min(settings.max_pivots, settings.n_filed * isqrt(nodes.count()))
    sample = normalise_rows(
        to_scaled_matrix(
            sample_rows(nodes.select("vector"), sample_size, seed=0)["vector"]
        )
    ).astype(np.float32)
    blocks = np.array_split(sample, len(sample) ** 2 // _SCORES_PER_BATCH + 1)
    centroids = normalise_rows(
        np.vstack(
            [
                block + (block @ sample.T >= settings.threshold) @ sample
                for block in blocks
            ]
        )
    )
    max_pivot_cosine = 2 * settings.threshold**2 - 1
    selected = np.ones(len(centroids), bool)
    for index, pivot in enumerate(centroids):
        if selected[index]:
            selected[index + 1 :] &= centroids[index + 1 :] @ pivot < max_pivot_cosine
    return centroids[selected]


def _tune_for_recall(
    vectors: DataFrame, pivots: np.ndarray, settings: PivotSettings
) -> PivotSettings:
    """Return settings with ``n_filed`` and ``n_described`` raised to meet the target recall, up to all pivots.

    The target must hold for the least similar real matches of sampled vectors. Duplicates may be too rare to appear
    in a sample, so it must also hold for synthetic matches made by rotating each vector by the full threshold angle.
    """
    if len(pivots) <= settings.n_filed:
        return settings
    sample = sample_rows(vectors, settings.n_trials, seed=1)["vector"]
    lengths = pc.list_value_length(sample).to_numpy()
    queries = normalise_rows(
        to_scaled_matrix(sample, max(lengths.max(), pivots.shape[1]))
    )
    real_pairs = _find_farthest_matches(vectors, queries, lengths, settings.threshold)
    synthetic_pairs = queries, _rotate_randomly(queries, lengths, settings.threshold)

    pivot_counts = np.array([settings.n_filed, settings.n_described])
    for left_vectors, right_vectors in (real_pairs, synthetic_pairs):
        required = _count_required_pivots(
            left_vectors, right_vectors, pivots, settings.min_shared
        )
        # Leave a margin of two standard deviations so that sampling noise does not stop tuning early.
        expected_misses = len(required) * (1 - settings.recall)
        allowed_misses = max(
            expected_misses - 2 * np.sqrt(expected_misses * settings.recall), 0
        )
        while (missed := required > pivot_counts).any(axis=1).sum() > allowed_misses:
            pivot_counts[missed.sum(axis=0).argmax()] += 1
    return replace(
        settings, n_filed=int(pivot_counts[0]), n_described=int(pivot_counts.max())
    )


def _find_farthest_matches(
    vectors: DataFrame, queries: np.ndarray, lengths: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the queries that have a non-parallel match and the farthest match of each, in one brute-force pass."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)
    n_dims = queries.shape[1]
    batch_size = _SCORES_PER_BATCH // max(queries.shape) + 1

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch.slice(start, batch_size)
            for input_batch in batches
            for start in range(0, len(input_batch), batch_size)
        ):
            cosines = (
                broadcast_queries.value
                @ normalise_rows(to_scaled_matrix(batch["vector"], n_dims)).T
            )
            same_length = (
                lengths[:, None] == pc.list_value_length(batch["vector"]).to_numpy()
            )
            cosines[(cosines < threshold) | ~same_length] = 1
            min_cosines = cosines.min(axis=1)
            matched = np.flatnonzero(min_cosines < 1 - _ROUNDING_MARGIN)
            farthest = batch["vector"].take(cosines[matched].argmin(axis=1))
            yield pa.record_batch(
                {"trial": matched, "cosine": min_cosines[matched], "vector": farthest}
            )

    schema = StructType(
        [*StructType.fromDDL("trial bigint, cosine double"), *vectors.schema]
    )
    global_farthest = F.expr("min(struct(cosine, vector)).vector AS vector")
    matches = (
        vectors.mapInArrow(compare_batches, schema)
        .groupBy("trial")
        .agg(global_farthest)
        .toArrow()
    )
    return queries[matches["trial"].to_numpy()], to_scaled_matrix(
        matches["vector"], n_dims
    )


def _rotate_randomly(
    vectors: np.ndarray, lengths: np.ndarray, cosine: float
) -> np.ndarray:
    """Randomly rotate each unit vector within its unpadded dimensions to the given cosine with the original."""
    orthogonal = np.random.default_rng(0).normal(size=vectors.shape) * (
        np.arange(vectors.shape[1]) < lengths[:, None]
    )
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalise_rows(orthogonal)


def _count_required_pivots(
    left_vectors: np.ndarray,
    right_vectors: np.ndarray,
    pivots: np.ndarray,
    min_shared: int,
) -> np.ndarray:
    """Return the minimum ``n_filed`` and ``n_described`` that make each pair of vectors a candidate."""
    (n_pivots, n_dims), required = pivots.shape, np.zeros((len(left_vectors), 2), int)
    kth_indices = [0, np.clip(min_shared, 1, n_pivots) - 1]
    batch_size = _SCORES_PER_BATCH // (2 * n_pivots) + 1
    for start in range(0, len(left_vectors), batch_size):
        pairs = np.stack(
            [
                side[start : start + batch_size, :n_dims]
                for side in (left_vectors, right_vectors)
            ]
        )
        max_ranks = np.argsort(np.argsort(-pairs @ pivots.T)).max(axis=0) + 1
        required[start : start + batch_size] = np.partition(max_ranks, kth_indices)[
            :, kth_indices
        ]
    return required


def _add_pivot_permutations(
    nodes: DataFrame, pivots: np.ndarray, settings: PivotSettings
) -> DataFrame:
    """Add ``permutation`` (nearest pivot first) and ``family`` (the pivot within half the threshold angle, if any)."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)
    (n_pivots, n_dims), half_angle_cosine = (
        pivots.shape,
        np.sqrt((1 + settings.threshold) / 2) + _ROUNDING_MARGIN,
    )
    n_nearest = min(settings.n_described, n_pivots)
    batch_size = _SCORES_PER_BATCH // max(n_pivots, n_dims) + 1

    def rank_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch.slice(start, batch_size)
            for input_batch in batches
            for start in range(0, len(input_batch), batch_size)
        ):
            cosines = (
                normalise_rows(to_scaled_matrix(batch["vector"], n_dims)).astype(
                    np.float32
                )
                @ broadcast_pivots.value.T
            )
            nearest = np.argpartition(-cosines, n_nearest - 1)[:, :n_nearest]
            ranked = np.take_along_axis(
                nearest, np.argsort(-np.take_along_axis(cosines, nearest, 1)), 1
            )
            offsets = n_nearest * np.arange(len(batch) + 1)
            batch = batch.append_column(
                "permutation",
                build_list_column(ranked.ravel().astype(np.int32), offsets),
            )
            is_ungrouped = (cosines.max(axis=1) < half_angle_cosine) | (
                pc.list_value_length(batch["vector"]).to_numpy() != n_dims
            )
            yield batch.append_column(
                "family", pa.array(ranked[:, 0], mask=is_ungrouped)
            )

    added_fields = StructType.fromDDL("permutation array<int>, family bigint")
    return nodes.mapInArrow(rank_pivots, StructType([*nodes.schema, *added_fields]))


def _find_similarity_edges(
    indexed_nodes: DataFrame, settings: PivotSettings
) -> DataFrame:
    """Return ``hub``-to-``node`` edges connecting all matching nodes, with partial ``n_linked`` counts per node.

    Pivots are far enough apart that vectors in different pivot groups never match, so only pairs involving an
    ungrouped node (``is_stray``) are compared.
    """
    pivot_groups = (
        indexed_nodes.filter("family IS NOT NULL")
        .groupBy("family")
        .agg(
            F.expr("min(node) AS hub"),
            F.expr("sum(n_copies) AS n_members"),
            F.expr("count(*) AS n_nodes"),
        )
        .filter(F.col("n_nodes") >= _MIN_PIVOT_GROUP_SIZE)
    )
    nodes_with_groups = indexed_nodes.join(
        F.broadcast(materialise(pivot_groups)), "family", "left"
    )
    postings = nodes_with_groups.selectExpr(
        *indexed_nodes.drop("family").columns,
        "hub IS NULL AS is_stray",
        "size(vector) AS length",
        f"explode(slice(permutation, 1, {settings.n_filed})) AS pivot",
    )
    posting_list_keys = ["length", "pivot"]
    tiled = tile_unmatched_nodes(
        postings, posting_list_keys, F.lit(1 / settings.block_rows)
    )
    block_edges = compare_tiles(
        tiled,
        posting_list_keys,
        partial(_find_block_edges, settings=settings),
        _EDGE_SCHEMA,
    )
    return block_edges.union(
        nodes_with_groups.filter("hub IS NOT NULL").selectExpr(
            "hub", "node", "n_members - n_copies"
        )
    )


def _find_block_edges(
    left: pa.Table, right: pa.Table, settings: PivotSettings
) -> pa.Table:
    """Compare two blocks of a posting list. Return each matched vector's matching row count and an edge to its root."""
    is_match = _candidates(left, right, settings)
    if left is right:
        is_match = np.triu(is_match, 1)
    rows = np.flatnonzero(is_match.any(axis=1))
    columns = np.flatnonzero(is_match.any(axis=0))
    left_vectors = to_scaled_matrix(left["vector"].take(rows))
    right_vectors = to_scaled_matrix(right["vector"].take(columns))
    cosines = (
        left_vectors
        @ right_vectors.T
        / np.sqrt(
            np.outer(
                np.square(left_vectors).sum(axis=1),
                np.square(right_vectors).sum(axis=1),
            )
        )
    )
    is_match[np.ix_(rows, columns)] &= cosines >= settings.threshold

    nodes = [side["node"].to_numpy() for side in (left, right)]
    n_linked = np.concatenate(
        [
            is_match @ right["n_copies"].to_numpy(),
            left["n_copies"].to_numpy() @ is_match,
        ]
    )
    edges = {
        "hub": find_component_roots(*nodes, is_match),
        "node": np.concatenate(nodes),
        "n_linked": n_linked,
    }
    return pa.table({name: values[n_linked > 0] for name, values in edges.items()})


def _candidates(left: pa.Table, right: pa.Table, settings: PivotSettings) -> np.ndarray:
    """Flag pairs that share enough pivots. A pair in several posting lists counts only under the lowest pivot id."""
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)), bool)
    flat_permutations = np.concatenate(
        [pc.list_flatten(side["permutation"]).to_numpy() for side in (left, right)]
    )
    pivots, local_ids = np.unique(flat_permutations, return_inverse=True)
    left_permutations, right_permutations = np.split(
        local_ids.reshape(len(left) + len(right), -1), [len(left)]
    )

    def build_inverted_index(permutations: np.ndarray) -> np.ndarray:
        posting_lists = np.zeros((len(pivots), len(right)), bool)
        posting_lists[permutations, np.arange(len(right))[:, None]] = True
        return posting_lists

    def count_shared_pivots(
        permutations: np.ndarray, posting_lists: np.ndarray
    ) -> np.ndarray:
        # Accumulate one rank at a time so that memory use does not grow with permutation length.
        counts = np.zeros(
            (len(left), len(right)), np.min_scalar_type(permutations.shape[1])
        )
        for pivots_at_rank in permutations.T:
            counts += posting_lists[pivots_at_rank]
        return counts

    n_shared = count_shared_pivots(
        left_permutations, build_inverted_index(right_permutations)
    )
    in_lower_lists = (
        build_inverted_index(right_permutations[:, : settings.n_filed])
        & (pivots < left["pivot"][0].as_py())[:, None]
    )
    counted_elsewhere = (
        count_shared_pivots(left_permutations[:, : settings.n_filed], in_lower_lists)
        > 0
    )
    return (
        n_shared >= min(settings.min_shared, left_permutations.shape[1])
    ) & ~counted_elsewhere
