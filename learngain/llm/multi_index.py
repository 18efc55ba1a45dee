"""Approximate cosine nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

The two halves of each unit vector are quantised separately, so K centroids per half give K * K cells. A query uses
a heap to probe cells in order of summed distance until it has enough candidates, which are then reranked by exact
cosine similarity. The required candidate count depends on the data, so it is calibrated against brute force.

Entries are ordered by cell and split into equal-sized shards, so a skewed cell spans several shards. Each task
processes one shard with one block of the queries that probe it, and returns only the top k results per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learngain.distributed.checkpoints import materialise
from learngain.distributed.concurrency import spread_out
from learngain.distributed.lookup import SHARD, SaltedJoin
from learngain.distributed.ranking import get_top_n_rows
from learngain.llm.arrays import (
    lengths_to_offsets,
    build_list_column,
    concat_ranges,
    mark_run_starts,
)
from learngain.llm.batches import split_batches_by_bytes
from learngain.llm.vectors import (
    to_scaled_matrix,
    normalise_rows,
    sample_rows,
    nullify_invalid_vectors,
)

_ROWS_PER_CELL = 8
_KMEANS_ITERATIONS = 15
_MIN_CANDIDATES_PER_NEIGHBOUR = 20
_QUERY_BATCH_SIZE = 64
_ROUNDING_MARGIN = 1e-9
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, cell bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Up to ``max_centroids`` per half are fitted on at most ``sample_size`` vectors, but every vector is indexed.
    The search is calibrated to reach ``recall`` on at most ``n_trials`` vectors. Only these samples and the cell
    sizes are collected and broadcast. ``block_rows`` limits the vectors per task and does not affect the result.
    """

    recall: float = 0.98
    max_centroids: int = 512
    sample_size: int = 20_000
    n_trials: int = 400
    block_rows: int = 4096

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall <= 1
            or min(self.max_centroids, self.sample_size, self.n_trials, self.block_rows)
            < 1
        ):
            raise ValueError(
                "The recall must lie in (0, 1], and all sizes must be positive."
            )


class Quantiser(NamedTuple):
    """Product quantiser over the two halves of a vector. ``centroids`` has shape (2, K, dimensions per half)."""

    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Quantiser:
        """Run k-means on each half of the sampled unit vectors, using the first rows as initial centroids."""
        halves = np.stack(
            np.hsplit(np.pad(sample, [(0, 0), (0, sample.shape[1] % 2)]), 2)
        )
        centroids = halves[:, :n_centroids].copy()
        for points, codebook in zip(halves, centroids, strict=True):
            for _ in range(_KMEANS_ITERATIONS):
                nearest = (
                    np.square(codebook).sum(axis=1) - 2 * points @ codebook.T
                ).argmin(axis=1)
                sums = np.zeros_like(codebook)
                counts = np.bincount(nearest, minlength=len(codebook))[:, None]
                np.add.at(sums, nearest, points)
                np.divide(sums, counts, out=codebook, where=counts > 0)
        return cls(centroids)

    def distances(self, vectors: pa.Array) -> np.ndarray:
        """Return squared distances to the centroids, up to a constant per half, with shape (vectors, 2, K)."""
        halves = np.stack(
            np.hsplit(
                normalise_rows(to_scaled_matrix(vectors, 2 * self.centroids.shape[2])),
                2,
            )
        )
        dot_products = halves @ self.centroids.swapaxes(1, 2)
        return np.square(self.centroids).sum(axis=2) - 2 * dot_products.swapaxes(0, 1)

    def cells(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's cell id, which encodes its pair of nearest centroids."""
        return self.distances(vectors).argmin(axis=2) @ [self.centroids.shape[1], 1]


def find_nearest_cells(
    distances: np.ndarray, cell_sizes: list[int], n_candidates: int
) -> list[int]:
    """List non-empty cells by summed distance until they cover ``n_candidates`` rows (multi-sequence algorithm)."""
    n_centroids = distances.shape[1]
    first_order, second_order = np.argsort(distances, kind="stable").tolist()
    first_dists, second_dists = np.sort(distances).tolist()
    heap = [(first_dists[0] + second_dists[0], 0, 0)]
    cells = []
    while heap and n_candidates > 0:
        _, row, column = heapq.heappop(heap)
        cell = first_order[row] * n_centroids + second_order[column]
        if cell_sizes[cell]:
            cells.append(cell)
            n_candidates -= cell_sizes[cell]
        if column + 1 < n_centroids:
            heapq.heappush(
                heap, (first_dists[row] + second_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < n_centroids:
            heapq.heappush(heap, (first_dists[row + 1] + second_dists[0], row + 1, 0))
    return cells


def find_nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 5,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to the smaller id.
    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated, and queries with the same
    id share one result list. If either input is empty, so is the result.
    """
    valid_queries = (
        nullify_invalid_vectors(queries)
        .dropna()
        .distinct()
        .withColumnRenamed("vec_id", "query_id")
    )
    index = MultiIndex.build(embeddings, settings)
    if index is None:
        return queries.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )
    return index.search(valid_queries, k, index.candidates_needed(k))


@dataclass(frozen=True)
class MultiIndex:
    """Materialised ``entries`` with their ``cell``, plus the quantiser and cell sizes used to route queries."""

    entries: DataFrame
    quantiser: Quantiser
    cell_sizes: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> MultiIndex | None:
        """Build an index of all valid vectors, or return ``None`` if there are none."""
        valid_df = materialise(nullify_invalid_vectors(embeddings).dropna().distinct())
        sample = normalise_rows(
            to_scaled_matrix(
                sample_rows(valid_df, settings.sample_size, seed=0)["vector"]
            )
        )
        if not len(sample):
            return None
        n_centroids = min(
            isqrt(valid_df.count() // _ROWS_PER_CELL) + 1,
            settings.max_centroids,
            len(sample),
        )
        quantiser = Quantiser.fit(sample, n_centroids)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "vector"):
                yield batch.append_column(
                    "cell", pa.array(quantiser.cells(batch["vector"]))
                )

        entries = materialise(
            valid_df.mapInArrow(
                assign_cells,
                StructType([*valid_df.schema, *StructType.fromDDL("cell bigint")]),
            )
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(n_centroids**2, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, quantiser, cell_sizes, settings)

    def candidates_needed(self, k: int) -> int:
        """Estimate the candidate count for the target recall, using one brute-force search for sampled entries."""
        queries = sample_rows(
            self.entries.selectExpr("vec_id AS query_id", "vector"),
            self.settings.n_trials,
            seed=1,
        )

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "vector"):
                yield from _rerank(
                    queries, pa.table(batch), [slice(None)] * len(queries), k
                ).to_batches()

        ground_truth = _select_top_k(
            self.entries.mapInArrow(search_brute_force, _SEARCH_RESULT_SCHEMA), k
        ).collect()
        distances = dict(
            zip(
                queries["query_id"].to_pylist(),
                self.quantiser.distances(queries["vector"]),
                strict=True,
            )
        )
        required_counts = []
        for neighbour in ground_truth:
            cell_distances = np.add.outer(*distances[neighbour.query_id]).ravel()
            required_counts.append(
                self.cell_sizes[cell_distances < cell_distances[neighbour.cell]].sum()
                + 1
            )
        n_candidates = np.quantile(
            required_counts or [0], self.settings.recall, method="higher"
        )
        return max(int(n_candidates), _MIN_CANDIDATES_PER_NEIGHBOUR * k)

    def search(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        """Return the ``k`` nearest of at least ``n_candidates`` entries for each ``query_id`` and valid ``vector``."""
        probes = materialise(
            self._probes(queries, n_candidates).withColumn("length", F.size("vector"))
        )
        salted_join = SaltedJoin(probes, ["shard", "length"], self.settings.block_rows)
        tile_keys = ["shard", "length", SHARD]
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def rerank_tile(tile_queries: pa.Table, entries: pa.Table) -> pa.Table:
            entries = entries.sort_by("cell")
            cells = entries["cell"].to_numpy()

            def get_cell_rows(cell_ids: np.ndarray) -> np.ndarray:
                starts = np.searchsorted(cells, cell_ids)
                return concat_ranges(
                    starts, np.searchsorted(cells, cell_ids, side="right") - starts
                )

            return _rerank(
                tile_queries,
                entries,
                (get_cell_rows(ids.values.to_numpy()) for ids in tile_queries["cells"]),
                k,
            )

        salted_dfs = salted_join.spread(probes, ["query_id"]), salted_join.repeat(
            self._sharded_entries()
        )
        query_groups, entry_groups = (
            df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
            for df in salted_dfs
        )
        top_k_df = _select_top_k(
            query_groups.cogroup(entry_groups).applyInArrow(
                rerank_tile, _SEARCH_RESULT_SCHEMA
            ),
            k,
        )
        return top_k_df.selectExpr("query_id", "position AS rank", "vec_id", "score")

    def _sharded_entries(self) -> DataFrame:
        """Assign each entry a shard by hashing it to a position within its cell's offset range."""
        sizes = self.cell_sizes
        layout = {
            "cell": np.arange(len(sizes)),
            "first": lengths_to_offsets(sizes)[:-1],
            "n": sizes,
        }
        cells = self.entries.sparkSession.createDataFrame(pa.table(layout))
        shard_sql = f"(first + pmod(xxhash64(vec_id, vector), n)) DIV {self.settings.block_rows} AS shard"
        joined_df = self.entries.join(F.broadcast(cells), "cell")
        return joined_df.selectExpr(
            "vec_id", "vector", "cell", shard_sql, "size(vector) AS length"
        )

    def _probes(self, queries: DataFrame, n_candidates: int) -> DataFrame:
        """Return one row per query and probed shard, with the ``cells`` to scan in that shard."""
        quantiser = self.quantiser
        cell_sizes = self.cell_sizes
        block_rows = self.settings.block_rows

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offsets = lengths_to_offsets(cell_sizes)
            sizes = cell_sizes.tolist()
            first_shard = offsets[:-1] // block_rows
            n_shards = (offsets[1:] - 1) // block_rows - first_shard + 1
            for input_batch in batches:
                for batch in (
                    input_batch.slice(i, _QUERY_BATCH_SIZE)
                    for i in range(0, len(input_batch), _QUERY_BATCH_SIZE)
                ):
                    query_cells = [
                        find_nearest_cells(row, sizes, n_candidates)
                        for row in quantiser.distances(batch["vector"])
                    ]
                    cells = np.concatenate(
                        [sorted(cell_ids) for cell_ids in query_cells]
                    )
                    query_indices = np.repeat(
                        np.arange(len(batch)), list(map(len, query_cells))
                    ).repeat(n_shards[cells])
                    shards = concat_ranges(first_shard[cells], n_shards[cells])
                    starts = np.flatnonzero(mark_run_starts(query_indices, shards))
                    cell_lists = build_list_column(
                        cells.repeat(n_shards[cells]).astype(np.int32),
                        np.append(starts, len(shards)),
                    )
                    probes = batch.take(query_indices[starts]).append_column(
                        "shard", pa.array(shards[starts])
                    )
                    yield probes.append_column("cells", cell_lists)

        schema = StructType(
            [*queries.schema, *StructType.fromDDL("shard bigint, cells array<int>")]
        )
        return spread_out(queries).mapInArrow(generate_probes, schema)


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    return get_top_n_rows(scored_df, k, [F.desc("score"), "vec_id"], per=["query_id"])


def _rerank(
    queries: pa.Table,
    entries: pa.Table,
    candidates: Iterable[np.ndarray | slice],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` by exact cosine similarity among the entries at its candidate indices."""
    query_dims, entry_dims = (
        pc.list_value_length(table["vector"]).to_numpy() for table in (queries, entries)
    )
    matrix = to_scaled_matrix(entries["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    ids = entries["vec_id"].to_numpy()
    positions = np.arange(len(entries))
    query_ids = queries["query_id"].to_numpy()
    query_matrix = to_scaled_matrix(queries["vector"], matrix.shape[1])

    neighbour_rows, scores = [], []
    for query_id, dim, query, indices in zip(
        query_ids, query_dims, query_matrix, candidates, strict=True
    ):
        eligible = (ids[indices] != query_id) & (entry_dims[indices] == dim)
        rows = positions[indices][eligible]
        approx_scores = (matrix[indices] @ query / norms[indices])[eligible]
        if len(rows) > k:
            rows = rows[
                approx_scores >= np.partition(approx_scores, -k)[-k] - _ROUNDING_MARGIN
            ]
        # Matrix multiplication may round identical rows differently. Rescore row by row so duplicates tie exactly.
        exact_scores = (matrix[rows] * query).sum(axis=1) / (
            norms[rows] * np.linalg.norm(query)
        )
        top_k = np.lexsort((ids[rows], -exact_scores))[:k]
        neighbour_rows.append(rows[top_k])
        scores.extend(exact_scores[top_k])
    rows = np.concatenate([positions[:0], *neighbour_rows])
    id_columns = {
        "query_id": query_ids.repeat(list(map(len, neighbour_rows))),
        "vec_id": ids[rows],
    }
    return pa.table(
        id_columns
        | {
            "cell": entries["cell"].to_numpy()[rows],
            "score": np.array(scores, np.float64),
        }
    )
