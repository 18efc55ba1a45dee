"""Tests that compare the pivot index and the multi-index with brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from learngain.llm import queries
from learngain.llm.multi_index import (
    IndexSettings,
    MultiIndex,
    find_nearest_cells,
    find_nearest_neighbours,
)
from learngain.llm.pivot_index import PivotSettings, find_embedding_duplicates
from tests.llm.support import (
    cosine_similarities,
    embeddings,
    find_connected_components,
    read_parquet_rows,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_vector_with_cosine(rng, vector, cosine):
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    direction = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ direction) * direction
    return cosine * direction + (1 - cosine**2) ** 0.5 * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_clusters(vectors):
    adjacency = cosine_similarities(vectors, vectors) >= 0.95
    components = find_connected_components(adjacency)
    return [
        (vec_id, adjacency[vec_id].sum() - 1, label, vec_id == label)
        for vec_id, label in enumerate(components)
    ]


def recall(results, rows, query_ids):
    """Return recall@5 after checking the length, order and scores of each query's results."""
    ids, vectors = zip(*rows, strict=True)
    n_hits = 0
    for query_id in query_ids:
        scores = dict(
            zip(
                ids,
                cosine_similarities([vectors[ids.index(query_id)]], vectors)[0],
                strict=True,
            )
        )
        del scores[query_id]
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        ranks, neighbours, actual_scores = zip(
            *sorted(row[1:] for row in results if row.query_id == query_id), strict=True
        )
        assert ranks == (1, 2, 3, 4, 5) and list(neighbours) == sorted(
            neighbours, key=ranked_ids.index
        )
        assert actual_scores == pytest.approx(
            [scores[vec_id] for vec_id in neighbours], abs=1e-12
        )
        n_hits += len(set(neighbours) & set(ranked_ids[:5]))
    return n_hits / (5 * len(query_ids))


def test_link_counts_are_exact_for_large_cluster_chain_and_duplicates(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(300, 32)))
    vectors += [
        make_vector_with_cosine(rng, vectors[0], 0.995) * 3 for _ in range(300)
    ] + [vectors[1]] * 200
    vectors += [
        make_vector_with_cosine(rng, vectors[0], cosine)
        for cosine in np.linspace(0.93, 0.99, 100)
    ] + [vectors[300]] * 5
    vectors += [
        make_vector_with_cosine(rng, vectors[1], 0.96),
        make_vector_with_cosine(rng, vectors[2], 0.9499),
        vectors[3],
    ]
    for _ in range(20):
        vectors.append(make_vector_with_cosine(rng, vectors[-1], 0.97))
    result_df = find_embedding_duplicates(
        embeddings(spark, list(enumerate(vectors))), PivotSettings(block_rows=64)
    )
    assert_same_rows(result_df.collect(), brute_force_clusters(vectors))


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr("learngain.llm.pivot_index._candidates", None)
    vectors = 1 + 0.1 * np.random.default_rng(5).normal(size=(20_000, 64))
    result_df = find_embedding_duplicates(embeddings(spark, list(enumerate(vectors))))
    assert collect_sorted_rows(
        result_df.groupBy("n_links", "component_id").count()
    ) == [(19_999, 0, 20_000)]


def test_high_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = list(rng.normal(size=(4000, 64)))
    vectors = originals + [
        make_vector_with_cosine(rng, vector, 0.9501) for vector in originals
    ]
    n_duplicates = (
        find_embedding_duplicates(embeddings(spark, list(enumerate(vectors))))
        .filter("NOT kept")
        .count()
    )
    assert 0.99 * len(originals) <= n_duplicates <= len(originals)


def test_high_recall_for_high_dimensional_vectors_with_shared_direction(spark):
    rng = np.random.default_rng(6)
    base_cosine = 0.76
    pair_cosine = 0.9501
    originals = [
        vector / np.linalg.norm(vector) for vector in rng.normal(size=(5000, 383))
    ]
    residuals = originals + [
        make_vector_with_cosine(
            rng, vector, (pair_cosine - base_cosine) / (1 - base_cosine)
        )
        for vector in originals
    ]
    vectors = [
        np.append(base_cosine**0.5, (1 - base_cosine) ** 0.5 * residual)
        for residual in residuals
    ]
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    )
    n_duplicates = find_embedding_duplicates(embeddings_df).filter("NOT kept").count()
    assert 0.99 * len(originals) <= n_duplicates <= len(originals)


def test_deduplication_handles_edge_case_vectors(spark):
    invalid_rows = list(enumerate(make_invalid_vectors(2) * 2, start=100))
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e298]),
        (None, [1e-300, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(
            embeddings(spark, [*rows, (None, [0.0, 1.0]), *invalid_rows])
        )
    )
    expected = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
        (3, 0, 3, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (None, *dict(invalid_rows))]
    assert_same_rows(result_df.collect(), expected)


def test_visits_non_empty_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    distances = rng.random((2, 9))
    sizes = rng.integers(0, 4, 81)
    expected_order = [
        cell for cell in np.argsort(np.add.outer(*distances).ravel()) if sizes[cell]
    ]
    assert find_nearest_cells(distances, sizes.tolist(), 10**6) == expected_order
    assert (
        find_nearest_cells(distances, sizes.tolist(), sizes[expected_order[:10]].sum())
        == expected_order[:10]
    )


def test_clustered_data_needs_few_candidates_for_high_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 31)).repeat(50, axis=0) + 0.3 * rng.normal(
        size=(3000, 31)
    )
    rows = list(enumerate(vectors))
    embeddings_df = embeddings(spark, rows)
    index = MultiIndex.build(embeddings_df)
    n_candidates = index.candidates_needed(5)
    queries_df = embeddings_df.filter("vec_id % 50 = 0").toDF("query_id", "vector")
    assert n_candidates < len(rows) / 10
    assert (
        recall(
            index.search(queries_df, 5, n_candidates).collect(),
            rows,
            range(0, 3000, 50),
        )
        >= 0.9
    )


def test_splits_skewed_cell_and_breaks_ties_by_smallest_id(spark, as_if_large):
    vectors = np.random.default_rng(4).normal(size=(600, 16))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors))
    embeddings_df = embeddings(spark, rows)
    results = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 5 = 0"),
        embeddings_df,
        5,
        IndexSettings(block_rows=40),
    ).collect()
    assert recall(results, rows, range(0, 600, 5)) >= 0.9
    assert sorted(row.vec_id for row in results if row.query_id == 300) == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e300, 4e300]),
        (3, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(4, [1.0, 0.0, 0.0]), *enumerate(make_invalid_vectors(2), start=100)]
    embeddings_df = with_conflicting_columns(embeddings(spark, rows))
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]
    assert_same_rows(
        find_nearest_neighbours(embeddings_df, embeddings_df).collect(), expected
    )


def test_handles_empty_and_single_vector_inputs(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(0, [1.0])])
    assert find_embedding_duplicates(empty_df).isEmpty()
    result_dfs = [
        find_nearest_neighbours(*dfs)
        for dfs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ]
    assert all(df.isEmpty() and df.dtypes == result_dfs[0].dtypes for df in result_dfs)


def test_queries_match_brute_force(spark, medium_folder):
    rows = sorted(read_parquet_rows(medium_folder, "embeddings", "vec_id", "embedding"))
    results = queries.nearest_embeddings(spark, medium_folder).collect()
    assert (
        recall(results, rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]) >= 0.9
    )
    assert_same_rows(
        queries.vector_duplicates(spark, medium_folder).collect(),
        brute_force_clusters([row[1] for row in rows]),
    )
