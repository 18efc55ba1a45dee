"""Test BagMinHash against weighted Jaccard similarity and clustering against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from learngain.llm import near_duplicates, queries
from learngain.llm.bag_minhash import ShingleBags
from learngain.llm.near_duplicates import (
    MinHashSettings,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_unique_text,
    find_connected_components,
    read_parquet_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def jaccard_similarity(left, right):
    n_common = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return (
        n_common / (left.total() + right.total() - n_common)
        if n_common
        else float(left == right)
    )


def brute_force_deduplicate(texts):
    tokenized = map(words_of, texts)
    bags = [
        Counter(
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for words in tokenized
    ]
    cluster_ids = find_connected_components(
        np.array(
            [
                [jaccard_similarity(left, right) >= 0.8 for right in bags]
                for left in bags
            ]
        )
    )
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def replace_words(words, positions):
    return [f"edit{i}" if i in positions else word for i, word in enumerate(words)]


@pytest.mark.parametrize(
    "left, right",
    [
        ({"a": 1}, {"a": 3}),
        ({"a": 700, "b": 1}, {"a": 1000}),
        ({"a": 5, "b": 2, "c": 1}, {"a": 6, "b": 1, "d": 2}),
        (
            dict.fromkeys(map(str, range(9000)), 1),
            dict.fromkeys(map(str, range(1000, 10_000)), 1),
        ),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    bags = Counter(left), Counter(right)
    left_sig, right_sig = ShingleBags(
        pa.array([" ".join(bag.elements()) for bag in bags]), shingle_words=1
    ).signatures(8192)
    assert (left_sig == right_sig).mean() == pytest.approx(
        jaccard_similarity(*bags), abs=0.02
    )


def test_band_buckets_are_independent_of_batching():
    texts = [
        " ".join(generate_unique_text(i, i % 40) * (1 + i % 3)) for i in range(300)
    ]
    batched = ShingleBags(pa.array(texts), 5).band_buckets(4, 3).to_pylist()
    assert batched[::7] == [
        ShingleBags(pa.array([text]), 5).band_buckets(4, 3)[0].as_py()
        for text in texts[::7]
    ]


def test_transitive_and_borderline_clusters_match_brute_force(spark):
    rng = random.Random(0)
    base = generate_unique_text("base", 200)
    other = generate_unique_text("other", 120)
    chain = [replace_words(base, range(5, 5 + 15 * step, 5)) for step in range(13)]
    borderline = [
        replace_words(other, rng.sample(range(120), rng.randint(1, 4)))
        for _ in range(80)
    ]
    at_threshold = [generate_unique_text("exact", 104)[:length] for length in (104, 84)]
    below_threshold = [
        generate_unique_text("below", 104)[:length] for length in (104, 83)
    ]
    only_counts_differ = [
        generate_unique_text("loop", 10) * n_repeats for n_repeats in (3, 9, 10)
    ]
    texts = list(
        map(
            " ".join,
            chain + borderline + at_threshold + below_threshold + only_counts_differ,
        )
    )
    rng.shuffle(texts)
    result = cluster_near_duplicates(
        documents(spark, enumerate(texts)), MinHashSettings(block_shingles=1500)
    )
    assert_same_rows(result.collect(), brute_force_deduplicate(texts))


def test_large_clusters_and_shared_boilerplate_skip_block_comparison(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "compare_tiles", lambda *_: pytest.fail("blocks were compared")
    )
    duplicate = " ".join(generate_unique_text("copied", 150))
    boilerplate = generate_unique_text("boilerplate", 70)
    texts = [duplicate] * 150 + [f"{duplicate} ending{i}" for i in range(150)]
    texts += [" ".join(boilerplate + generate_unique_text(i, 30)) for i in range(150)]
    expected = [
        (doc_id, 0, doc_id == 0) if doc_id < 300 else (doc_id, doc_id, True)
        for doc_id in range(450)
    ]
    assert_same_rows(
        cluster_near_duplicates(documents(spark, enumerate(texts))).collect(), expected
    )


def test_edge_case_rows_deduplicate_to_one_row_per_cluster(spark):
    words = generate_unique_text("long", 100_000)
    full = " ".join(words)
    trimmed = "\n".join(words[50:])
    new_ending = " ".join(words[:70_000] + generate_unique_text("end", 30_000))
    cases = [
        (1, None, 1),
        (2, "", 1),
        (3, " \t", 1),
        (4, "two words", 4),
        (4, "two words", 4),
        (4, "two\nwords", 4),
    ]
    cases += [
        (5, "two words more", 5),
        (5, "two  words", 4),
        (None, "two words", 4),
        (None, "no id at all", None),
    ]
    cases += [(6, full, 6), (7, trimmed, 6), (8, new_ending, 8)]
    df = with_conflicting_columns(documents(spark, [row[:2] for row in cases]))
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id) for doc_id, _, cluster_id in cases
    ]
    assert_same_rows(cluster_near_duplicates(df).collect(), expected)

    deduplicated_df = remove_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected_retained = [(1, 0), (4, 2), (5, 3), (None, 4), (6, 100_000), (8, 100_000)]
    actual = [
        (row.doc_id, len(words_of(row.text)), *row[3:])
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(
        actual, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected_retained]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_text_duplicates_query_matches_brute_force(spark, small_folder):
    ids, texts = zip(
        *sorted(read_parquet_rows(small_folder, "documents", "doc_id", "text")),
        strict=True,
    )
    expected = [
        (ids[index], ids[root_index], is_kept)
        for index, root_index, is_kept in brute_force_deduplicate(texts)
    ]
    assert_same_rows(queries.text_duplicates(spark, small_folder).collect(), expected)
