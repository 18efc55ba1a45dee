"""Tests for source mixing: targets match iterative redistribution, and rounding preserves its two invariants."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from learngain.llm import queries
from learngain.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    pivotal_round,
    plan_mix,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, table


def compute_capped_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(plan, rows):
    expected_sizes = [
        (doc_id, source, len(words_of(text))) for doc_id, text, source in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in plan], expected_sizes
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_capped_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.copies <= 3 and abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_rounding_preserves_weighted_sum_and_expected_values():
    rng = np.random.default_rng(0)
    copies = np.array([0.1, 0.5, 1.9, 2.0, 0.33, 0.7, 2.25])
    sizes = np.array([1, 40, 7, 3, 200, 7, 12])
    samples = np.array([pivotal_round(copies, sizes, rng) for _ in range(4000)])
    assert samples @ sizes == pytest.approx(copies @ sizes)
    assert (samples % 1 > 0).sum(axis=1).max() == 1
    assert samples.mean(axis=0) == pytest.approx(copies, abs=0.03)


def test_deep_tree_meets_targets_on_edge_cases_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["Z", "a", "é", "￿", "🦊", None]
    rows = [
        (doc_id, "word " * rng.randrange(1, 60), rng.choice(sources))
        for doc_id in range(200)
    ]
    rows += [(7, "the same row again", "hot")] * 100 + [
        (None, "no id", "a"),
        (300, "long " * 20_000, "hot"),
    ]
    rows += [
        (301, None, "blank"),
        (302, "", "blank"),
        (303, " \n", "hot"),
        (304, "tiny", "A"),
    ]
    plans = []
    for corpus_df in (documents(spark, rows, 1), documents(spark, rows[::-1], 5)):
        plans.append(
            plan_mix(
                corpus_df,
                assign_cyclic_weights(corpus_df, (5, 2, 1)),
                MixSettings(fan_in=8),
            ).collect()
        )
    assert_meets_targets(plans[0], rows)
    assert_same_rows(*plans)


def test_mix_replicates_full_rows_and_drops_sources_with_zero_or_missing_weight(spark):
    rows = [
        (1, "a b", "small"),
        (2, "c d", "large"),
        (3, "e f", "large"),
        (4, "g h i j", "other"),
        (5, "k l", "off"),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(
        corpus_df,
        table(spark, source=["small", "large", "off"], weight=[9.0, 1.0, 0.0]),
    )
    assert mixed_df.dtypes == corpus_df.dtypes
    row_counts = Counter(map(tuple, mixed_df.collect()))
    assert row_counts.pop((*rows[0], *CONFLICTING_COLUMN_NAMES)) == 3
    assert {row[0] for row in row_counts} == {2, 3} and sorted(row_counts.values()) == [
        1,
        2,
    ]


def test_empty_input_produces_empty_plan(spark):
    empty_df = documents(spark, [])
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, (1,))).isEmpty()


def test_source_mix_query_meets_targets(spark, medium_folder):
    rows = read_parquet_rows(medium_folder, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, medium_folder).collect(), rows)
