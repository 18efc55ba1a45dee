"""Test the distributed primitives against naive single-machine reference implementations."""

import random
import threading
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import (
    materialise_iteration,
    new_scratch_path,
    get_checkpoint_dir,
)
from learngain.distributed.components import connected_components
from learngain.distributed.concurrency import run_concurrently
from learngain.distributed.edit_distance import _build_tiled_entries, find_similar_pairs
from learngain.distributed.lookup import SHARD, SaltedJoin, LookupTable
from learngain.distributed.ranking import add_running_totals
from learngain.distributed.tiles import TILE_KEYS
from tests.support import collect_sorted_rows, table


def edit_distance(left, right):
    previous = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    current[j] + 1,
                )
            )
        previous = current
    return previous[-1]


def add_typos(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 60 + [None] * 30 + [f"cold{i}" for i in range(20)]
    return table(spark, key=keys, id=range(len(keys)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = table(spark, key=["hot", "cold3", "unused"], value=[1, 2, 3])
    lookup = LookupTable.of(lookup_df)
    assert not lookup.fits_broadcast
    assert collect_sorted_rows(
        lookup.join_onto(skewed, ["key"], ["id"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salts_only_hot_keys_including_null(skewed, as_if_large):
    salted_rows = (
        SaltedJoin(skewed, ["key"])
        .spread(skewed, ["id"])
        .select("key", SHARD)
        .collect()
    )
    assert max(Counter(salted_rows).values()) <= 10
    assert {shard for key, shard in salted_rows if key not in ("hot", None)} == {0}


def test_small_lookup_table_is_broadcast(spark):
    assert LookupTable.of(spark.range(100)).fits_broadcast


@pytest.mark.parametrize("per", [[], ["key"]])
def test_running_totals_match_window_function(skewed, as_if_large, per):
    df = skewed.dropna().withColumn("n", F.col("id") % 7)
    order_by = [F.desc("n"), "id"]
    window = Window.partitionBy(*per)
    expected_df = df.select(
        "*", F.sum("n").over(window.orderBy(*order_by)), F.sum("n").over(window)
    )
    assert collect_sorted_rows(
        add_running_totals(df, ["n"], order_by, per)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("bucket_size", [4, 128])
def test_similar_pairs_match_brute_force(spark, bucket_size):
    rng = random.Random(bucket_size)
    alphabet = "abé🦊"
    stems = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 3, 6, 7, 13, 36, 37)
    ] + ["a" * 20]
    texts = {
        add_typos(rng, stem, rng.randint(0, 3), alphabet)
        for stem in stems
        for _ in range(25)
    }
    texts |= {
        f"Who leads {''.join(rng.choices('abcdef', k=4))} now?" for _ in range(150)
    }
    pairs = [
        (a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (a, b, distance) for a, b in pairs if (distance := edit_distance(a, b)) <= 2
    ]
    assert (
        collect_sorted_rows(
            find_similar_pairs(table(spark, text=list(texts)), bucket_size)
        )
        == expected
    )


def test_near_duplicate_texts_are_split_across_join_keys(spark):
    texts = sorted(f"Room {chr(0x4E00 + i)}?" for i in range(300))
    entries_df = _build_tiled_entries(
        table(spark, text=texts, text_id=range(300)), bucket_size=32
    )
    assert (
        entries_df.groupBy("bucket", *TILE_KEYS).count().agg(F.max("count")).first()[0]
        < 100
    )
    assert collect_sorted_rows(find_similar_pairs(table(spark, text=texts))) == [
        (*pair, 1) for pair in combinations(texts, 2)
    ]


def test_size_estimates_do_not_grow_across_iterations(spark):
    df, estimates = spark.range(3), set()
    for _ in range(3):
        df = materialise_iteration(df.join(df, "id"))
        estimates.add(
            str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
    assert len(estimates) == 1 and df.count() == 3


def test_finds_edits_at_both_ends_of_long_text(spark):
    body = "".join(random.Random(0).choices("abc ", k=20_000))
    pairs = find_similar_pairs(
        table(spark, text=[f"x{body}y", body, f"{body}zzz"])
    ).collect()
    assert [(len(row.text_a) + len(row.text_b), row.distance) for row in pairs] == [
        (40_002, 2)
    ]


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = list(range(400))
    star = list(range(400, 500))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(leaf, star[0]) for leaf in star[1:]],
    ]
    edges_df = table(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    component_by_node = dict(
        connected_components(table(spark, node=range(501)), edges_df).collect()
    )
    assert [
        len({component_by_node[node] for node in nodes})
        for nodes in (chain, star, range(501))
    ] == [1, 1, 3]


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    failed, results = threading.Event(), []

    def fail():
        failed.set()
        raise KeyError("broken step")

    with pytest.raises(KeyError):
        run_concurrently(
            spark,
            fail,
            lambda: results.append(failed.wait() and spark.range(3).count()),
        )
    assert results == [3]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
