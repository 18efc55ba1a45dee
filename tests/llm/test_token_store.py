"""Test the token store's lossless write/read round trips and its minimal perfect hash."""

import zlib

import numpy as np
import pytest

from learngain.llm import queries
from learngain.llm.perfect_hash import hash_to_buckets, find_pilots, hash_to_slots
from learngain.llm.token_store import open_token_store, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 1000, 200_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    keys = np.arange(n_keys) * 7 - 5
    slots = hash_to_slots(
        keys, find_pilots(keys)[hash_to_buckets(keys, n_keys)], n_keys
    )
    assert (np.sort(slots) == np.arange(n_keys)).all()


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([4, 9, 4]))


def test_edge_case_rows_round_trip_in_order_via_shards_and_index(
    spark, tmp_path, vocabulary, library_encoding, as_if_large
):
    rows = [(i * 3 - 900, f"text number {i}") for i in range(600)] + [
        (1, "the same row")
    ] * 300
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "nor here"),
        (2**63 - 1, "a long text, " * 50_000),
    ]
    folder = tmp_path / "a store"
    write_token_store(
        with_conflicting_columns(documents(spark, rows)),
        str(folder),
        vocabulary,
        2,
        shard_tokens=200,
    )
    store = open_token_store(spark, str(folder))
    fetched = sorted(
        store.fetch(store.keys(spark), "occurrence").collect(),
        key=lambda row: row.start,
    )

    expected = [(doc_id, [*library_encoding(text).ids, 2]) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.token_ids) for row in fetched], expected)
    assert [row.doc_id for row in fetched] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in fetched] == np.cumsum(
        [0] + [row.n_tokens for row in fetched[:-1]]
    ).tolist()
    shards = [
        np.fromfile(path, "<u2") for path in sorted((folder / "shards").iterdir())
    ]
    assert np.concatenate(shards).tolist() == [
        token for row in fetched for token in row.token_ids
    ]
    assert len(shards) > 10 and store.n_tables > 1
    assert all(
        store.get(row.doc_id, row.occurrence).tolist() == row.token_ids
        for row in fetched
    )


def test_fingerprints_detect_unknown_keys_and_large_token_ids_are_preserved(
    spark, tmp_path, vocabulary, library_encoding
):
    store = write_token_store(
        documents(spark, [(1, "one"), (2, "two")]),
        str(tmp_path),
        vocabulary,
        end_id=70_000,
    )
    (row,) = store.fetch(table(spark, doc_id=[2, 2, None, *range(3, 500)])).collect()
    assert (row.doc_id, row.start, row.token_ids) == (
        2,
        2,
        [*library_encoding("two").ids, 70_000],
    )
    with pytest.raises(KeyError):
        store.get(3)
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path), vocabulary, 2)


def test_empty_input_creates_empty_store(spark, tmp_path, vocabulary):
    store = write_token_store(documents(spark, []), str(tmp_path), vocabulary, 2)
    assert (
        store.keys(spark).isEmpty() and store.fetch(table(spark, doc_id=[1])).isEmpty()
    )
    with pytest.raises(KeyError):
        store.get(1)


def test_stored_tokens_query_matches_reference_tokenizer(
    spark, small_folder, library_encoding
):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_parquet_rows(small_folder, "documents", "doc_id", "text")
    ):
        ids = np.array([*library_encoding(text).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, small_folder).collect(), expected)
