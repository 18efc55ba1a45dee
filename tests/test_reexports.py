"""Tests for re-export merges and summary refreshes, including out-of-order deliveries and failure recovery."""

import re
from datetime import timedelta

import pytest

from learngain.operators.responses import normalise_responses
from learngain.operators.scores import knowledge_summary
from learngain.plans.reexports import (
    SheetStore,
    attempt_summary_table,
    refresh_attempt_summary,
)
from learngain.queries import sql
from learngain.schemas import DELIVERED_ROWS_SCHEMA
from learngain.sinks.commits import CommitLog, KeyedTable
from learngain.sources.tables import read_table
from tests.stops import Stopped, stop_before_writing
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    column,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_sheet_row,
    sheet_rows,
    table,
)


def make_delivery(spark, delivery_id, players, days_later=0, first_row=2, **overrides):
    exported_at = BASE_TIMESTAMP + timedelta(days=days_later)
    rows = [
        make_sheet_row(
            row_number,
            player=player,
            delivery_id=delivery_id,
            exported_at=exported_at,
            **overrides
        )
        for row_number, player in enumerate(players, first_row)
    ]
    return make_df(spark, rows, DELIVERED_ROWS_SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    sheet_store = SheetStore(spark, str(tmp_path / "sheets"))
    sheet_store.start_with(sheet_rows(spark, [{"player": "old"}] * 3))
    return sheet_store


def test_merge_is_atomic_and_idempotent(spark, store):
    with stop_before_writing("versions"), pytest.raises(Stopped):
        store.merge(make_delivery(spark, 1, ["new"]))
    assert column(store.read(), "player") == ["old"] * 3

    for _ in range(2):
        store.merge(make_delivery(spark, 1, ["new"]))
        assert store.last_commit() == 2
    assert column(store.read(), "player") == ["new"]


@pytest.mark.parametrize("compacted", [False, True])
def test_late_rows_can_make_stale_delivery_the_latest_version(spark, store, compacted):
    store.merge(make_delivery(spark, 1, ["first part"], days_later=-1))
    if compacted:
        store.compact()
    assert column(store.read(), "player") == ["old"] * 3
    store.merge(make_delivery(spark, 1, ["second part"], days_later=1, first_row=3))
    assert column(store.read(), "player") == ["first part", "second part"]


def test_store_seeded_from_another_keeps_only_latest_rows_and_their_versions(
    spark, store, tmp_path
):
    store.merge(make_delivery(spark, 2, ["new"]))
    compacted_store = SheetStore(spark, str(tmp_path / "compacted"))
    compacted_store.start_with(store.read())
    assert spark.read.parquet(str(tmp_path / "compacted" / "snapshots")).count() == 1
    compacted_store.merge(
        make_delivery(spark, 2, ["new"]).union(make_delivery(spark, 1, ["outdated"]))
    )
    assert column(compacted_store.read(), "player") == ["new"]


def test_failed_compaction_loses_no_data_and_snapshot_read_needs_no_join(
    spark, store, capsys
):
    store.merge(make_delivery(spark, 1, ["new"]))
    with stop_before_writing("snapshots"), pytest.raises(Stopped):
        store.compact()
    assert column(store.read(), "player") == ["new"]

    store.compact()
    store.merge(make_delivery(spark, 1, ["new"]))
    assert column(store.read(), "player") == ["new"]
    store.read().explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_single_file_refresh_prunes_unaffected_partitions(
    spark, store, tmp_path, capsys
):
    summary_table = attempt_summary_table(spark, str(tmp_path / "summary"))
    refresh_attempt_summary(store, summary_table)
    # Corrupt the files in the unaffected partition so that any scan of them fails.
    for part_file in list((tmp_path / "sheets").rglob("test=01-pre/part-*")):
        part_file.write_bytes(b"not Parquet")
    store.merge(make_delivery(spark, 1, ["ann"], source_file="rmf02_post.xlsx"))
    assert collect_sorted_rows(
        refresh_attempt_summary(store, summary_table).select("player", "change")
    ) == [("ann", "insert")]
    store.read(["02-post"]).explain("formatted")
    assert re.search(r"PartitionFilters: .*test#\d+ = 02-post", capsys.readouterr().out)


def test_commit_log_compaction_reduces_folders_read_despite_failure(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path), spark.range(1).schema)
    for commit in range(1, 101):
        commit_log.write(spark.range(commit, commit + 1, numPartitions=1), commit)
        if commit == 72:
            with stop_before_writing("span=8"), pytest.raises(Stopped):
                commit_log.pack(commit)
        else:
            commit_log.pack(commit)
        assert commit_log.last() == commit
    for after_commit in (0, 60, 99):
        assert collect_sorted_rows(commit_log.read(100, after_commit).select("id")) == [
            (row_id,) for row_id in range(after_commit + 1, 101)
        ]
    # 16 folders: one of 64 commits, eight uncompacted commits, three of 8 commits, and the last four commits.
    assert (
        len({path.rpartition("/")[0] for path in commit_log.read(100).inputFiles()})
        == 16
    )


def test_incremental_refresh_matches_single_merge_and_full_rebuild(
    spark, awkward_folder, tmp_path
):
    store = SheetStore(spark, str(tmp_path / "sheets"))
    summary_table = attempt_summary_table(spark, str(tmp_path / "summary"))
    store.start_with(read_table(spark, awkward_folder, "sheet_rows"))
    refresh_attempt_summary(store, summary_table)

    deliveries_df = read_table(spark, awkward_folder, "reexport_rows")
    store.merge(deliveries_df.filter("delivery_id > 8"))
    refresh_attempt_summary(store, summary_table)
    store.merge(deliveries_df.filter("source_row > 20"))
    with stop_before_writing("changes"), pytest.raises(Stopped):
        refresh_attempt_summary(store, summary_table)
    store.merge(deliveries_df)
    assert not refresh_attempt_summary(store, summary_table).isEmpty()
    assert refresh_attempt_summary(store, summary_table).isEmpty()

    merged_df = store.read()
    columns, expected_rows = run_sql(
        awkward_folder, sql.build_statement("merge_reexports")
    )
    assert_same_rows(merged_df.select(columns).collect(), expected_rows)
    assert_same_rows(
        summary_table.read().collect(),
        knowledge_summary(normalise_responses(merged_df)).collect(),
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        table(spark, key=[0], value=[0]).schema,
        ["key"],
        snapshot_every=2,
    )
    expected = {}
    for commit, (upserted_keys, deleted_key) in enumerate(
        [([1, 2, 3], 9), ([2], 1), ([4], 2), ([1], 3), ([5], 1), ([2, 5], 4)]
    ):
        keyed_table.apply(
            commit,
            table(spark, key=upserted_keys, value=[commit] * len(upserted_keys)),
            table(spark, key=[deleted_key]),
        )
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | dict.fromkeys(upserted_keys, commit)
        assert collect_sorted_rows(keyed_table.read()) == sorted(expected.items())
    assert sorted(
        path.name for path in (tmp_path / "snapshots").glob("*/commit=*")
    ) == ["commit=1", "commit=2"]
