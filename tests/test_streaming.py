"""Check that streaming matches batch results regardless of micro-batch boundaries, row order and restarts."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from learngain.operators.tally import count_responses
from learngain.plans.ingest import WorkbookStore
from learngain.plans.reexports import SheetStore
from learngain.queries import loading, sql, streams
from learngain.schemas import DELIVERED_ROWS_SCHEMA, SHEET_ROWS_SCHEMA
from learngain.sources.tables import stream_parquet
from learngain.streaming import summaries
from learngain.streaming.ingest import stream_reexports, watch_drop_folder
from tests.awkward_data import SCHEMAS, generate_edge_case_tables, write_tables
from tests.stops import stop_after_writing, stop_before_writing
from tests.support import (
    POST_FILE,
    PRE_FILE,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.workbooks import build_export_workbook, write_files

OLD_FILE_TIMES = (86_400, 86_400)


def simulate_file_arrivals(folder, table_name, n_batches=3):
    """Write an edge-case table in random row order, one file per iteration, and backdate the last file."""
    records = generate_edge_case_tables()[table_name]
    random.Random(1).shuffle(records)
    (folder / f"{table_name}.parquet").mkdir()
    for batch_index in range(n_batches):
        batch = pa.Table.from_pylist(
            records[batch_index::n_batches], SCHEMAS[table_name]
        )
        path = folder / f"{table_name}.parquet" / f"{batch_index}.parquet"
        pq.write_table(batch, path)
        if batch_index == n_batches - 1:
            os.utime(path, OLD_FILE_TIMES)
        yield


def run_with_restart(arrivals, start_query, injected_failure):
    """Process the first batch, fail during the second, and restart after the third has arrived."""
    next(arrivals)
    start_query().awaitTermination()
    next(arrivals)
    with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
        start_query().awaitTermination()
    next(arrivals)
    start_query().awaitTermination()


@pytest.mark.parametrize(
    ("build", "name", "stop"),
    [
        (summaries.live_attempt_summary, "stream_attempt_summary", stop_after_writing),
        (summaries.live_score_change, "stream_score_change", stop_before_writing),
        (summaries.live_likert_metrics, "stream_likert_metrics", stop_after_writing),
        (
            summaries.live_weekly_topic_accuracy,
            "stream_weekly_topic_accuracy",
            stop_before_writing,
        ),
    ],
)
def test_live_summary_recovers_from_failure(
    spark, awkward_folder, tmp_path, build, name, stop
):
    def build_summary():
        stream_df = stream_parquet(
            spark,
            f"{tmp_path}/sheet_rows.parquet/",
            SHEET_ROWS_SCHEMA,
            files_per_batch=1,
        )
        return build(stream_df, str(tmp_path / "live"))

    run_with_restart(
        simulate_file_arrivals(tmp_path, "sheet_rows"),
        lambda: build_summary().start(),
        stop("changes"),
    )
    assert_same_rows(
        build_summary().read().collect(),
        run_sql(awkward_folder, sql.build_statement(name))[1],
    )


def test_split_and_retried_deliveries_resolve_to_latest_version(
    spark, tmp_path, tmp_path_factory
):
    store = SheetStore(spark, str(tmp_path / "sheets"))

    def start_query():
        deliveries_df = stream_parquet(
            spark,
            f"{tmp_path}/reexport_rows.parquet",
            DELIVERED_ROWS_SCHEMA,
            files_per_batch=1,
        )
        return stream_reexports(deliveries_df, store)

    run_with_restart(
        simulate_file_arrivals(tmp_path, "reexport_rows"),
        start_query,
        stop_after_writing("versions"),
    )
    reference_folder = write_tables(
        tmp_path_factory.mktemp("whole"),
        {"reexport_rows": generate_edge_case_tables()["reexport_rows"]},
    )
    columns, expected_rows = run_sql(
        reference_folder, sql.build_statement("merge_reexports")
    )
    assert_same_rows(store.read().select(columns).collect(), expected_rows)


def test_watch_drop_folder_loads_each_workbook_exactly_once(spark, tmp_path):
    drop_folder = tmp_path / "drop folder"
    store = WorkbookStore(spark, str(tmp_path / "store"))

    def simulate_uploads():
        write_files(drop_folder, {"notes.txt": b"not a workbook"})
        yield
        write_files(
            drop_folder,
            {
                f"site 1/{PRE_FILE}": build_export_workbook([{"player": "ann"}]),
                PRE_FILE: b"not a workbook",
            },
        )
        yield
        write_files(
            drop_folder, {POST_FILE: build_export_workbook([{"player": "bob"}])}
        )
        os.utime(drop_folder / POST_FILE, OLD_FILE_TIMES)
        yield

    run_with_restart(
        simulate_uploads(),
        lambda: watch_drop_folder(spark, str(drop_folder), store),
        stop_after_writing("ledger"),
    )
    loaded_df = store.responses().select("player", "source_file")
    assert collect_sorted_rows(loaded_df) == [
        ("ann", f"site 1/{PRE_FILE}"),
        ("bob", POST_FILE),
    ]
    assert collect_sorted_rows(store.rejects()) == [(PRE_FILE, "not_zip")]


def test_streaming_workbook_ingest_matches_batch(spark, medium_folder):
    loaded_df = loading.ingest_workbooks_job(spark, medium_folder)
    key_columns = ["session", "timepoint"]
    file_counts_df = (
        loaded_df.select(*key_columns, "source_file")
        .distinct()
        .groupBy(*key_columns)
        .count()
    )
    batch_df = file_counts_df.join(
        count_responses(loaded_df, *key_columns), key_columns
    ).drop("rating_sum", "n_agree")
    assert collect_sorted_rows(
        streams.stream_workbook_ingest(spark, medium_folder)
    ) == collect_sorted_rows(batch_df)


def test_stream_parquet_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_parquet(spark, str(tmp_path / "missing"), SHEET_ROWS_SCHEMA)
