"""Tests for erasing the personal data of inactive players. All names and comments are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from learngain.cli import main
from learngain.distributed import filesystem
from learngain.distributed.checkpoints import get_checkpoint_dir, temporary_folder
from learngain.operators.responses import normalise_responses
from learngain.plans.retention import PersonalDataStore
from learngain.queries.loading import expire_personal_data
from tests.stops import Stopped, stop_after_writing, stop_before_writing
from tests.support import POST_FILE, column, collect_sorted_rows, sheet_rows

CUTOFF = datetime(2025, 7, 1)
BEFORE_CUTOFF = CUTOFF - timedelta(microseconds=1)
RECORDS = [
    {
        "player": "gone",
        "exported_at": BEFORE_CUTOFF,
        "open_text": "gone text",
        "planned_change": "gone plan",
        "total_score": "7",
    },
    {"player": "back", "exported_at": BEFORE_CUTOFF, "open_text": "first visit"},
    {"player": "back", "exported_at": CUTOFF, "source_file": POST_FILE},
    {"player": "Back ", "exported_at": BEFORE_CUTOFF},
    {"player": "undated", "exported_at": None},
    {
        "exported_at": BEFORE_CUTOFF,
        "open_text": "gone unnamed",
        "intended_application": "gone intent",
    },
    {"exported_at": CUTOFF, "open_text": "recent"},
    {"exported_at": None},
]
EXPECTED_EXPIRED_FLAGS = [True, False, False, True, False, True, False, False]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    store = PersonalDataStore(spark, str(tmp_path_factory.mktemp("personal") / "start"))
    store.start_with(
        normalise_responses(sheet_rows(spark, RECORDS), keep=["exported_at"])
    )
    return store


@pytest.mark.parametrize("route", ["spark", "as_if_large"])
def test_erases_only_inactive_players_and_expired_anonymous_rows(
    request, tables, tmp_path, route
):
    request.getfixturevalue(route)
    redacted_store = tables.expire_into(str(tmp_path), CUTOFF)
    responses_df = redacted_store.responses()
    assert responses_df.columns == tables.responses().columns
    assert column(responses_df, "expired") == EXPECTED_EXPIRED_FLAGS
    assert column(responses_df, "player") == [
        None,
        "back",
        "back",
        None,
        "undated",
        None,
        None,
        None,
    ]
    assert column(responses_df, "open_text") == [
        None,
        "first visit",
        None,
        None,
        None,
        None,
        "recent",
        None,
    ]
    assert column(responses_df, "total_score")[0] == 7
    assert collect_sorted_rows(redacted_store.attempts()) == collect_sorted_rows(
        tables.attempts().filter("player IN ('back', 'undated')")
    )


@pytest.mark.parametrize("second_cutoff", [CUTOFF, datetime(2020, 1, 1)])
def test_rerun_with_same_or_earlier_cutoff_leaves_data_unchanged(
    tables, tmp_path, second_cutoff
):
    first_result = tables.expire_into(f"{tmp_path}/once", CUTOFF)
    second_result = first_result.expire_into(f"{tmp_path}/twice", second_cutoff)
    assert collect_sorted_rows(second_result.responses()) == collect_sorted_rows(
        first_result.responses()
    )
    assert collect_sorted_rows(second_result.attempts()) == collect_sorted_rows(
        first_result.attempts()
    )


@pytest.mark.parametrize("stop", [stop_before_writing, stop_after_writing])
def test_retry_after_failure_completes_erasure(tables, tmp_path, stop):
    with stop("erased"), pytest.raises(Stopped):
        tables.expire_into(f"{tmp_path}/erased", CUTOFF)
    redacted_store = tables.expire_into(f"{tmp_path}/erased", CUTOFF)
    assert (
        column(redacted_store.responses(), "expired"),
        redacted_store.attempts().count(),
    ) == (EXPECTED_EXPIRED_FLAGS, 3)


@pytest.mark.parametrize("suffix", ["", "/", "/responses", "/.."])
def test_rejects_output_path_overlapping_source_tables(tables, suffix):
    with pytest.raises(ValueError, match="must lie apart"):
        tables.expire_into(tables.folder + suffix, CUTOFF)


def test_cli_converts_timezone_aware_cutoff_and_prints_folder_to_delete(
    spark, tables, tmp_path, capsys
):
    main(
        [
            "expire",
            "--tables",
            tables.folder,
            "--cutoff",
            "2025-07-01T02:00+02:00",
            "--output",
            str(tmp_path),
        ]
    )
    assert f"{tables.folder} still holds" in capsys.readouterr().out
    assert (
        column(PersonalDataStore(spark, str(tmp_path)).responses(), "expired")
        == EXPECTED_EXPIRED_FLAGS
    )


def test_query_leaves_no_erased_values_in_checkpoint_dir(spark, tmp_path):
    sheet_rows(spark, RECORDS).write.parquet(f"{tmp_path}/sheet_rows.parquet")
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    assert (
        column(expire_personal_data(spark, str(tmp_path)), "expired")
        == EXPECTED_EXPIRED_FLAGS
    )
    new_files = [
        file
        for folder in set(checkpoint_dir.iterdir()) - existing_paths
        for file in folder.rglob("*.parquet")
    ]
    stored_text = str([pq.read_table(file).to_pylist() for file in new_files])
    assert "first visit" in stored_text
    assert "gone" not in stored_text


def test_temporary_folder_is_deleted_on_exception(spark):
    with pytest.raises(Stopped), temporary_folder(spark, "trial") as folder:
        filesystem.write_text(spark, f"{folder}/note", "text")
        raise Stopped
    assert not filesystem.exists(spark, folder)
