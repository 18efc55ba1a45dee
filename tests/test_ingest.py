"""Test the ingestion jobs: folder reads, failures, reruns and interruptions. All files are synthetic."""

import csv
import random
from datetime import timedelta

import pytest

from learngain.plans.ingest import (
    WorkbookStore,
    ingest_csv,
    ingest_workbooks,
    ingest_with_inventory,
)
from learngain.schemas import DECODED_ROWS_SCHEMA, EXPORT_FILES_SCHEMA
from learngain.sources.drop_folder import read_drop_folder
from learngain.streaming.ingest import watch_drop_folder
from tests.stops import Stopped, stop_before_writing
from tests.support import (
    BASE_TIMESTAMP,
    POST_FILE,
    PRE_FILE,
    column,
    make_df,
    collect_sorted_rows,
)
from tests.workbooks import build_export_workbook, make_file_record, write_files

ANN = build_export_workbook([{"player": "ann"}])
BOB = build_export_workbook([{"player": "bob"}, {"player": "bob"}])


def test_recursive_ingest_uses_relative_paths_and_overwrites_on_rerun(
    spark, tmp_path, caplog
):
    drop_dir = tmp_path / "prep 100% é"
    output_dir = str(tmp_path / "new" / "output")
    nested_path = f"site 1/50%/é#/{POST_FILE}"
    write_files(
        drop_dir,
        {
            PRE_FILE: ANN,
            nested_path: BOB,
            "a/rmf02 pre kahoot.xlsx": b"text",
            "notes.txt": b"text",
        },
    )
    for _ in range(2):
        ingested_df = ingest_workbooks(
            read_drop_folder(spark, f"{drop_dir}/"), output_dir
        )
    assert collect_sorted_rows(ingested_df.select("source_file", "timepoint")) == [
        (PRE_FILE, "pre"),
        (nested_path, "post"),
        (nested_path, "post"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/rejects")) == [
        ("a/rmf02 pre kahoot.xlsx", "not_zip")
    ]
    assert "1 not_zip" in caplog.text


def test_folder_ingest_matches_file_table_with_hidden_empty_and_oversized_files(
    spark, tmp_path
):
    drop_dir = tmp_path / "exports [2025]"
    file_cases = {
        PRE_FILE: (ANN, "loaded", 1),
        f"_archive/{POST_FILE}": (BOB, "loaded", 2),
        f".sync/a:b/.{PRE_FILE}": (ANN, "loaded", 1),
        f"a/_{PRE_FILE}": (ANN, "loaded", 1),
        f"a/empty {PRE_FILE}": (b"", "not_zip", 0),
        f"a/~${PRE_FILE}": (b"x", "lock_file", 0),
        "budget.xlsx": (ANN, "other_name", 0),
    }
    write_files(drop_dir, {name: content for name, (content, *_) in file_cases.items()})
    with (drop_dir / "recording.mp4").open("wb") as sparse_file:
        sparse_file.truncate(2_200_000_000)
    files_df = make_df(
        spark,
        [make_file_record(name, content) for name, (content, *_) in file_cases.items()],
        EXPORT_FILES_SCHEMA,
    )
    expected = collect_sorted_rows(ingest_workbooks(files_df, str(tmp_path / "packed")))
    expected_rejects = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "packed" / "rejects"))
    )

    assert (
        collect_sorted_rows(
            ingest_workbooks(
                read_drop_folder(spark, str(drop_dir)), str(tmp_path / "batch")
            )
        )
        == expected
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "batch" / "rejects")))
        == expected_rejects
    )
    store = WorkbookStore(spark, str(tmp_path / "watched"))
    watch_drop_folder(spark, str(drop_dir), store).awaitTermination()
    assert (
        collect_sorted_rows(store.responses()),
        collect_sorted_rows(store.rejects()),
    ) == (expected, expected_rejects)

    expected_inventory = [
        (name, len(content), *outcome)
        for name, (content, *outcome) in file_cases.items()
    ]
    inventory_df = ingest_with_inventory(
        spark, str(drop_dir), str(tmp_path / "inventory")
    )
    assert collect_sorted_rows(inventory_df) == sorted(
        [*expected_inventory, ("recording.mp4", 2_200_000_000, "not_workbook", 0)]
    )


def test_ingest_without_valid_files_fails_and_preserves_existing_responses(
    spark, tmp_path
):
    def ingest_file(name, content):
        return ingest_workbooks(
            make_df(spark, [make_file_record(name, content)], EXPORT_FILES_SCHEMA),
            str(tmp_path),
        )

    ingest_file(PRE_FILE, ANN)
    with pytest.raises(FileNotFoundError, match="kahoot"):
        ingest_file("RMF01_Pre.xlsx", ANN)
    with pytest.raises(ValueError, match="None of the workbooks"):
        ingest_file(PRE_FILE, b"text")
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_drop_folder(spark, str(tmp_path / "missing"))
    assert spark.read.parquet(str(tmp_path / "responses")).count() == 1


def test_resumed_load_ingests_each_file_exactly_once(spark, tmp_path):
    def load(*records):
        WorkbookStore(spark, str(tmp_path)).load_new(
            make_df(spark, records, EXPORT_FILES_SCHEMA)
        )

    store = WorkbookStore(spark, str(tmp_path))
    assert store.responses().count() == 0
    load(make_file_record(PRE_FILE, ANN), make_file_record(f"bad/{PRE_FILE}", b"text"))

    # Change the content of the two processed files so that any reprocessing shows up in the output.
    processed_files = [
        make_file_record(PRE_FILE, BOB),
        make_file_record(f"bad/{PRE_FILE}", BOB),
    ]
    late_file = make_file_record(
        POST_FILE, BOB, modified_at=BASE_TIMESTAMP - timedelta(days=30)
    )
    with stop_before_writing("ledger"), pytest.raises(Stopped):
        load(*processed_files, late_file)
    assert store.responses().count() == 1

    for _ in range(2):
        load(*processed_files, late_file)
        assert collect_sorted_rows(store.ledger()) == [
            (POST_FILE, 2, "loaded", 2),
            (PRE_FILE, 1, "loaded", 1),
            (f"bad/{PRE_FILE}", 1, "not_zip", 0),
        ]
    assert collect_sorted_rows(store.responses().select("player")) == [
        ("ann",),
        ("bob",),
        ("bob",),
    ]
    assert collect_sorted_rows(store.rejects()) == [(f"bad/{PRE_FILE}", "not_zip")]


def make_csv_record(source_row, player, source_file=PRE_FILE):
    return [source_file, source_row, "true", player, *[""] * 12, player]


def write_csv_file(path, records, encoding="utf-8", line_terminator="\n"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as csv_file:
        csv.writer(
            csv_file, lineterminator=line_terminator, quoting=csv.QUOTE_NONNUMERIC
        ).writerows(records)


def test_csv_ingest_preserves_text_exactly(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        'a"b',
        '"',
        '""',
        "a\\",
        '\\"',
        "a\rb",
        "a\r\nb",
        "\n",
        "007",
        "null",
        "NaN",
        "#x",
        "é🦊",
        "",
    ]
    rng = random.Random(0)
    texts += ["".join(rng.choices("\"',\\\r\n\t #\0a", k=6)) for _ in range(20_000)]
    records = [make_csv_record(i, text) for i, text in enumerate(texts)]
    write_csv_file(tmp_path / "in" / "rows.csv", [DECODED_ROWS_SCHEMA.names, *records])
    ingested_df = ingest_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (
        column(ingested_df, "player")
        == column(ingested_df, "planned_change")
        == [text or None for text in texts]
    )


def test_malformed_csv_records_are_quarantined(spark, tmp_path):
    header = DECODED_ROWS_SCHEMA.names
    malformed = [make_csv_record(3, "short")[:5], [*make_csv_record(4, "long"), "x"]]
    malformed += [
        make_csv_record("x", "no row number"),
        make_csv_record(5, "no file", ""),
    ]
    write_csv_file(
        tmp_path / "in" / "mixed.csv",
        [header, make_csv_record(2, "ann"), *malformed, make_csv_record(6, "bob")],
    )
    write_csv_file(
        tmp_path / "in" / "spreadsheet.csv",
        [header, make_csv_record(7, "cy")],
        "utf-8-sig",
        "\r\n",
    )
    write_csv_file(
        tmp_path / "in" / "swapped.csv",
        [[*header[:3], *header[:2:-1]], make_csv_record(8, "dee")],
    )

    ingested_df = ingest_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert column(ingested_df, "planned_change") == ["ann", "bob", "cy"]
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejected_records")).collect()
    assert sorted((row.csv_file.rsplit("/")[-1], row.reason) for row in rejects) == [
        *[("mixed.csv", "bad_field_count")] * 2,
        *[("mixed.csv", "bad_key")] * 2,
        *[("swapped.csv", "bad_header")] * 2,
    ]
    assert all(
        any(name in row.record for row in rejects) for name in ("short", "long", "dee")
    )


@pytest.mark.parametrize("later_player", ["plain", '"two\nlines"'])
def test_unclosed_quote_and_oversized_record_do_not_affect_valid_records(
    spark, tmp_path, later_player
):
    def make_csv_line(source_row, player):
        return ",".join(map(str, [*make_csv_record(source_row, player)[:-1], ""]))

    valid_lines = [
        make_csv_line(i, later_player if i == 50 else "plain") for i in range(101)
    ]
    lines = [
        ",".join(DECODED_ROWS_SCHEMA.names),
        valid_lines[0],
        make_csv_line(900, '"unclosed'),
        *valid_lines[1:60],
        "x," * 21_000,
        *valid_lines[60:],
    ]
    write_files(tmp_path / "in", {"rows.csv": "\n".join(lines).encode()})

    players = column(
        ingest_csv(spark, str(tmp_path / "in"), str(tmp_path / "out")), "player"
    )
    assert players == ["plain"] * 50 + [later_player.strip('"')] + ["plain"] * 50
    rejects_df = spark.read.parquet(str(tmp_path / "out" / "rejected_records"))
    assert collect_sorted_rows(rejects_df.select("reason")) == [
        ("bad_field_count",),
        ("bad_quoting",),
    ]
