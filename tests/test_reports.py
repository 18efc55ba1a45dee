"""Tests for the reporting job's output files, read back without Spark."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from learngain.plans.reports import report_from_sheet_rows
from learngain.queries import reports, sql
from learngain.sinks.files import write_csv, write_question_list
from learngain.sources.tables import read_table
from tests.support import read_report, collect_sorted_rows, run_sql, table

# Report name -> (reference SQL statement name, row filter, column to sum).
CONTROL_TOTAL_SPECS = {
    "question_list": ("question_list_report", "true", "ordinal"),
    "pre_summary": ("pre_post_summary_report", "timepoint = 'pre'", "final_score"),
    "post_summary": ("pre_post_summary_report", "timepoint = 'post'", "final_score"),
    "wide_summary": ("wide_summary_report", "true", "score_change"),
    "participant_summary": ("participant_summary_report", "true", "confidence_post"),
    "metrics_summary": ("metrics_summary_report", "true", "value"),
    "top_words": ("top_words_report", "true", "count"),
}


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("reports")


@pytest.fixture(scope="module", autouse=True)
def totals(spark, awkward_folder, output):
    return report_from_sheet_rows(
        read_table(spark, awkward_folder, "sheet_rows"), str(output)
    ).collect()


def expected(folder, query_name, projection="*", rest=""):
    return run_sql(
        folder, f"SELECT {projection} FROM ({sql.build_statement(query_name)}) {rest}"
    )[1]


def expected_totals(folder):
    return [
        expected(
            folder,
            query_name,
            f"'{report}', count(*), coalesce(sum({sum_column}), 0)::DOUBLE",
            f"WHERE {condition}",
        )[0]
        for report, (query_name, condition, sum_column) in CONTROL_TOTAL_SPECS.items()
    ]


def test_question_list_has_numbered_entries_separated_by_blank_lines(
    output, awkward_folder
):
    content = b"".join(
        part_file.read_bytes()
        for part_file in sorted((output / "question_list.txt").glob("part-*"))
    )
    entries = expected(
        awkward_folder, "question_list_report", "entry", "ORDER BY ordinal"
    )
    assert content.decode() == "".join(f"{entry}\n\n" for (entry,) in entries)


def test_participant_summary_preserves_special_characters(output, awkward_folder):
    header, records = read_report(output / "RMF_participant_summary.csv")
    assert header[:3] + header[-2:] == [
        "Player",
        "session",
        "session_name",
        "Open Text Feedback_post",
        "Open Text Feedback_pre",
    ]
    expected_rows = expected(
        awkward_folder, "participant_summary_report", rest="ORDER BY player, session"
    )
    assert records == [
        ["" if cell is None else str(cell) for cell in row] for row in expected_rows
    ]


def test_invalid_file_names_are_recorded_as_rejects(spark, output, awkward_folder):
    expected_rejects = expected(
        awkward_folder,
        "tag_exports",
        "source_file, 'bad_name'",
        "WHERE NOT accepted ORDER BY 1",
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(output / "rejects")))
        == expected_rejects
    )


def test_rerun_overwrites_partial_output_and_preserves_unrelated_files(
    spark, empty_folder, tmp_path
):
    stale_file = tmp_path / "RMF_wide_summary.csv" / "part-00007.csv"
    unrelated_file = tmp_path / "notes.txt"
    stale_file.parent.mkdir()
    for path in (stale_file, unrelated_file):
        path.write_text("Player\nleft over\n")
    totals_df = report_from_sheet_rows(
        read_table(spark, empty_folder, "sheet_rows"), str(tmp_path)
    )
    assert collect_sorted_rows(totals_df) == sorted(
        (report, 7 if report == "metrics_summary" else 0, 0)
        for report in CONTROL_TOTAL_SPECS
    )
    header, records = read_report(stale_file.parent)
    assert (len(header), records) == (19, [])
    assert unrelated_file.exists()


def test_error_lists_missing_required_columns(spark, awkward_folder, tmp_path):
    incomplete_df = read_table(spark, awkward_folder, "sheet_rows").drop(
        "player", "answer_time_sec", "team"
    )
    with pytest.raises(ValueError, match="player, answer_time_sec"):
        report_from_sheet_rows(incomplete_df, str(tmp_path))


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    # Generate random strings from all the characters that are special to a CSV parser.
    rng = random.Random(0)
    texts = [
        None,
        *[
            "".join(rng.choices("\"',\\\r\n\t #\0aé🦊", k=rng.randint(0, 6)))
            for _ in range(30_000)
        ],
    ]
    input_df = table(spark, first=texts, number=range(len(texts)), last=texts[::-1])
    assert collect_sorted_rows(
        write_csv(input_df, str(tmp_path / "report"))
    ) == collect_sorted_rows(input_df)
    assert sorted(read_report(tmp_path / "report")[1]) == sorted(
        [first or "", str(number), last or ""]
        for first, number, last in input_df.collect()
    )


def test_detects_duplicate_entry_in_written_question_list(spark, tmp_path, monkeypatch):
    original_write = DataFrameWriter.text

    def write_twice(writer, path, **options):
        original_write(writer, path, **options)
        original_write(writer.mode("append"), path, **options)

    monkeypatch.setattr(DataFrameWriter, "text", write_twice)
    with pytest.raises(SparkRuntimeException, match="not stored whole"):
        write_question_list(
            spark.sql("SELECT 1 AS ordinal, '001: Why?' AS entry"), str(tmp_path)
        ).collect()
