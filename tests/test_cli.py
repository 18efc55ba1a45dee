"""End-to-end tests for the command-line interface."""

import re

import pytest

from learngain.cli import main
from tests.support import POST_FILE, PRE_FILE, read_report, write_settings_file
from tests.workbooks import build_export_workbook, write_files
from tests.worked_example import example_records

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def drop(tmp_path):
    sheets = {
        name: [row for row in example_records() if row["source_file"] == name]
        for name in (PRE_FILE, POST_FILE)
    }
    write_files(
        tmp_path / "drop",
        {
            f"class 1/{name}": build_export_workbook(rows)
            for name, rows in sheets.items()
        },
    )
    return tmp_path / "drop"


def test_report_writes_pseudonymised_reports_from_workbooks(
    drop, tmp_path, capsys, caplog
):
    settings_path = write_settings_file(
        tmp_path, hide_players=True, report_prefix="site_", target_score=5000
    )
    run(
        "report",
        "--drop-folder",
        drop,
        "--output",
        tmp_path / "out",
        "--settings",
        settings_path,
    )

    assert re.search(r"wide_summary *\|4 *\|5000.0", capsys.readouterr().out)
    unmatched_groups = re.findall(r"keyword group (\w+)", caplog.text)
    assert unmatched_groups == [
        "practical",
        "usefulness",
        "new_learning",
        "recommendation",
    ]
    metrics = dict(read_report(tmp_path / "out" / "site_metrics_summary.csv")[1])
    assert metrics["Average percentage\u2011point improvement"] == "1333.33"
    assert (
        metrics["Percentage of participants meeting target proficiency after training"]
        == "50.0"
    )
    _, attempts = read_report(tmp_path / "out" / "site_pre_summary.csv")
    assert [bool(re.fullmatch("[0-9a-f]{10}", attempt[0])) for attempt in attempts] == [
        True
    ] * 3


def test_load_adds_only_new_workbooks(drop, tmp_path, capsys):
    run("load", "--drop-folder", drop, "--store", tmp_path / "store")
    write_files(
        drop, {f"class 2/{PRE_FILE}": build_export_workbook([{"player": "eve"}])}
    )
    run("load", "--drop-folder", drop, "--store", tmp_path / "store")
    assert re.findall(r"loaded\| *(\d+)", capsys.readouterr().out) == ["2", "3"]


def test_inventory_counts_files_by_status(drop, tmp_path, capsys):
    run("inventory", "--drop-folder", drop, "--output", tmp_path / "out")
    assert re.findall(r"loaded\| *(\d+)", capsys.readouterr().out) == ["2"]


def test_merge_builds_summary(small_folder, tmp_path, capsys):
    run(
        "merge",
        "--deliveries",
        f"{small_folder}/reexport_rows.parquet",
        "--store",
        tmp_path,
    )
    assert "insert" in capsys.readouterr().out


def test_live_without_new_data_leaves_summary_unchanged(small_folder, tmp_path, capsys):
    for _ in range(2):
        run(
            "live",
            "score_changes",
            "--sheet-rows",
            f"{small_folder}/sheet_rows.parquet",
            "--store",
            tmp_path,
        )
        assert "only showing top" in capsys.readouterr().out
    assert [
        path.name
        for path in (tmp_path / "score_changes" / "changes").glob("*/commit=*")
    ] == ["commit=1"]


def test_listed_query_can_be_written_as_csv(small_folder, tmp_path, capsys):
    run("list")
    assert "target_attainment" in capsys.readouterr().out
    run(
        "query",
        "target_attainment",
        "--data",
        small_folder,
        "--output",
        tmp_path,
        "--format",
        "csv",
    )
    assert read_report(tmp_path / "target_attainment.csv")[0] == [
        "n_enrolments",
        "pct_before",
        "pct_after",
    ]


@pytest.mark.parametrize(
    ("source", "message"),
    [("--drop-folder", "Found no"), ("--store", "holds no responses")],
)
def test_missing_input_exits_with_error_message(tmp_path, capsys, source, message):
    with pytest.raises(SystemExit, match="1"):
        run("report", source, tmp_path, "--output", tmp_path / "out")
    assert message in capsys.readouterr().err
