"""Tests for workbook decoding. All files, including the corrupt ones, are synthetic."""

import html
import io
import re
import sys
import tracemalloc
import zipfile
from dataclasses import replace
from importlib.util import find_spec
from itertools import groupby
from types import SimpleNamespace

import pyarrow as pa
from pandas.io.parsers.readers import STR_NA_VALUES

from learngain.operators.audits import audit_headers
from learngain.queries import loading
from learngain.queries.inputs import load_export_files
from learngain.schemas import CELL_COLUMNS, EXPORT_FILES_SCHEMA
from learngain.settings import DEFAULTS, HEADERS, Header
from learngain.sources import workbooks, xlsx
from learngain.sources.drop_folder import discover_exports
from tests.awkward_data import generate_edge_case_tables
from tests.support import PRE_FILE, column, make_df, collect_sorted_rows
from tests.workbooks import (
    RawCell,
    build_export_workbook,
    make_file_record,
    write_files,
    workbook,
    build_zip,
)


def files(spark, contents):
    return make_df(
        spark,
        [make_file_record(name, content) for name, content in contents.items()],
        EXPORT_FILES_SCHEMA,
    )


def read(spark, content, settings=DEFAULTS):
    return workbooks.read_workbooks(files(spark, {PRE_FILE: content}), settings)


def test_sheet_rows_round_trip_through_workbooks(spark):
    def sanitise_cell(cell):
        """Strip control characters that are invalid in XML and treat 'NaN' and 'null' as missing values."""
        return re.sub("[\x1c\x1f]|^(NaN|null)$", "", cell or "") or None

    sheets = {
        f"{file_index}/{PRE_FILE}": [
            {name: sanitise_cell(row[name]) for name in CELL_COLUMNS} for row in rows
        ]
        for file_index, (_, rows) in enumerate(
            groupby(
                generate_edge_case_tables()["sheet_rows"],
                lambda row: row["source_file"],
            )
        )
    }
    decoded_df = workbooks.read_workbooks(
        files(
            spark, {name: build_export_workbook(rows) for name, rows in sheets.items()}
        )
    )
    assert collect_sorted_rows(decoded_df) == [
        (name, row_number, True, *row.values())
        for name in sorted(sheets)
        for row_number, row in enumerate(sheets[name], 2)
    ]


def test_all_cell_types_decode_to_string_or_null(spark):
    cases = [
        (" as typed ", " as typed "),
        ("950.0", "950.0"),
        (RawCell("n", "<v>950.0</v>"), "950"),
        (RawCell("n", "<v>4.6100000000000003</v>"), "4.61"),
        (RawCell("n", "<v>1E-7</v>"), "0.0000001"),
        (RawCell("n", "<v>1.5E+20</v>"), "150000000000000000000"),
        (RawCell("n", "<v>-0.0</v>"), "0"),
        (RawCell("n", "<v>1,250</v>"), "1,250"),
        (9_007_199_254_740_993, "9007199254740993"),
        (RawCell("b", "<v>1</v>"), "True"),
        (RawCell("b", "<v>0</v>"), "False"),
        (RawCell("str", '<f>PROPER("correct")</f><v>Correct</v>'), "Correct"),
        (RawCell("n", "<f>1+1</f>"), None),
        (RawCell("e", "<v>#REF!</v>"), None),
        (
            RawCell(
                "inlineStr",
                "<is><r><t>two </t></r><r><rPr><b/></rPr><t>runs</t></r></is>",
            ),
            "two runs",
        ),
        (
            RawCell("inlineStr", "<is><t>演習</t><rPh><t>えんしゅう</t></rPh></is>"),
            "演習",
        ),
        ("", None),
        ("N/A", None),
        ("-nan", None),
        ("N/A ", "N/A "),
        ("none", "none"),
    ]
    content = workbook([["Answer"], *[[cell] for cell, _ in cases]])
    assert column(read(spark, content), "answer") == [expected for _, expected in cases]


def test_headers_match_exactly_and_leftmost_duplicate_is_used(spark):
    headers = ["Device", "Player", None, "Player", "question", *[None] * 24, "Team"]
    row = read(
        spark,
        workbook(
            [
                headers,
                ["phone", "first", "stray", "second", "Why?", *[None] * 24, "far"],
            ]
        ),
    ).first()
    assert (row.player, row.question, row.team, row.has_outcome) == (
        "first",
        None,
        "far",
        False,
    )


def test_site_settings_override_header_mapping(spark):
    settings = replace(
        DEFAULTS, headers=(Header("Joueur", "player"), Header("Résultat", "outcome"))
    )
    row = read(
        spark,
        workbook([["Player", "Résultat", "Joueur"], ["no", "Correct", "ann"]]),
        settings,
    ).first()
    assert (row.player, row.outcome, row.question, row.has_outcome) == (
        "ann",
        "Correct",
        None,
        True,
    )


def test_drops_only_trailing_blank_rows(spark):
    content = workbook(
        [["Player", "Device"], [], ["ann"], [None, "phone"], [RawCell("n", "")], [""]]
    )
    assert collect_sorted_rows(read(spark, content).select("source_row", "player")) == [
        (2, None),
        (3, "ann"),
        (4, None),
    ]


def test_infers_positions_of_rows_and_cells_without_references(spark):
    content = workbook(
        [["Role", "Player"], ["x", "ann"], ["y", "bob"]],
        lambda xml: re.sub(r' r="\w+"', "", xml),
    )
    assert column(read(spark, content), "player") == ["ann", "bob"]


def test_large_sheet_preserves_row_numbers_and_is_listed_once(spark):
    content = workbook([["Player"], *[[row_number] for row_number in range(2, 10_002)]])
    blocks_df = workbooks.decode_workbooks(files(spark, {PRE_FILE: content}))
    assert (
        workbooks.sheet_rows(blocks_df).where("string(source_row) = player").count()
        == 10_000
    )
    assert collect_sorted_rows(workbooks.file_statuses(blocks_df)) == [
        (PRE_FILE, "loaded", 10_000)
    ]
    assert workbooks.sheet_headers(blocks_df).count() == 1


def test_sparse_sheet_memory_usage_scales_with_populated_cells():
    content = workbook(
        [["Player", "Team"], *[["ann", "red"]] * 50_000],
        lambda xml: xml.replace('r="B', 'r="XFD'),
    )
    file_data = {
        "source_file": [PRE_FILE],
        "extension": ["xlsx"],
        "accepted": [True],
        "file_bytes": [content],
    }
    tracemalloc.start()
    try:
        blocks = pa.Table.from_batches(
            xlsx.decode_files([pa.record_batch(file_data)], wanted=["Team", "Player"])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [row for grid in blocks["grid"].to_pylist() for row in grid] == [
        ["red", "ann"]
    ] * 50_000
    assert peak_bytes < 400 * 100_000 and blocks.nbytes < 20 * 100_000


def test_decodes_large_files_in_place_and_marks_missing_file_unreadable(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(xlsx, "_SMALL_FILE_BYTES", 0)
    write_files(
        tmp_path, {"good": workbook([["Player"], ["ann"]]), "text": b"not a workbook"}
    )
    common_fields = {
        "extension": "xlsx",
        "accepted": True,
        "drop_folder": tmp_path.as_uri(),
    }
    batch = pa.RecordBatch.from_pylist(
        [{"source_file": name, **common_fields} for name in ("good", "text", "gone")]
    )
    blocks = pa.Table.from_batches(xlsx.decode_files([batch], wanted=["Player"]))
    assert blocks["reason"].to_pylist() == [None, "not_zip", "unreadable"]
    assert blocks["grid"].to_pylist() == [[["ann"]], [], []]


def test_invalid_files_report_first_reject_reason_and_produce_no_rows(spark, caplog):
    grid = [["Player"], ["ann"], ["bob"]]
    valid_workbook = workbook(grid)
    cases = {
        "kahoot unnamed and empty.xlsx": (b"", "not_zip"),
        "rmf01 pre kahoot text.xlsx": (b"Player,Question", "not_zip"),
        "rmf01 pre kahoot cut.xlsx": (valid_workbook[:-30], "not_zip"),
        "rmf1 pre kahoot.xlsx": (valid_workbook, "bad_name"),
        "rmf01 kahoot.xlsx": (build_zip({"notes.txt": ""}), "bad_name"),
        "rmf01 kahoot.xls": (b"", "bad_name"),
        "rmf01 pre kahoot.xls": (valid_workbook, "unreadable"),
        "rmf01 pre kahoot notes.xlsx": (build_zip({"notes.txt": ""}), "unreadable"),
        "rmf01 pre kahoot breaks off.xlsx": (
            workbook(grid, lambda xml: xml[:-30]),
            "unreadable",
        ),
        "rmf01 pre kahoot lost text.xlsx": (
            workbook([*grid, [RawCell("s", "<v>99</v>")]]),
            "unreadable",
        ),
        "rmf01 pre kahoot endless.xlsx": (
            workbook(grid, lambda xml: xml.replace('"3"', '"9999999999"')),
            "unreadable",
        ),
        "rmf01 pre kahoot header only.xlsx": (workbook(grid[:1]), None),
        "rmf01 pre kahoot no cells.xlsx": (workbook([]), None),
        "~$rmf01 pre kahoot.xlsx": (b"", None),
        PRE_FILE: (valid_workbook, None),
    }
    files_df = files(spark, {name: content for name, (content, _) in cases.items()})
    expected_rejects = {name: reason for name, (_, reason) in cases.items() if reason}
    assert dict(workbooks.quarantine_exports(files_df).collect()) == expected_rejects
    assert ("1 .xls files" in caplog.text) == (find_spec("xlrd") is None)
    assert column(workbooks.read_workbooks(files_df), "source_file") == [
        PRE_FILE,
        PRE_FILE,
    ]


def test_reads_legacy_workbooks_with_xlrd_when_installed(monkeypatch):
    grid = [
        [(1, header) for header in "ABCDE"],
        [(1, "ann"), (2, 950.0), (4, 1), (5, 42), (0, "")],
    ]
    sheet = SimpleNamespace(
        get_rows=lambda: [
            [SimpleNamespace(ctype=c, value=v) for c, v in row] for row in grid
        ]
    )
    xlrd_stub = SimpleNamespace(
        open_workbook=lambda file_contents: SimpleNamespace(
            sheet_by_index=lambda index: sheet
        ),
        XL_CELL_TEXT=1,
        XL_CELL_NUMBER=2,
        XL_CELL_DATE=3,
        XL_CELL_BOOLEAN=4,
    )
    monkeypatch.setitem(sys.modules, "xlrd", xlrd_stub)
    file_data = {
        "source_file": ["old.xls"],
        "extension": ["xls"],
        "accepted": [True],
        "file_bytes": [b""],
    }
    (block,) = next(
        xlsx.decode_files([pa.record_batch(file_data)], wanted="ABCDE")
    ).to_pylist()
    assert (block["headers"], block["grid"]) == (
        list("ABCDE"),
        [["ann", "950", "True", None, None]],
    )


def test_header_audit_reports_unknown_missing_and_duplicate_headers(spark):
    standard_headers = [header.text for header in HEADERS]
    invalid_headers = [
        "player",
        "Team",
        None,
        "Device",
        "Device",
        *standard_headers[2:],
    ]
    files_df = files(
        spark,
        {
            f"clean/{PRE_FILE}": workbook([standard_headers]),
            PRE_FILE: workbook([invalid_headers]),
            "kahoot.xlsx": b"",
        },
    )
    assert collect_sorted_rows(
        audit_headers(workbooks.sheet_headers(workbooks.decode_workbooks(files_df)))
    ) == [
        (PRE_FILE, "Device", "unknown"),
        (PRE_FILE, "Player", "missing_required"),
        (PRE_FILE, "Role", "missing_optional"),
        (PRE_FILE, "Team", "repeated"),
        (PRE_FILE, "player", "unknown"),
    ]


def read_cells_with_regex(content):
    """Return {(row, column): text} using a regex reference reader that supports only the test data's XML."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape(re.sub("<[^>]*>", "", xml))

    relationship_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{relationship_id}"[^>]*Target="(?:/xl/)?([^"]*)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    sheet_xml = re.findall("(?s)^.*</worksheet>", parts[f"xl/{sheet_path}"])[0]
    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "(?s)<si>.*?</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    converters = {
        "s": lambda text: shared_strings[int(text)],
        "b": lambda text: str(text == "1"),
        "e": lambda text: None,
        "": lambda text: f"{float(text):.15g}",
    }
    cells = re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(?:<f>.*?</f>)?(.*?)</c>', sheet_xml
    )
    return {
        (int(row), col): converters.get(cell_type, str)(extract_text(xml))
        for col, row, cell_type, xml in cells
    }


def expected_outcome(source_file, content):
    """Return the expected reject reason (None if valid) and rows for a file."""
    base_name = source_file.rsplit("/")[-1].lower()
    if base_name.endswith(".xlsx") and not zipfile.is_zipfile(io.BytesIO(content)):
        return "not_zip", []
    if not (re.search("rmf[0-9][0-9]", base_name) and re.search("pre|post", base_name)):
        return "bad_name", []
    try:
        cells = read_cells_with_regex(content)
    except (LookupError, zipfile.BadZipFile):
        return "unreadable", []
    column_by_header = {
        text: col for (row, col), text in reversed(cells.items()) if row == 1
    }
    non_null_cells = {
        position: text for position, text in cells.items() if text not in STR_NA_VALUES
    }
    return None, [
        (
            source_file,
            row,
            "Correct / Incorrect" in column_by_header,
            *[
                non_null_cells.get((row, column_by_header.get(text)))
                for text, _ in HEADERS
            ],
        )
        for row in range(2, max(cells)[0] + 1)
    ]


def test_decoded_exports_match_reference_reader(spark, medium_folder):
    exports = discover_exports(load_export_files(spark, medium_folder)).collect()
    outcomes = {
        file.source_file: expected_outcome(file.source_file, file.file_bytes)
        for file in exports
    }
    expected_rejects = {
        name: reason for name, (reason, _) in outcomes.items() if reason
    }
    assert (
        dict(loading.quarantine_exports(spark, medium_folder).collect())
        == expected_rejects
    )
    assert collect_sorted_rows(loading.read_workbooks(spark, medium_folder)) == sorted(
        row for _, rows in outcomes.values() for row in rows
    )
