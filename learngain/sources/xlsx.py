"""Decode Excel workbooks into grids of strings, the only loading step that Spark has no built-in function for."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from functools import cache, reduce
from string import ascii_uppercase, digits
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyarrow.fs import FileSystem

NOT_ZIP = "not_zip"
BAD_NAME = "bad_name"
UNREADABLE = "unreadable"
FIRST_DATA_ROW = 2

BLOCKS_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "reason": pa.string(),
        "lacks_decoder": pa.bool_(),
        "headers": pa.list_(pa.string()),
        "first_row": pa.int64(),
        "grid": pa.list_(pa.list_(pa.string())),
    }
)

_ROWS_PER_BLOCK = 4096
_CHARACTERS_PER_BLOCK = 2**23
_SMALL_FILE_BYTES = 2**26
_MAX_SHEET_ROWS = 1_048_576
_SMALL_PART_BYTES = 2**18
_COLUMN_NUMBER_BY_LETTER = {
    letter: number for number, letter in enumerate(ascii_uppercase, start=1)
}

# A row's non-empty cells, keyed by column number. Error cells count as non-empty and map to None.
Cells = dict[int, str | None]


class _Sheet(NamedTuple):
    """Decoding result: either a rejection reason, or the headers and the selected cells of each non-empty row."""

    reason: str | None
    headers: list[str] = []
    rows: dict[int, list[str | None]] = {}
    lacks_decoder: bool = False


def decode_files(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode each file into blocks of the ``wanted`` columns, or one empty block with a rejection ``reason``."""
    resolve_filesystem = cache(FileSystem.from_uri)
    for file in (file for batch in batches for file in batch.to_pylist()):
        try:
            content = (
                _read_or_open_file(file, *resolve_filesystem(file["drop_folder"]))
                if "drop_folder" in file
                else file["file_bytes"]
            )
        except (FileNotFoundError, PermissionError):
            sheet = _Sheet(UNREADABLE)
        else:
            with (
                content if isinstance(content, pa.NativeFile) else io.BytesIO(content)
            ) as handle:
                sheet = _decode_workbook(
                    handle, file["extension"], file["accepted"], wanted
                )
        yield from _iter_blocks(file["source_file"], sheet)


def _read_or_open_file(
    file: dict, filesystem: FileSystem, root: str
) -> bytes | pa.NativeFile:
    """Return the bytes of a small file, or an open handle to a large one.

    Small files are read eagerly so that a transient storage error fails the task instead of rejecting the file.
    """
    handle = filesystem.open_input_file(f"{root}/{file['source_file']}")
    if handle.size() > _SMALL_FILE_BYTES:
        return handle
    with handle:
        return handle.read()


def _iter_blocks(name: str, sheet: _Sheet) -> Iterator[pa.RecordBatch]:
    max_row_chars = max(
        (sum(map(len, filter(None, row))) for row in sheet.rows.values()), default=0
    )
    block_rows = min(_ROWS_PER_BLOCK, _CHARACTERS_PER_BLOCK // (max_row_chars + 1) + 1)
    end = max(sheet.rows, default=0) + 1
    for start in range(FIRST_DATA_ROW, max(end, FIRST_DATA_ROW + 1), block_rows):
        grid = [
            sheet.rows.get(row_number, ())
            for row_number in range(start, min(start + block_rows, end))
        ]
        block = (name, sheet.reason, sheet.lacks_decoder, sheet.headers, start, grid)
        yield pa.record_batch([[value] for value in block], schema=BLOCKS_SCHEMA)


def _decode_workbook(
    content: BinaryIO, extension: str, has_valid_name: bool, wanted: Sequence[str]
) -> _Sheet:
    """Decode the entire first sheet, or return the first rejection reason that applies."""
    failure_reason = NOT_ZIP if extension == "xlsx" else UNREADABLE
    try:
        if extension == "xls":
            return (
                _select_columns(_read_first_xls_sheet(content), wanted)
                if has_valid_name
                else _Sheet(BAD_NAME)
            )
        with zipfile.ZipFile(content) as archive:
            failure_reason = UNREADABLE
            return (
                _select_columns(_read_first_xlsx_sheet(archive), wanted)
                if has_valid_name
                else _Sheet(BAD_NAME)
            )
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt input can raise almost any exception from the zip, zlib and XML readers.
        return _Sheet(failure_reason, lacks_decoder=isinstance(error, ImportError))


def _select_columns(
    numbered_rows: Iterable[tuple[int, Cells]], wanted: Sequence[str]
) -> _Sheet:
    """Select only the leftmost column for each ``wanted`` header, regardless of gaps between the columns."""
    rows = {row_number: cells for row_number, cells in numbered_rows if cells}
    headers = {
        column: header for column, header in sorted(rows.pop(1, {}).items()) if header
    }
    column_by_header = {header: column for column, header in reversed(headers.items())}
    columns = [column_by_header.get(header) for header in wanted]
    projected_rows = {
        row_number: list(map(rows.pop(row_number).get, columns))
        for row_number in list(rows)
    }
    return _Sheet(None, list(headers.values()), projected_rows)


def _read_first_xls_sheet(content: BinaryIO) -> Iterator[tuple[int, Cells]]:
    """Yield (row number, cells) from the first sheet of an .xls workbook. Requires the optional xlrd package."""
    import xlrd

    def format_cell(cell: xlrd.sheet.Cell) -> str | None:
        if cell.ctype in (xlrd.XL_CELL_NUMBER, xlrd.XL_CELL_DATE):
            return _format_decimal(repr(cell.value))
        if cell.ctype == xlrd.XL_CELL_BOOLEAN:
            return str(bool(cell.value))
        return cell.value if cell.ctype == xlrd.XL_CELL_TEXT else None

    sheet = xlrd.open_workbook(file_contents=content.read()).sheet_by_index(0)
    for row_number, row in enumerate(sheet.get_rows(), start=1):
        yield row_number, {
            column: format_cell(cell)
            for column, cell in enumerate(row, start=1)
            if cell.value != ""
        }


def _read_first_xlsx_sheet(archive: zipfile.ZipFile) -> Iterator[tuple[int, Cells]]:
    """Yield (row number, cells) from the first worksheet in tab order."""
    (workbook_part,) = _get_related_parts(archive, "", "officeDocument").values() or [
        "xl/workbook.xml"
    ]
    root = ElementTree.fromstring(archive.read(workbook_part))
    ns = root.tag.removesuffix("workbook")
    worksheets = _get_related_parts(archive, workbook_part, "worksheet")
    rel_ids = [
        rel_id
        for tab in root.iter(ns + "sheet")
        for name, rel_id in tab.items()
        if name.endswith("}id")
    ]
    sheet_part = [worksheets[rel_id] for rel_id in rel_ids if rel_id in worksheets][0]
    shared_strings = [
        _join_text_runs(item, ns)
        for part in _get_related_parts(archive, workbook_part, "sharedStrings").values()
        for item in _iter_elements(archive, part, ns + "si")
    ]

    row_number = 0
    for row in _iter_elements(archive, sheet_part, ns + "row"):
        row_number = int(row.get("r", row_number + 1))
        if not 1 <= row_number <= _MAX_SHEET_ROWS:
            raise ValueError(f"Row {row_number} lies outside a worksheet.")
        yield row_number, _parse_cells(row, ns, shared_strings)


def _get_related_parts(
    archive: zipfile.ZipFile, part: str, kind: str
) -> dict[str, str]:
    """Map relationship IDs to archive paths for the relationships of ``part`` with type ``kind``."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    relationships = (
        ElementTree.fromstring(archive.read(rels_path))
        if rels_path in archive.namelist()
        else []
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(folder, rel.get("Target"))
        ).lstrip("/")
        for rel in relationships
        if rel.get("Type").endswith(f"/{kind}")
    }


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield ``tag`` elements, parsing small parts at once for speed and large ones incrementally to save memory."""
    if archive.getinfo(part).file_size <= _SMALL_PART_BYTES:
        yield from ElementTree.fromstring(archive.read(part)).iter(tag)
        return
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_cells(row: Element, ns: str, shared_strings: list[str]) -> Cells:
    cells: Cells = {}
    column, value_tag = 0, ns + "v"
    for cell in row.findall(ns + "c"):
        letters = cell.get("r", "").rstrip(digits)
        column = (
            _COLUMN_NUMBER_BY_LETTER.get(letters)
            or _column_number(letters)
            or column + 1
        )
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join(
                [_join_text_runs(inline, ns) for inline in cell.findall(ns + "is")]
            )
        elif text and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "n":
            text = _format_decimal(text)
        elif text and cell_type == "b":
            text = str(text in ("1", "true"))
        if text:
            cells[column] = None if cell_type == "e" else text
    return cells


def _column_number(letters: str) -> int:
    """Convert column letters (A to XFD) to a 1-based column number."""
    return reduce(
        lambda acc, letter: acc * 26 + _COLUMN_NUMBER_BY_LETTER[letter],
        letters.upper()[:3],
        0,
    )


def _join_text_runs(text: Element, ns: str) -> str:
    """Concatenate plain text and rich text runs, skipping phonetic hints, which are not part of the cell value."""
    return "".join(
        part.findtext(ns + "t", "") for part in (text, *text.findall(ns + "r"))
    )


def _format_decimal(raw_value: str) -> str:
    """Format a number without an exponent or a trailing ``.0``. Non-numeric input is returned unchanged."""
    try:
        shortest_repr = repr(
            int(raw_value)
            if raw_value.lstrip("-").isdigit()
            else float(raw_value) + 0.0
        )
    except ValueError:
        return raw_value
    return (
        format(Decimal(shortest_repr), "f")
        if "e" in shortest_repr
        else shortest_repr.removesuffix(".0")
    )
