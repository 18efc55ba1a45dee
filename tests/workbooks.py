"""Helpers for building small .xlsx files in tests."""

import io
import zipfile
from string import ascii_uppercase
from typing import NamedTuple
from xml.sax.saxutils import escape

from learngain.settings import HEADERS
from tests.support import BASE_TIMESTAMP

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMN_LETTERS = [
    prefix + letter for prefix in ("", "A") for letter in ascii_uppercase
]


class RawCell(NamedTuple):
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def build_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(grid, transform_sheet_xml=str):
    """Build a workbook with ``grid`` in its first tab, stored as sheet2.xml. ``None`` cells are omitted."""
    shared_strings = {}

    def build_cell_xml(cell_ref, value):
        if isinstance(value, str):
            value = RawCell(
                "s", f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>"
            )
        elif not isinstance(value, RawCell):
            value = RawCell("n", f"<v>{value}</v>")
        return f'<c r="{cell_ref}" t="{value.kind}">{value.xml}</c>'

    def build_row_xml(row_number, values):
        cells_xml = "".join(
            build_cell_xml(f"{_COLUMN_LETTERS[index]}{row_number}", value)
            for index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{cells_xml}</row>' if cells_xml else ""

    rows_xml = "".join(
        build_row_xml(row_number, values)
        for row_number, values in enumerate(grid, start=1)
    )
    extra_entities = {"\r": "&#13;"}
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text, extra_entities)}</t></si>'
        for text in shared_strings
    )
    sheets_xml = '<sheet name="Answers" sheetId="2" r:id="link1"/><sheet name="Notes" sheetId="1" r:id="link0"/>'
    return build_zip(
        {
            "_rels/.rels": _build_relationships_xml(
                ("officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": _build_relationships_xml(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/worksheets/sheet1.xml": _build_sheet_xml(
                build_row_xml(1, [1]) + build_row_xml(2, [2])
            ),
            "xl/worksheets/sheet2.xml": transform_sheet_xml(_build_sheet_xml(rows_xml)),
            "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NAMESPACE}">{shared_strings_xml}</sst>',
        }
    )


def _build_sheet_xml(rows_xml):
    return f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _build_relationships_xml(*relationships):
    relationships_xml = "".join(
        f'<Relationship Id="link{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{relationship_type}" Target="{target}"/>'
        for index, (relationship_type, target) in enumerate(relationships)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships_xml}</Relationships>'


def build_export_workbook(records):
    """Build a workbook with all the standard headers and one row per record."""
    rows = [[record.get(header.column) for header in HEADERS] for record in records]
    return workbook([[header.text for header in HEADERS], *rows])


def make_file_record(source_file, content, modified_at=BASE_TIMESTAMP):
    return {
        "source_file": source_file,
        "modified_at": modified_at,
        "size_bytes": len(content),
        "file_bytes": content,
    }


def write_files(folder, contents):
    """Write each file to its relative path under ``folder``, creating parent directories as needed."""
    for relative_path, content in contents.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content)
