"""Executor-side listing and parsing of files that Spark's built-in readers would skip or mishandle."""

from __future__ import annotations

import csv
import io
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

ENTRIES_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
CSV_RECORDS_SCHEMA = pa.schema(
    {
        "csv_file": pa.string(),
        "reason": pa.string(),
        "record": pa.string(),
        "fields": pa.list_(pa.string()),
    }
)

_ROWS_PER_BATCH = 2048

# Far above the size limit of a spreadsheet cell, so a quoted field this long indicates an unmatched quote.
_MAX_FIELD_SIZE = 2**26


def list_folders(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """List the files and folders directly under each ``source_file``. Paths are relative to the root."""
    fs, root = FileSystem.from_uri(root_uri)
    prefix = root.rstrip("/") + "/"
    entries = (
        (entry.path.removeprefix(prefix), entry.mtime, entry.size, not entry.is_file)
        for batch in batches
        for folder in batch["source_file"].to_pylist()
        for entry in fs.get_file_info(
            FileSelector(prefix + folder, allow_not_found=True)
        )
        if entry.type in (FileType.File, FileType.Directory)
    )
    return _to_record_batches(entries, ENTRIES_SCHEMA)


def read_csv_files(
    batches: Iterator[pa.RecordBatch], root_uri: str, header: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse the records after each file's header into ``fields``, or raw text and a ``reason`` if rejected."""
    fs, root = FileSystem.from_uri(root_uri)
    csv.field_size_limit(_MAX_FIELD_SIZE)

    def parse_file(path: str) -> Iterator[tuple]:
        with fs.open_input_stream(f"{root}/{path}", buffer_size=2**20) as stream:
            # Spreadsheet programs put a byte order mark before the header.
            records = _parse_csv_records(
                io.TextIOWrapper(stream, "utf-8-sig", "replace", newline=""),
                len(header),
            )
            for text, fields, _ in islice(records, 1):
                if fields != list(header):
                    yield path, "bad_header", text, None
                    yield from (
                        (path, "bad_header", text, None) for text, _, _ in records
                    )
            yield from (
                (path, reason, text if reason else None, fields)
                for text, fields, reason in records
            )

    paths = (path for batch in batches for path in batch["source_file"].to_pylist())
    return _to_record_batches(
        (record for path in paths for record in parse_file(path)), CSV_RECORDS_SCHEMA
    )


def _parse_csv_records(
    lines: Iterator[str], n_fields: int
) -> Iterator[tuple[str, list[str] | None, str | None]]:
    """Yield each record's raw text, fields and reject reason.

    Only the first line of a malformed record is rejected; its remaining lines are parsed again.
    """
    record_lines: list[str] = []
    pushback_buffer: deque[str] = deque()

    def read_line() -> str:
        record_lines.append(
            pushback_buffer.popleft() if pushback_buffer else next(lines, "")
        )
        return record_lines[-1]

    while True:
        try:
            for fields in csv.reader(iter(read_line, ""), strict=True):
                if fields and len(fields) != n_fields:
                    reason = "bad_field_count"
                    break
                if fields:
                    yield "".join(record_lines), fields, None
                record_lines.clear()
            else:
                return
        except csv.Error:
            reason = "bad_quoting"
        yield record_lines[0], None, reason
        pushback_buffer.extendleft(filter(None, reversed(record_lines[1:])))
        record_lines.clear()


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)
