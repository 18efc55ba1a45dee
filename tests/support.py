"""Helpers for building small test inputs and comparing results."""

import csv
import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from learngain.operators.responses import normalise_responses
from learngain.schemas import SHEET_ROWS_SCHEMA
from learngain.settings import DEFAULTS

PRE_FILE = "RMF01_Pre_Kahoot.xlsx"
POST_FILE = "RMF01_Post_Kahoot.xlsx"
BASE_TIMESTAMP = datetime(2025, 3, 3, 9)


def make_df(spark, records, schema):
    """Build a DataFrame from dictionaries, filling missing keys with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def table(spark, **columns):
    """Build a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def make_sheet_row(number, **overrides):
    """Build a sheet row, defaulting to the pre-training quiz of session 01."""
    defaults = {
        "source_file": PRE_FILE,
        "has_outcome": True,
        "exported_at": BASE_TIMESTAMP,
        "landed_at": BASE_TIMESTAMP,
    }
    return {**defaults, "source_row": number, **overrides}


def sheet_rows(spark, records):
    return make_df(
        spark,
        [
            make_sheet_row(number, **record)
            for number, record in enumerate(records, start=2)
        ],
        SHEET_ROWS_SCHEMA,
    )


def responses(spark, records, settings=DEFAULTS):
    return normalise_responses(sheet_rows(spark, records), settings)


def write_settings_file(folder, **overrides):
    (folder / "settings.json").write_text(json.dumps(overrides))
    return folder / "settings.json"


def column(df, name):
    """Collect a column's values, ordered by ``source_row``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.source_row)]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sort_rows(df.collect())


def _sort_rows(rows):
    """Sort by non-float columns first so that floating-point error cannot change the order."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    sort_indices = (
        sorted(range(len(rows[0])), key=float_indices.__contains__) if rows else []
    )
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, tolerating only floating-point error from summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _approx_equal(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def _approx_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def run_sql(folder, query):
    """Run a DuckDB query over the Parquet tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def read_report(path):
    """Read a CSV report's part files with the standard CSV reader and return the header and records."""
    header, records = None, []
    for part_path in sorted(Path(path).glob("part-*")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *part_records = csv.reader(csv_file)
        records += part_records
    return header, records
