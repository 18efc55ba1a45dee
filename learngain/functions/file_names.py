"""Extract metadata from export file names. Directory names are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from learngain.functions.text import map_first_keyword
from learngain.schemas import POST, PRE

_LOCK_FILE_PREFIX = "~$"


def extract_base_name(path: Column | str) -> Column:
    """Return the lowercase base name of a path, which the other functions here take as ``file_name``."""
    return F.lower(F.substring_index(path, "/", -1))


def extract_workbook_extension(file_name: Column) -> Column:
    """Return 'xlsx' or 'xls', or null for any other extension."""
    return F.when(file_name.endswith(".xlsx"), "xlsx").when(
        file_name.endswith(".xls"), "xls"
    )


def get_ignore_reason(file_name: Column, token: str) -> Column:
    """Return the first applicable reason ('not_workbook', 'lock_file', 'other_name'), or null for an export."""
    return (
        F.when(extract_workbook_extension(file_name).isNull(), "not_workbook")
        .when(file_name.startswith(_LOCK_FILE_PREFIX), "lock_file")
        .when(~file_name.contains(token.lower()), "other_name")
    )


def is_export(file_name: Column, token: str) -> Column:
    """Return whether the file is a workbook with ``token`` in its name, excluding spreadsheet lock files."""
    return get_ignore_reason(file_name, token).isNull()


def extract_session(file_name: Column, pattern: str) -> Column:
    """Return the first capture group of the first ``pattern`` match, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(file_name, pattern, 1), F.lit(""))


def extract_timepoint(file_name: Column) -> Column:
    """Return 'pre' or 'post' by substring match, with 'pre' taking precedence, or null if neither matches."""
    return map_first_keyword(file_name, [(PRE, PRE), (POST, POST)], None)
