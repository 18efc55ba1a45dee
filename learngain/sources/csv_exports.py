"""Read sheet rows delivered as CSV files instead of workbooks.

Files are UTF-8 and follow RFC 4180. Each starts with a header that lists the columns of
:data:`learngain.schemas.DECODED_ROWS_SCHEMA` in order. Spark's CSV reader lets an unclosed quote consume subsequent
records and fails on very wide records, so each file is streamed through a stricter parser on an executor.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from learngain.distributed import filesystem
from learngain.distributed.concurrency import spread_out
from learngain.functions.file_names import extract_base_name
from learngain.schemas import CELL_COLUMNS, CSV_DIALECT, DECODED_ROWS_SCHEMA
from learngain.sources import folder_tasks
from learngain.sources.drop_folder import read_drop_folder

_FIELDS = DECODED_ROWS_SCHEMA.names


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's plain and compressed ``.csv`` files, tagging each record with its ``csv_file``."""
    files = read_drop_folder(spark, folder).where(
        extract_base_name("source_file").rlike(r"\.csv(\.gz|\.bz2|\.zst)?\z")
    )
    read = partial(
        folder_tasks.read_csv_files,
        root_uri=filesystem.to_pyarrow_uri(spark, folder),
        header=_FIELDS,
    )
    return spread_out(files.select("source_file")).mapInArrow(
        read, from_arrow_schema(folder_tasks.CSV_RECORDS_SCHEMA)
    )


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialised records into typed sheet rows and rejects with ``csv_file``, ``reason`` and ``record``.

    Reject reasons are 'bad_header' (all records of a file that does not start with the expected header),
    'bad_quoting', 'bad_field_count' and 'bad_key' (missing or invalid source file, row number or outcome flag).
    """
    source_row = F.col("source_row").try_cast("long")
    has_outcome = F.col("has_outcome").try_cast("boolean")
    bad_key = F.when(
        F.isnull("source_file") | source_row.isNull() | has_outcome.isNull(), "bad_key"
    )
    field_exprs = [
        f"nullif(fields[{index}], '') AS {field}" for index, field in enumerate(_FIELDS)
    ]
    validated = records.selectExpr("*", *field_exprs).withColumn(
        "reason", F.coalesce("reason", bad_key)
    )
    valid_rows = validated.where("reason IS NULL").select(
        "source_file",
        source_row.alias("source_row"),
        has_outcome.alias("has_outcome"),
        *CELL_COLUMNS,
    )
    record = F.coalesce("record", F.to_csv(F.struct(*_FIELDS), CSV_DIALECT))
    return valid_rows, validated.where("reason IS NOT NULL").select(
        "csv_file", "reason", record.alias("record")
    )
