"""Load workbooks into sheet rows in parallel, with a load status for each file.

:func:`decode_workbooks` opens each file once and returns blocks of raw cells. Rows, headers, rejects and
the ledger are all derived from those blocks, so materialise them when more than one output is needed.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from learngain.distributed.checkpoints import materialise
from learngain.distributed.concurrency import spread_out
from learngain.operators.responses import conform_rows, tag_exports
from learngain.settings import DEFAULTS, Settings
from learngain.sources import xlsx
from learngain.sources.drop_folder import discover_exports

# Pickle the decoder module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_log = logging.getLogger(__name__)

LOADED = "loaded"

# Cell values treated as null, matching the default NA values in pandas.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def decode_workbooks(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Decode the first sheet of each quiz workbook in a file table into blocks of cells.

    Each sheet is read in full before any block is emitted, so a truncated file produces no rows.
    """
    exports = tag_exports(discover_exports(files, settings), settings)
    from_folder = "file_bytes" not in files.columns
    inputs = exports.select(
        "source_file",
        "extension",
        "accepted",
        "drop_folder" if from_folder else "file_bytes",
    )
    # Decoding costs far more per byte than scanning. Input with fewer partitions than cores is
    # worth repartitioning; larger input is decoded without a shuffle.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if from_folder:
        inputs = spread_out(inputs)
    elif inputs.rdd.getNumPartitions() < parallelism:
        inputs = inputs.repartition(parallelism, "source_file")
    decode = partial(
        xlsx.decode_files, wanted=[header.text for header in settings.headers]
    )
    return inputs.mapInArrow(decode, from_arrow_schema(xlsx.BLOCKS_SCHEMA))


def sheet_rows(blocks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Explode blocks into data rows with the standard columns. ``settings`` must match those used for decoding."""
    columns = [header.column for header in settings.headers]
    outcome_headers = [
        header.text for header in settings.headers if header.column == "outcome"
    ]
    has_outcome = (
        F.array_contains("headers", outcome_headers[0])
        if outcome_headers
        else F.lit(False)
    )
    null_literals = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return (
        blocks.select(
            "source_file", "first_row", "grid", has_outcome.alias("has_outcome")
        )
        .select(
            "source_file",
            "first_row",
            "has_outcome",
            F.posexplode("grid").alias("offset", "cells"),
        )
        .selectExpr(
            "source_file",
            "first_row + offset AS source_row",
            "has_outcome",
            *[
                f"get(cells, {index}) AS {column}"
                for index, column in enumerate(columns)
            ],
        )
        .withColumns(
            {
                column: F.expr(f"if({column} IN ({null_literals}), NULL, {column})")
                for column in columns
            }
        )
        .transform(conform_rows)
    )


def sheet_headers(blocks: DataFrame) -> DataFrame:
    """Return the header row of each readable workbook as the array column ``headers``."""
    return blocks.where(f"reason IS NULL AND first_row = {xlsx.FIRST_DATA_ROW}").select(
        "source_file", "headers"
    )


def rejected_files(blocks: DataFrame) -> DataFrame:
    """Return the rejected files with the first applicable reason: 'not_zip', 'bad_name' or 'unreadable'."""
    return blocks.where("reason IS NOT NULL").select("source_file", "reason")


def warn_of_missing_decoder(blocks: DataFrame) -> None:
    """Log a warning if .xls files were rejected only because the executors cannot decode that format."""
    if n_files := blocks.where("lacks_decoder").count():
        _log.warning(
            "%d .xls files count as unreadable because the executors lack the package xlrd.",
            n_files,
        )


def file_statuses(blocks: DataFrame) -> DataFrame:
    """Return each file's ``status`` ('loaded' or its reject reason) and row count."""
    status = F.coalesce("reason", F.lit(LOADED)).alias("status")
    return blocks.groupBy("source_file", status).agg(
        F.sum(F.size("grid")).alias("n_rows")
    )


def read_workbooks(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Read the sheet rows of all valid workbooks in a file table."""
    return sheet_rows(decode_workbooks(files, settings), settings)


def quarantine_exports(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the workbooks in a file table that cannot be loaded, with their reject reasons."""
    rejected = materialise(
        decode_workbooks(files, settings).where("reason IS NOT NULL")
    )
    warn_of_missing_decoder(rejected)
    return rejected_files(rejected)
