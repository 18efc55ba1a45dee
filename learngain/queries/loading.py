"""Queries that ingest workbooks and re-exports into stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from learngain.distributed.checkpoints import new_scratch_path, temporary_folder
from learngain.plans import ingest, reexports, retention
from learngain.queries.inputs import (
    load_dated_responses,
    load_export_files,
    load_sheet_rows,
)
from learngain.schemas import DECODED_ROWS_SCHEMA
from learngain.sinks.files import write_table
from learngain.sources import drop_folder, workbooks
from learngain.sources.tables import read_table

RETENTION_CUTOFF = datetime(2025, 7, 1)


def _create_sheet_store(spark: SparkSession, data_folder: str) -> reexports.SheetStore:
    store = reexports.SheetStore(spark, new_scratch_path(spark, "sheets"))
    store.start_with(load_sheet_rows(spark, data_folder))
    return store


def discover_exports(spark: SparkSession, data_folder: str) -> DataFrame:
    """List the files in the drop folder that match the quiz workbook naming pattern."""
    exports = drop_folder.require_exports(load_export_files(spark, data_folder))
    return exports.select("source_file", "extension", "size_bytes")


def quarantine_exports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return the list of workbooks that cannot be loaded, with their rejection reasons."""
    rejects = workbooks.quarantine_exports(load_export_files(spark, data_folder))
    return write_table(rejects, new_scratch_path(spark, "rejects"))


def read_workbooks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the first sheet of each valid workbook as rows of strings."""
    return workbooks.read_workbooks(load_export_files(spark, data_folder))


def ingest_workbooks_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return the responses from all valid workbooks, quarantining the rest."""
    return ingest.ingest_workbooks(
        load_export_files(spark, data_folder), new_scratch_path(spark, "ingest")
    )


def merge_reexports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge the re-exports into the stored sheet rows and return the latest version of each file."""
    store = _create_sheet_store(spark, data_folder)
    store.merge(read_table(spark, data_folder, "reexport_rows"))
    return store.read().select(*DECODED_ROWS_SCHEMA.names, "delivery_id")


def refresh_attempt_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Refresh a stored attempt summary with the re-exports and return the attempts whose results changed."""
    store = _create_sheet_store(spark, data_folder)
    summary = reexports.attempt_summary_table(
        spark, new_scratch_path(spark, "attempts")
    )
    reexports.refresh_attempt_summary(store, summary)
    store.merge(read_table(spark, data_folder, "reexport_rows"))
    return reexports.refresh_attempt_summary(store, summary)


def expire_personal_data(spark: SparkSession, data_folder: str) -> DataFrame:
    """Store responses and attempts, redact PII for players inactive since mid-2025, and return the stored responses."""
    with temporary_folder(spark, "unerased") as folder:
        store = retention.PersonalDataStore(spark, folder)
        store.start_with(load_dated_responses(spark, data_folder))
        redacted_store = store.expire_into(
            new_scratch_path(spark, "erased"), RETENTION_CUTOFF
        )
    return redacted_store.responses().drop("exported_at")
