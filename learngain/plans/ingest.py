"""Jobs that ingest exports into a response table and quarantine input that cannot be loaded."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from learngain.distributed.checkpoints import materialise, temporary_folder
from learngain.distributed.concurrency import run_concurrently
from learngain.distributed.lookup import LookupTable
from learngain.functions.file_names import extract_base_name, get_ignore_reason
from learngain.operators.privacy import pseudonymise
from learngain.operators.responses import normalise_responses
from learngain.schemas import REJECTS_SCHEMA, RESPONSES_SCHEMA, build_schema
from learngain.settings import DEFAULTS, Settings
from learngain.sinks.commits import CommitLog
from learngain.sinks.files import write_table
from learngain.sources import workbooks
from learngain.sources.csv_exports import read_csv_records, split_records
from learngain.sources.drop_folder import (
    discover_exports,
    read_drop_folder,
    require_exports,
)

LEDGER_SCHEMA = build_schema(
    source_file=StringType(),
    load_run=IntegerType(),
    status=StringType(),
    n_rows=LongType(),
)

_log = logging.getLogger(__name__)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Overwrite the rejects table and log a warning with the count for each ``reason``."""
    counts = sorted(write_table(rejects, path).groupBy("reason").count().collect())
    if counts:
        _log.warning(
            "Set aside in %s: %s",
            path,
            ", ".join(f"{n} {reason}" for reason, n in counts),
        )


def ingest_workbooks(
    files: DataFrame, output_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the ``responses`` and ``rejects`` tables from a file table, and return the responses.

    Raises ``FileNotFoundError`` if no file name matches the export pattern and ``ValueError`` if no export can
    be read. Existing responses are preserved in both cases.
    """
    blocks = materialise(
        workbooks.decode_workbooks(require_exports(files, settings), settings)
    )

    def write_responses() -> DataFrame:
        if workbooks.sheet_headers(blocks).isEmpty():
            raise ValueError(
                f"None of the workbooks could be read; the reasons are in {output_folder}/rejects."
            )
        return write_table(
            _blocks_to_responses(blocks, settings), f"{output_folder}/responses"
        )

    responses, *_ = run_concurrently(
        files.sparkSession,
        write_responses,
        lambda: write_rejects(
            workbooks.rejected_files(blocks), f"{output_folder}/rejects"
        ),
        lambda: workbooks.warn_of_missing_decoder(blocks),
    )
    return responses


def ingest_with_inventory(
    spark: SparkSession, folder: str, output_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the ``responses`` and ``inventory`` tables from a drop folder, and return the inventory.

    The inventory lists every file's ``path``, ``size_bytes``, ``n_rows`` and ``status`` (an ignore reason, a
    rejection reason or 'loaded'). Files ignored by name are never opened.
    """
    files = read_drop_folder(spark, folder)
    blocks = materialise(workbooks.decode_workbooks(files, settings))
    workbooks.warn_of_missing_decoder(blocks)
    write_table(_blocks_to_responses(blocks, settings), f"{output_folder}/responses")
    inventory = files.join(
        workbooks.file_statuses(blocks).hint("merge"), "source_file", "left"
    ).select(
        F.col("source_file").alias("path"),
        "size_bytes",
        F.coalesce(
            "status",
            get_ignore_reason(extract_base_name("source_file"), settings.file_token),
        ).alias("status"),
        F.expr("coalesce(n_rows, 0) AS n_rows"),
    )
    return write_table(inventory, f"{output_folder}/inventory")


def _blocks_to_responses(blocks: DataFrame, settings: Settings) -> DataFrame:
    return normalise_responses(workbooks.sheet_rows(blocks, settings), settings)


def ingest_csv(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the ``responses`` and ``rejected_records`` tables from CSV exports, and return the responses."""
    records = read_csv_records(spark, csv_folder)
    # Parse once for both tables. Parquet stores the highly repetitive values in far less space than a checkpoint.
    with temporary_folder(spark, "csv-records") as staging_folder:
        records.write.parquet(f"{staging_folder}/records", compression="zstd")
        valid_rows, rejects = split_records(
            spark.read.schema(records.schema).parquet(f"{staging_folder}/records")
        )
        write_rejects(rejects, f"{output_folder}/rejected_records")
        return write_table(
            normalise_responses(valid_rows, settings), f"{output_folder}/responses"
        )


def write_shared_responses(
    responses: DataFrame, output_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite and return the ``shared_responses`` table, with pseudonymised names and no reverse mapping."""
    return write_table(
        pseudonymise(responses, settings), f"{output_folder}/shared_responses"
    )


class WorkbookStore:
    """A response table that ingests each workbook exactly once across reruns and interruptions.

    A load writes its responses and rejects first and its ledger entries last. Only loads committed to the
    ledger are visible, so an interrupted load can safely be retried.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.folder = folder
        self._settings = settings
        self._responses = CommitLog(
            spark, f"{folder}/loaded_responses", RESPONSES_SCHEMA
        )
        self._rejects = CommitLog(spark, f"{folder}/rejected_files", REJECTS_SCHEMA)
        self._ledger = CommitLog(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def responses(self) -> DataFrame:
        """Return the responses from all workbooks loaded so far."""
        return self._committed(self._responses)

    def rejects(self) -> DataFrame:
        """Return the files rejected so far, with the rejection reason."""
        return self._committed(self._rejects)

    def ledger(self) -> DataFrame:
        """Return the load run, status and row count of every file processed so far."""
        return self._committed(self._ledger)

    def load_new(self, files: DataFrame, load_run: int | None = None) -> None:
        """Load the workbooks in a file table that are not yet in the ledger, if any.

        ``load_run`` labels them in the ledger. By default, loads are numbered from 1.
        """
        commit = self._ledger.last() + 1
        new_files = (
            self._not_yet_handled(discover_exports(files, self._settings))
            if commit > 1
            else files
        )
        if new_files is None:
            return
        blocks = materialise(workbooks.decode_workbooks(new_files, self._settings))
        run_concurrently(
            files.sparkSession,
            lambda: self._responses.write(
                _blocks_to_responses(blocks, self._settings), commit
            ),
            lambda: self._rejects.write(workbooks.rejected_files(blocks), commit),
            lambda: workbooks.warn_of_missing_decoder(blocks),
        )
        run_id = F.lit(commit if load_run is None else load_run)
        self._ledger.write(
            workbooks.file_statuses(blocks).withColumn("load_run", run_id), commit
        )
        for table in (self._responses, self._rejects, self._ledger):
            table.pack(commit)

    def _committed(self, table: CommitLog) -> DataFrame:
        return table.read(self._ledger.last()).drop("commit")

    def _not_yet_handled(self, exports: DataFrame) -> DataFrame | None:
        """Return the exports missing from the ledger, or ``None`` if there are none.

        Files are matched by name only. Files older than the oldest new file are never opened.
        """
        join_key = ["source_file"]
        incoming = LookupTable.of(exports.select(*join_key, "modified_at"))
        processed = self.ledger()
        if incoming.fits_broadcast:
            # Pre-filter the ledger to avoid shuffling all of it for every streaming micro-batch.
            processed = incoming.join_onto(
                processed, join_key, spread_by=join_key, how="left_semi"
            )
        new_files = LookupTable.of(
            incoming.table.join(processed, join_key, "left_anti")
        )
        (min_modified_at,) = new_files.table.selectExpr(
            "string(min(modified_at))"
        ).first()
        if min_modified_at is None:
            return None
        recent = exports.filter(
            F.col("modified_at")
            >= F.lit(min_modified_at).cast(exports.schema["modified_at"].dataType)
        )
        return new_files.join_onto(
            recent, join_key, spread_by=join_key, how="left_semi"
        )
