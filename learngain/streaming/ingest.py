"""Streaming ingestion into the stored response and sheet-row tables.

Both stores are idempotent: they skip data they already contain. Replaying a batch after a restart is
therefore safe, and the streams can be stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from learngain.plans.ingest import WorkbookStore
from learngain.plans.reexports import SheetStore
from learngain.sources.drop_folder import read_drop_folder
from learngain.streaming.batches import start_stream


def stream_workbooks(
    files_df: DataFrame, store: WorkbookStore, interval: str | None = None
) -> StreamingQuery:
    """Load each workbook from a streaming DataFrame of files into the store exactly once."""
    return start_stream(
        files_df, lambda batch_df, _: store.load_new(batch_df), store.folder, interval
    )


def watch_drop_folder(
    spark: SparkSession, folder: str, store: WorkbookStore, interval: str | None = None
) -> StreamingQuery:
    """Load each workbook that arrives under ``folder`` into the store exactly once.

    Spark's file source skips hidden and empty files, so a rate source triggers a recursive listing instead.
    """
    ticks_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start_stream(
        ticks_df,
        lambda *_: store.load_new(read_drop_folder(spark, folder)),
        store.folder,
        interval,
    )


def stream_reexports(
    deliveries_df: DataFrame, store: SheetStore, interval: str | None = None
) -> StreamingQuery:
    """Merge the latest version of each file into the store, handling split, retried and out-of-order deliveries."""
    return start_stream(
        deliveries_df, lambda batch_df, _: store.merge(batch_df), store.folder, interval
    )
