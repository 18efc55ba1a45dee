"""Start streaming queries that write each micro-batch to a stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes new and updated rows to ``write_batch``.

    ``write_batch`` must be idempotent, because a batch can be replayed after a restart.

    With a trigger ``interval`` such as '1 minute' the query keeps running; without one it processes the available
    data and stops. The checkpoint is stored in the table's folder, so the two are moved and restored together.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{table_folder}/stream_progress")
        .trigger(**trigger)
        .start()
    )
