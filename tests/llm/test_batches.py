"""Tests for the Arrow batch size limits that bound Python worker memory."""

import numpy as np
import pytest

from learngain.llm.batches import BATCH_BYTES, map_arrow_column

ARROW_BATCH_BYTES_CONFIG = "spark.sql.execution.arrow.maxBytesPerBatch"
ROW_BYTES, N_ROWS = 2**16, 400


@pytest.fixture
def texts(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_CONFIG)
    yield spark.range(N_ROWS, numPartitions=1).selectExpr(
        "id", f"rpad(string(id), {ROW_BYTES}, 'x') AS text"
    )
    spark.conf.unset(ARROW_BATCH_BYTES_CONFIG)


def get_batch_sizes(texts_df):
    """Return, for each row, the row count of its slice and the byte size of the slice's parent Arrow batch."""

    def measure_slice(values):
        return [
            np.full(len(values), len(values)),
            np.full(len(values), values.get_total_buffer_size()),
        ]

    return map_arrow_column(
        texts_df,
        "text",
        measure_slice,
        "n_rows bigint, transferred bigint",
        3 * ROW_BYTES,
    ).collect()


def test_limits_slice_and_batch_sizes_without_dropping_rows(texts):
    rows = get_batch_sizes(texts)
    assert [row.id for row in rows] == list(range(N_ROWS))
    assert max(row.n_rows for row in rows) == 3
    assert max(row.transferred for row in rows) <= 2 * BATCH_BYTES + 2 * ROW_BYTES


def test_respects_session_batch_size_limit(spark, texts):
    spark.conf.set(ARROW_BATCH_BYTES_CONFIG, "64m")
    assert min(row.transferred for row in get_batch_sizes(texts)) >= N_ROWS * ROW_BYTES
