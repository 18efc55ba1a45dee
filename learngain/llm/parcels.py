"""Pack many small records for shuffling, with one binary row per batch and bucket.

Spark's per-row shuffle and sort overhead far exceeds the cost of a few extra bytes in a row. Records are stored in
NumPy structured arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from learngain.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    argsort_hashes,
    mark_run_starts,
)

PACKED_RECORDS_SCHEMA = "bucket bigint, records binary"


def pack(records: np.ndarray, hashes: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Partition records by their unsigned hashes and return one packed row per non-empty bucket."""
    buckets = hashes % np.uint64(n_buckets)
    order = argsort_hashes(buckets << np.uint64(32))
    starts = np.flatnonzero(mark_run_starts(buckets[order]))
    packed_records = build_binary_column(
        records.take(order).view(np.uint8),
        np.append(starts, len(order)) * records.itemsize,
    )
    return pa.record_batch(
        {"bucket": buckets[order[starts]].view(np.int64), "records": packed_records}
    )


def unpack_records(packed_records: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack all rows into a single array of records with the given dtype."""
    return np.concatenate(
        [flatten_binary_column(chunk)[0] for chunk in packed_records["records"].chunks]
    ).view(dtype)
