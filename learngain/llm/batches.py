"""Apply Python functions to byte-limited Arrow batches, keeping task memory bounded for long texts."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learngain.llm.arrays import lengths_to_offsets

BATCH_BYTES = 4 * 2**20

_TRANSFER_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2 * BATCH_BYTES


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(_get_row_byte_sizes(batch[column]))
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def _get_row_byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy()


def map_arrow_column(
    df: DataFrame,
    column: str,
    transform: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    slice_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``column`` with the row-aligned columns returned by ``transform``, whose schema is ``output_ddl``.

    Other columns pass through unless they share a name with an output. The JVM and Python both keep off-heap
    copies of each Arrow batch, so this sets a low batch byte limit on the session if none is configured.
    """
    if df.sparkSession.conf.get(_TRANSFER_OPTION, None) is None:
        df.sparkSession.conf.set(_TRANSFER_OPTION, str(_TRANSFER_BYTES))
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(column, *output_schema.names).schema
    aliases = [
        f"_{index}" for index in range(len(passthrough_schema) + len(output_schema))
    ]
    schema = StructType()
    for name, field in zip(aliases, [*passthrough_schema, *output_schema], strict=True):
        schema.add(name, field.dataType)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "input", slice_bytes):
            yield pa.record_batch(
                [*batch.columns[1:], *transform(batch["input"])], aliases
            )
        _release_free_memory()

    aliased_cols = [
        named(name).alias(alias)
        for name, alias in zip(passthrough_schema.names, aliases, strict=False)
    ]
    transformed_df = df.select(named(column).alias("input"), *aliased_cols).mapInArrow(
        transform_batches, schema
    )
    return transformed_df.toDF(*passthrough_schema.names, *output_schema.names)


def _release_free_memory() -> None:
    """Return unused Arrow and glibc memory to the OS, since a reused worker would otherwise hold it between tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def named(name: str) -> Column:
    """Return a quoted column reference, so that ``name`` may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
