"""Encode Arrow batches with a tokenizer library inside a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from learngain.llm.arrays import (
    lengths_to_offsets,
    build_binary_column,
    flatten_binary_column,
)
from learngain.llm.batches import BATCH_BYTES
from learngain.llm.vocabulary import Vocabulary
from learngain.llm.words import text_or_empty

_PIECES_PER_CALL = 4096
_TASK_MEMORY_BYTES = 32 * 2**20
_WORKER_MEMORY_BYTES = 96 * 2**20
_OVERHEAD_BYTES_PER_PIECE = 120


def sanitise_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def make_worker_encoder_factory(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a factory that provides one encoder per Python worker, so its cache is reused across tasks.

    Each worker unpickles a broadcast value once and keeps it, so a broadcast dict acts as worker-local storage.
    """
    worker_state = spark.sparkContext.broadcast({})
    return lambda: worker_state.value.setdefault(
        "encoder", Encoder(vocabulary, memory_bytes=_WORKER_MEMORY_BYTES)
    )


class Encoder:
    """Caching tokenizer wrapper that produces the same ids as encoding whole texts, at a fraction of the cost.

    Texts of any length are split into segments at boundaries the vocabulary marks as safe, and processed in chunks
    of about ``chunk_bytes``. Encoded segments go in a size-bounded cache, and only cache misses are tokenized.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        chunk_bytes: int = BATCH_BYTES,
        memory_bytes: int = _TASK_MEMORY_BYTES,
    ) -> None:
        self._vocabulary = vocabulary
        self._chunk_bytes = chunk_bytes
        self._memory_bytes = memory_bytes
        self._library = None
        self._remembered: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without assembling its token ids."""
        return sum(
            (counts for counts, _, _ in self._chunks(texts)),
            np.zeros(len(texts), np.int64),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their row offsets."""
        totals = np.zeros(len(texts), np.int64)
        ids = [np.empty(0, np.uint32)]
        for counts, packed_ids, indices in self._chunks(texts):
            totals += counts
            ids.append(
                flatten_binary_column(packed_ids.take(indices))[0].view(np.uint32)
            )
        return np.concatenate(ids), lengths_to_offsets(totals)

    def _chunks(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield each chunk's token counts per text, packed ids per distinct segment, and dictionary indices."""
        data, text_offsets = flatten_binary_column(texts)
        for offsets in self._cuts(data, text_offsets):
            segments = (
                build_binary_column(data, offsets).view(pa.string()).dictionary_encode()
            )
            packed_ids = self._look_up(segments.dictionary)
            indices = segments.indices.to_numpy()
            id_offsets = lengths_to_offsets(
                pc.binary_length(packed_ids).to_numpy()[indices] // 4
            )
            yield np.diff(
                id_offsets[np.searchsorted(offsets, text_offsets.clip(max=offsets[-1]))]
            ), packed_ids, indices

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the segment offsets of each chunk. A segment that crosses a chunk boundary goes to the next chunk."""
        start = 0
        for low in range(0, len(data), self._chunk_bytes):
            high = min(low + self._chunk_bytes, len(data))
            is_segment_end = np.append(
                self._vocabulary.may_cut(data[low : high + 1]), True
            )[: high - low]
            is_segment_end[
                text_offsets[(text_offsets > low) & (text_offsets <= high)] - low - 1
            ] = True
            offsets = np.concatenate(
                [[start], np.flatnonzero(is_segment_end) + low + 1]
            )
            start = offsets[-1]
            yield offsets

    def _look_up(self, distinct_segments: pa.Array) -> pa.Array:
        if self._remembered_bytes > self._memory_bytes:
            self._remembered, self._remembered_bytes = {}, 0
        self._library = self._library or self._vocabulary.open()
        segments = distinct_segments.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._remembered.get, segments)), pa.binary())
        is_miss = cached_ids.is_null()
        misses = segments[is_miss.to_numpy(zero_copy_only=False)].tolist()
        results = (
            self._library(misses[i : i + _PIECES_PER_CALL])
            for i in range(0, len(misses), _PIECES_PER_CALL)
        )
        encoded = list(chain.from_iterable(results))
        self._remembered.update(zip(misses, encoded, strict=True))
        self._remembered_bytes += sum(
            map(len, chain(misses, encoded))
        ) + _OVERHEAD_BYTES_PER_PIECE * len(misses)
        return pc.replace_with_mask(cached_ids, is_miss, pa.array(encoded, pa.binary()))
