"""Word splitting and n-gram hashing. Words are delimited by ASCII whitespace and compared exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from learngain.llm.arrays import (
    MULTIPLIERS,
    lengths_to_offsets,
    flatten_binary_column,
    lengths_to_row_indices,
    concat_ranges,
    mix_hash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    Per word, ``starts`` holds its byte offset in ``data``, ``owners`` the row index of its text, and ``positions``
    its index within that text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = flatten_binary_column(texts)
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        is_boundary = np.zeros(len(is_whitespace) + 1, bool)
        is_boundary[1:-1] = is_whitespace[1:] != is_whitespace[:-1]
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & ~is_whitespace)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = lengths_to_row_indices(self.counts)
        self.positions = concat_ranges(0, self.counts)
        self._is_last_byte = is_boundary[1:] & ~is_whitespace
        self._hashes: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    def begins_run(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram of ``length`` words within their text."""
        return self.positions + length <= self.counts[self.owners]

    def hash_runs(
        self, start_indices: np.ndarray, length: int, family: int = 0
    ) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each given word index, truncated at the end of its text.

        ``family`` selects one of two hash families. This is a polynomial rolling hash over the word hashes,
        computed from prefix sums so that the cost is independent of ``length``.
        """
        if self._hashes is None:
            self._hashes = _hash_spans(
                self.data, self.starts, np.flatnonzero(self._is_last_byte) + 1
            )
        base = int(MULTIPLIERS[family])
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), pow(base, sign, 2**64), np.uint64))
            for sign in (1, -1)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self._hashes * inverse_powers, out=prefix_sums[1:])
        end_indices = np.minimum(
            start_indices + length, self.bounds[1:][self.owners[start_indices]]
        )
        return mix_hash64(
            (prefix_sums[end_indices] - prefix_sums[start_indices])
            * powers[start_indices]
            * np.uint64(pow(base, length, 2**64))
        )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks. Mixing in each chunk's distance from the end makes the hash order-sensitive."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix_hash64(
            mix_hash64(
                uint64_view[offsets] & _LOW_BYTE_MASKS.take(n_remaining, mode="clip")
            )
            + n_remaining.view(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_chunks)
    offsets = starts[span_indices] + 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(hashes, span_indices, hash_chunks(offsets, ends[span_indices] - offsets))
    return hashes
