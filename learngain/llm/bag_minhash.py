"""BagMinHash (Ertl, KDD 2018): signature components collide with probability equal to weighted Jaccard similarity.

The n-th occurrence of a shingle has its own unit-rate Poisson process, which is the same in every bag. Each
point is assigned to a random component, and each component keeps its earliest point. Two bags match on a
component exactly when the earliest point of their union comes from an occurrence present in both.

The processes are hierarchical, so the cost is logarithmic in a shingle's count. Occurrences 1, 2, 3-4, 5-8 and so
on share one process with their combined rate, and each point is assigned uniformly to one of them. A process
stops once it passes the latest point in its bag's signature, which usually takes a single point.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from learngain.llm.arrays import (
    lengths_to_offsets,
    build_list_column,
    lengths_to_row_indices,
    concat_ranges,
    mark_run_starts,
    mix_hash64,
)
from learngain.llm.words import WordBatch

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)
_INFINITY_SENTINEL = np.float32(np.inf).view(np.uint32).astype(np.uint64) << _HALF_BITS

# Short texts need many points per shingle, so memory is bounded by limiting the number of bags per pass.
_BAGS_PER_PASS = 256


class ShingleBags:
    """Word shingles and their counts for a batch of texts. A text shorter than a shingle yields one shingle."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        words = WordBatch(texts)
        starts = np.flatnonzero(
            words.begins_run(shingle_words) | (words.positions == 0)
        )
        hashes = words.hash_runs(starts, shingle_words)
        text_indices = words.owners[starts]
        self._copy_bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        for text_hashes in np.split(hashes, self._copy_bounds[1:-1]):
            text_hashes.sort()
        run_starts = np.flatnonzero(mark_run_starts(hashes, text_indices))
        self._shingles = hashes[run_starts]
        self._counts = np.diff(run_starts, append=len(hashes))
        self._bounds = np.searchsorted(run_starts, self._copy_bounds)

    def numbered_copies(self) -> pa.Array:
        """Return a distinct value per shingle occurrence, reducing multiset intersection to set intersection."""
        occurrence_ids = np.repeat(
            self._shingles.view(np.int64), self._counts
        ) + concat_ranges(0, self._counts)
        return build_list_column(occurrence_ids, self._copy_bounds)

    def signatures(
        self, size: int, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return a signature of ``size`` 32-bit components for each bag in ``[start, end)``."""
        offsets = self._bounds[start : None if end is None else end + 1]
        span = slice(offsets[0], offsets[-1])
        return (
            _compute_min_points(
                self._shingles[span], self._counts[span], np.diff(offsets), size
            )
            & _LOW_HALF_MASK
        )

    def band_buckets(self, n_bands: int, band_size: int) -> pa.Array:
        """Return a list of LSH bucket hashes for each bag, one per signature band."""
        n_bags = len(self._bounds) - 1
        size = n_bands * band_size
        buckets = [np.empty(0, np.uint64)]
        for start in range(0, n_bags, _BAGS_PER_PASS):
            indexed = (
                self.signatures(size, start, start + _BAGS_PER_PASS)
                | np.arange(size, dtype=np.uint64) << _HALF_BITS
            )
            buckets.append(mix_hash64(indexed).reshape(-1, band_size).sum(axis=1))
        return build_list_column(
            np.concatenate(buckets).view(np.int64),
            lengths_to_offsets(np.full(n_bags, n_bands)),
        )


def _compute_min_points(
    shingles: np.ndarray, counts: np.ndarray, bag_sizes: np.ndarray, size: int
) -> np.ndarray:
    """Return the earliest point per bag and component, packed as float32 time (high bits) and hash (low bits)."""
    n_levels = np.frexp(counts - 1)[1] + 1
    level = concat_ranges(0, n_levels)
    shingle = lengths_to_row_indices(n_levels)
    level_start = (1 << level) >> 1
    level_size, n_present = np.maximum(level_start, 1), counts[shingle] - level_start
    seed, bag = (
        mix_hash64(shingles[shingle] + level.view(np.uint64)),
        lengths_to_row_indices(bag_sizes)[shingle],
    )
    time = np.zeros(len(seed))

    min_points = np.full((len(bag_sizes), size), _INFINITY_SENTINEL)
    n_drawn = 0
    while len(seed):
        steps = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)[:, None]
        time_hash = mix_hash64(seed + steps)
        assignment_hash = mix_hash64(time_hash)
        gaps = (
            -np.log((time_hash >> np.uint64(11)).astype(np.int64) * 2.0**-53 + 2.0**-54)
            / level_size
        )
        times = time + np.cumsum(gaps, axis=0)
        points = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF_BITS
            | time_hash & _LOW_HALF_MASK
        )
        component = (
            (assignment_hash >> _HALF_BITS) * np.uint64(size) >> _HALF_BITS
        ).view(np.int64)
        in_bag = assignment_hash.view(np.int64) & (level_size - 1) < n_present
        np.minimum.at(
            min_points.ravel(), (bag * size + component)[in_bag], points[in_bag]
        )

        stop_threshold = min_points.max(axis=1) | _LOW_HALF_MASK
        active = np.flatnonzero(points[-1] <= stop_threshold[bag])
        seed, bag, level_size, n_present, time = (
            arr[active] for arr in (seed, bag, level_size, n_present, times[-1])
        )
        n_drawn += len(steps)
    return min_points
