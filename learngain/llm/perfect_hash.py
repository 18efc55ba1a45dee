"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009).

The n keys are hashed into n buckets. Each bucket stores a pilot: a value that, hashed with the bucket's keys, maps
them to collision-free slots in [0, n). A single-key bucket encodes a free slot directly as a negative pilot.
"""

from __future__ import annotations

import numpy as np

from learngain.llm.arrays import lengths_to_offsets, mark_run_starts, mix_hash64


def hash_to_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each 64-bit key's bucket, which is its index into the pilot array."""
    return (mix_hash64(keys) % np.uint64(n_keys)).view(np.int64)


def hash_to_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. A key outside the original set maps to another key's slot."""
    displaced = mix_hash64(mix_hash64(keys) ^ mix_hash64(pilots)) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, displaced.view(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for a set of distinct keys. The largest buckets are placed first, while most slots are still free."""
    n_keys = len(keys)
    if not mark_run_starts(np.sort(keys)).all():
        raise ValueError("A perfect hash needs distinct keys.")
    buckets = hash_to_buckets(keys, n_keys)
    sizes = np.bincount(buckets, minlength=n_keys)
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(n_keys, np.int32)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pilots[pending] += 1
            slots = hash_to_slots(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_keys,
            )
            _, inverse, slot_counts = np.unique(
                slots.ravel(), return_inverse=True, return_counts=True
            )
            collision_free = (
                ~occupied[slots] & (slot_counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
