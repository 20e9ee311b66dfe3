"""Minimal perfect hashing by hash-and-displace: maps ``n`` known keys to slots ``0`` to ``n - 1``.

Keys are hashed into buckets of two on average. Each bucket stores one pilot: a seed that maps all its keys to free
slots or, for a single-key bucket, the slot itself encoded as a negative number. A lookup reads a single pilot.
Keys are pairs of 64-bit hashes, passed as two uint64 arrays.
"""

import numpy as np


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def compute_buckets(hash1: np.ndarray, num_keys: int) -> np.ndarray:
    return (_splitmix64(hash1) % bucket_count(num_keys)).astype(np.int64)


def compute_slots(
    hash1: np.ndarray, hash2: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot. An unknown key collides with some known key's slot."""
    hashed_slots = (
        _splitmix64(_splitmix64(hash2 + pilots.astype(np.uint64)) ^ hash1) % num_keys
    ).astype(np.int64)
    return np.where(pilots < 0, ~pilots, hashed_slots)


def find_pilots(hash1: np.ndarray, hash2: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket, largest first. Each seed is tried on all pending buckets of one size at once."""
    num_keys = len(hash1)
    if np.unique(np.stack((hash1, hash2)), axis=1).shape[1] < num_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(hash1, num_keys)
    by_bucket = np.argsort(buckets)
    sizes = np.bincount(buckets)[buckets[by_bucket]]
    pilots = np.zeros(bucket_count(num_keys), "<i4")
    occupied = np.zeros(num_keys, bool)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = by_bucket[sizes == size].reshape(-1, size)
        seed = 0
        while len(pending):
            slots = compute_slots(
                hash1[pending], hash2[pending], np.array([seed]), num_keys
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (~occupied[slots] & (slot_counts[inverse] == 1)).all(
                axis=1
            )
            (
                occupied[slots[collision_free]],
                pilots[buckets[pending[collision_free, 0]]],
            ) = (True, seed)
            pending, seed = pending[~collision_free], seed + 1
    pilots[buckets[by_bucket[sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
