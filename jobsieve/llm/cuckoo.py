"""A vectorised cuckoo filter for arrays of 64-bit hashes.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom", 2014.
"""

from __future__ import annotations

import numpy as np

from jobsieve.operators.graph import splitmix64

SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """Stores four 16-bit fingerprints per bucket. The false positive rate is about 1 in 10,000."""

    def __init__(self, table: bytes):
        self._table = np.frombuffer(table, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from the hashes, with a load factor of at most 0.5."""
        num_buckets = 2 ** (2 * len(hashes) // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
        ).insert(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        return self._find(hashes) >= 0

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. If this returns false, the filter has overflowed and must be rebuilt."""
        fingerprints, buckets = self._locate(hashes)
        for kick in range(_MAX_KICKS):
            if not len(fingerprints):
                return True
            # Insert one fingerprint per bucket, evicting an existing one if no slot is free.
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self._table[targets] == 0
            victims = (
                splitmix64(targets * _MAX_KICKS + kick) % SLOTS_PER_BUCKET
            ).astype(np.int64)
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victims)
            evicted = self._table[targets, slots]
            self._table[targets, slots] = fingerprints[indices]
            fingerprints[indices], buckets[indices] = evicted, self._other_bucket(
                targets, evicted
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes, each of which must have been inserted."""
        while len(hashes):
            slots, indices = np.unique(self._find(hashes), return_index=True)
            if slots[0] < 0:
                raise KeyError("A hash that is to be deleted is not in the filter.")
            self._table.flat[slots] = 0
            hashes = np.delete(hashes, indices)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the flat slot index of each hash's fingerprint, or -1 if it is absent."""
        fingerprints, primary_buckets = self._locate(hashes)
        flat_slots = np.full(len(hashes), -1)
        for buckets in (
            primary_buckets,
            self._other_bucket(primary_buckets, fingerprints),
        ):
            rows, slots = np.nonzero(self._table[buckets] == fingerprints[:, None])
            flat_slots[rows] = buckets[rows] * SLOTS_PER_BUCKET + slots
        return flat_slots

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = ((hashes >> 40) % (2**16 - 1) + 1).astype(np.uint16)
        return fingerprints, hashes % len(self._table)

    def _other_bucket(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return buckets ^ (splitmix64(fingerprints) % len(self._table)).astype(np.int64)
