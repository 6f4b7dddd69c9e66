"""A cuckoo filter: a compact set of keys that also supports deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four.

    ``contains`` is true for every key added and not removed since, and for
    about one other key in 8,000.  Remove only keys that were added.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def holding(cls, keys: np.ndarray, spare: int = 1) -> CuckooFilter:
        """A filter with all ``keys`` (uint64), doubled until they fit; it has room for
        at least ``spare`` times as many."""
        buckets = 1 << max(2, int(np.ceil(np.log2(spare * max(1, len(keys)) / SLOTS / 0.85))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(map(made.add, keys.tolist())):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.cells.tobytes()

    def _places(self, key: int) -> tuple[int, int, int]:
        fingerprint = (key >> 48) or 1
        first = key & (len(self.cells) - 1)
        return fingerprint, first, self._other(first, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995)) & (len(self.cells) - 1)

    def add(self, key: int) -> bool:
        """Add ``key``; False if the filter is too full to take it."""
        fingerprint, *buckets = self._places(key)
        for bucket in buckets:
            if self._put(bucket, fingerprint):
                return True
        bucket = buckets[0]
        for move in range(MAX_MOVES):
            slot = move % SLOTS
            moved = int(self.cells[bucket, slot])
            self.cells[bucket, slot] = fingerprint
            fingerprint, bucket = moved, self._other(bucket, moved)
            if self._put(bucket, fingerprint):
                return True
        return False

    def _put(self, bucket: int, fingerprint: int) -> bool:
        free = np.flatnonzero(self.cells[bucket] == 0)
        if len(free):
            self.cells[bucket, free[0]] = fingerprint
        return bool(len(free))

    def remove(self, key: int) -> bool:
        """Take one copy of ``key`` out; False if there is none."""
        fingerprint, *buckets = self._places(key)
        for bucket in buckets:
            held = np.flatnonzero(self.cells[bucket] == fingerprint)
            if len(held):
                self.cells[bucket, held[0]] = 0
                return True
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each of ``keys`` (uint64), whether it may be in the set."""
        mask = np.uint64(len(self.cells) - 1)
        fingerprints = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = keys & mask
        second = (first ^ (fingerprints * np.uint64(0x5BD1E995))) & mask
        wanted = fingerprints.astype(np.uint16)[:, None]
        return (self.cells[first] == wanted).any(1) | (self.cells[second] == wanted).any(1)
