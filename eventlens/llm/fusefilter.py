"""Static 3-wise binary fuse filters over 64-bit keys, built and read with numpy.

Each key owns three slots in three neighbouring segments of one byte array;
their exclusive-or equals the key's fingerprint byte.  A key of the set always
passes, another key passes with a probability of 1/256.  Nine to ten bits a
key are stored.
"""

from __future__ import annotations

import numpy as np

HEADER = 24


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finalizer that spreads ``keys`` anew for every seed."""
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
    return h ^ h >> np.uint64(33)


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each hash, one per row, in consecutive segments."""
    first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)) * np.uint64(segment)
    mask = np.uint64(segment - 1)
    return np.stack([first + (h & mask),
                     first + np.uint64(segment) + (h >> np.uint64(13) & mask),
                     first + np.uint64(2 * segment) + (h >> np.uint64(23) & mask)]).astype(np.int64)


def _fingerprints(h: np.ndarray) -> np.ndarray:
    return (h ^ h >> np.uint64(37)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter that every key of ``keys`` passes.

    Slots held by one remaining key release it; doing so in rounds orders all
    keys, and the bytes are set in reverse order.  If some keys cannot be
    released, another seed is tried.
    """
    keys = np.unique(keys.astype(np.uint64))
    segment = 1 << max(2, int(np.log(max(len(keys), 2)) / np.log(3.33) + 2.25))
    load = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 3)))
    segments = max(1, -(-int(len(keys) * load) // segment) - 2)
    size = (segments + 2) * segment
    for seed in range(1, 1000):
        h = _mixed(keys, seed)
        slots = _slots(h, segment, segments)
        counts = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)
        for row in slots:
            np.bitwise_xor.at(owner, row, np.arange(len(keys)))
        left = np.ones(len(keys), bool)
        rounds = []
        while True:
            single = np.flatnonzero(counts == 1)
            if not len(single):
                break
            freed, at = np.unique(owner[single], return_index=True)
            rounds.append((freed, single[at]))
            left[freed] = False
            for row in slots[:, freed]:
                np.subtract.at(counts, row, 1)
                np.bitwise_xor.at(owner, row, freed)
        if not left.any():
            break
        segments += segments // 16 + 1 if seed % 8 == 0 else 0
        size = (segments + 2) * segment
    else:
        raise ValueError("no seed gave a filter")
    table = np.zeros(size, np.uint8)
    prints = _fingerprints(h)
    for freed, slot in reversed(rounds):
        table[slot] = 0
        table[slot] = prints[freed] ^ np.bitwise_xor.reduce(table[slots[:, freed]], axis=0)
    return np.array([seed, segment, segments], "<i8").tobytes() + table.tobytes()


def passes(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` may belong to the set that ``stored`` was built from."""
    seed, segment, segments = np.frombuffer(stored, "<i8", 3).tolist()
    table = np.frombuffer(stored, np.uint8, offset=HEADER)
    h = _mixed(keys.astype(np.uint64), seed)
    return np.bitwise_xor.reduce(table[_slots(h, segment, segments)], axis=0) == _fingerprints(h)
