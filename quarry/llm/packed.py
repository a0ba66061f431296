"""Sorted 64-bit keys packed into one binary value per key range.

Shuffling a few packed arrays costs a fraction of shuffling one row per key.
"""

from __future__ import annotations

import numpy as np


def range_bounds(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Where each of ``n_ranges`` equal key ranges begins in sorted keys, and the end of the last."""
    lows = np.array([(i << 64) // n_ranges for i in range(1, n_ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, lows), [len(keys)]]).astype(np.int64)


def pack(keys: np.ndarray) -> bytes:
    """Byte plane by byte plane: the high bytes of sorted keys repeat, which compresses well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)
