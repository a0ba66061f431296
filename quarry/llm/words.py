"""Words and word windows of whole texts as numpy hashes, for use inside Spark tasks.

Texts are handled as UTF-8 bytes.  All ASCII characters are single bytes that
never occur inside another character, so splitting and case folding on ASCII
is exact on the bytes, and nothing has to be decoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes a task turns into words at a time; bounds its memory.
CHUNK_BYTES = 4 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1

#: ASCII letters in lower case, digits and non-ASCII bytes stay; the rest separates words.
ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each piece holds at most ``max_bytes`` of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + max_bytes
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text; a null is an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def split_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return text.split()


def split_alphanumeric(text: bytes) -> list[bytes]:
    """Words of ASCII letters in lower case, digits and non-ASCII characters."""
    return text.translate(ALPHANUMERIC).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    values = np.empty(len(words), object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive items; entry i covers items i to i + size - 1."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    mixed = _polynomial(hashes, size)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(29))


def _polynomial(hashes: np.ndarray, size: int) -> np.ndarray:
    """Windows by doubling: two neighbouring windows of half the size make one."""
    if size == 1:
        return hashes
    half = size // 2
    part = _polynomial(hashes, half)
    whole = part[:-half] * np.uint64(pow(_MULTIPLIER, half, _WRAP + 1)) + part[half:]
    return whole if size == 2 * half else whole[:-1] * np.uint64(_MULTIPLIER) + hashes[2 * half :]


def window_starts(lengths: np.ndarray, size: int) -> np.ndarray:
    """Positions in the joined words of several texts where a window fits into its own text."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    return np.flatnonzero(np.arange(len(ends)) + size <= ends)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    change = np.zeros(total + size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:total]) > 0
