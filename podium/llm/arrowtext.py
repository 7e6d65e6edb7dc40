"""Text columns of Arrow batches as flat NumPy arrays, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values end to end, and the n + 1 offsets between them. NULL is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def text_blocks(
    column: pa.Array, size: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a column as (first row, bytes, offsets), about ``size`` bytes at a time.

    A text longer than ``size`` is a block of its own; texts are never cut.
    """
    if not len(column):
        return
    data, offsets = flat_text(column)
    first, rows = 0, len(column)
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(factor: int) -> np.ndarray:
        steps = np.full(count, factor, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(_FACTOR), powers(pow(_FACTOR, -1, 1 << 64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes anywhere.

    It is a polynomial in the bytes' codes, so overlapping spans all come from one running sum.
    """
    up, down = _powers(1 << max(int(len(data)).bit_length(), 21))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODE[data] * up[:len(data)])])
    keys = (sums[ends] - sums[starts]) * down[starts]
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))
