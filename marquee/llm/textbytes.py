"""Texts of an Arrow column as one byte array with document offsets, and hashes of byte ranges.

The operators that read every byte of every text work on whole blocks of
documents at a time with NumPy instead of looping over texts.  A block holds
about `BLOCK_BYTES`; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_blocks(column: pa.Array, most_rows: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, document offsets) of consecutive rows, `most_rows` at most; null counts as empty."""
    column = column.fill_null("")
    _, offsets, data = column.buffers()
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, wide)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column), first + (most_rows or len(column)))
        yield first, raw[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class RangeHasher:
    """Hashes any byte range of a block in constant time from one running sum."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        self._grow(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * RangeHasher._powers[: len(data)], out=self._sums[1:])

    @classmethod
    def _grow(cls, size: int) -> None:
        if len(cls._powers) < size:
            size = max(size, BLOCK_BYTES + 1)
            factors = np.full(size, _BASE, np.uint64)
            factors[0] = 1
            cls._powers = np.cumprod(factors)
            factors[1:] = _INVERSE
            cls._inverses = np.cumprod(factors)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every range of `length` bytes, by start."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverses[:count])


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return values.view(np.int64)
