"""Vectorised word hashing over the buffers of an Arrow string column.

Words are runs of bytes outside the six ASCII white-space characters.  Hashes
fold A-Z to a-z, use no per-process seed, and are the same on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; working arrays take about 40 times as much.
SLICE_BYTES = 1 << 19

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_IS_SPACE] = 0
with np.errstate(over="ignore"):
    _POWER = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))
    _POWER_HIGH = np.cumprod(np.full(4096, _POWER[-1] * np.uint64(0xD6E8FEB86659FD93), np.uint64))


def is_space(data: np.ndarray) -> np.ndarray:
    return _IS_SPACE[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``size`` bytes; a null is empty.

    A single longer text makes a slice of its own.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else None
    if offsets is None:
        return
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts in ``data``.

    Returns the word hashes and, as offsets into them, where each text's words begin.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = ~space[inner]  # a text's first byte never continues the text before
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    weight = _POWER[place & 4095]
    if len(place) > 4096 and place.max() > 4095:
        weight = weight * _POWER_HIGH[(place >> 12) & 4095]
    hashes = np.add.reduceat(_BYTE[data[starts[0]:]] * weight, starts - starts[0])
    return mix(hashes), np.searchsorted(starts, offsets)


_STEP = 0xD6E8FEB86659FD93
_VALUE = np.random.default_rng(5).integers(0, 2 ** 64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    return tuple(np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, step, np.uint64))))
                 for step in (_STEP, pow(_STEP, -1, 2 ** 64)))


class RunHashes:
    """Hashes of any run of bytes of ``data`` from running sums."""

    def __init__(self, data: np.ndarray):
        power, self._back = _powers(max(19, len(data).bit_length()))
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * power[:len(data)])))

    def __call__(self, start: np.ndarray | slice, size: np.ndarray | int) -> np.ndarray:
        if isinstance(start, slice):  # all runs of one size
            return mix((self._sums[size:] - self._sums[:-size]) * self._back[:len(self._sums) - size])
        return mix((self._sums[start + size] - self._sums[start]) * self._back[start])
