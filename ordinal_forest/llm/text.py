"""Vectorised text handling shared by the corpus operators.

Arrow hands a task its texts as one buffer of UTF-8 bytes with row offsets.
The functions here find words and hash them with a few NumPy passes over that
buffer, so no Python string is made per document or word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
_PRIME = 0x9E3779B97F4A7C15
_WRAP = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_IDS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))
#: A random 64-bit code for each byte, and the same with A-Z read as a-z.
BYTE_CODES = _IDS
LOWER_CODES = _IDS.copy()
LOWER_CODES[65:91] = _IDS[97:123]

#: Bytes of words cut at ASCII white space only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: Bytes of letters and digits; every non-ASCII byte counts as one.
ALNUM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _PRIME), ("down", pow(_PRIME, -1, _WRAP))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column without nulls into runs of whole rows of about ``max_bytes``.

    Yields the first row, the offsets of the run's rows and its bytes. A longer
    text is a run of its own.
    """
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data if data is not None else b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


class SpanHasher:
    """Hashes any span of a byte buffer in constant time from running sums."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


    def rolling(self, width: int) -> np.ndarray:
        """A 64-bit hash of every span of ``width`` bytes, mixed enough to order spans at random."""
        spans = (self._sums[width:] - self._sums[:-width]) * self._down[:len(self._sums) - width]
        spans ^= spans >> np.uint64(32)
        spans *= np.uint64(0xD6E8FEB86659FD93)
        return spans


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words are runs of the bytes marked in ``inside`` and never cross rows."""
    member = inside[data]
    if not len(member):
        none = np.zeros(0, np.int64)
        return none, none, none
    before, after = np.empty_like(member), np.empty_like(member)
    before[0], before[1:] = False, member[:-1]
    after[-1], after[:-1] = False, member[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(member & ~before)
    ends = np.flatnonzero(member & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def row_sums(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum ``values`` per row number; the last axis of a 2-d array is kept."""
    if values.ndim == 1:
        return np.bincount(rows, values, n_rows)
    return np.stack([np.bincount(rows, values[:, k], n_rows) for k in range(values.shape[1])], axis=1)


def whole_text(name: str = "text") -> Column:
    """The text column with null read as an empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias("text")


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds``; a null key is in no fold."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
