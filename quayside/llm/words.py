"""Vectorised word scanning of Arrow text columns.

Words are found and hashed with array operations over the column's own UTF-8 bytes, so no task loops
over single words. A word's 64-bit hash depends on its bytes alone: equal words have equal hashes in
every task, and two different words collide about once in 10^19 pairs.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the ASCII controls tab to carriage return.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Blanks and ASCII punctuation, for comparisons that ignore punctuation.
BLANKS_AND_PUNCTUATION = BLANKS + string.punctuation.encode()

#: Text that is worked on at once. The arrays over it take some tens of times its size.
PART_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 18
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """The words of a column. Row i holds words ``rows[i]`` to ``rows[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    def of(self, row: int) -> slice:
        return slice(int(self.rows[row]), int(self.rows[row + 1]))

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xA24BAED4963EE407)
    return values ^ (values >> np.uint64(32))


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers.get("up", ())) < length:
        size = max(length, 2 * _BLOCK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges, in blocks that bound the memory."""
    found = np.empty(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        first = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, first + _BLOCK, side="right")))
        size = int(ends[high - 1] - first)
        up, down = _power_table(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((data[first : first + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        begin = starts[low:high] - first
        found[low:high] = (sums[ends[low:high] - first] - sums[begin]) * down[begin]
        low = high
    return mixed(found)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column's texts in a row, and where each text starts; a null text is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def scan(column: pa.Array, separators: bytes = BLANKS, lower: bool = False) -> Words:
    """Split every text of ``column`` at ``separators``; a null text has no words.

    ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(column)
    spelled = data.tobytes()
    if lower:
        spelled = spelled.lower()
        data = np.frombuffer(spelled, dtype=np.uint8)
    inside = bytes(b not in separators for b in range(256))
    word = np.frombuffer(spelled.translate(inside) + b"\0", dtype=bool)
    fresh = np.ones(len(data) + 1, dtype=bool)
    np.logical_not(word[:-1], out=fresh[1:])
    fresh[offsets] = True
    starts = np.flatnonzero(word & fresh)
    ends = np.flatnonzero(word[:-1] & (fresh[1:] | ~word[1:])) + 1
    return Words(data, starts, ends, _hashes(data, starts, ends), np.searchsorted(starts, offsets))


def parts(column: pa.Array, most_bytes: int = PART_BYTES) -> Iterator[pa.Array]:
    """Cut a text column so that each part holds about ``most_bytes``, one row at least."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    filled = np.cumsum(sizes, dtype=np.int64)
    low = 0
    while low < len(filled):
        before = filled[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(filled, before + most_bytes, side="right")))
        yield column[low:high]
        low = high


def pieces(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``most_bytes`` of ``column``, one row at least.

    Between batches, memory that Arrow no longer needs goes back to the system."""
    for batch in batches:
        low = 0
        for part in parts(batch.column(column), most_bytes):
            yield batch.slice(low, len(part))
            low += len(part)
        del batch
        pa.default_memory_pool().release_unused()


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive words of one text; a shorter text is one shingle."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for i in range(width):
        total *= np.uint64(0xD1342543DE82EF95)
        total += hashes[i : i + len(total)]
    return mixed(total)
