"""Word positions and word hashes of Arrow text columns, computed on their bytes.

Helpers for functions that run inside tasks.  They never build one Python
object per word, and they work through a column in slices of bounded size, so
the memory a task needs does not depend on how many rows share an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 50_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

#: Words are separated by ASCII white space only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Words are runs of ASCII letters, digits and characters beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """Words of a column: byte positions, hashes, and each row's first word (plus the end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, SLICE_BYTES + (1 << 16)), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if count <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:count]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def spans_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for many spans, by differences of one running sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    inverse = powers(_INVERSE, len(values) + 1)
    return mixed((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def row_slices(batch: pa.RecordBatch, column: int = 0,
               limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch in slices of about ``limit`` text bytes; long texts come alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    total = np.cumsum(sizes.to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + limit, side="right")))
        to = min(to, at + SLICE_ROWS)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All text of a column as one byte array, and where each row begins in it (plus the end)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII and Latin-1 capitals made small."""
    small = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    latin = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    small[1:][latin] += np.uint8(32)
    return small


def words(column: pa.Array, kept: np.ndarray, lower: bool = False) -> Words:
    """The words of every row: runs of the bytes in ``kept``, never across rows."""
    data, rows = text_bytes(column)
    if lower and len(data):
        data = lowered(data)
    found = []
    at = 0
    while at < len(data):
        to = _cut(data, rows, kept, at + SLICE_BYTES)
        part = data[at:to]
        inside = kept[part]
        begins = np.zeros(len(part) + 1, bool)
        begins[rows[np.searchsorted(rows, at):np.searchsorted(rows, to, side="right")] - at] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | begins[1:-1]
        last[:-1] &= ~inside[1:] | begins[1:-1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        found.append((start + at, end + at, spans_hash(_BYTE_VALUES[part], start, end)))
        at = to
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(rows), np.int64))
    start, end, hashes = (np.concatenate(x) for x in zip(*found))
    return Words(start, end, hashes, np.searchsorted(start, rows))


def _cut(data: np.ndarray, rows: np.ndarray, kept: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word is cut in two."""
    if at >= len(data):
        return len(data)
    end = int(rows[np.searchsorted(rows, at)])
    while at < end:
        gap = np.flatnonzero(~kept[data[at:min(end, at + 4096)]])
        if len(gap):
            return at + int(gap[0])
        at += 4096
    return end
