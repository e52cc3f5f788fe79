"""Words of whole texts, found and hashed many texts at a time inside Spark tasks.

A batch of texts reaches a task as one Arrow column. The functions here view its bytes as a NumPy
array and return word positions and 64-bit word hashes for all texts of a slice at once. A slice
holds about ``SLICE_BYTES`` of text, or one longer text, so memory follows the longest text and not
the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALNUM = ~(np.isin(np.arange(256), [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of a slice of texts. ``first`` has, per text and once more at the end, the index of
    its first word; ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive runs of texts as (from, to, bytes, offsets into the bytes); a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE) -> Words:
    """Runs of bytes that are no separators; a word never spans two texts."""
    inside = ~separators[data]
    full = offsets[:-1] < offsets[1:]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    firsts, lasts = offsets[:-1][full], offsets[1:][full] - 1
    opens[firsts] = inside[firsts]
    closes[lasts] = inside[lasts]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**i modulo 2**64 for i below n at least."""
    kept = _powers.get(str(base))
    if kept is None or len(kept) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        kept = _powers[str(base)] = np.multiply.accumulate(steps)
    return kept


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hashes(w: Words) -> np.ndarray:
    """One 64-bit hash per word; equal words have equal hashes in every task."""
    if not len(w.start):
        return np.empty(0, np.uint64)
    total = np.zeros(len(w.data) + 1, np.uint64)
    np.cumsum((w.data.astype(np.uint64) + np.uint64(1)) * _power(BASE, len(w.data))[: len(w.data)], out=total[1:])
    back = _power(pow(BASE, -1, 2**64), len(w.data))
    return mix((total[w.end] - total[w.start]) * back[w.start])


def runs(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive values; run i starts at value i."""
    if len(values) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(values) - n + 1, np.uint64)
    for i in range(n):
        out = (out + values[i : i + len(out)]) * np.uint64(BASE)
    return mix(out)


def joined(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words each followed by one space, as bytes, and where each word starts in them (one
    more position marks the end)."""
    size = w.end - w.start + 1
    at = np.concatenate([[0], np.cumsum(size)])
    if not len(size):
        return np.empty(0, np.uint8), at
    source = np.arange(at[-1]) + np.repeat(w.start - at[:-1], size)
    source[at[1:] - 1] = 0
    out = w.data[source]
    out[at[1:] - 1] = 0x20
    return out, at


def spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the values from each start to each end, equal for equal values at any place."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(BASE, len(values))[: len(values)], out=total[1:])
    back = _power(pow(BASE, -1, 2**64), len(values) + 1)
    return mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))
