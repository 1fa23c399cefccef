"""Words and word n-grams of whole Arrow text columns as 64-bit hashes.

Texts are hashed as UTF-8 bytes, a megabyte at a time, without making a Python
object for each word. A word is a run of bytes that the chosen alphabet does
not count as separators, so every separator must be ASCII.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x20, *range(0x09, 0x0E))
SYMBOLS = (*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def alphabet(separators: Iterable[int], fold_case: bool) -> np.ndarray:
    """A code for each byte value; 0 marks separators. ``fold_case`` gives
    A-Z the codes of a-z (before separators are set, so a class that leaves
    out A-Z still sees their lower-case forms)."""
    codes = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[list(separators)] = 0
    if fold_case:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


class Words(NamedTuple):
    """Hash and byte span of every word of a column, in order; the words of
    row i are ``first[i]:first[i + 1]``. Spans index ``data``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _GRAM
    x = (x ^ (x >> np.uint64(29))) * _GRAM
    return x ^ (x >> np.uint64(32))


_powers = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers[0], _powers[1]


def _segments(data: np.ndarray, at: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into stretches of about a megabyte that split no word."""
    low, last = int(at[0]), int(at[-1])
    while low < last:
        high = min(low + _SEGMENT, last)
        while high < last and at[np.searchsorted(at, high)] != high:
            gap = np.flatnonzero(codes[data[high : high + 4096]] == 0)
            if len(gap):
                high += int(gap[0])
                break
            high = min(high + 4096, int(at[np.searchsorted(at, high)]))
        yield low, high
        low = high


def hash_words(column: pa.Array, codes: np.ndarray, most: int | None = None) -> Words:
    """Hash every word of a text column, or only its first ``most`` bytes."""
    data, at = utf8(column)
    hashes, starts, ends = [], [], []
    for low, high in _segments(data, at, codes):
        part = codes[data[low:high]]
        inside = part != 0
        cuts = at[np.searchsorted(at, low) : np.searchsorted(at, high)] - low
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[cuts] = inside[cuts]
        stops[:-1] &= ~inside[1:]
        before = cuts[cuts > 0] - 1
        stops[before] = inside[before]
        begin, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = _power_tables(high - low)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(part * up[: high - low], out=total[1:])
        until = stop if most is None else np.minimum(stop, begin + most)
        hashes.append(mix((total[until] - total[begin]) * down[begin]))
        starts.append(begin + low)
        ends.append(stop + low)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return Words(join(hashes, np.uint64), start, join(ends, np.int64), np.searchsorted(start, at), data)


def word_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; runs that cross rows are included,
    so take those of one row as ``[first[i] : first[i + 1] - n + 1]``."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out = out * _GRAM + hashes[j : j + count]
    return mix(out)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Like ``word_grams``, for long runs: the cost does not grow with ``n``."""
    up, down = _power_tables(len(hashes))
    total = np.append(np.uint64(0), np.cumsum(hashes * up[: len(hashes)]))
    return mix((total[n:] - total[:-n]) * down[: max(0, len(hashes) - n + 1)])


def text_slices(batch: pa.RecordBatch, text: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``most_bytes`` of text (one row at
    least), so that temporary arrays stay small whatever the row length."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(size):
        done = int(size[low - 1]) if low else 0
        high = max(low + 1, int(np.searchsorted(size, done + most_bytes, side="right")))
        yield batch.slice(low, high - low)
        low = high
