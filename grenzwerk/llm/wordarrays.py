"""Words and hashes of many texts at once, as numpy arrays inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_RNG = np.random.default_rng(20240611)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_FOLDED_VALUES = _BYTE_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) for runs of rows of about ``limit`` bytes.

    A text is never cut: one that is longer than ``limit`` is a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(
            np.cumprod(np.append(np.ones(1, np.uint64), np.full(size - 1, b)))
            for b in (np.uint64(_BASE), np.uint64(_INVERSE))
        )
    return _powers


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * powers(len(data) + 1)[0][: len(data)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they lie."""
    return mix((total[ends] - total[starts]) * powers(len(total))[1][starts])


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every word; no word spans two rows.

    ``between`` tells for each byte value whether it separates words.
    """
    solid = ~between[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    edges = offsets[1:-1]
    inner = edges[(edges > 0) & (edges < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def shingles(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of ``width`` words, in row order.

    A row with fewer words gives its whole sequence as one shingle, a row
    without words none.
    """
    counts = np.bincount(rows) if len(rows) else np.zeros(0, np.int64)
    first = np.cumsum(counts) - counts
    out, owner = [], []
    acc = mix(hashes)
    for k in range(1, width + 1):
        if k > 1:
            acc = mix(acc[: len(hashes) - k + 1] * np.uint64(_BASE) + hashes[k - 1 :]) if len(hashes) >= k else acc[:0]
        if k < width:
            short = np.flatnonzero(counts == k)
            out.append(acc[first[short]])
            owner.append(short)
        elif len(acc):
            whole = rows[: len(acc)] == rows[k - 1 :]
            out.append(acc[whole])
            owner.append(rows[: len(acc)][whole])
    values, rows_out = np.concatenate(out or [hashes]), np.concatenate(owner or [rows])
    order = np.argsort(rows_out, kind="stable")
    return values[order], rows_out[order]
