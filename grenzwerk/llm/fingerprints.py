"""Similarity digests of documents from their improbable features.

Every window of 32 bytes has an entropy.  Windows whose entropy is rare in the
corpus, and rarest among their neighbours, are a text's features.  Features go
into a chain of Bloom filters, a new one after every 160, and two digests are
as alike as their filters overlap beyond chance.
"""

from __future__ import annotations

from base64 import b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .wordarrays import blocks, prefix_sums, span_hashes

WINDOW = 32
#: Windows on either side that a feature must beat.
REACH = WINDOW - 1
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
_TIE_VALUES = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)
CLASSES = WINDOW * (WINDOW - 1) // 2 + 1


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """For the window that starts at each byte, the number of pairs of equal bytes in it.

    This is the collision entropy (Rényi's of order 2) on a scale of whole
    numbers: the more pairs, the lower the entropy.
    """
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int32)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += equal
        after[:-lag] += equal
    first = data[:WINDOW]
    pairs = np.empty(n, np.int32)
    pairs[0] = (np.sum(first[:, None] == first[None, :]) - WINDOW) // 2
    np.cumsum(before[WINDOW:].astype(np.int32) - after[: n - 1], out=pairs[1:])
    pairs[1:] += pairs[0]
    return pairs


def _whole_windows(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which of the first n windows lie within one text."""
    whole = np.ones(n, bool)
    for back in range(1, WINDOW):
        at = offsets[1:-1] - back
        whole[at[(at >= 0) & (at < n)]] = False
    return whole


def entropy_rarity(docs: DataFrame, text: str = "text") -> list[int]:
    """The rank of each entropy class by how rare it is over all windows of all texts, the rarest first."""
    ship_package(docs.sparkSession)

    def count(batches):
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0), 1 << 18):
                pairs = entropy_classes(data)
                total += np.bincount(pairs[_whole_windows(offsets, len(pairs))], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total)], ["class", "n"])

    found = docs.select(F.col(text).cast("string")).mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n"))
    seen = dict(found.collect())
    order = sorted(range(CLASSES), key=lambda c: (seen.get(c, 0), c))
    rank = [0] * CLASSES
    for r, c in enumerate(order):
        rank[c] = r
    return rank


def _ties(data: np.ndarray, n: int) -> np.ndarray:
    """16 bits of a hash of each window's first 16 bytes, to choose among equally rare windows."""
    h = _TIE_VALUES[data]
    for reach in (1, 2, 4, 8):
        longer = h.copy()
        longer[:-reach] += h[reach:] * np.uint32(2654435761 + 2 * reach)
        h = longer
    return h[:n] >> np.uint32(16)


def filters(column: pa.Array, rarity: np.ndarray) -> list[np.ndarray]:
    """The chain of Bloom filters of each text (filters by bytes).

    A text shorter than a window is one feature as a whole; an empty one has no filter.
    """
    out = []
    for _, _, data, offsets in blocks(column, 1 << 18):
        pairs = entropy_classes(data)
        n = len(pairs)
        total = prefix_sums(data)
        key = (rarity[pairs].astype(np.uint32) << np.uint32(16)) | _ties(data, n)
        key[~_whole_windows(offsets, n)] = 2**32 - 1
        least = np.full(n + 2 * REACH, 2**32 - 1, np.uint32)
        least[REACH : REACH + n] = key
        for step in (1, 2, 4, 8, 16, REACH):
            least = np.minimum(least[:-step], least[step:])
        feature = np.flatnonzero((key == least[:n]) & (key != 2**32 - 1))
        size = np.diff(offsets)
        short = np.flatnonzero((size > 0) & (size < WINDOW))
        start = np.concatenate([feature, offsets[short]])
        row = np.concatenate([np.searchsorted(offsets, feature, "right") - 1, short])
        h = span_hashes(total, start, np.concatenate([feature + WINDOW, offsets[short + 1]]))
        order = np.argsort(row, kind="stable")
        h, row = h[order], row[order]
        count = np.bincount(row, minlength=len(size))
        place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
        chain = -(-count // FILTER_FEATURES)
        begin = np.cumsum(chain) - chain
        bits = np.zeros((int(chain.sum()), FILTER_BITS), bool)
        which = begin[row] + place // FILTER_FEATURES
        for k in range(HASHES):
            bits[which, ((h >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1)
        out += [packed[a : a + c] for a, c in zip(begin.tolist(), chain.tolist())]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two chains are, from 0 to 1.

    Each filter of the shorter chain counts as its best match in the other:
    common bits beyond those expected by chance, as a share of the most there
    could be.  Two empty chains are alike; an empty one is unlike any other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) == len(b) and (a == b).all():
        return 1.0
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    n, m = (np.bitwise_count(x).sum(axis=1, dtype=np.int64).astype(float) for x in (a, b))
    best = np.zeros(len(a))
    for i in range(len(a)):
        common = np.bitwise_count(a[i] & b).sum(axis=1, dtype=np.int64)
        chance = n[i] * m / FILTER_BITS
        best[i] = np.max((common - chance) / np.maximum(np.minimum(n[i], m) - chance, 1e-9))
    return float(np.clip(np.average(best, weights=n), 0, 1))


def fingerprints(texts: DataFrame, columns: dict[str, str], pairs: dict[str, tuple[str, str]] | None = None, rarity: list[int] | None = None) -> DataFrame:
    """``texts`` with the digest of some text columns in place of them, and the likeness of some pairs.

    ``columns`` maps a text column to the name of its digest, base64 of its
    filters; null counts as empty, and equal texts have equal digests.
    ``pairs`` maps the name of a likeness to the two text columns compared.
    ``rarity`` comes from ``entropy_rarity``; digests compare only under the
    same one.  By default it is taken from the first text column.
    """
    ship_package(texts.sparkSession)
    pairs = pairs or {}
    used = list(dict.fromkeys([*columns, *(c for p in pairs.values() for c in p)]))
    rank = np.array(rarity or entropy_rarity(texts, used[0]), np.int64)
    others = [c for c in texts.columns if c not in used]

    def digest(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                chain = {c: filters(part.column(c), rank) for c in used}
                out = [part.column(c) for c in others]
                out += [pa.array([b64encode(x.tobytes()).decode() for x in chain[c]], pa.string()) for c in columns]
                out += [pa.array([likeness(x, y) for x, y in zip(chain[a], chain[b])], pa.float64()) for a, b in pairs.values()]
                yield pa.RecordBatch.from_arrays(out, [*others, *columns.values(), *pairs])

    kinds = dict(texts.dtypes)
    schema = [f"`{c}` {kinds[c]}" for c in others] + [f"`{c}` string" for c in columns.values()] + [f"`{c}` double" for c in pairs]
    return texts.select(*others, *(F.col(c).cast("string").alias(c) for c in used)).mapInArrow(digest, ", ".join(schema))
