"""Runs: stretches of text that repeat the same few words over and over.

A run is a stretch of words that equals itself shifted by a period, and that no
neighbouring word extends.  Every run holds a Lyndon word of its period's length:
the longest one that begins at some place, for one of two opposite orders of the
alphabet.  So each place gives two candidates, which are extended as far as they
go in both directions.  How far is the depth of a lowest common ancestor in the
suffix tree of the words, or of their reversal.

Trees are built only for stretches that can hold a run: there, every short
window of words occurs twice or more in the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .wordarrays import blocks, mix, prefix_sums, span_hashes, words

#: Words for which one suffix tree is built, unless a single stretch has more.
TREE_WORDS = 50_000


class SuffixTree:
    """The suffixes of a sequence of numbers whose last one occurs nowhere else (Ukkonen's algorithm)."""

    def __init__(self, symbols: list[int]):
        n, sigma = len(symbols), max(symbols) + 1
        start, end, link, child = [0], [0], [0], {}
        node = edge = length = pending = 0
        for i, symbol in enumerate(symbols):
            pending += 1
            last = 0
            while pending:
                if not length:
                    edge = i
                place = node * sigma + symbols[edge]
                below = child.get(place)
                if below is None:
                    child[place] = len(start)
                    start.append(i), end.append(n), link.append(0)
                    if last:
                        link[last] = node
                        last = 0
                else:
                    size = (end[below] if end[below] < i + 1 else i + 1) - start[below]
                    if length >= size:
                        node, edge, length = below, edge + size, length - size
                        continue
                    if symbols[start[below] + length] == symbol:
                        length += 1
                        if last:
                            link[last] = node
                        break
                    split = len(start)
                    start.append(start[below]), end.append(start[below] + length), link.append(0)
                    child[place] = split
                    child[split * sigma + symbol] = split + 1
                    start.append(i), end.append(n), link.append(0)
                    start[below] += length
                    child[split * sigma + symbols[start[below]]] = below
                    if last:
                        link[last] = split
                    last = split
                pending -= 1
                if not node and length:
                    length -= 1
                    edge = i - pending + 1
                elif node:
                    node = link[node]
        places = np.fromiter(child.keys(), np.int64, len(child))
        self.size = n
        self.parent, self.symbol = places // sigma, places % sigma
        self.child = np.fromiter(child.values(), np.int64, len(child))
        self.length = np.array(end) - np.array(start)

    def tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(suffixes, depths) of an Euler tour that visits children by ``order`` of their symbols.

        ``depths[k]`` is the least depth between the leaves k - 1 and k, which is
        that of their lowest common ancestor.
        """
        by = np.lexsort((-order[self.symbol], self.parent))
        first = np.searchsorted(self.parent[by], np.arange(len(self.length) + 1)).tolist()
        below, length = self.child[by].tolist(), self.length.tolist()
        suffixes, depths, shallowest = [], [], 0
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if shallowest is None:
                shallowest = depth
            depth += length[node]
            a, b = first[node], first[node + 1]
            if a == b:
                suffixes.append(self.size - depth)
                depths.append(shallowest)
                shallowest = None
            else:
                stack.extend([(c, depth) for c in below[a:b]])
        return np.array(suffixes), np.array(depths)


class CommonPrefixes:
    """How long two suffixes are alike, in constant time for each pair."""

    def __init__(self, suffixes: np.ndarray, depths: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [depths.astype(np.int32)]
        while 2 << len(self.least) - 1 <= len(depths):
            last, reach = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-reach], last[reach:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        a, b = self.rank[i], self.rank[j]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((b - a).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << k)])
        return out


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each place the next one of a lesser rank."""
    out, open_ = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            out[open_.pop()] = i
        open_.append(i)
    return np.array(out)


def find_runs(symbols: np.ndarray, marks: int, shortest: int, times: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.

    ``symbols`` below ``marks`` occur once each and end stretches; the last one must be such a mark.
    """
    n = len(symbols)
    sigma = int(symbols.max()) + 1
    rising = np.arange(sigma)
    falling = np.where(rising < marks, rising, sigma + marks - rising)
    forward = SuffixTree(symbols.tolist())
    tour = forward.tour(rising)
    ahead = CommonPrefixes(*tour)
    # Reversed, the last mark comes first and a new one ends the sequence.
    back = CommonPrefixes(*SuffixTree([*(symbols[:-1][::-1] + 1).tolist(), 0]).tour(np.arange(sigma + 1)))
    found = []
    for suffixes in (tour[0], forward.tour(falling)[0]):
        rank = np.empty(n, np.int64)
        rank[suffixes] = np.arange(n)
        i = np.flatnonzero(symbols >= marks)
        j = _next_smaller(rank.tolist())[i]
        period = j - i
        right = j + ahead(i, j)
        # Words before i and before j, read backwards; nothing lies before the first place.
        left = i - np.where(i > 0, back(np.minimum(n - 1 - i, n - 1), n - 1 - j), 0)
        long = right - left >= np.maximum(shortest, times * period)
        found.append(np.stack([left, right - left, period], 1)[long])
    return np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _stretches(hashes: np.ndarray, rows: np.ndarray, shortest: int, times: int) -> np.ndarray:
    """(first word, word after the last) of all stretches that may hold a run.

    In a run of at least ``shortest`` words and ``times`` periods, each window of
    up to 1 + shortest * (times - 2) / times words has an equal one a period away.
    """
    window, width = mix(hashes), 1
    while 2 * width <= 1 + shortest * (times - 2) // times:
        window, width = mix(window[:-width] * np.uint64(3) + window[width:]), 2 * width
    whole = rows[: len(window)] == rows[width - 1 :]
    _, back, n = np.unique(window ^ mix(rows[: len(window)].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = np.zeros(len(window) + 2, np.int8)
    again[1:-1] = whole & (n[back] > 1)
    edges = np.flatnonzero(np.diff(again)).reshape(-1, 2)
    edges[:, 1] += width - 1
    return edges[edges[:, 1] - edges[:, 0] >= shortest]


def word_runs(docs: DataFrame, shortest: int = 24, times: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, runs, collapsed): every run of every text, and the text with one period left of each.

    A run is a stretch of at least ``shortest`` words and ``times`` periods, with
    its smallest period, that no neighbouring word extends.  ``runs`` holds
    (start, length, period) in words, by start and then period.  ``collapsed``
    lacks the words that any run contains after its first period; the others are
    joined by single spaces.

    A null, empty or blank text has no runs and an empty ``collapsed``.  Repeated
    rows and null keys each give a row.  A text is never cut: one of n words that
    repeats throughout needs some 500 n bytes in its task.
    """
    if times < 3 or shortest < times:
        raise ValueError("a run must have three periods or more, and a word for each")
    ship_package(docs.sparkSession)

    def runs_of(data, starts, ends, rows):
        """Rows (text, start, length, period) with starts counted from each text's first word."""
        stretches = _stretches(span_hashes(prefix_sums(data), starts, ends), rows, shortest, times)
        raw, out = data.tobytes(), [np.zeros((0, 4), np.int64)]
        sizes = np.cumsum(stretches[:, 1] - stretches[:, 0])
        for group in np.split(stretches, np.flatnonzero(np.diff(sizes // TREE_WORDS)) + 1):
            if not len(group):
                continue
            names: dict[bytes, int] = {}
            symbols, places = [], []
            for mark, (a, b) in enumerate(group.tolist()):
                symbols += [len(group) + names.setdefault(raw[s:e], len(names)) for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())]
                symbols.append(mark)
                places.append(np.arange(a, b + 1))
            found = find_runs(np.array(symbols), len(group), shortest, times)
            word = np.concatenate(places)[found[:, 0]]
            out.append(np.column_stack([rows[word], word - np.searchsorted(rows, rows[word]), found[:, 1:]]))
        found = np.concatenate(out)
        return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]

    def collapse(batches):
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1), 4 << 20):
                found = runs_of(data, *words(data, offsets)) if len(data) else np.zeros((0, 4), np.int64)
                cut = np.searchsorted(found[:, 0], np.arange(end - first + 1))
                raw, left = data.tobytes(), []
                for i in range(end - first):
                    kept = raw[offsets[i] : offsets[i + 1]].split()
                    if cut[i] < cut[i + 1]:
                        dropped = np.zeros(len(kept) + 1, np.int64)
                        for _, start, length, period in found[cut[i] : cut[i + 1]].tolist():
                            dropped[start + period] += 1
                            dropped[start + length] -= 1
                        kept = [kept[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]
                    left.append(b" ".join(kept))
                runs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.ListArray.from_arrays(pa.array(cut, pa.int32()), runs), pa.array(left, pa.binary()).cast(pa.string())],
                    [key, "runs", "collapsed"],
                )

    kind = dict(docs.dtypes)[key]
    return docs.select(key, F.col(text).cast("string")).mapInArrow(
        collapse, f"`{key}` {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )


def run_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text of ``word_runs``: how many runs it has, the one with most periods, and digests of all runs and of what is left."""
    more = lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    best = F.aggregate("runs", F.get("runs", F.lit(0)), more)
    return found.withColumn("best", best).select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
