"""Removing passages that repeat across documents.

Texts are cut into chunks of a few words where a gear rolling hash of the last
16 bytes says so.  The cuts depend on nothing but those bytes, so a passage is
cut alike wherever it stands, and an insertion only disturbs the chunks around
it.  Two neighbouring chunks that also follow each other in a document with a
lesser key are a repeat, and repeats that share a chunk make up a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from .wordarrays import blocks, mix, prefix_sums, span_hashes, words

#: A chunk ends after a word with a chance of CUT in 256.
CUT = 51
WINDOW = 16
#: Words of the longest line whose repetition gets cuts of its own, and how many words must repeat.
LONGEST_LINE, LEAST_REPEATED = 30, 20
#: Chunk rows with a digest that has one in FREQUENT of all repeated ones, or more, are not shuffled by it.
FREQUENT = 1000
#: Numbers in the columns of chunk rows: the upper and the lower half of each.
UNPACKED = {"place": ("word", "start"), "extent": ("n_words", "size"), "around": ("before", "after")}
_GEAR = np.random.default_rng(31).integers(0, 2**32, 256, dtype=np.uint32)


def _gear(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte, over that byte and the 15 before it."""
    h, reach = _GEAR[data], 1
    while reach < WINDOW:
        longer = h.copy()
        longer[reach:] += h[:-reach] << np.uint32(reach)
        h, reach = longer, 2 * reach
    return h


def _line_cuts(hashes: np.ndarray, rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Words to cut after where a line is repeated that has no place in ``cuts``.

    The bytes before a cut are the same in every repetition, so either each has
    a cut or none.  Where none has, each is cut after its word of least hash,
    wherever the repetition begins.
    """
    found = [np.zeros(0, np.int64)]
    for size in range(1, LONGEST_LINE + 1):
        same = np.zeros(max(0, len(hashes) - size) + 2, np.int8)
        same[1:-1] = (hashes[size:] == hashes[:-size]) & (rows[size:] == rows[:-size])
        edge = np.flatnonzero(np.diff(same)).reshape(-1, 2)
        for a, b in edge[edge[:, 1] - edge[:, 0] >= LEAST_REPEATED].tolist():
            if not cuts[b : b + size].any():
                line = hashes[a : a + size]
                found += [np.arange(a + i, b + size, size) for i in np.flatnonzero(line == line.min()).tolist()]
    return np.concatenate(found)


def text_chunks(docs: DataFrame, alone: int = 12, most: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every two neighbouring chunks of every text: (key, text_hash, digest, place, extent, around).

    These hold two numbers each, see ``UNPACKED``: (word, start), (n_words, size) and (before, after).

    Chunks of at least ``alone`` words also have a row of their own.  ``start``
    and ``size`` count code points, and a chunk reaches up to the next one's
    start.  ``word`` is the first word's number.  ``before`` and ``after`` are
    the words of the chunks beside: a repeated passage that holds this row's
    chunks but neither neighbour as a whole has fewer than these more; ``most`` is
    the highest number given.  Numbers are paired, as rows are many and get shuffled.
    """
    ship_package(docs.sparkSession)
    names = ["text_hash", "digest", "place", "extent", "around"]

    def cut(batches):
        for batch in batches:
            for first, _, data, offsets in blocks(batch.column(2)):
                starts, ends, rows = words(data, offsets)
                if not len(starts):
                    continue
                row_first = np.searchsorted(rows, rows)
                final = np.append(rows[1:] != rows[:-1], True)
                inside = ends - offsets[rows] >= WINDOW
                total = prefix_sums(data)
                cuts = inside & (((_gear(data)[ends - 1] >> np.uint32(8)) & np.uint32(255)) < CUT)
                cuts[_line_cuts(span_hashes(total, starts, ends), rows, cuts)] = True
                b = np.flatnonzero(cuts | final)
                a = np.append(0, b[:-1] + 1)
                row = rows[a]
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                begin = chars[starts[a]] - chars[offsets[row]]
                same_next = np.append(row[1:] == row[:-1], False)
                stop = np.where(same_next, np.append(begin[1:], 0), chars[offsets[row + 1]] - chars[offsets[row]])
                count = b + 1 - a
                digest = span_hashes(total, starts[a], ends[b])
                pair, single = np.flatnonzero(same_next), np.flatnonzero(count >= alone)
                i, j = np.append(pair, single), np.append(pair + 1, single)
                digest = np.append(mix(digest[pair] * np.uint64(3) + digest[pair + 1]), digest[single])
                after = np.where(same_next[j], np.append(count, 0)[j + 1], 0)
                before = np.where((i > 0) & same_next[i - 1], count[i - 1], 0)
                take = pa.array(first + row[i])
                pairs = (a[i] - row_first[a[i]], begin[i]), (b[j] + 1 - a[i], stop[j] - begin[i]), (np.minimum(before, most), np.minimum(after, most))
                columns = [batch.column(0).take(take), batch.column(1).take(take), pa.array(digest.view(np.int64))]
                out = pa.RecordBatch.from_arrays(columns + [pa.array(high.astype(np.int64) << 32 | low) for high, low in pairs], [key, *names])
                yield from (out.slice(k, 50_000) for k in range(0, len(i), 50_000))

    kind = dict(docs.dtypes)[key]
    schema = f"`{key}` {kind}, text_hash int, " + ", ".join(f"{n} long" for n in names[1:])
    return docs.select(key, F.hash(text).alias("text_hash"), F.col(text).cast("string")).mapInArrow(cut, schema)


def unpacked(chunks: DataFrame) -> DataFrame:
    """Chunk rows with a column for each number."""
    halves = ">> 32", "& 2147483647"
    return chunks.select("*", *[F.expr(f"int({c} {half})").alias(n) for c, names in UNPACKED.items() for n, half in zip(names, halves)]).drop(*UNPACKED)


def repeated_passages(
    docs: DataFrame, min_words: int = 50, sure_words: int = 12, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Passages that also stand in a document with a lesser key, one row each.

    Returns (key, text_hash, start, stop, n_words, first_key): code points from
    ``start`` up to ``stop`` repeat, and ``first_key`` is the least document that
    holds the longest two chunks of them.  Chunks end inside a passage, so the ``n_words`` that
    are certain are fewer than it has.  A passage is reported if at least
    ``sure_words`` are certain and, up to the far ends of the chunks beside
    them, it may have ``min_words``.

    The document with the least key always keeps its passage.  Repeats within
    one document and rows without a key are left alone; null and empty texts
    have no passages.  Repeated rows have their passages reported once.
    """
    chunks = text_chunks(docs, sure_words, min_words, text, key)
    first = cut_lineage(
        chunks.groupBy("digest").agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.count("*").alias("n"))
        .filter("first_key < last_key").drop("last_key")
    )
    total = first.agg(F.sum("n")).first()[0] or 0
    # At most FREQUENT digests are; their rows would all go to one task.
    frequent = first.filter(F.col("n") * FREQUENT >= total).select("digest", F.col("first_key").alias("known_key"))
    told = chunks.join(F.broadcast(frequent), "digest", "left")
    told = told.withColumn("digest", F.when(F.col("known_key").isNull(), F.col("digest")).otherwise(F.xxhash64(key, "place")))
    again = (
        told.join(first.drop("n"), "digest", "left").withColumn("first_key", F.coalesce("known_key", "first_key")).filter(F.col(key) > F.col("first_key"))
    )
    again = unpacked(again)
    end = F.col("word") + F.col("n_words")
    order = Window.partitionBy(key, "text_hash").orderBy("word")
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("word") < before, 0).otherwise(1)
    return (
        again.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "text_hash", "passage")
        .agg(
            F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("stop"),
            (F.max(end) - F.min("word")).alias("n_words"),
            (F.max(end + F.col("after")) - F.min(F.col("word") - F.col("before"))).alias("reach"),
            F.max_by("first_key", "size").alias("first_key"),
        )
        .filter((F.col("n_words") >= sure_words) & (F.col("reach") >= min_words)).drop("passage", "reach")
    )


def drop_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", **limits) -> DataFrame:
    """``docs`` without the passages that ``repeated_passages`` reports.

    Other texts stay as they are.  A row of which no word is left is dropped.
    """
    spans = (
        repeated_passages(docs, text=text, key=key, **limits)
        .groupBy(F.col(key).alias("passages: key"), F.col("text_hash").alias("passages: hash"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("passages: spans"))
    )
    span = F.col("`passages: spans`")
    pieces = F.transform(
        F.concat(span, F.array(F.struct(F.char_length(text).alias("start"), F.char_length(text).alias("stop")))),
        lambda s, i: F.substring(F.col(text), F.when(i == 0, 0).otherwise(F.get(span, i - 1)["stop"]) + 1, s["start"] - F.when(i == 0, 0).otherwise(F.get(span, i - 1)["stop"])),
    )
    left = F.concat_ws("", pieces)
    joined = docs.join(spans, (docs[key] == spans["passages: key"]) & (F.hash(docs[text]) == spans["passages: hash"]), "left")
    return (
        joined.withColumn(text, F.when(span.isNull(), F.col(text)).otherwise(left))
        .filter(span.isNull() | F.col(text).rlike(r"[^ \t\n\x0B\f\r]")).select(*docs.columns)
    )
