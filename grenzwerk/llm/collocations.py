"""Phrases whose words stand together more often than chance would have it.

Only windows of the greatest length are counted, one for each word of a text.
They begin at that word and are padded where a piece of text ends.  A rollup over
their columns sums them for ever shorter prefixes, so that shorter phrases are
counted without windows of their own.

Windows hold numbers in place of words: a dictionary of bounded size gives the
most frequent words small ones, which keeps shuffled rows short, and others
have their hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from .wordarrays import blocks, mix, prefix_sums, span_hashes, words

GAPS, STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"
_BETWEEN, _STOP = np.isin(np.arange(256), list(GAPS + STOPS)), np.isin(np.arange(256), list(STOPS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words with small numbers, and rows in which one of the few most frequent ones is spread over how many groups.
DICTIONARY, TOP, SPREAD = 1 << 20, 64, 32


def _word_keys(batch: pa.RecordBatch):
    """(first row, bytes, starts, ends, keys, pieces) of a batch's words; keys differ by language and word."""
    seeds = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
    for first, _, data, offsets in blocks(batch.column(1)):
        starts, ends, rows = words(data, offsets, _BETWEEN)
        if len(starts):
            keys = mix(span_hashes(prefix_sums(data, fold_case=True), starts, ends) ^ seeds[first + rows])
            stops = np.append(0, np.cumsum(_STOP[data]))
            yield first + rows, data, starts, ends, keys, stops[starts] + rows


def word_counts(texts: DataFrame) -> DataFrame:
    """(key, lang, word, n) for every word of every language in (seed, text, lang)."""

    def count(batches):
        for batch in batches:
            for rows, data, starts, ends, keys, _ in _word_keys(batch):
                key, at, n = np.unique(keys, return_index=True, return_counts=True)
                # Words and what lies between them, in turn; every other one is taken.
                bounds = np.stack([starts, ends], 1).reshape(-1)
                spans = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_LOWER[data])]
                )
                word = spans.take(pa.array(2 * at)).cast(pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(2).take(pa.array(rows[at])), word, pa.array(n)], ["key", "lang", "word", "n"])

    found = texts.mapInArrow(count, "key long, lang string, word string, n long")
    return found.groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


class _Codes:
    """Numbers for words: 1, 2, 3 by falling frequency, then hashes below 0, and 0 for words too rare to matter."""

    def __init__(self, keys: np.ndarray, full: bool):
        self.order = np.argsort(keys)
        self.keys, self.full = keys[self.order], full

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(keys.view(np.int64), return_inverse=True)
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
        other = distinct | np.int64(-(2**63)) if self.full else np.int64(0)
        return np.where(self.keys[at] == distinct, self.order[at] + 1, other)[back]


def phrase_counts(texts: DataFrame, codes, longest: int, least: int) -> DataFrame:
    """(w0, w1, .., n): how often every phrase of up to ``longest`` words occurs, if ``least`` times or more.

    Places that a phrase does not use hold 0.
    """
    names = [f"w{i}" for i in range(longest)]

    def windows(batches):
        for batch in batches:
            for _, _, _, _, keys, pieces in _word_keys(batch):
                lead = [codes.value(keys)]
                for i in range(1, longest):
                    goes_on = np.append(pieces[i:] == pieces[:-i], np.zeros(min(i, len(pieces)), bool))[: len(pieces)]
                    shifted = np.append(lead[0][i:], np.zeros(min(i, len(pieces)), np.int64))
                    # No phrase reaches over a word that is too rare itself.
                    lead.append(np.where(goes_on & (lead[-1] != 0), shifted, 0))
                use = lead[0] != 0
                yield pa.RecordBatch.from_arrays([pa.array(c[use]) for c in lead], names)

    counted = texts.mapInArrow(windows, ", ".join(f"{n} long" for n in names)).rollup(*names).agg(F.count("*").alias("n"))
    whole = F.coalesce(*reversed(names)) != 0
    return counted.filter(whole & (F.col("n") >= least)).na.fill(0, names)


def _spread(codes: list[Column]) -> Column:
    """Whether a phrase consists of the most frequent words alone; any that makes up over 1 in TOP windows does."""
    hot = F.lit(True)
    for c in codes:
        hot = hot & c.between(0, TOP)
    return hot


def _look_up(rows: DataFrame, table: DataFrame, part: list[Column], names: list[str], salt: Column) -> DataFrame:
    """``rows`` with the row of ``table`` for the phrase ``part``; rows of frequent phrases are spread."""
    copies = F.when(_spread([F.col(n) for n in names]), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    right = table.select(*[F.col(n).alias(f"part_{n}") for n in names], *[c for c in table.columns if c not in names], F.explode(copies).alias("part_salt"))
    left = rows.select("*", *[p.alias(f"of_{n}") for p, n in zip(part, names)])
    left = left.withColumn("of_salt", F.when(_spread([F.col(f"of_{n}") for n in names]), F.pmod(F.xxhash64(salt), F.lit(SPREAD)).cast("int")).otherwise(0))
    on = [F.col(f"of_{n}") == F.col(f"part_{n}") for n in [*names, "salt"]]
    return left.join(right, on).drop(*[f"{side}_{n}" for side in ("of", "part") for n in [*names, "salt"]])


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, absorb: int = 50,
    text: str = "text", lang: str = "lang", dictionary: int = DICTIONARY,
) -> DataFrame:
    """The best phrases of 2 to ``longest`` words in each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are split into pieces at punctuation marks and line breaks, and no
    phrase reaches over these.  A phrase that occurs ``a`` times, at least
    ``least``, is cut where its two parts, which occur ``l`` and ``r`` times,
    attract each other least: ``score`` is a million times a * a / (l * r),
    rounded down.  ``n`` counts the language's words.  A phrase is left out if a
    longer one around it occurs at least ``absorb`` % as often.  Phrases with
    equal scores are ordered by ``a`` and then by their bytes.

    A null language is ``und``.  Null, empty and blank texts have no words,
    repeated rows count each time, and without phrases the result is empty.
    """
    ship_package(docs.sparkSession)
    named = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(named).alias("seed"), F.col(text).cast("string").alias("text"), named.alias("lang"))
    counts = cut_lineage(word_counts(texts))
    frequent = counts.filter(F.col("n") >= least)
    first = frequent.orderBy(F.desc("n"), "key").limit(dictionary).select("key").toArrow().column("key").to_numpy()
    codes = docs.sparkSession.sparkContext.broadcast(_Codes(first, len(first) == dictionary))

    def number(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(codes.value(b.column(0).to_numpy(zero_copy_only=False).view(np.uint64))), b.column(1), b.column(2)], ["code", "lang", "word"])

    known = cut_lineage(frequent.select("key", "lang", "word").mapInArrow(number, "code long, lang string, word string"))
    phrases = cut_lineage(phrase_counts(texts, codes, longest, least))
    names = [f"w{i}" for i in range(longest)]

    def part(first: int, end: int) -> list[Column]:
        return [F.col(names[i]) if i < end else F.lit(0).cast("long") for i in range(first, first + longest)]

    size = sum((F.col(n) != 0).cast("int") for n in names)
    sized = phrases.withColumn("size", size)
    cuts = inner = None
    for m in range(2, longest + 1):
        whole = sized.filter(F.col("size") == m)
        for k in range(1, m):
            one = whole.select(*names, F.col("n").alias("a"), F.lit(k).alias("k"), F.struct(*[c.alias(n) for c, n in zip(part(0, k), names)]).alias("left"), F.struct(*[c.alias(n) for c, n in zip(part(k, m), names)]).alias("right"))
            cuts = one if cuts is None else cuts.unionByName(one)
        for k in range(2, m):
            for at in range(m - k + 1):
                one = whole.select(*[c.alias(n) for c, n in zip(part(at, at + k), names)], "n")
                inner = one if inner is None else inner.unionByName(one)
    salt = F.struct(*names)
    for side, name in (("left", "l"), ("right", "r")):
        cuts = _look_up(cuts, phrases.withColumnRenamed("n", name), [F.col(f"{side}.{n}") for n in names], names, salt)
    big = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.withColumn("above", big["a"] * big["a"] * F.lit(1000000).cast("decimal(7,0)")).withColumn("below", big["l"] * big["r"])
    scored = cuts.withColumn("score", F.expr("above div below")).groupBy(*names, "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    if inner is not None:
        around = inner.groupBy(*names).agg(F.max("n").alias("around"))
        scored = scored.join(around, names, "left").filter(F.col("around").isNull() | (100 * F.col("around") < absorb * F.col("a")))
    one_word = known.select(F.col("code").alias("w0"), *[F.lit(0).cast("long").alias(n) for n in names[1:]], "lang")
    scored = _look_up(scored.select(*names, "a", "cut"), one_word, part(0, 1), names, salt)
    # The best ones of each language are chosen in two steps, so that no task sorts a whole language.
    best = [F.desc("cut.score"), F.desc("a")]
    within = Window.partitionBy("lang", F.pmod(F.xxhash64(*names), F.lit(SPREAD))).orderBy(*best)
    scored = scored.withColumn("place", F.rank().over(within)).filter(F.col("place") <= top)
    scored = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("place") <= top)
    held = cut_lineage(scored.drop("place"))
    spelt = (
        held.select(*names, F.posexplode(F.array(*names)).alias("at", "code")).join(known.select("code", "word"), "code")
        .groupBy(*names).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda s: s["word"]), " ").alias("phrase"))
    )
    total = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(*best, "phrase")
    return (
        held.join(spelt, names).join(total, "lang").withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
