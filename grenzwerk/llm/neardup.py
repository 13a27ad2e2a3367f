"""Near-duplicate groups by Jaccard similarity of word shingles.

Every text gets MinHash samples.  Bands of them propose candidates, and an odd
sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High
Similarities using Odd Sketches", WWW 2014) of the same samples, a parity
bitmap whose XOR has fewer set bits the more similar two sets are, throws out
candidates that cannot be near.  What remains falls into small neighbourhoods,
in which full shingle sets are compared.

Texts with equal sets are one class from the start, so exact copies cost one
row each.  Within a bucket, members are linked to one leader, never to each
other, so a bucket of n texts gives n rows.  Large neighbourhoods are split
into blocks that are compared two at a time; only a spanning forest of the
confirmed links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import cut_lineage, ship_package
from .wordarrays import blocks, mix, prefix_sums, shingles, span_hashes, words

BANDS, ROWS = 40, 5
SKETCH_WORDS = 8
#: Differing bits of 512 that a pair may have.  Pairs at a similarity of 0.8 have 69 on average, with a deviation of 10.
SKETCH_LIMIT = 128
#: Texts and shingles that one side of a comparison holds at most, on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1_500_000

_RNG = np.random.default_rng(77)
_MULTIPLIERS = _RNG.integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def _minhash(values: np.ndarray) -> np.ndarray:
    low = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 256):
        part = (low[None, i : i + 256] ^ _SHIFTS[:, None]) * _MULTIPLIERS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _digests(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes and odd sketches of a matrix of MinHash samples (texts by samples)."""
    n = len(least)
    place = np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)
    sample = mix(least.astype(np.uint64) | place[None, :])
    band = np.zeros((n, BANDS), np.uint64)
    for r in range(ROWS):
        band = mix(band * np.uint64(3) + sample[:, r::ROWS])
    bit = (sample % np.uint64(64 * SKETCH_WORDS)).astype(np.int64) + np.arange(n)[:, None] * 64 * SKETCH_WORDS
    odd = (np.bincount(bit.ravel(), minlength=n * 64 * SKETCH_WORDS) & 1).astype(np.uint8)
    return band, np.packbits(odd).view(np.uint64).reshape(n, SKETCH_WORDS)


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in blocks(column):
        starts, ends, rows = words(data, offsets)
        values, owner = shingles(span_hashes(prefix_sums(data, fold_case=True), starts, ends), rows, width)
        cuts = np.searchsorted(owner, np.arange(len(offsets)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield np.unique(values[a:b])


def _class_of(values: np.ndarray) -> int:
    """A digest of a whole set, which names the class of texts that share it."""
    return int(mix(np.array([mix(values).sum(dtype=np.uint64) + np.uint64(len(values))])).view(np.int64)[0])


def signatures(docs: DataFrame, width: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, cls, bands, sketch) of every row; cls is null for texts without words."""

    def sign(batches):
        for batch in batches:
            for at in range(0, max(1, batch.num_rows), 1000):
                part = batch.slice(at, 1000)
                sizes, classes, least = [], [], []
                for values in _sets(part.column(1), width):
                    sizes.append(len(values))
                    classes.append(_class_of(values) if len(values) else None)
                    least.append(_minhash(values))
                band, sketch = _digests(np.array(least, np.uint32).reshape(-1, BANDS * ROWS))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                        pa.FixedSizeListArray.from_arrays(band.view(np.int64).ravel(), BANDS).cast(pa.list_(pa.int64())),
                        pa.FixedSizeListArray.from_arrays(sketch.view(np.int64).ravel(), SKETCH_WORDS).cast(pa.list_(pa.int64())),
                    ],
                    [key, "n_shingles", "cls", "bands", "sketch"],
                )

    kind = dict(docs.dtypes)[key]
    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(
        sign, f"`{key}` {kind}, n_shingles long, cls long, bands array<long>, sketch array<long>"
    )


def _near_pairs(table: pa.Table) -> pa.Table:
    """Links among the texts of one comparison whose sketches are near; returns a spanning forest."""
    names, first = np.unique(table.column("cls").to_numpy(), return_index=True)
    sketch = np.array(table.column("sketch").take(pa.array(first)).to_pylist(), np.int64).reshape(-1, SKETCH_WORDS)
    open_ = np.arange(len(names))
    src, dst = [], []
    while len(open_):
        edge, open_ = [open_[0]], open_[1:]
        while edge and len(open_):
            i = edge.pop()
            near = np.bitwise_count(sketch[open_] ^ sketch[i]).sum(axis=1) <= SKETCH_LIMIT
            src += [names[i]] * int(near.sum())
            dst += names[open_[near]].tolist()
            edge += open_[near].tolist()
            open_ = open_[~near]
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def _candidates(signed: DataFrame) -> DataFrame:
    """Pairs of classes (src, dst) that share a bucket and have near sketches, enough to connect all such pairs.

    Members are compared with their bucket's leader first.  Each bucket orders
    its members in its own way, so a pair that shares many buckets is tied
    together by many different leaders.  Members that are unlike the leader may
    still be near each other, so these are compared among themselves.
    """
    member = signed.filter("cls is not null").select("cls", F.explode("bands").alias("bucket"))
    leader = (
        member.groupBy("bucket")
        .agg(F.min("cls").alias("a"), F.max("cls").alias("b"), F.min(F.col("cls").bitwiseXOR(F.col("bucket"))).alias("m"))
        .filter("a < b").select("bucket", F.col("m").bitwiseXOR(F.col("bucket")).alias("leader"))
    )
    # A pair shares BANDS buckets at most, so the list of them is short.
    pair = (
        member.join(leader, "bucket").filter("cls != leader")
        .groupBy(F.least("cls", "leader").alias("src"), F.greatest("cls", "leader").alias("dst"))
        .agg(F.collect_set(F.struct("bucket", "cls")).alias("hits"))
    )
    sketch = signed.filter("cls is not null").select("cls", "sketch").dropDuplicates(["cls"])
    both = pair.join(sketch.toDF("src", "s"), "src").join(sketch.toDF("dst", "t"), "dst")
    differing = sum((F.bit_count(F.col("s")[i].bitwiseXOR(F.col("t")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    judged = cut_lineage(both.select("src", "dst", F.when(differing > SKETCH_LIMIT, F.col("hits")).alias("hits")))
    unlike = judged.filter("hits is not null").select(F.explode("hits").alias("hit")).select("hit.bucket", "hit.cls")
    n_blocks = F.ceil(F.count("*") / BLOCK_TEXTS).cast("long").alias("n_blocks")
    crowd = unlike.groupBy("bucket").agg(F.count("*").alias("n"), n_blocks).filter("n > 1").drop("n")
    part = (
        unlike.join(crowd, "bucket").join(sketch, "cls").withColumn("own", F.pmod(F.xxhash64("cls"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
        .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "cls", "sketch")
    )
    among = part.groupBy("bucket", "i", "j").applyInArrow(_near_pairs, "src long, dst long")
    return judged.filter("hits is null").select("src", "dst").unionByName(among).distinct()


def _linker(width: int, percent: int):
    """Confirm links on full sets among the texts of one comparison; returns a spanning forest."""

    def link(table: pa.Table) -> pa.Table:
        found = {}
        for cls, values in zip(table.column("cls").to_pylist(), _sets(table.column("text"), width)):
            if len(values) and _class_of(values) == cls:
                found[cls] = values
        names, sets = list(found), list(found.values())
        n = len(sets)
        size = np.array([len(s) for s in sets], np.int64)
        shared = np.zeros((n, n), np.float32)
        if n > 1:
            owner = np.repeat(np.arange(n), size)
            column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
            keep = count[column] > 1
            place = np.cumsum(count > 1) - 1
            column, owner = place[column[keep]], owner[keep]
            order = np.argsort(column, kind="stable")
            column, owner = column[order], owner[order]
            step = max(256, 8_000_000 // n)
            for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
                a, b = np.searchsorted(column, [low, low + step])
                grid = np.zeros((n, step), np.float32)
                grid[owner[a:b], column[a:b] - low] = 1
                shared += grid @ grid.T
        src, dst, open_ = [], [], np.ones(n, bool)
        for root in range(n):
            if not open_[root]:
                continue
            open_[root] = False
            edge = [root]
            while edge:
                i = edge.pop()
                near = np.flatnonzero(open_ & (100 * shared[i] >= percent * (size[i] + size - shared[i])))
                open_[near] = False
                src += [names[root]] * len(near)
                dst += [names[j] for j in near]
                edge += near.tolist()
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return link


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` %.

    A text's set holds the distinct runs of ``width`` words with A-Z in lower
    case, or its whole sequence when it has fewer words.  Returns per row:
    ``key``, n_shingles, component_id (the least key that links lead to, its own
    included) and kept (whether that is its own key).

    Texts without words (null or empty ones too) are linked with nothing.
    Repeated rows share a class, so they have the same component_id.  A row
    whose key is null takes part; component_id ignores null keys and is null
    only where no other key is reachable, and kept is then true.  Band hits are
    random: two texts at exactly 80 % go unseen with a chance of about 1 in 10
    million, more similar ones with less.
    """
    ship_package(docs.sparkSession)
    signed = cut_lineage(signatures(docs, width, text, key))
    near = cut_lineage(_candidates(signed))
    ends = near.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    hood = connected_components(ends, near).toDF("cls", "hood")
    named = signed.filter("cls is not null").groupBy("cls").agg(F.min(key).alias("least"), F.max("n_shingles").alias("n_shingles"))
    member = cut_lineage(hood.join(named, "cls"))
    blocks_of = member.groupBy("hood").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("long").alias("n_blocks")
    )
    own = F.pmod(F.xxhash64("cls"), "n_blocks")
    part = (
        member.join(blocks_of, "hood")
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
        .select(F.col("least").alias(key), "cls", "hood", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    # Joined in the same way at every size: what is joined grows with the texts, so it must not be broadcast.
    texts = docs.select(key, F.col(text).cast("string").alias("text")).hint("merge")
    link = (
        part.join(texts, part[key].eqNullSafe(texts[key])).select("hood", "i", "j", "cls", "text")
        .groupBy("hood", "i", "j").applyInArrow(_linker(width, percent), "src long, dst long")
    )
    link = cut_lineage(link)
    group = connected_components(link.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), link).toDF("cls", "grp")
    linked = group.join(named, "cls")
    least = linked.groupBy("grp").agg(F.min("least").alias("group_least"))
    label = linked.join(least, "grp").select("cls", "group_least")
    return (
        signed.select(key, "n_shingles", "cls").join(named.select("cls", "least"), "cls", "left").join(label, "cls", "left")
        .withColumn("component_id", F.when(F.col("cls").isNull(), F.col(key)).otherwise(F.coalesce("group_least", "least")))
        .select(key, "n_shingles", "component_id", F.col(key).eqNullSafe(F.col("component_id")).alias("kept"))
    )
