"""Mixing sources to target weights by repeating and thinning their documents.

Words are summed per source, the total is dealt out by weight, and the rate
of a source is its target over its size.  Every document is taken floor(rate)
times, and once more with a probability equal to the fraction, decided by a
hash of its key, so that reruns agree.  Only the table of sources, one row
each, is ever brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null.

    Between words that one space parts, there is one space fewer than there
    are words; only texts with wider gaps are split.
    """
    plain = text.cast("string")
    for c in "\t\n\x0b\f\r":
        plain = F.replace(plain, F.lit(c), F.lit(" "))
    plain = F.btrim(plain)
    spaces = F.octet_length(plain) - F.octet_length(F.replace(plain, F.lit(" "), F.lit("")))
    counted = F.when(F.contains(plain, F.lit("  ")), F.size(F.split(plain, " +"))).otherwise(spaces + 1)
    return F.when(F.coalesce(plain, F.lit("")) == "", 0).otherwise(counted).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight).

    Targets are ``share`` times all sizes, dealt out by weight.  A target stops
    at ``most`` times its source's size, and the excess goes to the others by
    weight.  Taken in the order in which they fill up, the level (words per unit
    of weight) that is left for a source and those after it rises as long as
    sources fill up, and falls after that, so the highest one is what the others get.
    """
    fill = F.col("source_size") * most / F.col("weight")
    before = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sizes.withColumn("fill", fill).withColumn("level", level)
        .withColumn("level", F.max("level").over(whole))
        .withColumn("target", F.least(F.col("source_size") * most, F.col("level") * F.col("weight")))
        .drop("fill", "level")
    )


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Adds ``weight``: the given weights in turn, by source name in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))


def mixing_plan(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    text: str = "text", key: str = "doc_id", source: str = "source", seed: int = 17, name: str = "mix",
) -> DataFrame:
    """``docs`` with ``name``, a struct of size, source_size, target and copies, for every row.

    ``copies`` is how often the mix takes the row.  Null texts have size 0; null
    sources are one source; a source without words has rate 0.  Rows with equal
    keys and texts share one draw.
    """
    size = word_count(F.col(text))
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    plan = source_targets(cyclic_weights(sizes, weights), share, most)
    # Stored, so that Spark knows its size and need not shuffle documents for a short table.
    totals = cut_lineage(plan.select(F.struct("source", "source_size", "target").alias("mixture: source")))
    rate = F.coalesce(F.try_divide(F.col("`mixture: source`.target"), F.col("`mixture: source`.source_size")), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    joined = docs.join(totals, docs[source].eqNullSafe(F.col("`mixture: source`.source")))
    return joined.withColumn(
        name,
        F.struct(size.alias("size"), F.col("`mixture: source`.source_size"), F.col("`mixture: source`.target"), copies.cast("long").alias("copies")),
    ).drop("mixture: source")


def mix_sources(docs: DataFrame, **plan) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mixing_plan`` takes it."""
    taken = mixing_plan(docs, **plan, name="mixture: plan")
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("`mixture: plan`.copies").cast("int"))).alias("mixture: copy")).drop("mixture: copy")
