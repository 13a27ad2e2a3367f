"""Connected components of a large graph with the alternating large-star /
small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014).

Every step is a grouped aggregate plus a join, so a node with many neighbours
is pre-aggregated rather than collected; each iteration is checkpointed.  The
result labels each node with the least node id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = sym.groupBy("u").agg(F.min("v").alias("mv"))
    j = sym.join(mins, "u").withColumn("m", F.least("u", "mv"))
    return j.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    norm = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(F.col("u") != F.col("v")).distinct()
    mins = norm.groupBy("u").agg(F.min("v").alias("m"))
    j = norm.join(mins, "u")
    spokes = j.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = mins.select("u", F.col("m").alias("v"))
    return spokes.unionByName(centre).distinct()


def _is_done(e: DataFrame) -> bool:
    """Whether the edges (u, v) form stars: each u has one v, and no v is also a u."""
    ends = e.select(F.col("u").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        e.select(F.col("v").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    return ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into")).filter("out > 1 or out * into > 0").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 64) -> DataFrame:
    """(id, label) for every node; ``edges`` has columns (src, dst) of node ids.

    Iterates until every component is a star around its least node.
    """
    e = cut_lineage(
        edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    for _ in range(max_iterations):
        if _is_done(e):
            break
        e = cut_lineage(_small_star(_large_star(e)))
    else:
        raise RuntimeError("connected components did not converge")
    sym = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lab = sym.groupBy("u").agg(F.min("v").alias("mv")).select(F.col("u").alias("id"), F.least("u", "mv").alias("label"))
    return nodes.select("id").distinct().join(lab, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
