"""Chain fragments: local linking of walk edges before global pointer doubling.

Edges are hash-partitioned by the spatial tile of their start vertex.  Inside
each task, an Arrow batch stage follows successor links between edges of the
same task and cuts the walks into fragments (maximal runs whose links stay in
the task).  Pointer doubling then runs over fragments, weighted by their
length, so a walk of n edges spread over k tasks needs about log2(k) rounds
instead of log2(n), over a table that is a small fraction of the edges.
Task memory is bounded by the partition size, which is set from the edge
count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage, ship_package

LABEL = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                      T.StructField("id", T.LongType())])


def _link_locally(batches):
    """Per task: (id, fid, pos) for every edge and the fragment table rows."""
    import pyarrow as pa

    ids, nxts, xs, ys = [], [], [], []
    for b in batches:
        ids.extend(b.column("id").to_pylist())
        nxts.extend(b.column("nxt").to_pylist())
        xs.extend(b.column("sx").to_pylist())
        ys.extend(b.column("sy").to_pylist())
    if not ids:
        return
    nxt = dict(zip(ids, nxts))
    label = {i: (x, y, i) for i, x, y in zip(ids, xs, ys)}
    has_pred = {n for n in nxts if n in nxt}
    heads = [i for i in ids if i not in has_pred]
    fid, pos = {}, {}
    frag_rows = []

    def walk(head):
        cur, k, best, best_k = head, 0, None, 0
        while True:
            fid[cur], pos[cur] = head, k
            if best is None or label[cur] < best:
                best, best_k = label[cur], k
            k += 1
            n = nxt[cur]
            if n not in nxt or n in fid:
                return cur, k, best, best_k, n
            cur = n

    for h in heads:
        _, length, best, best_k, after = walk(h)
        frag_rows.append((h, after, length, best, best_k))
    for i in sorted(ids):
        if i not in fid:
            _, length, best, best_k, after = walk(i)
            frag_rows.append((i, after, length, best, best_k))
    out_ids = list(fid)
    yield pa.RecordBatch.from_pydict({
        "kind": ["edge"] * len(out_ids) + ["frag"] * len(frag_rows),
        "id": out_ids + [r[0] for r in frag_rows],
        "fid": [fid[i] for i in out_ids] + [r[0] for r in frag_rows],
        "pos": [pos[i] for i in out_ids] + [0] * len(frag_rows),
        "after": [None] * len(out_ids) + [r[1] for r in frag_rows],
        "span": [None] * len(out_ids) + [r[2] for r in frag_rows],
        "mx": [None] * len(out_ids) + [r[3][0] for r in frag_rows],
        "my": [None] * len(out_ids) + [r[3][1] for r in frag_rows],
        "mid": [None] * len(out_ids) + [r[3][2] for r in frag_rows],
        "moff": [None] * len(out_ids) + [r[4] for r in frag_rows],
    })


def fragment_labels(succ: DataFrame, tile: float, partitions: int) -> DataFrame:
    """(id, m, off) for every edge: its walk's least label and distance to it.

    ``succ`` holds (id, nxt, start) with start the edge's start vertex.
    """
    spark = succ.sparkSession
    ship_package(spark)
    src = succ.select(
        "id", "nxt", F.col("start.x").alias("sx"), F.col("start.y").alias("sy"),
        F.floor(F.col("start.x") / tile).alias("tx"), F.floor(F.col("start.y") / tile).alias("ty"),
    ).repartition(partitions, "tx", "ty").drop("tx", "ty")
    schema = ("kind string, id long, fid long, pos long, after long, span long, mx double, my double, "
              "mid long, moff long")
    linked = cut_lineage(src.mapInArrow(_link_locally, schema))
    edges = linked.filter(F.col("kind") == "edge").select("id", "fid", "pos")
    frags = linked.filter(F.col("kind") == "frag")
    # The fragment that continues a fragment is the one holding its successor edge.
    nxt_frag = frags.join(edges.select(F.col("id").alias("after"), F.col("fid").alias("nfid")), "after")
    t = cut_lineage(nxt_frag.select(
        F.col("fid"), F.col("nfid").alias("nxt"), F.struct(F.col("mx").alias("x"), F.col("my").alias("y"),
                                                             F.col("mid").alias("id")).alias("m"),
        F.col("moff").alias("off"), F.col("span").cast("long").alias("span"),
    ))
    bound = t.count() or 1
    rounds = max(0, math.ceil(math.log2(bound)))
    for _ in range(rounds):
        b = t.select(F.col("fid").alias("b_fid"), F.col("nxt").alias("b_nxt"), F.col("m").alias("b_m"),
                     F.col("off").alias("b_off"), F.col("span").alias("b_span"))
        j = t.join(b, t["nxt"] == b["b_fid"])
        t = cut_lineage(j.select(
            "fid", F.col("b_nxt").alias("nxt"), F.least("m", "b_m").alias("m"),
            F.when(F.col("b_m") < F.col("m"), F.col("span") + F.col("b_off")).otherwise(F.col("off")).alias("off"),
            (F.col("span") + F.col("b_span")).alias("span"), F.col("m").alias("prev_m"),
        ))
        if t.filter(F.col("m") != F.col("prev_m")).limit(1).count() == 0:
            break
        t = t.drop("prev_m")
    lab = t.select("fid", "m", F.col("off").alias("foff"))
    return edges.join(lab, "fid").select("id", "m", (F.col("foff") - F.col("pos")).alias("raw_off"))
