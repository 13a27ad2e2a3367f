"""Previous row per key in a global order, without one task per key.

``Window.partitionBy(key)`` puts all rows of a key into one task, so a key
holding a third of the rows becomes the bottleneck.  Here the rows are
range-partitioned by (key, order) instead; Spark samples the keys, so a hot
key spreads over several partitions.  Each sorted partition finds the
previous row of its own rows in an Arrow batch stage; only the first row of
a partition may need the last row of the partition before it, which comes
from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage


def with_previous(df: DataFrame, key: str, order: Sequence[str], value: str, partitions: int | None = None,
                  prev_name: str = "previous", first_name: str = "is_first") -> DataFrame:
    """Add ``prev_name`` (``value`` of the previous row of the same key, by
    ``order``) and ``first_name`` (true for the first row of each key)."""
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    order = list(order)
    vtype = df.schema[value].dataType
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField("_pid", T.IntegerType()), T.StructField("_pos", T.LongType()),
        T.StructField(prev_name, vtype), T.StructField("_has_prev", T.BooleanType()),
    ])
    cols = df.columns

    def local(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        pos = 0
        last_key, last_val, seen = None, None, False
        for b in batches:
            keys = b.column(key).to_pylist()
            vals = b.column(value).to_pylist()
            prevs, has, pids, poss = [], [], [], []
            for k, v in zip(keys, vals):
                if seen and k == last_key:
                    prevs.append(last_val)
                    has.append(True)
                else:
                    prevs.append(None)
                    has.append(False)
                last_key, last_val, seen = k, v, True
                pids.append(pid)
                poss.append(pos)
                pos += 1
            arrays = [b.column(c) for c in cols] + [
                pa.array(pids, pa.int32()), pa.array(poss, pa.int64()),
                pa.array(prevs, type=b.schema.field(value).type), pa.array(has, pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=cols + ["_pid", "_pos", prev_name, "_has_prev"])

    ranged = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    local_rows = cut_lineage(ranged.mapInArrow(local, schema))
    # Last row of every non-empty partition, and the partition before each one.
    ends = local_rows.groupBy("_pid").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), "_pos").alias("last")
    )
    w = Window.orderBy("_pid")
    carry = ends.select("_pid", F.lag("last").over(w).alias("before"))
    fixed = local_rows.join(F.broadcast(carry), "_pid", "left")
    from_before = (F.col("_pos") == 0) & F.col("before").isNotNull() & (F.col("before.k") == F.col(key))
    prev = F.when(F.col("_has_prev"), F.col(prev_name)).when(from_before, F.col("before.v"))
    first = ~(F.col("_has_prev") | from_before)
    return fixed.select(*cols, prev.alias(prev_name), first.alias(first_name))
