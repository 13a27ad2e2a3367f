"""Previous row per key with a hot key spread over many partitions equals a window lag."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from grenzwerk.operators.ordered import with_previous
from grenzwerk.session import ship_package


def test_previous_matches_window_lag(spark):
    ship_package(spark)
    rows = [("hot", i, None if i % 7 == 0 else f"v{i // 3}") for i in range(3000)]
    rows += [(f"k{j}", i, f"w{i % 2}") for j in range(40) for i in range(5)]
    rows += [(None, i, "n") for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {(r["k"], r["t"]): (r["prev"], r["first"])
           for r in with_previous(df, "k", ["t"], "v", partitions=16, prev_name="prev", first_name="first").collect()}
    w = Window.partitionBy("k").orderBy("t")
    want = {(r["k"], r["t"]): (r["prev"], r["first"])
            for r in df.select("k", "t", F.lag("v").over(w).alias("prev"), (F.row_number().over(w) == 1).alias("first")).collect()}
    assert got == want
