"""Versioned table folders with an atomically replaced pointer.

A table lives in ``<root>/<name>/``.  Every write goes to a new version
folder ``v-<stamp>-<id>``; only after Spark's commit succeeded is the
``_LATEST`` pointer replaced (write a side file, then rename it over the
pointer).  Readers follow the pointer, so a stopped job never exposes a half
written table, and a rerun simply publishes a new complete version.  Earlier
versions are left in place for the retention policy of the deployment.
All file-system calls go through Hadoop's FileSystem, so the same code works
on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shuffles_removed

POINTER = "_LATEST"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the published version of a table, or None when there is none."""
    v = _read_text(spark, f"{root.rstrip('/')}/{name}/{POINTER}")
    return f"{root.rstrip('/')}/{name}/{v}" if v else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published version of a table."""
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(path)


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, tag: str = "") -> str:
    """Write ``df`` as a new version of ``root/name`` and make it the published one."""
    spark = df.sparkSession
    base = f"{root.rstrip('/')}/{name}"
    version = f"v-{time.strftime('%Y%m%dT%H%M%S')}-{tag + '-' if tag else ''}{uuid.uuid4().hex[:12]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with shuffles_removed(spark):
        w.parquet(f"{base}/{version}")
    side = f"{base}/.{POINTER}.{uuid.uuid4().hex[:8]}"
    _write_text(spark, side, version)
    fs, target = _fs(spark, f"{base}/{POINTER}")
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(side)
    # FileContext.rename with OVERWRITE replaces the pointer in one step.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = jvm.org.apache.hadoop.fs.Options.Rename.values()
    overwrite = [o for o in opts if o.toString() == "OVERWRITE"][0]
    arr = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = overwrite
    fc.rename(src, target, arr)
    return f"{base}/{version}"


def output_root(spark: SparkSession) -> str:
    """Where the named jobs write: ``grenzwerk.output.dir``, else a folder
    beside the session's checkpoints (a shared folder on a cluster)."""
    from ..session import ensure_checkpoint_dir

    configured = spark.conf.get("grenzwerk.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/grenzwerk-output"
