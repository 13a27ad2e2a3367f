"""Session helpers shared by the jobs: checkpointing and lineage cuts."""

from __future__ import annotations

import contextlib
import threading
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` is used when the context has
    none yet.  Jobs that cut lineage need a folder every executor can reach,
    so a session without one is an error rather than a silent local fallback.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


#: Folders written by :func:`cut_lineage`, by the tables that read them.
_CUTS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()

#: Per thread, the tables stored since each open :func:`cuts_removed` began.
_OPEN = threading.local()

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def shuffles_removed(spark: SparkSession):
    """Queries run inside leave no shuffle files; their results must be stored, not read again from the plan."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used between rounds of iterative jobs (pointer jumping, label
    propagation) so plans stay small and a lost executor recomputes one round,
    not the whole history.  One write job per cut: unlike an RDD checkpoint
    of an unpersisted plan, the rows are computed only once.
    """
    spark = df.sparkSession
    folder = ensure_checkpoint_dir(spark).rstrip("/") + f"/grenzwerk-rounds/{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.mode("errorifexists").parquet(folder)
    stored = spark.read.parquet(folder)
    _CUTS[stored] = folder
    for tables in getattr(_OPEN, "tables", []):
        tables.append(stored)
    return stored


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that :func:`cut_lineage` returned and that nothing reads any more."""
    for table in tables:
        folder = _CUTS.pop(table, None)
        if folder is None:
            continue
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


@contextlib.contextmanager
def cuts_removed():
    """Remove at the end what :func:`cut_lineage` stored inside; for jobs whose results are published by then."""
    _OPEN.tables = [*getattr(_OPEN, "tables", []), stored := []]
    try:
        yield
    finally:
        _OPEN.tables = [tables for tables in _OPEN.tables if tables is not stored]
        discard(*stored)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Stages that run Python on executors (Arrow UDFs, ``mapInArrow``) unpickle
    functions by module name; the package is zipped on the Spark driver and
    handed to ``addPyFile``, which distributes it to every executor.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="grenzwerk-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.join("grenzwerk", os.path.relpath(full, pkg)))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)
