"""ZIP archives as rows: one row per member, decoded in the task holding the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import ship_package

MAX_MEMBER_BYTES = 512 * 1024 * 1024


def zip_members(spark: SparkSession, paths: Sequence[str], suffixes: Sequence[str] = (),
                max_member_bytes: int = MAX_MEMBER_BYTES) -> DataFrame:
    """(archive, member, size, content) for every member of every archive.

    ``suffixes`` keeps only members whose name ends with one of them (case
    blind), before any member is decompressed.  Members larger than
    ``max_member_bytes`` uncompressed are an error rather than a silent
    memory blow-up.  Nothing is written to disk.
    """
    ship_package(spark)
    ends = tuple(s.lower() for s in suffixes)
    schema = T.StructType([
        T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()), T.StructField("content", T.BinaryType()),
    ])
    files = spark.read.format("binaryFile").load(list(paths)).select("path", "content")

    def expand(batches):
        import io
        import zipfile

        import pyarrow as pa

        for batch in batches:
            out = {"archive": [], "member": [], "size": [], "content": []}
            for path, data in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                z = zipfile.ZipFile(io.BytesIO(data))
                for info in z.infolist():
                    if info.is_dir() or (ends and not info.filename.lower().endswith(ends)):
                        continue
                    if info.file_size > max_member_bytes:
                        raise ValueError(f"{path}: member {info.filename} exceeds {max_member_bytes} bytes")
                    out["archive"].append(path)
                    out["member"].append(info.filename)
                    out["size"].append(info.file_size)
                    out["content"].append(z.read(info))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("archive", pa.string()), ("member", pa.string()), ("size", pa.int64()), ("content", pa.binary())]))

    return files.mapInArrow(expand, schema)
