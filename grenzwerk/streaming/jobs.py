"""Streaming jobs that keep the published tables current as inputs arrive.

* :func:`latest_links_stream` keeps one row per portal address: a streaming
  aggregate holds the newest snapshot per url in the state store, and each
  micro-batch upserts the changed addresses into a versioned table.  The
  upsert is idempotent per batch id, so a restart that replays a batch
  neither loses nor repeats anything.
* :func:`enriched_boundaries_stream` joins arriving features to the static
  registers (stream-static left joins) and appends to a Parquet file sink,
  whose commit log makes the append exactly-once.
* :func:`district_postal_bridge_stream` deduplicates district-postal pairs
  across batches in the state store and appends each new pair once.

Every batch opens and stores all parts of the state, however few rows arrive.
So a stream has no more of them than tasks run at once; see :func:`_start`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..functions.codes import district_of
from ..functions.links import workbook_link
from ..operators.relational import left_join_null_safe
from ..plans.boundaries import ENRICHED_COLUMNS, enrich, layer_features
from ..plans.registers import district_register, locality_postal_codes
from ..session import cut_lineage
from ..sinks import tables as S

LINK_COLUMNS = ["url", "page_id", "fetched_at", "link"]

PARTITIONS = "spark.sql.shuffle.partitions"
#: Parts of a new stream's state, at least if the session's setting allows as many.
STATE_PARTS = 16


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose shuffles and state have one part for each task that can run at once.

    The stream takes the setting over when it starts, and keeps it in its checkpoint.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(before), max(STATE_PARTS, spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, before)


def latest_links_stream(pages: DataFrame, root: str, name: str, checkpoint: str, *, available_now: bool = True,
                        trigger_seconds: int = 60) -> StreamingQuery:
    """Start the stream that upserts, per url, the link of its newest snapshot.

    ``pages`` is a streaming DataFrame of portal pages.  A late snapshot never
    replaces a newer one: both the state and the merge into the table keep the
    greatest (fetched_at, page_id) per url, so a batch that runs again, or a new
    checkpoint beside an existing table, changes nothing that is newer.
    """
    links = pages.select("url", "page_id", "fetched_at", workbook_link(F.col("html")).alias("link"))
    newest = links.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "link")).alias("best")).select(
        "url", F.col("best.page_id").alias("page_id"), F.col("best.fetched_at").alias("fetched_at"),
        F.col("best.link").alias("link"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Stored first, so that the stateful step behind it runs once.
        batch = cut_lineage(batch.select(*LINK_COLUMNS))
        current_path = S.latest_version(spark, root, name)
        rows = batch if current_path is None else spark.read.parquet(current_path).select(*LINK_COLUMNS).unionByName(batch)
        newest_row = F.max(F.struct("fetched_at", "page_id", "link")).alias("best")
        merged = rows.groupBy("url").agg(newest_row).select("url", "best.page_id", "best.fetched_at", "best.link")
        S.publish(merged, root, name, tag=f"b{batch_id}")

    w = newest.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return _start(pages.sparkSession, w)


def enriched_boundaries_stream(boundaries: DataFrame, municipalities: DataFrame, sheet: DataFrame, path: str,
                               checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends enriched rows for arriving boundary features.

    The registers are joined by sorting: broadcast, they would pass through the driver whole in every batch.
    """
    enriched = enrich(layer_features(boundaries), municipalities.hint("merge"), sheet.hint("merge")).select(*ENRICHED_COLUMNS)
    w = enriched.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint)
    return _start(boundaries.sparkSession, w.trigger(availableNow=True) if available_now else w)


def district_postal_bridge_stream(localities: DataFrame, districts: DataFrame, path: str, checkpoint: str, *,
                                  available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends each new district-postal pair once."""
    pairs = (
        locality_postal_codes(localities)
        .select(district_of(F.col("gemeindekennziffer")).alias("political_district_code"), "postal_code")
        .dropDuplicates(["political_district_code", "postal_code"])
    )
    bridge = left_join_null_safe(pairs, district_register(districts), ["political_district_code"]).select(
        "state", "political_district_code", "political_district", "postal_code"
    )
    w = bridge.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint)
    return _start(localities.sparkSession, w.trigger(availableNow=True) if available_now else w)
