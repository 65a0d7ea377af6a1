"""Continuous loading of exported envelopes with Structured Streaming.

Envelope files landing in a folder are read as a stream with the declared
schema. Each micro-batch quarantines rejects, appends new ids to the raw and
staging layers, parses newly staged emails and records how many view rows it
added per package type. Every write of a batch is tagged with the stream and
the batch id, and a tag already published is never written again, so a batch replayed after
a crash (Spark re-runs the last uncommitted batch from its checkpoint) changes
nothing twice.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift import schemas
from mailsift.operators.messages import accepted, message_scan, normalize_raw
from mailsift.operators.view import counts_by_type
from mailsift.plans.runs import load_new, parse_staged, quarantine
from mailsift.sources import files
from mailsift.sources.tables import STORE_SCHEMAS, LayerStore

TYPE_COUNTS = T.StructType(
    [
        T.StructField("package_type", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)
STORE_SCHEMAS.setdefault("type_counts", TYPE_COUNTS)


def envelope_stream(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Envelope files arriving in ``folder`` as a stream (declared schema).

    ``file_glob`` restricts the stream to matching file names when the
    folder also holds other tables.
    """
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(folder) if fmt == "json" else reader.parquet(folder)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Identity of the stream that keeps its progress in ``checkpoint``; a fresh checkpoint has a new one."""
    return json.loads(files.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


def _process_batch(store: LayerStore, batch: DataFrame, batch_id: int, stream: str) -> None:
    tag = f"batch-{stream}-{batch_id:012d}"
    now = dt.datetime.now(dt.timezone.utc)
    scanned = message_scan(batch)
    quarantine(store, scanned, now, tag=f"{tag}-rejects")
    # Only the rows of this batch are staged and parsed; the nightly run sees to what other runs left open.
    loaded = load_new(store, scanned, now, tag=tag)
    staged = store.append("stg_emails", normalize_raw(loaded), tag=f"{tag}-stg")
    result = parse_staged(store, staged, staged, now, tag=f"{tag}-pkg")
    added = (
        result.parsed.filter(F.col("parse_error").isNull())
        .groupBy("package_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    store.append("type_counts", added, tag=f"{tag}-counts")
    store.merge_appends()


def start_ingest_stream(
    store: LayerStore,
    envelopes: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "5 minutes",
):
    """Start the loading stream; returns the StreamingQuery.

    ``available_now`` processes everything present and stops (a scheduled
    catch-up run); otherwise the stream polls every ``interval``.
    """
    writer = envelopes.writeStream.foreachBatch(lambda df, bid: _process_batch(store, df, bid, _stream_id(store.spark, checkpoint))).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def seed_type_counts(store: LayerStore) -> None:
    """Record the view's counts at stream start as the first delta."""
    if store.version("type_counts") is None:
        initial = counts_by_type(store.read("stg_package_emails"), store.read("stg_emails"))
        store.append("type_counts", initial, tag="initial")


def current_type_counts(store: LayerStore) -> DataFrame:
    """Counts of view rows per package type: the initial counts plus every
    micro-batch's additions."""
    deltas = store.read("type_counts")
    return deltas.groupBy("package_type").agg(F.sum("cnt").cast("long").alias("cnt"))


def start_dedup_stream(
    envelopes: DataFrame, output: str, checkpoint: str, delay: str = "2 days", available_now: bool = True
):
    """Drop redelivered ids within an event-time watermark and write the first
    copy of each id to ``output`` (Parquet, exactly once via the checkpoint).

    State is bounded by the watermark: an id is remembered until event time
    passes it by ``delay``; a copy arriving later than that counts as new.
    """
    scanned = accepted(message_scan(envelopes)).select(F.col("id").alias("message_id"), "received_at")
    # Spark starts the watermark at the epoch and drops events at or before
    # it as late, even in the first batch. Envelopes without internalDate are
    # stamped at the epoch, so the watermark runs on a copy of the time
    # clamped to just after it; the written received_at is unchanged.
    timed = scanned.withColumn("_event_at", F.greatest(F.col("received_at"), F.timestamp_millis(F.lit(1))))
    deduped = (
        timed.withWatermark("_event_at", delay)
        .dropDuplicatesWithinWatermark(["message_id"])
        .select("message_id", "received_at")
    )
    writer = deduped.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()
