"""Ingest upload requests as a stream: one log segment per micro-batch.

Each micro-batch is appended by the batch ingest job as one segment whose
commit row names the stream and micro-batch; a replayed micro-batch finds its
committed segment and is skipped, so every request is appended exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.plans.ingest import ingest_captures
from sightline.plans.warehouse import Warehouse
from sightline.sources.schemas import CAPTURES


def capture_batch_handler(wh: Warehouse, files: DataFrame, stream_name: str):
    """The ``foreachBatch`` function that appends one micro-batch of requests."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = wh.read_log_segments().where(
            (F.col("stream") == stream_name) & (F.col("batch_id") == int(batch_id))
        ).limit(1).count()
        if done:
            return
        first, last, rows = batch.agg(F.min("capture_id"), F.max("capture_id"), F.count(F.lit(1))).collect()[0]
        if rows == 0:
            return
        # The range of ids reaches the scan, which skips the files of other micro-batches.
        own = files.where(F.col("capture_id").between(first, last))
        ingest_captures(wh, batch, own, stream=stream_name, batch_id=int(batch_id))

    return handle


def start_capture_stream(spark: SparkSession, wh: Warehouse, source: str, files: DataFrame, checkpoint: str,
                         stream_name: str = "captures", files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start appending upload requests arriving as files under ``source``."""
    stream = spark.readStream.schema(CAPTURES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = (
        stream.writeStream.foreachBatch(capture_batch_handler(wh, files, stream_name))
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest-{stream_name}-{abs(hash(checkpoint)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
