"""Ingest jobs: upload requests appended to the log, files stored as images or quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.ingest import attach_images, log_rows, orphan_files
from sightline.plans.warehouse import Warehouse


def log_high_water(wh: Warehouse) -> int:
    """The largest id in the log, 0 when it is empty."""
    value = wh.log_id_bounds().agg(F.max("id")).collect()[0][0]
    return int(value or 0)


def ingest_captures(wh: Warehouse, captures: DataFrame, files: DataFrame, stream: str | None = None,
                    batch_id: int | None = None) -> DataFrame:
    """Append every request of ``captures`` to the log as one committed segment.

    Ids continue above the log's largest id in receive-time order.  The last
    file of each capture is stored under its image name, unless an earlier
    delivery (or an earlier attempt at this one) stored it already.  Returns
    the appended rows.
    """
    segment = wh.next_segment()
    rows = log_rows(captures, files, log_high_water(wh) + 1, wh.zone)
    wh.append_log_segment(rows, segment)
    appended = wh.read_log_segment(segment)
    unstored = captures.join(wh.read_images().select("capture_id"), "capture_id", "left_anti")
    wh.append_images(attach_images(unstored, files, wh.zone), segment)
    stats = appended.agg(F.min("id"), F.max("id"), F.count(F.lit(1))).collect()[0]
    wh.commit_log_segment(segment, stats[0], stats[1], stats[2], stream, batch_id)
    return appended


def quarantine_orphans(wh: Warehouse, captures: DataFrame, files: DataFrame) -> None:
    """Set aside the files whose request is not among ``captures``: all that ever arrived.

    A single micro-batch can't tell, so this runs as a job of its own, once the
    requests that belong to ``files`` are in.  Running it again adds only new files.
    """
    stored = wh.read_quarantine().select(F.col("capture_id").alias("_id"), F.col("ordinal").alias("_ordinal"))
    known = F.col("capture_id").eqNullSafe(F.col("_id")) & F.col("ordinal").eqNullSafe(F.col("_ordinal"))
    wh.append_quarantine(orphan_files(captures, files).join(stored, known, "left_anti"))


__all__ = ["ingest_captures", "log_high_water", "quarantine_orphans"]
