"""Upload requests to log rows: local time, image names, ids and stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.captures import DEFAULT_ZONE, image_file_name, local_wall_clock
from sightline.operators.numbering import number_in_order


def local_receive_time(captures: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each request's local wall-clock receive second and local day."""
    created = local_wall_clock("received_at", zone)
    return captures.select("capture_id", "received_at", created.alias("created_at")).withColumn(
        "local_date", F.to_date("created_at")
    )


def capture_ids_with_files(files: DataFrame) -> DataFrame:
    """Distinct capture ids that sent at least one file."""
    return files.select("capture_id").distinct().withColumn("has_file", F.lit(True))


def with_image_names(captures: DataFrame, files: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Captures with local ``created_at``, ``has_file`` and the stored image name."""
    created = local_wall_clock("received_at", zone)
    df = captures.withColumn("created_at", created).join(capture_ids_with_files(files), "capture_id", "left")
    df = df.withColumn("has_file", F.coalesce(F.col("has_file"), F.lit(False)))
    return df.withColumn("image", image_file_name("location", "plate", "created_at", F.col("has_file")))


def image_name(captures: DataFrame, files: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per request: whether a file came and the name its image is stored under."""
    return with_image_names(captures, files, zone).select("capture_id", "received_at", "has_file", "image")


def log_rows(captures: DataFrame, files: DataFrame, first_id: int, zone: str = DEFAULT_ZONE) -> DataFrame:
    """New log rows for every request, numbered from ``first_id`` by receive time.

    Nothing is validated or deduplicated: repeats and redeliveries each become
    a row.  Ids are dense and follow ``received_at``.
    """
    # Exact copies share every sort column; the random last key lets the range
    # partitioner split a capture delivered very many times across tasks.  It is
    # drawn where the requests are read, before any shuffle, so a task that is
    # run again draws the same values.
    named = with_image_names(captures.withColumn("_spread", F.rand(17)), files, zone)
    numbered = number_in_order(
        named, ["received_at", "capture_id", "plate", "location", "area", "_spread"], "id", int(first_id) - 1
    )
    return numbered.select("id", "created_at", "plate", "location", "image", "area")


def attach_images(captures: DataFrame, files: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The last file of each known capture, under the capture's image name.

    The last file is the one with the highest ordinal; identical repeated file
    rows count once.  The name comes from the capture's earliest delivery.
    Files of captures that never arrived are left out.  Bytes are not decoded.
    Both sides are reduced to one row per capture id before the join, and the
    join reuses that partitioning.
    """
    last_file = files.groupBy("capture_id").agg(F.max_by("content", "ordinal").alias("content"))
    created = local_wall_clock("received_at", zone)
    named = captures.select(
        "capture_id", "received_at",
        image_file_name("location", "plate", created, F.lit(True)).alias("image"),
    )
    # Earliest delivery wins; deliveries received in the same instant are
    # ordered by name, so the choice never depends on row order.
    first = named.groupBy("capture_id").agg(F.min(F.struct("received_at", "image")).alias("c"))
    return first.join(last_file, "capture_id", "inner").select("capture_id", F.col("c.image").alias("image"), "content")


def redelivered_captures(captures: DataFrame) -> DataFrame:
    """Requests that arrived more than once, with the spread of their arrivals."""
    return (
        captures.groupBy("capture_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("received_at").alias("receive_times"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("deliveries") > 1)
    )


def orphan_capture_files(captures: DataFrame, files: DataFrame) -> DataFrame:
    """Uploaded files whose capture never arrived, summarized per capture id.

    Files are reduced per capture id first; the anti-join then sees one row
    per id on each side.
    """
    per_capture = files.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("ordinal").alias("max_ordinal"),
        F.coalesce(F.sum(F.length("content")), F.lit(0)).cast("bigint").alias("bytes"),
    )
    known = captures.select("capture_id").distinct()
    return per_capture.join(known, "capture_id", "left_anti").select(
        "capture_id", F.col("files").cast("bigint"), F.col("max_ordinal").cast("int"), "bytes"
    )


def orphan_files(captures: DataFrame, files: DataFrame) -> DataFrame:
    """The file rows themselves of captures that never arrived, for quarantine."""
    known = captures.select("capture_id").distinct()
    return files.join(known, "capture_id", "left_anti")


