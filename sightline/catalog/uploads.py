"""Jobs over upload requests and their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.catalog.common import ZONE, inputs, new_warehouse
from sightline.operators import ingest as I
from sightline.plans.ingest import ingest_captures as ingest, quarantine_orphans


def local_receive_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload request's local wall-clock receive second and local day."""
    return I.local_receive_time(inputs(spark, folder).captures(), ZONE)


def image_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's stored image name, or '' when no file came."""
    src = inputs(spark, folder)
    return I.image_name(src.captures(), src.capture_files(), ZONE)


def redelivered_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Requests delivered more than once and the spread of their arrivals."""
    return I.redelivered_captures(inputs(spark, folder).captures())


def orphan_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per unknown capture id: its files, highest ordinal and bytes; files quarantined."""
    src = inputs(spark, folder)
    wh = new_warehouse(spark, "quarantine", folder)
    quarantine_orphans(wh, src.captures(), src.capture_files())
    return I.orphan_capture_files(src.captures(), wh.read_quarantine())


def attach_images(spark: SparkSession, folder: str) -> DataFrame:
    """The image table: last file of each known capture under its name (written, read back)."""
    src = inputs(spark, folder)
    wh = new_warehouse(spark, "images", folder)
    wh.append_images(I.attach_images(src.captures(), src.capture_files(), ZONE))
    return wh.read_images()


def ingest_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload request appended to the log; returns the appended rows."""
    src = inputs(spark, folder)
    wh = new_warehouse(spark, "ingest", folder)
    appended = ingest(wh, src.captures(), src.capture_files())
    quarantine_orphans(wh, src.captures(), src.capture_files())
    return appended


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the input tables.  The local zone is
# UTC+7 without daylight saving, so the wall clock is the UTC time plus 7 hours.
# ---------------------------------------------------------------------------

_LOCAL = "(date_trunc('second', timezone('UTC', received_at)) + INTERVAL 7 HOUR)"

LOCAL_RECEIVE_TIME_SQL = f"""
SELECT capture_id, received_at, {_LOCAL} AS created_at, CAST({_LOCAL} AS DATE) AS local_date FROM captures
"""

IMAGE_NAME_SQL = f"""
SELECT c.capture_id, c.received_at, f.capture_id IS NOT NULL AS has_file,
  CASE WHEN f.capture_id IS NOT NULL THEN coalesce(c.location, '') || '-' || coalesce(c.plate, '') || '-'
       || strftime({_LOCAL}, '%Y%m%d%H%M%S') || '.jpg' ELSE '' END AS image
FROM captures c LEFT JOIN (SELECT DISTINCT capture_id FROM capture_files) f USING (capture_id)
"""

REDELIVERED_CAPTURES_SQL = """
SELECT capture_id, count(*) AS deliveries, count(DISTINCT received_at) AS receive_times,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM captures GROUP BY 1 HAVING count(*) > 1
"""

ORPHAN_CAPTURE_FILES_SQL = """
SELECT capture_id, count(*) AS files, max(ordinal) AS max_ordinal,
       coalesce(sum(octet_length(content)), 0) AS bytes
FROM capture_files WHERE capture_id NOT IN (SELECT capture_id FROM captures) GROUP BY 1
"""

ATTACH_IMAGES_SQL = f"""
WITH first AS (SELECT capture_id, min({{'t': received_at, 'image': coalesce(location, '') || '-' || coalesce(plate, '')
                 || '-' || strftime({_LOCAL}, '%Y%m%d%H%M%S') || '.jpg'}}).image AS image
               FROM captures GROUP BY 1),
last AS (SELECT capture_id, arg_max_null(content, ordinal) AS content FROM capture_files GROUP BY 1)
SELECT capture_id, image, content FROM first JOIN last USING (capture_id)
"""

INGEST_CAPTURES_SQL = f"""
SELECT {_LOCAL} AS created_at, plate, location,
  CASE WHEN capture_id IN (SELECT capture_id FROM capture_files) THEN coalesce(location, '') || '-'
       || coalesce(plate, '') || '-' || strftime({_LOCAL}, '%Y%m%d%H%M%S') || '.jpg' ELSE '' END AS image,
  area
FROM captures
"""
