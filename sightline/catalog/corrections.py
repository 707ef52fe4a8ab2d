"""Corrections of a loaded warehouse, and a summary of its loads.

Each job loads the sighting log into a fresh warehouse under the session's scratch folder,
counts it, corrects it and returns the table that readers then see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.catalog.common import CALENDAR, ZONE, inputs, new_warehouse
from sightline.catalog.reports import HISTORY_SQL
from sightline.catalog.warehouse_jobs import FACT_COLUMNS, _monthly_sql, daily_run_over, loaded_history, monthly_run_over
from sightline.operators.ingest import attach_images
from sightline.operators.ledger import LOAD, SUCCESS
from sightline.plans import corrections, loads
from sightline.plans.warehouse import Warehouse
from sightline.session import fresh_folder

SHORT_CALENDAR_END = "2026-01-15"
# One plate, as registered and as cameras also read it.
ERASED_PLATE = ("51K-000.07", "51K-00007")
SUMMARY_COLUMNS = ["first_log_id", "last_log_id", "as_of", "facts", "late_facts", "new_plates", "new_locations", "unknown_dates",
                   "unknown_plates", "unknown_locations"]


def _count(wh: Warehouse, end: str = CALENDAR[1]) -> None:
    """Both rollups over the whole calendar."""
    span = [int(day.replace("-", "")) for day in (CALENDAR[0], end)]
    daily_run_over(wh, wh.read_facts(keep_month_key=True), *span)
    monthly_run_over(wh, wh.read_facts(keep_month_key=True), *span)


def extend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Extend a calendar that ended in mid-January to the month's end; the monthly table afterwards."""
    source = inputs(spark, folder).path("raw_logs")
    wh = Warehouse.create(spark, fresh_folder(spark, "extend"), (CALENDAR[0], SHORT_CALENDAR_END), log_sources=[source], zone=ZONE)
    loads.full_history_load(wh)
    _count(wh, SHORT_CALENDAR_END)
    corrections.extend_calendar(wh, SHORT_CALENDAR_END, CALENDAR[1])
    return wh.read_monthly()


def merge_plate_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge plates that differ in dots, hyphens and white space; the monthly table afterwards."""
    wh = loaded_history(spark, folder, "merge-spellings")
    _count(wh)
    corrections.merge_plate_spellings(wh)
    return wh.read_monthly()


def erase_plate(spark: SparkSession, folder: str) -> DataFrame:
    """Erase one plate from a warehouse that holds the log and the images itself; the facts afterwards."""
    return erased_warehouse(spark, folder).read_facts().select(*FACT_COLUMNS)


def erased_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    src = inputs(spark, folder)
    wh = new_warehouse(spark, "erase-plate")
    wh.append_log_segment(src.raw_logs(), 1)
    first, last, rows = src.raw_logs().agg(F.min("id"), F.max("id"), F.count(F.lit(1))).collect()[0]
    wh.commit_log_segment(1, first, last, rows)
    wh.append_images(attach_images(src.captures(), src.capture_files(), ZONE))
    loads.full_history_load(wh)
    _count(wh)
    corrections.erase_plate(wh, ERASED_PLATE)
    return wh


def load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up through the ledger's load cut points and summarize each run, as of the day it stands for."""
    runs = inputs(spark, folder).ctrl_process().where((F.col("process_config_id") == LOAD) & (F.col("status") == SUCCESS) & F.col("end_log_id").isNotNull())
    days: dict[int, dt.date] = {}
    for cut, day in runs.orderBy("id").select("end_log_id", F.to_date("created_at")).collect():
        if cut > max(days, default=cut - 1):
            days[cut] = day
    wh = new_warehouse(spark, "run-summary", folder)
    results = loads.staged_catch_up(wh, list(days))
    last_day = dt.date.fromisoformat(CALENDAR[1])
    return loads.summarize_loads(wh, {run.process_id: days.get(run.end_log_id, last_day) for run in results}).select(*SUMMARY_COLUMNS)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the input tables.
# ---------------------------------------------------------------------------

EXTEND_CALENDAR_SQL = HISTORY_SQL + _monthly_sql("f.date_key <> -100")

_WHITE_SPACE = r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

MERGE_PLATE_SPELLINGS_SQL = HISTORY_SQL + rf"""
, sized AS (
  SELECT p.plate_key, p.plate_number, upper(regexp_replace(p.plate_number, '[.\-{_WHITE_SPACE}]', '', 'g')) AS reduced,
         (SELECT count(*) FROM facts f WHERE f.plate_key = p.plate_key) AS n
  FROM plates p
), survivors AS (
  SELECT plate_key, CASE WHEN reduced = '' THEN plate_key
    ELSE first_value(plate_key) OVER (PARTITION BY reduced ORDER BY n DESC, plate_key) END AS survivor_key
  FROM sized
)
SELECT c.calendar_year_month, c.calendar_year, c.month_of_year, coalesce(s.survivor_key, -100) AS plate_key, p.plate_number,
       f.location_key, count(*) AS counts, true AS is_active
FROM facts f JOIN cal c USING (date_key) LEFT JOIN survivors s ON s.plate_key = f.plate_key
LEFT JOIN plates p ON p.plate_key = s.survivor_key
GROUP BY ALL
"""

_ERASED = " OR ".join(f"contains(upper({{0}}), '{spelling}')" for spelling in ERASED_PLATE)

ERASE_PLATE_SQL = HISTORY_SQL + f"""
, marked AS (
  SELECT f.*, coalesce({_ERASED.format('r.plate')}, false) AS by_plate, coalesce({_ERASED.format('r.image')}, false) AS by_image
  FROM facts f JOIN raw_logs r ON r.id = f.log_id
)
SELECT log_id, captured_at, CASE WHEN image IS NOT NULL AND (by_plate OR by_image) THEN '' ELSE image END AS image, area, date_key,
       CASE WHEN by_plate THEN -100 ELSE plate_key END AS plate_key, location_key, true AS is_active
FROM marked
"""

LOAD_RUN_SUMMARY_SQL = """
WITH ends AS (
  SELECT end_log_id AS cut, CAST(created_at AS DATE) AS as_of, max(end_log_id) OVER (
           ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM ctrl_process WHERE process_config_id = 1 AND status = 'SU' AND end_log_id IS NOT NULL
), cuts AS (
  SELECT cut, as_of FROM ends WHERE before IS NULL OR cut > before
  UNION ALL SELECT 9223372036854775807, DATE '2026-01-31'
), dated AS (
  SELECT r.*, (SELECT min(cut) FROM cuts WHERE cut >= r.id) AS cut,
         coalesce(CAST(created_at AS DATE) BETWEEN DATE '2025-05-01' AND DATE '2026-01-31', false) AS known
  FROM raw_logs r
), first_plates AS (
  SELECT (SELECT min(cut) FROM cuts WHERE cut >= first_id) AS cut, count(*) AS n
  FROM (SELECT min(id) AS first_id FROM raw_logs WHERE plate IS NOT NULL GROUP BY upper(rtrim(plate, ' '))) GROUP BY 1
), first_locations AS (
  SELECT (SELECT min(cut) FROM cuts WHERE cut >= first_id) AS cut, count(*) AS n
  FROM (SELECT min(id) AS first_id FROM raw_logs WHERE location IS NOT NULL GROUP BY upper(rtrim(location, ' '))) GROUP BY 1
)
SELECT min(d.id) AS first_log_id, max(d.id) AS last_log_id, c.as_of, count(*) AS facts,
       count(*) FILTER (WHERE d.known AND CAST(d.created_at AS DATE) < c.as_of - 2) AS late_facts,
       coalesce(any_value(p.n), 0) AS new_plates, coalesce(any_value(l.n), 0) AS new_locations,
       count(*) FILTER (WHERE NOT d.known) AS unknown_dates, count(*) FILTER (WHERE d.plate IS NULL) AS unknown_plates,
       count(*) FILTER (WHERE d.location IS NULL) AS unknown_locations
FROM dated d JOIN cuts c USING (cut) LEFT JOIN first_plates p USING (cut) LEFT JOIN first_locations l USING (cut)
GROUP BY d.cut, c.as_of
"""
