"""Reports on how vehicles move and return, and on locations that fell silent, over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.catalog.common import history
from sightline.catalog.reports import HISTORY_SQL
from sightline.operators import movements as M


def location_flows_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination table: moves of known plates between locations per month."""
    h = history(spark, folder)
    return M.location_flows_monthly(h.facts, h.dim_date)


def plate_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Plates first seen in a month that come back in each later month."""
    h = history(spark, folder)
    return M.plate_retention_monthly(h.facts, h.dim_date)


def silent_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Periods without a sighting at a location, ongoing ones included."""
    h = history(spark, folder)
    return M.silent_locations(h.facts, h.dim_date, h.dim_location)


# Expected-result SQL (DuckDB dialect) over the input tables.

LOCATION_FLOWS_MONTHLY_SQL = HISTORY_SQL + """
, moves AS (
  SELECT c.calendar_year_month, f.plate_key, f.location_key AS to_location_key,
         lag(f.location_key) OVER (PARTITION BY f.plate_key ORDER BY f.captured_at, f.log_id, f.location_key) AS from_location_key
  FROM facts f JOIN cal c USING (date_key) WHERE f.plate_key <> -100 AND f.location_key <> -100
)
SELECT calendar_year_month, from_location_key, to_location_key, count(*) AS moves, count(DISTINCT plate_key) AS plates
FROM moves WHERE from_location_key <> to_location_key GROUP BY ALL
"""

PLATE_RETENTION_MONTHLY_SQL = HISTORY_SQL + """
, seen AS (
  SELECT DISTINCT f.plate_key, c.calendar_year_month FROM facts f JOIN cal c USING (date_key) WHERE f.plate_key <> -100
), firsts AS (
  SELECT plate_key, min(calendar_year_month) AS first_month FROM seen GROUP BY 1
)
SELECT first_month, calendar_year_month, count(*) AS plates FROM seen JOIN firsts USING (plate_key) GROUP BY ALL
"""

SILENT_LOCATIONS_SQL = HISTORY_SQL + """
, active AS (
  SELECT DISTINCT f.location_key, c.full_date FROM facts f JOIN cal c USING (date_key) WHERE f.location_key <> -100
), silent AS (
  SELECT s.location_key, c.full_date,
         c.full_date - CAST(row_number() OVER (PARTITION BY s.location_key ORDER BY c.full_date) AS INTEGER) AS run
  FROM (SELECT location_key, min(full_date) AS since FROM active GROUP BY 1) s
  JOIN cal c ON c.full_date BETWEEN s.since AND (SELECT max(full_date) FROM active)
  WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.location_key = s.location_key AND a.full_date = c.full_date)
)
SELECT location_key, l.location_id, min(full_date) AS silent_from, max(full_date) AS silent_to, CAST(count(*) AS INTEGER) AS days
FROM silent JOIN locations l USING (location_key) GROUP BY location_key, l.location_id, run
"""
