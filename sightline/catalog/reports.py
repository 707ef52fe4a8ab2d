"""Reports over the full history: counts, bounds, calendar columns and audits.

Every report here reads the whole sighting log, keys it exactly as a single
load into an empty warehouse would (see ``plans.history``) and computes over
all of its facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.catalog.common import CALENDAR, REPORT_RUN_ID, history, inputs, report_time
from sightline.functions.calendar import CALENDAR_COLUMNS
from sightline.operators import analytics as A
from sightline.operators import facts as FA
from sightline.operators import rollups as R
from sightline.operators.dates import date_dimension, with_calendar_attributes, with_fiscal_attributes
from sightline.operators.dimensions import lookup_date_key as lookup_date

# Date-key windows and as-of days of the standard reports.
DAILY_RANGE = (20251201, 20260131)
MONTHLY_RANGE = (20251101, 20260131)
BOUNDS_RANGE = ("2025-12-24", "2026-01-02")
TRAILING_AS_OF = "2026-01-01"
TWO_MONTH_AS_OF = "2026-01-15"
FULL_RANGE = (20250501, 20260131)
FISCAL_REPORT_OFFSET = -6


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Active sightings per day, plate and location, December to January."""
    h = history(spark, folder)
    return R.daily_counts(h.facts, h.dim_date, h.dim_plate, *DAILY_RANGE, REPORT_RUN_ID, report_time())


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Active sightings per calendar month, plate and location, November to January."""
    h = history(spark, folder)
    return R.monthly_counts(h.facts, h.dim_date, h.dim_plate, *MONTHLY_RANGE, REPORT_RUN_ID, report_time())


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 calendar columns of every sighting's local date, in or out of the calendar."""
    raw = inputs(spark, folder).raw_logs()
    return with_calendar_attributes(raw.select("id", "created_at"), "created_at").select("id", *CALENDAR_COLUMNS)


def fiscal_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 fiscal columns of every sighting for a fiscal offset of -6 months."""
    raw = inputs(spark, folder).raw_logs()
    out = with_fiscal_attributes(raw.select("id", "created_at"), "created_at", FISCAL_REPORT_OFFSET)
    return out.drop("created_at")


def lookup_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each sighting's calendar key, or the unknown member outside the calendar."""
    raw = inputs(spark, folder).raw_logs()
    dim_date = date_dimension(spark, *CALENDAR)
    return lookup_date(raw.select("id", "created_at"), dim_date, "created_at").select("id", "date_key")


def date_range_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Log-id and date-key bounds of active facts from Christmas Eve to 2 January."""
    h = history(spark, folder)
    return R.date_range_bounds(h.facts, h.dim_date, *BOUNDS_RANGE)


def trailing_days_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds of the default daily window ending on New Year's Day."""
    h = history(spark, folder)
    return R.trailing_days_bounds(h.facts, h.dim_date, TRAILING_AS_OF)


def two_month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds of the monthly window for mid-January: December and January."""
    h = history(spark, folder)
    return R.two_month_bounds(h.facts, h.dim_date, TWO_MONTH_AS_OF)


def touched_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months a mid-January monthly run produces, which it replaces."""
    h = history(spark, folder)
    lo, hi = R.two_month_window(TWO_MONTH_AS_OF)
    fresh = R.monthly_counts(h.facts, h.dim_date, h.dim_plate, R.day_key(lo), R.day_key(hi), REPORT_RUN_ID,
                             report_time())
    return R.touched_months(fresh, REPORT_RUN_ID)


def enrich_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact with its calendar day, month and stored plate spelling."""
    h = history(spark, folder)
    return FA.enrich_facts(h.facts, h.dim_date, h.dim_plate).select(
        "log_id", "date_key", "full_date", "calendar_year_month", "plate_key", "plate_number", "location_key"
    )


def unknown_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Facts on the unknown date, plate and location member."""
    return FA.unknown_key_report(history(spark, folder).facts)


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Audit: one active fact per log row and no fact without its log row."""
    return FA.fact_reconciliation(inputs(spark, folder).raw_logs(), history(spark, folder).facts)


def weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings per ISO week, plate and location; year-end weeks stay whole."""
    h = history(spark, folder)
    return A.weekly_counts(h.facts, h.dim_date)


def fiscal_quarter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings and distinct known plates per fiscal quarter (offset six months) and location."""
    h = history(spark, folder)
    return A.fiscal_quarter_counts(h.facts, h.dim_date, 6)


def weekday_weekend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sightings per location split into weekday and weekend traffic."""
    h = history(spark, folder)
    return A.weekday_weekend_counts(h.facts, h.dim_date)


def location_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and day: sightings, distinct known plates, unreadable or missing plates."""
    return A.location_daily_totals(history(spark, folder).facts)


def distinct_plates_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct known plates per location and day."""
    return A.distinct_plates_daily(history(spark, folder).facts)


def approx_distinct_plates_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct known plates per location and day (within 5%, exact below 100)."""
    return A.approx_distinct_plates_daily(history(spark, folder).facts)


def approx_distinct_plates_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct known plates per location and month, merged from day sketches."""
    h = history(spark, folder)
    return A.approx_distinct_plates_monthly(h.facts, h.dim_date)


def top_plates_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most seen known plates per location and month, ranked."""
    h = history(spark, folder)
    return A.top_plates_monthly(h.facts, h.dim_date, h.dim_plate)


def approx_top_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter plates per month from one pass of a frequent-items sketch."""
    h = history(spark, folder)
    return A.approx_top_plates(h.facts, h.dim_date)


def approx_daily_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: approximate median, 90th and 99th percentile of a plate's daily sightings."""
    h = history(spark, folder)
    daily = R.daily_counts(h.facts, h.dim_date, h.dim_plate, *FULL_RANGE, REPORT_RUN_ID, report_time())
    return A.approx_daily_count_quantiles(daily)


def rollup_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts summed per month against monthly counts, over the whole calendar."""
    h = history(spark, folder)
    now = report_time()
    daily = R.daily_counts(h.facts, h.dim_date, h.dim_plate, *FULL_RANGE, REPORT_RUN_ID, now)
    monthly = R.monthly_counts(h.facts, h.dim_date, h.dim_plate, *FULL_RANGE, REPORT_RUN_ID, now)
    return R.rollup_reconciliation(daily, monthly)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the input tables, stating what each exact
# report returns; tests compare the reports with it.  Open run stamps are left
# out.  HISTORY_SQL keys the whole log as one load into an empty warehouse.
# ---------------------------------------------------------------------------

HISTORY_SQL = """
WITH plates AS (
  SELECT mk, row_number() OVER (ORDER BY mk) AS plate_key, spelling AS plate_number
  FROM (SELECT upper(rtrim(plate, ' ')) AS mk, arg_min(plate, id) AS spelling
        FROM raw_logs WHERE plate IS NOT NULL GROUP BY 1)
), locations AS (
  SELECT mk, row_number() OVER (ORDER BY mk) AS location_key, spelling AS location_id
  FROM (SELECT upper(rtrim(location, ' ')) AS mk, arg_min(location, id) AS spelling
        FROM raw_logs WHERE location IS NOT NULL GROUP BY 1)
), cal AS (
  SELECT CAST(d AS DATE) AS full_date,
         CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
         strftime(d, '%Y-%m') AS calendar_year_month,
         CAST(year(d) AS SMALLINT) AS calendar_year,
         CAST(month(d) AS TINYINT) AS month_of_year,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekday_weekend
  FROM range(DATE '2025-05-01', DATE '2026-02-01', INTERVAL 1 DAY) t(d)
), facts AS (
  SELECT r.id AS log_id, r.created_at AS captured_at, r.image, r.area,
         coalesce(c.date_key, -100) AS date_key,
         coalesce(p.plate_key, -100) AS plate_key,
         coalesce(l.location_key, -100) AS location_key
  FROM raw_logs r
  LEFT JOIN cal c ON CAST(r.created_at AS DATE) = c.full_date
  LEFT JOIN plates p ON upper(rtrim(r.plate, ' ')) = p.mk
  LEFT JOIN locations l ON upper(rtrim(r.location, ' ')) = l.mk
)
"""

DAILY_COUNTS_SQL = HISTORY_SQL + """
SELECT f.date_key, c.full_date, f.plate_key, p.plate_number, f.location_key, count(*) AS counts
FROM facts f JOIN cal c USING (date_key) LEFT JOIN plates p USING (plate_key)
WHERE f.date_key BETWEEN 20251201 AND 20260131
GROUP BY ALL
"""

MONTHLY_COUNTS_SQL = HISTORY_SQL + """
SELECT c.calendar_year_month, c.calendar_year, c.month_of_year, f.plate_key, p.plate_number, f.location_key,
       count(*) AS counts
FROM facts f JOIN cal c USING (date_key) LEFT JOIN plates p USING (plate_key)
WHERE f.date_key BETWEEN 20251101 AND 20260131
GROUP BY ALL
"""

CALENDAR_ATTRIBUTES_SQL = """
WITH d AS (SELECT id, CAST(created_at AS DATE) AS d FROM raw_logs)
SELECT id,
  CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
  strftime(d, '%Y/%m/%d') AS date_name, strftime(d, '%m/%d/%Y') AS date_name_us,
  strftime(d, '%d/%m/%Y') AS date_name_eu,
  CAST(dayofweek(d) + 1 AS TINYINT) AS day_of_week, dayname(d) AS day_name_of_week,
  CAST(day(d) AS TINYINT) AS day_of_month, CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
  CASE WHEN d IS NULL THEN NULL WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekday_weekend,
  CAST(weekofyear(d) AS TINYINT) AS week_of_year, monthname(d) AS month_name,
  CAST(month(d) AS TINYINT) AS month_of_year,
  CASE WHEN d IS NULL THEN NULL WHEN d = last_day(d) THEN 'Y' ELSE 'N' END AS is_last_day_of_month,
  CAST(quarter(d) AS TINYINT) AS calendar_quarter, CAST(year(d) AS SMALLINT) AS calendar_year,
  strftime(d, '%Y-%m') AS calendar_year_month,
  CAST(year(d) AS VARCHAR) || 'Q' || CAST(quarter(d) AS VARCHAR) AS calendar_year_qtr
FROM d
"""

FISCAL_ATTRIBUTES_SQL = """
WITH d AS (SELECT id, CAST(CAST(created_at AS DATE) + INTERVAL (-6) MONTH AS DATE) AS f FROM raw_logs)
SELECT id, CAST(month(f) AS TINYINT) AS fiscal_month_of_year, CAST(quarter(f) AS TINYINT) AS fiscal_quarter,
  CAST(year(f) AS INTEGER) AS fiscal_year, strftime(f, '%Y-%m') AS fiscal_year_month,
  CAST(year(f) AS VARCHAR) || 'Q' || CAST(quarter(f) AS VARCHAR) AS fiscal_year_qtr
FROM d
"""

LOOKUP_DATE_KEY_SQL = HISTORY_SQL + "SELECT log_id AS id, date_key FROM facts"


def _bounds_sql(lo: str, hi: str) -> str:
    return HISTORY_SQL + f"""
SELECT min(log_id) AS start_log_id, max(log_id) AS end_log_id,
       min(date_key) AS start_date_key, max(date_key) AS end_date_key
FROM facts f JOIN cal c USING (date_key)
WHERE c.full_date BETWEEN DATE '{lo}' AND DATE '{hi}'
"""


DATE_RANGE_BOUNDS_SQL = _bounds_sql("2025-12-24", "2026-01-02")
TRAILING_DAYS_BOUNDS_SQL = _bounds_sql("2025-12-30", "2026-01-01")
TWO_MONTH_BOUNDS_SQL = _bounds_sql("2025-12-01", "2026-01-31")

TOUCHED_MONTHS_SQL = HISTORY_SQL + """
SELECT DISTINCT c.calendar_year_month FROM facts f JOIN cal c USING (date_key)
WHERE f.date_key BETWEEN 20251201 AND 20260131
"""

ENRICH_FACTS_SQL = HISTORY_SQL + """
SELECT f.log_id, f.date_key, c.full_date, c.calendar_year_month, f.plate_key, p.plate_number, f.location_key
FROM facts f LEFT JOIN cal c USING (date_key) LEFT JOIN plates p USING (plate_key)
"""

UNKNOWN_KEY_REPORT_SQL = HISTORY_SQL + """
SELECT 'date' AS kind, count(*) FILTER (WHERE date_key = -100) AS facts FROM facts
UNION ALL SELECT 'plate', count(*) FILTER (WHERE plate_key = -100) FROM facts
UNION ALL SELECT 'location', count(*) FILTER (WHERE location_key = -100) FROM facts
"""

FACT_RECONCILIATION_SQL = HISTORY_SQL + """
SELECT (SELECT count(*) FROM raw_logs) AS raw_rows, (SELECT count(*) FROM facts) AS facts,
  (SELECT count(*) FROM raw_logs r WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.log_id = r.id)) AS missing,
  (SELECT count(*) FROM facts f WHERE NOT EXISTS (SELECT 1 FROM raw_logs r WHERE f.log_id = r.id)) AS orphans,
  (SELECT count(*) FROM (SELECT log_id FROM facts GROUP BY 1 HAVING count(*) > 1)) AS doubled
"""

WEEKLY_COUNTS_SQL = HISTORY_SQL + """
SELECT CAST(isoyear(c.full_date) AS INTEGER) AS iso_year, CAST(weekofyear(c.full_date) AS TINYINT) AS iso_week,
       f.plate_key, f.location_key, count(*) AS counts
FROM facts f JOIN cal c USING (date_key) GROUP BY ALL
"""

FISCAL_QUARTER_COUNTS_SQL = HISTORY_SQL + """
SELECT CAST(year(c.full_date + INTERVAL 6 MONTH) AS VARCHAR) || 'Q'
       || CAST(quarter(c.full_date + INTERVAL 6 MONTH) AS VARCHAR) AS fiscal_year_qtr,
       f.location_key, count(*) AS counts,
       count(DISTINCT f.plate_key) FILTER (WHERE f.plate_key <> -100) AS plates
FROM facts f JOIN cal c USING (date_key) GROUP BY ALL
"""

WEEKDAY_WEEKEND_COUNTS_SQL = HISTORY_SQL + """
SELECT c.calendar_year_month, c.weekday_weekend, f.location_key, count(*) AS counts
FROM facts f JOIN cal c USING (date_key) GROUP BY ALL
"""

LOCATION_DAILY_TOTALS_SQL = HISTORY_SQL + """
SELECT f.date_key, f.location_key, count(*) AS counts,
       count(DISTINCT f.plate_key) FILTER (WHERE f.plate_key <> -100) AS plates,
       count(*) FILTER (WHERE f.plate_key = -100) AS unknown_plate
FROM facts f WHERE f.date_key <> -100 GROUP BY ALL
"""

DISTINCT_PLATES_DAILY_SQL = HISTORY_SQL + """
SELECT date_key, location_key, count(DISTINCT plate_key) AS plates
FROM facts WHERE date_key <> -100 AND plate_key <> -100 GROUP BY ALL
"""

TOP_PLATES_MONTHLY_SQL = HISTORY_SQL + """
, counted AS (
  SELECT c.calendar_year_month, f.location_key, f.plate_key, count(*) AS counts
  FROM facts f JOIN cal c USING (date_key) WHERE f.plate_key <> -100
  GROUP BY c.calendar_year_month, f.location_key, f.plate_key
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY calendar_year_month, location_key
                                    ORDER BY counts DESC, plate_key) AS INTEGER) AS rank
  FROM counted
)
SELECT r.calendar_year_month, r.location_key, r.rank, r.plate_key, p.plate_number, r.counts
FROM ranked r LEFT JOIN plates p USING (plate_key) WHERE r.rank <= 10
"""

ROLLUP_RECONCILIATION_SQL = HISTORY_SQL + """
, per_key AS (
  SELECT c.calendar_year_month, f.plate_key, f.location_key, count(*) AS n
  FROM facts f JOIN cal c USING (date_key) GROUP BY ALL
)
SELECT calendar_year_month, sum(n) AS daily_total, sum(n) AS monthly_total, CAST(0 AS BIGINT) AS mismatched_keys,
       true AS agree
FROM per_key GROUP BY 1
"""
