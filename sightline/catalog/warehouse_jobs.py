"""Stateful warehouse jobs run against a fresh warehouse over the given tables.

Each job lays down a new warehouse under the session's scratch folder, runs
the library's load and rollup jobs in the order the scenario names, and returns
the resulting table as read back from disk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.catalog.common import CALENDAR, ZONE, history, inputs, loaded_mark, new_warehouse
from sightline.catalog.reports import HISTORY_SQL
from sightline.catalog.tables import MARK_SQL
from sightline.operators.joins import checked_broadcast
from sightline.operators.dimensions import LOCATION, PLATE
from sightline.operators.facts import active_facts as select_active
from sightline.operators.ledger import DAILY, LOAD, MONTHLY, needs_refresh as decide_refresh
from sightline.operators.rollups import date_range_bounds, stale_days, trailing_days_window, two_month_window
from sightline.plans import loads, refresh
from sightline.plans.ingest import ingest_captures, quarantine_orphans
from sightline.plans.warehouse import Warehouse
from sightline.session import fresh_folder

FACT_COLUMNS = ["log_id", "captured_at", "image", "area", "date_key", "plate_key", "location_key", "process_id",
                "is_active"]
AS_OF = "2026-01-15"
CYCLE_AS_OF = "2026-01-31"
BACKFILL_RANGE = ("2025-12-30", "2026-01-02")
MONTHLY_BACKFILL_AS_OF = "2025-07-10"


def log_bounds(wh: Warehouse) -> tuple[int, int]:
    row = wh.log_id_bounds().agg(F.min("id"), F.max("id")).collect()[0]
    return int(row[0]), int(row[1])


def history_keyed_warehouse(spark: SparkSession, folder: str, name: str, seed_ledger: bool = False) -> Warehouse:
    """An empty-fact warehouse whose dimensions hold the full history's keys.

    Later loads then resolve every row to the key a single full load gives.
    """
    h = history(spark, folder)
    src = inputs(spark, folder)
    return Warehouse.create(
        spark, fresh_folder(spark, name), CALENDAR, dim_plate=h.dim_plate, dim_location=h.dim_location,
        ledger=src.ctrl_process() if seed_ledger else None, log_sources=[src.path("raw_logs")], zone=ZONE,
    )


def loaded_history(spark: SparkSession, folder: str, name: str, seed_ledger: bool = False) -> Warehouse:
    """A warehouse with the whole log loaded in one run."""
    wh = new_warehouse(spark, name, folder, seed_ledger=seed_ledger)
    loads.full_history_load(wh)
    return wh


def full_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole log into an empty warehouse; the fact table afterwards."""
    return loaded_history(spark, folder, "full-history").read_facts().select(*FACT_COLUMNS)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every row above the ledger's mark into the stored dimensions; that run's facts."""
    wh = new_warehouse(spark, "incremental", folder, seed_dimensions=True, seed_ledger=True)
    result = loads.incremental_load(wh)
    facts = wh.read_facts()
    if result.process_id is not None:
        facts = facts.where(F.col("process_id") == result.process_id)
    return facts.select(*FACT_COLUMNS)


def load_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of the next batch written as run 22, not promoted yet."""
    wh = new_warehouse(spark, "load-facts", folder, seed_dimensions=True, seed_ledger=True)
    _, hi = log_bounds(wh)
    loads.load_range(wh, loaded_mark(spark, folder) + 1, hi, process_id=22, promote=False)
    return wh.read_facts().where(F.col("process_id") == 22).select(*FACT_COLUMNS)


def promote_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows up to the mark as promoted run 101, the rest as run 102; then promote 102."""
    wh = new_warehouse(spark, "promote", folder)
    lo, hi = log_bounds(wh)
    mark = loaded_mark(spark, folder)
    loads.load_range(wh, lo, mark, process_id=101)
    loads.load_range(wh, mark + 1, hi, process_id=102, promote=False)
    loads.promote_load(wh, 102)
    return wh.read_facts().select("log_id", "process_id", "is_active")


def staged_catch_up_load(spark: SparkSession, folder: str) -> DataFrame:
    """Catch an empty warehouse up through the ledger's historic load cut points."""
    runs = inputs(spark, folder).ctrl_process()
    cuts = [r[0] for r in runs.where((F.col("process_config_id") == LOAD) & (F.col("status") == "SU"))
            .orderBy("id").select("end_log_id").collect() if r[0] is not None]
    wh = new_warehouse(spark, "catch-up", folder)
    loads.staged_catch_up(wh, cuts)
    return wh.read_facts().where(F.col("is_active")).select("log_id", "date_key", "plate_key", "location_key")


def active_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted facts of November and December, with rows above the mark left unpromoted."""
    wh = new_warehouse(spark, "active", folder)
    lo, hi = log_bounds(wh)
    mark = loaded_mark(spark, folder)
    loads.load_range(wh, lo, mark)
    loads.load_range(wh, mark + 1, hi, promote=False)
    return select_active(wh.read_facts(keep_month_key=True), 20251101, 20251231).select("log_id", "date_key")


def daily_run_over(wh: Warehouse, facts: DataFrame, lo_key: int, hi_key: int) -> None:
    b = facts.where(F.col("is_active") & F.col("date_key").between(lo_key, hi_key)).agg(
        F.min("log_id"), F.max("log_id")).collect()[0]
    refresh.run_rollup(wh, DAILY, (b[0], b[1], lo_key, hi_key), facts=facts)


def monthly_run_over(wh: Warehouse, facts: DataFrame, lo_key: int, hi_key: int) -> None:
    b = facts.where(F.col("is_active") & F.col("date_key").between(lo_key, hi_key)).agg(
        F.min("log_id"), F.max("log_id")).collect()[0]
    refresh.run_rollup(wh, MONTHLY, (b[0], b[1], lo_key, hi_key), facts=facts)


def replace_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows of Nov-Dec as of the mark, then the second half of December replaced."""
    wh = loaded_history(spark, folder, "replace-daily")
    facts = wh.read_facts(keep_month_key=True)
    mark = loaded_mark(spark, folder)
    daily_run_over(wh, facts.where(F.col("log_id") <= mark), 20251101, 20251231)
    daily_run_over(wh, facts, 20251215, 20251231)
    return wh.read_daily()


def replace_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows of Oct-Dec as of the mark, then December and January recounted."""
    wh = loaded_history(spark, folder, "replace-monthly")
    facts = wh.read_facts(keep_month_key=True)
    mark = loaded_mark(spark, folder)
    monthly_run_over(wh, facts.where(F.col("log_id") <= mark), 20251001, 20251231)
    monthly_run_over(wh, facts, 20251201, 20260131)
    return wh.read_monthly()


def needs_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the daily and monthly rollups must run for mid-January, against the given ledger."""
    h = history(spark, folder)
    runs = inputs(spark, folder).ctrl_process()
    daily = decide_refresh(date_range_bounds(h.facts, h.dim_date, *trailing_days_window(AS_OF)), runs, DAILY)
    monthly = decide_refresh(date_range_bounds(h.facts, h.dim_date, *two_month_window(AS_OF)), runs, MONTHLY)
    return daily.unionByName(monthly)


def refresh_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job for mid-January over the full history; the daily table afterwards."""
    wh = loaded_history(spark, folder, "refresh-daily", seed_ledger=True)
    refresh.refresh_daily(wh, AS_OF)
    return wh.read_daily()


def refresh_daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job over an explicit range across the year end."""
    wh = loaded_history(spark, folder, "refresh-daily-backfill", seed_ledger=True)
    refresh.refresh_daily(wh, AS_OF, start=BACKFILL_RANGE[0], end=BACKFILL_RANGE[1])
    return wh.read_daily()


def refresh_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly job for mid-January over the full history; the monthly table afterwards."""
    wh = loaded_history(spark, folder, "refresh-monthly", seed_ledger=True)
    refresh.refresh_monthly(wh, AS_OF)
    return wh.read_monthly()


def refresh_monthly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly job as of an earlier day: June and July recomputed."""
    wh = loaded_history(spark, folder, "refresh-monthly-backfill", seed_ledger=True)
    refresh.refresh_monthly(wh, MONTHLY_BACKFILL_AS_OF)
    return wh.read_monthly()


def monthly_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly refreshes as of the 15th of every month, oldest first; the table afterwards."""
    wh = loaded_history(spark, folder, "monthly-backfill")
    first, last = dt.date.fromisoformat(CALENDAR[0]), dt.date.fromisoformat(CALENDAR[1])
    month = first.replace(day=15)
    while month <= last:
        refresh.refresh_monthly(wh, month)
        month = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=15)
    return wh.read_monthly()


def idempotent_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job twice with nothing new; the ledger rows the runs appended."""
    wh = loaded_history(spark, folder, "rerun", seed_ledger=True)
    before = wh.read_ledger().agg(F.max("id")).collect()[0][0]
    first_table = None
    for attempt in range(2):
        refresh.refresh_daily(wh, AS_OF)
        if attempt == 0:
            first_table = wh.read_daily().count()
    if wh.read_daily().count() != first_table:
        raise RuntimeError("the second daily run changed the daily table")
    return wh.read_ledger().where((F.col("id") > before) & (F.col("process_config_id") == DAILY)).select(
        "process_config_id", "status", "start_log_id", "end_log_id", "start_date_key", "end_date_key"
    )


def late_row_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Two loads and two daily runs showing when late rows reach the daily table."""
    wh = history_keyed_warehouse(spark, folder, "late-rows")
    lo, _ = log_bounds(wh)
    loads.load_range(wh, lo, loaded_mark(spark, folder))
    refresh.refresh_daily(wh, "2025-11-30", start="2025-11-01", end="2025-11-30")
    loads.incremental_load(wh)
    refresh.refresh_daily(wh, "2025-11-30")
    return wh.read_daily().where(F.col("date_key").between(20251101, 20251130))


def stale_daily_days(spark: SparkSession, folder: str) -> DataFrame:
    """After the late-row cycle: the days whose daily counts lag the facts.

    These are the days a daily backfill should cover: days with late rows
    outside the last daily window, and days no daily run has counted yet.
    """
    wh = history_keyed_warehouse(spark, folder, "stale-days")
    lo, _ = log_bounds(wh)
    loads.load_range(wh, lo, loaded_mark(spark, folder))
    refresh.refresh_daily(wh, "2025-11-30", start="2025-11-01", end="2025-11-30")
    loads.incremental_load(wh)
    refresh.refresh_daily(wh, "2025-11-30")
    return stale_days(wh.read_facts(keep_month_key=True), wh.read_daily())


def warehouse_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest uploads, load new rows, refresh daily and monthly; monthly counts by spelling."""
    src = inputs(spark, folder)
    wh = new_warehouse(spark, "cycle", folder, seed_dimensions=True, seed_ledger=True)
    ingest_captures(wh, src.captures(), src.capture_files())
    quarantine_orphans(wh, src.captures(), src.capture_files())
    loads.incremental_load(wh)
    refresh.refresh_daily(wh, CYCLE_AS_OF)
    refresh.refresh_monthly(wh, CYCLE_AS_OF)
    return monthly_by_spelling(wh)


def monthly_by_spelling(wh: Warehouse) -> DataFrame:
    """The monthly table with members named by their stored spellings."""
    monthly = wh.read_monthly()
    plates = wh.read_dim(PLATE).select("plate_key", F.col("plate_number").alias("_plate"))
    locations = checked_broadcast(wh.read_dim(LOCATION).select("location_key", "location_id"))
    named = monthly.join(plates, "plate_key", "left").join(locations, "location_key", "left")
    return named.groupBy("calendar_year_month", F.col("_plate").alias("plate_number"), "location_id").agg(
        F.sum("counts").cast("bigint").alias("counts")
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the input tables.  Open run stamps
# (process ids of new runs, change times) are left out.
# ---------------------------------------------------------------------------

_CAL = """cal AS (
  SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
         strftime(d, '%Y-%m') AS calendar_year_month
  FROM range(DATE '2025-05-01', DATE '2026-02-01', INTERVAL 1 DAY) t(d)
)"""


def _grown_keys_sql(batch: str) -> str:
    """CTEs: stored dimensions grown with ``batch``'s unseen members, and their canonical keys."""
    parts = []
    for kind, dim, key, name, source in (("p", "dim_plate", "plate_key", "plate_number", "plate"),
                                         ("l", "dim_location", "location_key", "location_id", "location")):
        parts.append(f"""new_{kind} AS (
  SELECT upper(rtrim({source}, ' ')) AS mk, arg_min({source}, id) AS n FROM {batch}
  WHERE {source} IS NOT NULL
    AND upper(rtrim({source}, ' ')) NOT IN (SELECT upper(rtrim({name}, ' ')) FROM {dim} WHERE {name} IS NOT NULL)
  GROUP BY 1
), grown_{kind} AS (
  SELECT {key} AS k, {name} AS n FROM {dim}
  UNION ALL
  SELECT (SELECT coalesce(max({key}), 0) FROM {dim}) + row_number() OVER (ORDER BY mk), n FROM new_{kind}
), canon_{kind} AS (
  SELECT upper(rtrim(n, ' ')) AS mk, min(k) AS k FROM grown_{kind} WHERE n IS NOT NULL GROUP BY 1
)""")
    return ",\n".join(parts)


def _batch_facts_sql(batch: str, active: str) -> str:
    return f"""
SELECT b.id AS log_id, b.created_at AS captured_at, b.image, b.area, coalesce(c.date_key, -100) AS date_key,
       coalesce(p.k, -100) AS plate_key, coalesce(l.k, -100) AS location_key{active}
FROM {batch} b
LEFT JOIN cal c ON CAST(b.created_at AS DATE) = c.full_date
LEFT JOIN canon_p p ON upper(rtrim(b.plate, ' ')) = p.mk
LEFT JOIN canon_l l ON upper(rtrim(b.location, ' ')) = l.mk
"""


_BATCH = f"batch AS (SELECT * FROM raw_logs WHERE id > {MARK_SQL})"

FULL_HISTORY_LOAD_SQL = HISTORY_SQL + """
SELECT log_id, captured_at, image, area, date_key, plate_key, location_key, true AS is_active FROM facts
"""

INCREMENTAL_LOAD_SQL = f"WITH {_BATCH},\n{_CAL},\n{_grown_keys_sql('batch')}" + _batch_facts_sql(
    "batch", ", true AS is_active")

LOAD_FACTS_SQL = f"WITH {_BATCH},\n{_CAL},\n{_grown_keys_sql('batch')}" + _batch_facts_sql(
    "batch", ", CAST(22 AS BIGINT) AS process_id, false AS is_active")

PROMOTE_BATCH_SQL = f"""
SELECT id AS log_id, CAST(CASE WHEN id <= {MARK_SQL} THEN 101 ELSE 102 END AS BIGINT) AS process_id,
       true AS is_active
FROM raw_logs
"""

STAGED_CATCH_UP_LOAD_SQL = f"""
WITH cuts AS (SELECT end_log_id AS c FROM ctrl_process WHERE process_config_id = 1 AND status = 'SU'),
{_CAL},
pk AS (SELECT upper(rtrim(plate, ' ')) AS mk, min(id) AS first_id FROM raw_logs WHERE plate IS NOT NULL GROUP BY 1),
lk AS (SELECT upper(rtrim(location, ' ')) AS mk, min(id) AS first_id FROM raw_logs
       WHERE location IS NOT NULL GROUP BY 1),
plates AS (SELECT mk, row_number() OVER (ORDER BY (SELECT count(*) FROM cuts WHERE c < first_id), mk) AS k FROM pk),
locations AS (SELECT mk, row_number() OVER (ORDER BY (SELECT count(*) FROM cuts WHERE c < first_id), mk) AS k
              FROM lk)
SELECT r.id AS log_id, coalesce(c.date_key, -100) AS date_key, coalesce(p.k, -100) AS plate_key,
       coalesce(l.k, -100) AS location_key
FROM raw_logs r
LEFT JOIN cal c ON CAST(r.created_at AS DATE) = c.full_date
LEFT JOIN plates p ON upper(rtrim(r.plate, ' ')) = p.mk
LEFT JOIN locations l ON upper(rtrim(r.location, ' ')) = l.mk
"""

ACTIVE_FACTS_SQL = HISTORY_SQL + f"""
SELECT log_id, date_key FROM facts WHERE log_id <= {MARK_SQL} AND date_key BETWEEN 20251101 AND 20251231
"""


def _daily_sql(where: str) -> str:
    return f"""
SELECT f.date_key, c.full_date, f.plate_key, p.plate_number, f.location_key, count(*) AS counts, true AS is_active
FROM facts f JOIN cal c USING (date_key) LEFT JOIN plates p USING (plate_key)
WHERE {where}
GROUP BY f.date_key, c.full_date, f.plate_key, p.plate_number, f.location_key
"""


def _monthly_sql(where: str) -> str:
    return f"""
SELECT c.calendar_year_month, c.calendar_year, c.month_of_year, f.plate_key, p.plate_number, f.location_key,
       count(*) AS counts, true AS is_active
FROM facts f JOIN cal c USING (date_key) LEFT JOIN plates p USING (plate_key)
WHERE {where}
GROUP BY c.calendar_year_month, c.calendar_year, c.month_of_year, f.plate_key, p.plate_number, f.location_key
"""


REPLACE_DAILY_SQL = HISTORY_SQL + _daily_sql(
    f"f.date_key BETWEEN 20251101 AND 20251214 AND f.log_id <= {MARK_SQL}"
) + " UNION ALL " + _daily_sql("f.date_key BETWEEN 20251215 AND 20251231")

REPLACE_MONTHLY_SQL = HISTORY_SQL + _monthly_sql(
    f"f.date_key BETWEEN 20251001 AND 20251130 AND f.log_id <= {MARK_SQL}"
) + " UNION ALL " + _monthly_sql("f.date_key BETWEEN 20251201 AND 20260131")

REFRESH_DAILY_SQL = HISTORY_SQL + _daily_sql("f.date_key BETWEEN 20260113 AND 20260115")
REFRESH_DAILY_BACKFILL_SQL = HISTORY_SQL + _daily_sql("f.date_key BETWEEN 20251230 AND 20260102")
REFRESH_MONTHLY_SQL = HISTORY_SQL + _monthly_sql("f.date_key BETWEEN 20251201 AND 20260131")
REFRESH_MONTHLY_BACKFILL_SQL = HISTORY_SQL + _monthly_sql("f.date_key BETWEEN 20250601 AND 20250731")
MONTHLY_HISTORY_BACKFILL_SQL = HISTORY_SQL + _monthly_sql("f.date_key <> -100")
LATE_ROW_CYCLE_SQL = HISTORY_SQL + _daily_sql(
    f"f.date_key BETWEEN 20251101 AND 20251127 AND f.log_id <= {MARK_SQL}"
) + " UNION ALL " + _daily_sql("f.date_key BETWEEN 20251128 AND 20251130")


def _bounds_cte(name: str, lo: str, hi: str) -> str:
    return f"""{name} AS (
  SELECT min(log_id) AS start_log_id, max(log_id) AS end_log_id, min(date_key) AS start_date_key,
         max(date_key) AS end_date_key
  FROM facts f JOIN cal c USING (date_key) WHERE c.full_date BETWEEN DATE '{lo}' AND DATE '{hi}'
)"""


_LAST_SQL = """last AS (
  SELECT * FROM ctrl_process
  WHERE status = 'SU' AND id IN (SELECT max(id) FROM ctrl_process WHERE status = 'SU' GROUP BY process_config_id)
)"""


def _decision_sql(cfg: int, bounds: str) -> str:
    return f"""
SELECT {cfg} AS process_config_id, b.start_log_id, b.end_log_id, b.start_date_key, b.end_date_key,
  NOT (b.start_log_id IS NULL AND b.end_log_id IS NULL AND b.start_date_key IS NULL AND b.end_date_key IS NULL)
  AND NOT coalesce(l.id IS NOT NULL
        AND b.start_log_id IS NOT DISTINCT FROM l.start_log_id AND b.end_log_id IS NOT DISTINCT FROM l.end_log_id
        AND b.start_date_key IS NOT DISTINCT FROM l.start_date_key
        AND b.end_date_key IS NOT DISTINCT FROM l.end_date_key, false) AS refresh
FROM {bounds} b LEFT JOIN last l ON l.process_config_id = {cfg}
"""


NEEDS_REFRESH_SQL = HISTORY_SQL + ", " + _bounds_cte("daily_b", "2026-01-13", "2026-01-15") + ", " + _bounds_cte(
    "monthly_b", "2025-12-01", "2026-01-31") + ", " + _LAST_SQL + _decision_sql(2, "daily_b") + " UNION ALL " + \
    _decision_sql(3, "monthly_b")

IDEMPOTENT_RERUN_SQL = HISTORY_SQL + ", " + _bounds_cte("b", "2026-01-13", "2026-01-15") + """
SELECT 2 AS process_config_id, 'SU' AS status, start_log_id, end_log_id, start_date_key, end_date_key FROM b
"""

_LOCAL = "(date_trunc('second', timezone('UTC', received_at)) + INTERVAL 7 HOUR)"

WAREHOUSE_CYCLE_SQL = f"""
WITH cap AS (
  SELECT (SELECT max(id) FROM raw_logs) + row_number() OVER (
           ORDER BY received_at NULLS FIRST, capture_id NULLS FIRST, plate NULLS FIRST, location NULLS FIRST,
                    area NULLS FIRST) AS id,
         {_LOCAL} AS created_at, plate, location, '' AS image, area
  FROM captures
), batch AS (
  SELECT id, created_at, plate, location, image, area FROM raw_logs WHERE id > {MARK_SQL}
  UNION ALL SELECT * FROM cap
),
{_CAL},
{_grown_keys_sql('batch')},
facts AS ({_batch_facts_sql('batch', '')})
SELECT c.calendar_year_month, gp.n AS plate_number, gl.n AS location_id, count(*) AS counts
FROM facts f JOIN cal c USING (date_key)
LEFT JOIN grown_p gp ON gp.k = f.plate_key LEFT JOIN grown_l gl ON gl.k = f.location_key
WHERE c.calendar_year_month IN ('2025-12', '2026-01')
GROUP BY 1, 2, 3
"""

STALE_DAILY_DAYS_SQL = HISTORY_SQL + f"""
, counted AS (
  SELECT date_key, count(*) AS n FROM facts
  WHERE (date_key BETWEEN 20251101 AND 20251127 AND log_id <= {MARK_SQL}) OR date_key BETWEEN 20251128 AND 20251130
  GROUP BY 1
), present AS (SELECT date_key, count(*) AS n FROM facts WHERE date_key <> -100 GROUP BY 1)
SELECT p.date_key, p.n AS facts, coalesce(c.n, 0) AS counted
FROM present p LEFT JOIN counted c USING (date_key) WHERE p.n <> coalesce(c.n, 0)
"""
