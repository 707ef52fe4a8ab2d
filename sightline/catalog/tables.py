"""Jobs over the stored dimensions, the ledger and the raw log as given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.catalog.common import inputs, loaded_mark, new_warehouse
from sightline.operators import dimensions as D
from sightline.operators import ledger as L
from sightline.operators.facts import RAW_COLUMNS, extract_batch as extract
from sightline.operators.profile import raw_log_profile as profile
from sightline.plans.loads import grow_dimensions
from sightline.session import fresh_folder
from sightline.sources.schemas import RAW_LOGS
from sightline.sources.tables import read_table, write_table


def _batch_above_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row above the ledger's high-water mark."""
    return inputs(spark, folder).raw_logs().where(F.col("id") > loaded_mark(spark, folder)).select(*RAW_COLUMNS)


def lookup_plate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every sighting's plate key in the stored plate dimension, or the unknown member."""
    src = inputs(spark, folder)
    return D.lookup_key(src.raw_logs(), src.dim_plate(), D.PLATE).select("id", "plate_key")


def lookup_location_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every sighting's location key in the stored location dimension, or the unknown member."""
    src = inputs(spark, folder)
    return D.lookup_key(src.raw_logs(), src.dim_location(), D.LOCATION).select("id", "location_key")


def new_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates of the next load batch that the stored plate dimension lacks."""
    batch = _batch_above_mark(spark, folder)
    return D.new_members(batch, inputs(spark, folder).dim_plate(), D.PLATE)


def new_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations of the next load batch that the stored location dimension lacks."""
    batch = _batch_above_mark(spark, folder)
    return D.new_members(batch, inputs(spark, folder).dim_location(), D.LOCATION)


def _grown(spark: SparkSession, folder: str, spec: D.DimensionSpec) -> DataFrame:
    wh = new_warehouse(spark, f"grow-{spec.kind}", folder, seed_dimensions=True, seed_ledger=True)
    grow_dimensions(wh, _batch_above_mark(spark, folder), wh.next_run_id())
    return wh.read_dim(spec)


def grow_plate_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The plate dimension after growing it with the next load batch (written, read back)."""
    return _grown(spark, folder, D.PLATE)


def grow_location_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension after growing it with the next load batch (written, read back)."""
    return _grown(spark, folder, D.LOCATION)


def canonical_plate_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The stored plate dimension reduced to the member each match key resolves to."""
    return D.canonical_members(inputs(spark, folder).dim_plate(), D.PLATE).select(
        "match_key", "plate_key", "plate_number", "members"
    )


def dimension_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys held by more than one member of either stored dimension."""
    src = inputs(spark, folder)
    return D.dimension_duplicates(src.dim_plate(), src.dim_location())


def extract_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the next load's id range."""
    src = inputs(spark, folder)
    rng = L.next_batch_range(src.raw_logs(), src.ctrl_process()).collect()
    if not rng:
        return src.raw_logs().where(F.lit(False)).select(*RAW_COLUMNS)
    return extract(src.raw_logs(), rng[0]["start_log_id"], rng[0]["end_log_id"])


def next_batch_range(spark: SparkSession, folder: str) -> DataFrame:
    """The next load's id range from the log's high-water mark and the given ledger."""
    src = inputs(spark, folder)
    return L.next_batch_range(src.raw_logs(), src.ctrl_process())


def last_success(spark: SparkSession, folder: str) -> DataFrame:
    """The latest successful run of each job kind in the given ledger."""
    return L.last_success(inputs(spark, folder).ctrl_process())


def raw_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per local day: rows and missing or empty plates, locations and images."""
    return profile(inputs(spark, folder).raw_logs())


def table_io(spark: SparkSession, folder: str) -> DataFrame:
    """The log read by its schema, written as a warehouse table and read back."""
    target = fresh_folder(spark, "raw-logs-copy")
    write_table(inputs(spark, folder).raw_logs(), target, "errorifexists", sort_within=["id"])
    return read_table(spark, target, RAW_LOGS)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the input tables.
# ---------------------------------------------------------------------------

# E: end of the latest successful load in the given ledger.
MARK_SQL = """(SELECT arg_max(end_log_id, id) FROM ctrl_process WHERE process_config_id = 1 AND status = 'SU')"""


def _lookup_sql(dim: str, key: str, name: str, source: str) -> str:
    return f"""
WITH canon AS (
  SELECT upper(rtrim({name}, ' ')) AS mk, min({key}) AS k FROM {dim} WHERE {name} IS NOT NULL GROUP BY 1
)
SELECT r.id, coalesce(c.k, -100) AS {key}
FROM raw_logs r LEFT JOIN canon c ON upper(rtrim(r.{source}, ' ')) = c.mk
"""


LOOKUP_PLATE_KEY_SQL = _lookup_sql("dim_plate", "plate_key", "plate_number", "plate")
LOOKUP_LOCATION_KEY_SQL = _lookup_sql("dim_location", "location_key", "location_id", "location")


def _new_sql(dim: str, name: str, source: str, out: str) -> str:
    return f"""
SELECT upper(rtrim({source}, ' ')) AS match_key, arg_min({source}, id) AS {out}, min(id) AS first_log_id
FROM raw_logs
WHERE id > {MARK_SQL} AND {source} IS NOT NULL
  AND upper(rtrim({source}, ' ')) NOT IN (SELECT upper(rtrim({name}, ' ')) FROM {dim} WHERE {name} IS NOT NULL)
GROUP BY 1
"""


NEW_PLATES_SQL = _new_sql("dim_plate", "plate_number", "plate", "plate_number")
NEW_LOCATIONS_SQL = _new_sql("dim_location", "location_id", "location", "location_id")


def _grow_sql(dim: str, key: str, name: str, source: str) -> str:
    return f"""
WITH fresh AS ({_new_sql(dim, name, source, name)})
SELECT {key}, {name} FROM {dim}
UNION ALL
SELECT (SELECT coalesce(max({key}), 0) FROM {dim}) + row_number() OVER (ORDER BY match_key) AS {key}, {name}
FROM fresh
"""


GROW_PLATE_DIM_SQL = _grow_sql("dim_plate", "plate_key", "plate_number", "plate")
GROW_LOCATION_DIM_SQL = _grow_sql("dim_location", "location_key", "location_id", "location")

CANONICAL_PLATE_DIM_SQL = """
SELECT upper(rtrim(plate_number, ' ')) AS match_key, min(plate_key) AS plate_key,
       arg_min(plate_number, plate_key) AS plate_number, count(*) AS members
FROM dim_plate WHERE plate_number IS NOT NULL GROUP BY 1
"""

DIMENSION_DUPLICATES_SQL = """
SELECT 'plate' AS dimension, upper(rtrim(plate_number, ' ')) AS match_key,
       list_sort(list(plate_key)) AS member_keys, count(DISTINCT plate_number) AS spellings
FROM dim_plate WHERE plate_number IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL
SELECT 'location', upper(rtrim(location_id, ' ')), list_sort(list(location_key)), count(DISTINCT location_id)
FROM dim_location WHERE location_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

EXTRACT_BATCH_SQL = f"SELECT * FROM raw_logs WHERE id > {MARK_SQL}"

NEXT_BATCH_RANGE_SQL = f"""
SELECT coalesce({MARK_SQL} + 1, min(id)) AS start_log_id, max(id) AS end_log_id FROM raw_logs
HAVING max(id) IS NOT NULL AND ({MARK_SQL} IS NULL OR max(id) > {MARK_SQL})
"""

LAST_SUCCESS_SQL = """
SELECT * FROM ctrl_process
WHERE status = 'SU' AND id IN (SELECT max(id) FROM ctrl_process WHERE status = 'SU' GROUP BY process_config_id)
"""

RAW_LOG_PROFILE_SQL = """
SELECT CAST(created_at AS DATE) AS log_date, count(*) AS rows,
  count(*) FILTER (WHERE plate IS NULL) AS null_plate, count(*) FILTER (WHERE plate = '') AS empty_plate,
  count(*) FILTER (WHERE location IS NULL) AS null_location,
  count(*) FILTER (WHERE location = '') AS empty_location,
  count(*) FILTER (WHERE image IS NOT NULL AND image <> '') AS with_image,
  count(DISTINCT upper(rtrim(plate, ' '))) AS plates
FROM raw_logs GROUP BY 1
"""

TABLE_IO_SQL = "SELECT * FROM raw_logs"
