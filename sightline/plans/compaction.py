"""Write a warehouse anew with its live rows only.

Jobs never delete another run's files, so facts of failed loads and replaced
rollup rows stay in the folder, hidden by the ledger.  A compacted copy holds
none of them, for readers that open the Parquet folders directly and for shorter
file listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.ledger import FAILURE, LOAD
from sightline.plans.warehouse import LOG_SEGMENTS, ROLLUPS, STORED_FACTS, STORED_LEDGER, STREAM_CLAIMS, Warehouse
from sightline.sources import schemas as S
from sightline.sources.tables import read_table, write_table

# Tables without hidden rows, copied as they are.
WHOLE_TABLES = {
    "dim_date": S.DIM_DATE, "ctrl_process": STORED_LEDGER, "log_segments": LOG_SEGMENTS, "stream_claims": STREAM_CLAIMS,
    "quarantine_files": S.CAPTURE_FILES,
}


def compact_warehouse(wh: Warehouse, root: str) -> Warehouse:
    """Copy ``wh`` into the unused folder ``root``, without rows that no reader sees.

    Left out are the facts of failed loads, rollup rows of failed runs or of
    periods that a later run replaced, partitions that a correction wrote anew,
    and log segments that were never committed.
    Facts of a load that waits for its promotion stay.  The old folder is left as it
    is: readers move to the copy, and its owner removes it when they have.
    """
    copy = Warehouse(wh.spark, root, wh.log_sources, wh.zone)
    for table, schema in WHOLE_TABLES.items():
        write_table(read_table(wh.spark, wh.path(table), schema, missing_ok=True), copy.path(table), mode="errorifexists")

    segments = wh.read_log_segments().select("segment").distinct()
    log = wh.read_stored("raw_logs").join(F.broadcast(segments), "segment", "left_semi")
    copy.append_rows("raw_logs", log.repartitionByRange("segment", "id"), sort_within=["id"])
    for table in ("dim_plate", "dim_location", "merged_plates", "images"):
        copy.append_rows(table, wh.read_stored(table))

    # Ranges keep a run's month in few files, and still split a large one over tasks.
    live = wh.run_ids(LOAD).where(F.col("status") != FAILURE).select("process_id")
    facts = wh.read_stored_facts().join(F.broadcast(live), "process_id", "left_semi")
    copy.append_facts(facts.repartitionByRange("process_id", "month_key", "date_key", "log_id"))

    for config_id, (table, period_table, _, period_schema, period) in ROLLUPS.items():
        rows = wh.read_rollup(config_id).repartitionByRange("process_id", period, "plate_key")
        write_table(rows, copy.path(table), partition_by=["process_id"], sort_within=[period])
        owners = wh.period_owners(config_id).select(*[f.name for f in period_schema.fields])
        write_table(owners, copy.path(period_table), partition_by=["process_id"])
    return copy


def stored_rows(wh: Warehouse) -> DataFrame:
    """Every row that the fact and rollup folders hold, whatever the ledger says about its run.

    ``period`` is the day or month as text; ``log_id`` is NULL for rollup rows.
    """
    tables = [("fct_logs", STORED_FACTS, "date_key", F.col("log_id"), F.lit(1))]
    tables += [(table, schema, period, F.lit(None), F.col("counts")) for table, _, schema, _, period in ROLLUPS.values()]
    parts = [
        read_table(wh.spark, wh.path(table), schema, missing_ok=True).select(
            F.lit(table).alias("table_name"), F.col(period).cast("string").alias("period"), log_id.cast("bigint").alias("log_id"),
            "plate_key", "location_key", counts.cast("bigint").alias("counts"))
        for table, schema, period, log_id, counts in tables
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
