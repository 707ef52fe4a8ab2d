"""From raw log rows to keyed facts, and the views of facts the rollups read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.keys import UNKNOWN_KEY
from sightline.operators.joins import BROADCAST_MAX_ROWS, frequent_keys, left_lookup, rows_at_most
from sightline.operators.dimensions import LOCATION, PLATE, lookup_date_key, lookup_key

RAW_COLUMNS = ["id", "created_at", "plate", "location", "image", "area"]
FACT_COLUMNS = [
    "captured_at", "log_id", "image", "area", "date_key", "plate_key", "location_key", "process_id", "is_active",
]


def extract_batch(raw: DataFrame, start_log_id: int, end_log_id: int) -> DataFrame:
    """The six raw columns of log rows with ids in ``[start, end]``.

    The id range reaches the Parquet scan as a pushed filter.
    """
    return raw.where(F.col("id").between(int(start_log_id), int(end_log_id))).select(*RAW_COLUMNS)


def key_batch(batch: DataFrame, dim_date: DataFrame, dim_plate: DataFrame, dim_location: DataFrame,
              hot_plates: DataFrame | None = None, hot_locations: DataFrame | None = None) -> DataFrame:
    """Staged rows: the raw columns plus date, plate and location keys.

    One plan with three lookups; each lookup is a left join on a reduced
    dimension, so the row count is that of the batch.
    """
    staged = lookup_date_key(batch, dim_date, "created_at")
    staged = lookup_key(staged, dim_plate, PLATE, hot_keys=hot_plates)
    staged = lookup_key(staged, dim_location, LOCATION, hot_keys=hot_locations)
    return staged


def load_facts(keyed: DataFrame, process_id: int, is_active: bool = False) -> DataFrame:
    """Fact rows of a keyed batch, stamped with its run.

    ``created_at`` becomes ``captured_at`` and ``id`` becomes ``log_id``; the
    natural keys are dropped.  Rows start inactive until the run is promoted.
    """
    return keyed.select(
        F.col("created_at").alias("captured_at"),
        F.col("id").alias("log_id"),
        "image",
        "area",
        F.col("date_key").cast("int"),
        F.col("plate_key").cast("bigint"),
        F.col("location_key").cast("bigint"),
        F.lit(int(process_id)).cast("bigint").alias("process_id"),
        F.lit(bool(is_active)).alias("is_active"),
    )


def promote_batch(facts: DataFrame, process_id: int) -> DataFrame:
    """Facts with one run's rows made active; other runs are left as they are."""
    return facts.withColumn(
        "is_active", F.when(F.col("process_id") == int(process_id), F.lit(True)).otherwise(F.col("is_active"))
    )


def rollback_batch(facts: DataFrame, process_id: int) -> DataFrame:
    """Facts without the rows of one failed run."""
    return facts.where(F.col("process_id") != int(process_id))


def active_facts(facts: DataFrame, lo_key: int | None, hi_key: int | None) -> DataFrame:
    """Promoted facts with ``date_key`` in ``[lo_key, hi_key]``.

    The unknown date never qualifies, and NULL bounds select nothing.  When the
    facts carry ``month_key`` (the stored layout), the same range on it prunes
    whole partitions.
    """
    if lo_key is None or hi_key is None:
        return facts.where(F.lit(False))
    lo, hi = int(lo_key), int(hi_key)
    cond = F.col("is_active") & F.col("date_key").between(lo, hi) & (F.col("date_key") != UNKNOWN_KEY)
    if "month_key" in facts.columns:
        cond = cond & F.col("month_key").between(lo // 100, hi // 100)
    return facts.where(cond)


def enrich_facts(facts: DataFrame, dim_date: DataFrame, dim_plate: DataFrame, broadcast_limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Facts with their calendar day, month and stored plate spelling.

    Both joins are left joins on unique keys, so no fact is lost or repeated;
    unknown keys give NULL attributes.  The location dimension is not joined.
    A plate dimension too large to broadcast is joined with frequent plates,
    and the unknown one, spread over several tasks.
    """
    days = F.broadcast(dim_date.select("date_key", "full_date", "calendar_year_month"))
    plates = dim_plate.select("plate_key", "plate_number")
    small = rows_at_most(dim_plate, broadcast_limit)
    return left_lookup(facts.join(days, "date_key", "left"), plates, "plate_key", salt_source="log_id",
                       hot_keys=None if small else frequent_keys(facts, "plate_key"), broadcast_dim=small)


def unknown_key_report(facts: DataFrame) -> DataFrame:
    """Facts on the unknown member per kind of key; every kind has a row."""
    totals = facts.agg(
        F.count(F.when(F.col("date_key") == UNKNOWN_KEY, 1)).alias("date"),
        F.count(F.when(F.col("plate_key") == UNKNOWN_KEY, 1)).alias("plate"),
        F.count(F.when(F.col("location_key") == UNKNOWN_KEY, 1)).alias("location"),
    )
    return totals.select(
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("facts")) for k in ("date", "plate", "location")
        ])).alias("r")
    ).select("r.kind", "r.facts")


def fact_reconciliation(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """One row auditing raw rows against active facts.

    A full outer join is avoided: raw ids and active fact ids are tagged and
    grouped together by id, which is one shuffle with partial aggregation.
    """
    tagged = raw.select(F.col("id").alias("_id"), F.lit(1).alias("_raw"), F.lit(0).alias("_fact")).unionByName(
        facts.where(F.col("is_active")).select(F.col("log_id").alias("_id"), F.lit(0).alias("_raw"), F.lit(1).alias("_fact"))
    )
    per_id = tagged.groupBy("_id").agg(F.sum("_raw").alias("r"), F.sum("_fact").alias("f"))
    return per_id.agg(
        F.sum("r").cast("bigint").alias("raw_rows"),
        F.sum("f").cast("bigint").alias("facts"),
        F.count(F.when((F.col("r") > 0) & (F.col("f") == 0), 1)).cast("bigint").alias("missing"),
        F.count(F.when((F.col("r") == 0) & (F.col("f") > 0), 1)).cast("bigint").alias("orphans"),
        F.count(F.when(F.col("f") > 1, 1)).cast("bigint").alias("doubled"),
    ).select(
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"),
        "missing", "orphans", "doubled",
    )
