"""Corrections of stored rows: a longer calendar, merged plate members, an erased plate.

Stored files are never changed.  A correction finds the partitions with rows to change,
writes those again under its own run id and succeeds as a whole with its last ledger row.
It also notes the days and months whose counts it makes stale, so that recounting can be
taken up again after a stop.  ``superseded_folders`` names what may then be removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.calendar import DEFAULT_FISCAL_OFFSET
from sightline.functions.keys import UNKNOWN_KEY
from sightline.operators.dimensions import PLATE, lookup_date_key, merged_members
from sightline.operators.joins import checked_broadcast
from sightline.operators.ledger import DAILY, FAILURE, LOAD, MONTHLY, REWRITE, RUNNING, SUCCESS
from sightline.plans.claims import claim_run
from sightline.plans.refresh import refresh_days, refresh_months
from sightline.plans.warehouse import CORRECTABLE, REWRITTEN, ROLLUPS, Warehouse, partition_folder
from sightline.session import materialize
from sightline.sources import schemas as S
from sightline.sources.tables import read_table, write_table

STALE_PERIODS = S._schema(("process_config_id", S.INT), ("period", S.STRING), ("process_id", S.BIGINT))


@contextmanager
def correction(wh: Warehouse) -> Iterator[int]:
    """One correction as a run: what is written inside becomes visible together at its end."""
    run_id, started = claim_run(wh, REWRITE), wh.clock()
    wh.record_run(run_id, REWRITE, RUNNING, created_at=started)
    try:
        yield run_id
    except Exception:
        wh.record_run(run_id, REWRITE, FAILURE, created_at=started)
        raise
    wh.record_run(run_id, REWRITE, SUCCESS, created_at=started)


def rewrite(wh: Warehouse, run_id: int, table: str, find: Callable[[DataFrame], DataFrame], change: Callable[[DataFrame], DataFrame]) -> bool:
    """Write the partitions in which ``find`` finds rows again, as ``change`` makes them.

    Returns whether there were any.  Other partitions are neither read in full nor written.
    """
    rows = wh.read_stored(table)
    names = [*CORRECTABLE[table][1], "rewrite_id"]
    touched = materialize(find(rows).select(*names).distinct(), "touched")
    if touched.isEmpty():
        return False
    replaced = touched.select(F.lit(table).alias("table_name"), partition_folder(table).alias("folder"), F.lit(run_id).cast("bigint").alias("process_id"))
    write_table(replaced.coalesce(1), wh.path("rewritten"))
    changed = change(rows.join(F.broadcast(touched), names, "left_semi"))
    if table == "fct_logs":
        wh.append_facts(changed, run_id)
    else:
        wh.append_rows(table, changed, run_id)
    return True


def note_stale(wh: Warehouse, run_id: int, config_id: int, periods: DataFrame) -> None:
    """Note days (``date_key``) or months whose stored counts the run makes stale."""
    period = ROLLUPS[config_id][4]
    rows = periods.select(F.lit(config_id).cast("int").alias("process_config_id"), F.col(period).cast("string").alias("period"),
                          F.lit(run_id).cast("bigint").alias("process_id")).distinct()
    write_table(rows.coalesce(1), wh.path("stale_periods"))


def note_stale_days(wh: Warehouse, run_id: int, facts: DataFrame) -> None:
    """Note the days of these facts, and their months."""
    days = materialize(facts.where(F.col("date_key") != UNKNOWN_KEY).select("date_key").distinct(), "stale-days")
    note_stale(wh, run_id, DAILY, days)
    note_stale(wh, run_id, MONTHLY, wh.read_dim_date().join(F.broadcast(days), "date_key", "left_semi"))


def recount_stale(wh: Warehouse) -> None:
    """Count the days and months again that corrections changed and no later run has counted.

    There is at most a row for each day or month of the calendar.
    """
    done = F.broadcast(wh.run_ids(REWRITE, (SUCCESS,)).select("process_id"))
    noted = read_table(wh.spark, wh.path("stale_periods"), STALE_PERIODS, missing_ok=True).join(done, "process_id", "left_semi")
    latest = noted.groupBy("process_config_id", "period").agg(F.max("process_id").alias("changed_by"))
    for config_id, recount in ((DAILY, refresh_days), (MONTHLY, refresh_months)):
        name = ROLLUPS[config_id][4]
        counted = wh.period_owners(config_id).select(F.col(name).cast("string").alias("period"), "process_id")
        stale = latest.where(F.col("process_config_id") == config_id).join(counted, "period", "left").where(
            F.col("process_id").isNull() | (F.col("process_id") < F.col("changed_by")))
        recount(wh, materialize(stale.select(F.col("period").cast(wh.read_dim_date().schema[name].dataType).alias(name)), "stale"))


def extend_calendar(wh: Warehouse, begin, end, fiscal_offset: int = DEFAULT_FISCAL_OFFSET) -> None:
    """Add days to the calendar, give facts stranded on the unknown date theirs, and count these days.

    Existing days and keys don't change.  Facts without a time, or dated outside
    the calendar still, stay on the unknown date.  Running it again changes nothing.
    """
    wh.extend_calendar(begin, end, fiscal_offset)
    calendar = wh.read_dim_date()

    def dated(facts: DataFrame) -> DataFrame:
        return lookup_date_key(facts.drop("date_key"), calendar, "captured_at")

    def stranded(facts: DataFrame) -> DataFrame:
        return dated(facts.where(F.col("month_key") == -1)).where(F.col("date_key") != UNKNOWN_KEY)

    with correction(wh) as run_id:
        note_stale_days(wh, run_id, stranded(wh.read_stored_facts()))
        rewrite(wh, run_id, "fct_logs", stranded, dated)
    recount_stale(wh)


def merge_plate_spellings(wh: Warehouse) -> None:
    """Merge plates that differ only in dots, hyphens or white space into the one with most facts.

    The table ``merged_plates`` keeps the former spellings and keys with the key that took their
    place; later loads resolve the spellings by it.  The log isn't changed.  Running it again
    changes nothing, unless loads have brought further spellings.
    """
    merged = materialize(merged_members(wh.read_dim(PLATE), wh.read_facts()), "merged")
    if not merged.isEmpty():
        moves = checked_broadcast(merged.select("plate_key", F.col("survivor_key").alias("_to")))
        gone = moves.select("plate_key")
        # Spellings merged before follow when their member is merged in turn.
        onward = moves.select(F.col("plate_key").alias("survivor_key"), "_to")

        def moved(rows: DataFrame, key: str, to: DataFrame) -> DataFrame:
            return rows.join(to, key, "left").withColumn(key, F.coalesce("_to", key)).drop("_to")

        with correction(wh) as run_id:
            note_stale_days(wh, run_id, wh.read_stored_facts().join(gone, "plate_key", "left_semi"))
            rewrite(wh, run_id, "fct_logs", lambda rows: rows.join(gone, "plate_key", "left_semi"), lambda rows: moved(rows, "plate_key", moves))
            rewrite(wh, run_id, "dim_plate", lambda rows: rows.join(gone, "plate_key", "left_semi"), lambda rows: rows.join(gone, "plate_key", "left_anti"))
            rewrite(wh, run_id, "merged_plates", lambda rows: rows.join(onward, "survivor_key", "left_semi"), lambda rows: moved(rows, "survivor_key", onward))
            wh.append_rows("merged_plates", merged.withColumn("process_id", F.lit(run_id).cast("bigint")), run_id)
    recount_stale(wh)


def contains_any(text: str, spellings: Sequence[str]) -> Column:
    """Whether a text contains one of the spellings, in small or capital letters; false for NULL."""
    return F.coalesce(reduce(or_, [F.contains(F.upper(text), F.upper(F.lit(x))) for x in spellings]), F.lit(False))


def erase_plate(wh: Warehouse, spellings: Sequence[str]) -> None:
    """Erase a plate: its text and image names in the warehouse, its images and its member.

    Its sightings stay, as ones of the unknown plate, so totals per day and location don't change.
    Rows of a plate merged with it count as its own.  The log and the images are cleared in runs of
    their own, so that after a stop the next call goes on with what is left.  Read-only log sources
    belong to others and are not changed.  The old files hold the plate until the owner of the
    warehouse removes the ``superseded_folders``.
    """
    plate, image = contains_any("plate", spellings), contains_any("image", spellings)
    unnamed = F.when(F.col("image").isNotNull(), F.lit(""))
    with correction(wh) as run_id:
        rewrite(wh, run_id, "raw_logs", lambda rows: rows.where(plate | image), lambda rows: rows.withColumns(
            {"image": F.when(plate | image, unnamed).otherwise(F.col("image")), "plate": F.when(~plate, F.col("plate"))}))
    with correction(wh) as run_id:
        rewrite(wh, run_id, "images", lambda rows: rows.where(image), lambda rows: rows.where(~image))

    named = contains_any("plate_number", spellings)
    with correction(wh) as run_id:
        keys = wh.read_dim(PLATE).where(named).select("plate_key").unionByName(
            wh.read_stored("merged_plates").where(named).select(F.col("survivor_key").alias("plate_key")))
        keys = F.broadcast(materialize(keys.distinct().withColumn("_erased", F.lit(True)), "erased"))

        def marked(rows: DataFrame) -> DataFrame:
            return rows.join(keys, "plate_key", "left").withColumn("_erased", F.coalesce("_erased", F.lit(False)))

        def cleared(rows: DataFrame) -> DataFrame:
            return marked(rows).withColumns({
                "image": F.when(F.col("_erased") | image, unnamed).otherwise(F.col("image")),
                "plate_key": F.when(F.col("_erased"), F.lit(UNKNOWN_KEY)).otherwise(F.col("plate_key")).cast("bigint")}).drop("_erased")

        note_stale_days(wh, run_id, marked(wh.read_stored_facts()).where("_erased"))
        for config_id, (table, _, schema, _, _) in ROLLUPS.items():
            # All periods of a run that holds the plate, so that no row of its folder is needed any more.
            runs = read_table(wh.spark, wh.path(table), schema, missing_ok=True).where(named).select("process_id").distinct()
            note_stale(wh, run_id, config_id, wh.period_owners(config_id).join(runs, "process_id", "left_semi"))
        rewrite(wh, run_id, "fct_logs", lambda rows: marked(rows).where(F.col("_erased") | image), cleared)
        rewrite(wh, run_id, "dim_plate", lambda rows: marked(rows).where("_erased"), lambda rows: marked(rows).where("NOT _erased").drop("_erased"))
        other = keys.withColumnRenamed("plate_key", "survivor_key").drop("_erased")
        rewrite(wh, run_id, "merged_plates", lambda rows: rows.join(other, "survivor_key", "left_semi"), lambda rows: rows.join(other, "survivor_key", "left_anti"))
    recount_stale(wh)


def superseded_folders(wh: Warehouse) -> DataFrame:
    """``table_name, folder``: stored partitions that no reader needs any more.

    These are partitions that a successful correction wrote anew, facts of failed loads, and rollup
    runs of which no day or month is left.  Readers that opened the warehouse before may still use them.
    """
    done = wh.run_ids(REWRITE, (SUCCESS,)).select("process_id")
    found = read_table(wh.spark, wh.path("rewritten"), REWRITTEN, missing_ok=True).join(done, "process_id", "left_semi").select("table_name", "folder")
    run_folder = F.concat(F.lit("process_id="), F.col("process_id").cast("string")).alias("folder")
    found = found.unionByName(wh.run_ids(LOAD, (FAILURE,)).select(F.lit("fct_logs").alias("table_name"), run_folder))
    for config_id, (table, _, _, _, _) in ROLLUPS.items():
        ended = wh.run_ids(config_id, (SUCCESS, FAILURE)).select("process_id").join(wh.period_owners(config_id), "process_id", "left_anti")
        found = found.unionByName(ended.select(F.lit(table).alias("table_name"), run_folder))
    return found
