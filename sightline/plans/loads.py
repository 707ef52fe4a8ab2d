"""Load jobs: new log rows to keyed, promoted facts, with growing dimensions.

A load run grows both dimensions first and writes them, then keys the batch in
one plan with three lookups and one fact write, and commits by its final
ledger row.  On failure the run is recorded as failed, which hides its facts;
the dimension members it added stay and the high-water mark does not move, so
a retry of the same range reuses those members and equals a clean run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.keys import UNKNOWN_KEY
from sightline.operators.dimensions import (
    LOCATION, PLATE, hot_match_keys, member_candidates, unseen_members,
)
from sightline.operators.joins import BROADCAST_MAX_ROWS
from sightline.operators.numbering import number_in_order
from sightline.operators.facts import extract_batch, key_batch, load_facts
from sightline.operators.ledger import FAILURE, LOAD, LOADED, RUNNING, SUCCESS, next_batch_range
from sightline.plans.claims import claim_run, release_run
from sightline.plans.runs import SKIPPED, RunResult, StepHook, step
from sightline.plans.warehouse import Warehouse
from sightline.operators.run_summary import load_run_summary
from sightline.session import materialize
from sightline.sources.schemas import LOAD_SUMMARY
from sightline.sources.tables import read_table, write_table


def next_range(wh: Warehouse) -> tuple[int, int] | None:
    """The next load's inclusive id range from the log and ledger, or None."""
    rows = next_batch_range(wh.log_id_bounds(), wh.read_ledger()).collect()
    return None if not rows else (int(rows[0]["start_log_id"]), int(rows[0]["end_log_id"]))


def grow_dimensions(wh: Warehouse, batch: DataFrame, process_id: int) -> tuple[DataFrame, int]:
    """Append every unseen plate and location of ``batch`` to the dimensions, under the run's id.

    Returns the batch's member candidates (materialized: they also identify
    hot keys) and the number of rows with a plate.
    """
    # Written once to the shared scratch folder: it feeds both dimensions and
    # the hot-key lists, and survives the loss of an executor.
    candidates = materialize(member_candidates(batch, [PLATE, LOCATION]), "candidates")
    plate_rows = candidates.where(F.col("kind") == PLATE.kind).agg(F.sum("rows")).collect()[0][0]
    for spec in (PLATE, LOCATION):
        dim = wh.read_lookup_dim(spec)
        rows, top = wh.largest_key(spec)
        unseen = unseen_members(candidates, dim if rows else None, spec, broadcast=rows <= BROADCAST_MAX_ROWS)
        # Steady-state batches often bring no new member of a kind; numbering
        # and writing are then skipped.
        if not unseen.isEmpty():
            wh.append_dim(spec, number_in_order(unseen, ["match_key"], spec.key, top), process_id)
    return candidates, int(plate_rows or 0)


def unknown_key_counts(facts: DataFrame) -> dict:
    row = facts.agg(
        F.count(F.when(F.col("date_key") == UNKNOWN_KEY, 1)).alias("date"),
        F.count(F.when(F.col("plate_key") == UNKNOWN_KEY, 1)).alias("plate"),
        F.count(F.when(F.col("location_key") == UNKNOWN_KEY, 1)).alias("location"),
    ).collect()[0]
    return {k: int(row[k]) for k in ("date", "plate", "location")}


def load_batch(wh: Warehouse, batch: DataFrame, start_log_id: int | None, end_log_id: int | None,
               process_id: int | None = None, after_step: StepHook = None,
               stream: tuple[str, int] | None = None, promote: bool = True) -> RunResult:
    """Load one batch of raw rows as one run.

    With ``promote=False`` the facts are written but stay inactive until
    ``promote_load`` is called (for example after a validation step).

    Steps: claim the run in the ledger, grow and write both dimensions, read
    them back, key and write the facts, count unknown keys, commit.
    ``stream`` = (stream name, micro-batch id) records which micro-batch the
    run serves, so a replayed micro-batch is recognized.

    Without a ``process_id`` the run takes over: loads still under way are given up.
    """
    pid = int(process_id) if process_id is not None else claim_run(wh, LOAD)
    started = wh.clock()
    wh.record_run(pid, LOAD, RUNNING, start_log_id, end_log_id, created_at=started)
    if stream is not None:
        wh.claim_stream_batch(stream[0], stream[1], pid)
    try:
        candidates, plate_rows = grow_dimensions(wh, batch, pid)
        step(after_step, "dimensions")
        keyed = key_batch(
            batch, wh.read_dim_date(), wh.read_lookup_dim(PLATE), wh.read_lookup_dim(LOCATION),
            hot_plates=hot_match_keys(candidates, PLATE, plate_rows),
            hot_locations=hot_match_keys(candidates, LOCATION, plate_rows),
        )
        wh.append_facts(load_facts(keyed, pid))
        step(after_step, "facts")
        unknown = unknown_key_counts(wh.read_run_facts(pid))
        # A load that started meanwhile has marked this one as lost and may serve the same rows.
        if wh.read_ledger().where(F.col("id") == pid).collect()[0]["status"] != RUNNING:
            raise RuntimeError(f"load run {pid} was given up for a later one; its facts stay hidden")
        if not promote:
            wh.record_run(pid, LOAD, LOADED, start_log_id, end_log_id, created_at=started)
            return RunResult(LOAD, LOADED, pid, start_log_id, end_log_id, unknown_keys=unknown)
        wh.record_run(pid, LOAD, SUCCESS, start_log_id, end_log_id, created_at=started)
    except Exception:
        wh.record_run(pid, LOAD, FAILURE, start_log_id, end_log_id, created_at=started)
        raise
    return RunResult(LOAD, SUCCESS, pid, start_log_id, end_log_id, unknown_keys=unknown)


def load_range(wh: Warehouse, start_log_id: int, end_log_id: int, process_id: int | None = None,
               after_step: StepHook = None, promote: bool = True) -> RunResult:
    """Load the log rows with ids in ``[start, end]`` as one run."""
    batch = extract_batch(wh.read_log(), start_log_id, end_log_id)
    return load_batch(wh, batch, start_log_id, end_log_id, process_id, after_step, promote=promote)


def incremental_load(wh: Warehouse, process_id: int | None = None, after_step: StepHook = None,
                     take_over: bool = False) -> RunResult:
    """Load every log row above the high-water mark; skipped when none is new.

    ``LoadBusy`` is raised if another load is under way, unless ``take_over`` says that it was lost.
    """
    # The mark is read under the claim: an earlier reading could miss a load that has just ended.
    pid = process_id if process_id is not None else claim_run(wh, LOAD, take_over)
    rng = next_range(wh)
    if rng is None:
        if process_id is None:
            release_run(wh, pid)
        return RunResult(LOAD, SKIPPED)
    return load_range(wh, rng[0], rng[1], pid, after_step)


def retry_load(wh: Warehouse, failed_process_id: int, process_id: int | None = None,
               after_step: StepHook = None) -> RunResult:
    """Load the range of a failed load run again, as a new run."""
    row = wh.read_ledger().where(F.col("id") == int(failed_process_id)).collect()[0]
    if row["status"] != FAILURE:
        wh.record_run(failed_process_id, LOAD, FAILURE, row["start_log_id"], row["end_log_id"],
                      created_at=row["created_at"])
    return load_range(wh, row["start_log_id"], row["end_log_id"], process_id, after_step)


def rollback_load(wh: Warehouse, process_id: int) -> None:
    """Mark a load run failed: its facts disappear; its dimension members stay."""
    row = wh.read_ledger().where(F.col("id") == int(process_id)).collect()[0]
    wh.record_run(process_id, LOAD, FAILURE, row["start_log_id"], row["end_log_id"],
                  created_at=row["created_at"])


def promote_load(wh: Warehouse, process_id: int) -> None:
    """Mark a load run successful, which makes its facts active."""
    row = wh.read_ledger().where(F.col("id") == int(process_id)).collect()[0]
    wh.record_run(process_id, LOAD, SUCCESS, row["start_log_id"], row["end_log_id"],
                  created_at=row["created_at"])


def full_history_load(wh: Warehouse, process_id: int | None = None) -> RunResult:
    """Load the entire log into an empty warehouse in one run."""
    bounds = wh.log_id_bounds().agg(F.min("id"), F.max("id")).collect()[0]
    if bounds[0] is None:
        return RunResult(LOAD, SKIPPED)
    return load_range(wh, int(bounds[0]), int(bounds[1]), process_id)


def staged_catch_up(wh: Warehouse, cut_points: list[int]) -> list[RunResult]:
    """Load the log through successive runs ending at the given ids, then the rest.

    Each run grows the dimensions from its own rows, so keys are assigned run
    by run and earlier keys never change.
    """
    results = []
    lo_hi = wh.log_id_bounds().agg(F.min("id"), F.max("id")).collect()[0]
    if lo_hi[0] is None:
        return results
    start, last = int(lo_hi[0]), int(lo_hi[1])
    for cut in sorted(set(int(c) for c in cut_points)) + [last]:
        if cut < start:
            continue
        results.append(load_range(wh, start, cut))
        start = cut + 1
        if start > last:
            break
    return results


def summarize_loads(wh: Warehouse, as_of: dict[int, dt.date] | None = None) -> DataFrame:
    """Add a row to the table ``load_summary`` for each successful load that has none; returns the table.

    A run's day is the one it started on, unless ``as_of`` names another, as for a load that
    makes up for an earlier one.
    """
    table = wh.path("load_summary")
    written = read_table(wh.spark, table, LOAD_SUMMARY, missing_ok=True)
    days = wh.spark.createDataFrame(list((as_of or {}).items()), "process_id long, _as_of date")
    runs = wh.read_ledger().where((F.col("process_config_id") == LOAD) & (F.col("status") == SUCCESS)).select(
        F.col("id").alias("process_id"), F.to_date("created_at").alias("as_of")).join(written.select("process_id"), "process_id", "left_anti")
    runs = runs.join(days, "process_id", "left").select("process_id", F.coalesce("_as_of", "as_of").alias("as_of"))
    summary = load_run_summary(wh.read_facts(), runs, wh.read_stored("dim_plate"), wh.read_stored("dim_location"))
    write_table(summary.select(*LOAD_SUMMARY.names).coalesce(1), table)
    return read_table(wh.spark, table, LOAD_SUMMARY)


__all__ = [
    "SKIPPED", "incremental_load", "load_batch", "load_range", "retry_load", "rollback_load", "promote_load",
    "full_history_load", "summarize_loads", "staged_catch_up", "next_range",
]
