"""Rollup jobs: keep daily and monthly counts current from the facts.

A rollup run finds the bounds of the active facts in its window (one small
aggregate), skips when they equal its last successful run's, recounts from the
facts and writes its rows with the periods it replaces, then commits.  A daily
run replaces every calendar day of its date-key range, including days that no
longer have facts; a monthly run replaces the months it produced.  A failed
run changes nothing visible; recovery recomputes its range, bypassing change
detection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.dimensions import PLATE
from sightline.operators.facts import active_facts
from sightline.operators.ledger import DAILY, FAILURE, MONTHLY, RUNNING, SUCCESS, needs_refresh
from sightline.operators.rollups import (
    daily_counts, date_range_bounds, label_daily, monthly_counts, trailing_days_window,
    two_month_window,
)
from sightline.plans.claims import claim_run
from sightline.plans.runs import SKIPPED, RunResult, StepHook, step
from sightline.plans.warehouse import Warehouse


def _bounds_row(row) -> tuple:
    return tuple(None if row[c] is None else int(row[c])
                 for c in ("start_log_id", "end_log_id", "start_date_key", "end_date_key"))


def decide(wh: Warehouse, config_id: int, start: dt.date, end: dt.date, force: bool = False):
    """Fresh bounds of the window and whether the rollup must run."""
    bounds = date_range_bounds(wh.read_facts(keep_month_key=True), wh.read_dim_date(), start, end)
    return needs_refresh(bounds, wh.read_ledger(), config_id, force).collect()[0]


def _window_bounds(decision, window: tuple[dt.date, dt.date]) -> tuple:
    """The bounds found, or the window's own days if it has no facts (left)."""
    bounds = _bounds_row(decision)
    return bounds if bounds[2] is not None else (None, None, *[int(day.strftime("%Y%m%d")) for day in window])


def run_rollup(wh: Warehouse, config_id: int, bounds: tuple, process_id: int | None = None,
               after_step: StepHook = None, days: DataFrame | None = None,
               facts: DataFrame | None = None) -> RunResult:
    """Recount and replace the periods of one window as one run.

    ``bounds`` are the four ledger bounds; counts cover its date-key range.
    ``days`` restricts a run to a set of calendar days (for streams).
    ``facts`` replaces the warehouse's facts as input, for example a subset
    when a rollup is rebuilt as of an earlier state.
    """
    lo_log, hi_log, lo_key, hi_key = bounds
    pid = int(process_id) if process_id is not None else claim_run(wh, config_id)
    started = wh.clock()
    wh.record_run(pid, config_id, RUNNING, lo_log, hi_log, lo_key, hi_key, created_at=started)
    try:
        if facts is None:
            facts = wh.read_facts(keep_month_key=True)
        dim_date, dim_plate = wh.read_dim_date(), wh.read_dim(PLATE)
        if config_id == DAILY:
            if days is None:
                fresh = daily_counts(facts, dim_date, dim_plate, lo_key, hi_key, pid, started)
                periods = dim_date.where(F.col("date_key").between(lo_key, hi_key)).select("date_key")
            else:
                chosen = F.broadcast(days.select("date_key").distinct())
                counts = (
                    active_facts(facts, lo_key, hi_key).join(chosen, "date_key", "left_semi")
                    .groupBy("date_key", "plate_key", "location_key").agg(F.count(F.lit(1)).alias("counts"))
                )
                fresh = label_daily(counts, dim_date, dim_plate, pid, started)
                periods = days.select("date_key")
            wh.append_rollup(DAILY, fresh, periods, pid)
        else:
            if days is not None:
                facts = facts.join(F.broadcast(days.select("date_key").distinct()), "date_key", "left_semi")
            fresh = monthly_counts(facts, dim_date, dim_plate, lo_key, hi_key, pid, started)
            # Without facts in the window, its months are replaced by nothing.
            window = dim_date.where(F.col("date_key").between(lo_key, hi_key)) if lo_log is None else None
            wh.append_monthly_run(fresh, pid, emptied=window)
        step(after_step, "rows")
        wh.record_run(pid, config_id, SUCCESS, lo_log, hi_log, lo_key, hi_key, created_at=started)
    except Exception:
        wh.record_run(pid, config_id, FAILURE, lo_log, hi_log, lo_key, hi_key, created_at=started)
        raise
    return RunResult(config_id, SUCCESS, pid, lo_log, hi_log, lo_key, hi_key)


def refresh_daily(wh: Warehouse, as_of: str | dt.date, start: str | dt.date | None = None,
                  end: str | dt.date | None = None, force: bool = False, process_id: int | None = None,
                  after_step: StepHook = None) -> RunResult:
    """The daily job: as-of day and two days before, or an explicit range.

    An explicit range needs both ends; a start without an end falls back to
    the three-day window.
    """
    if start is not None and end is not None:
        window = (dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end)))
    else:
        window = trailing_days_window(as_of)
    decision = decide(wh, DAILY, *window, force=force)
    if not decision["refresh"]:
        return RunResult(DAILY, SKIPPED, None, *_bounds_row(decision))
    return run_rollup(wh, DAILY, _window_bounds(decision, window), process_id, after_step)


def refresh_monthly(wh: Warehouse, as_of: str | dt.date, force: bool = False, process_id: int | None = None,
                    after_step: StepHook = None) -> RunResult:
    """The monthly job: last month and this month, whole; an earlier as-of backfills."""
    window = two_month_window(as_of)
    decision = decide(wh, MONTHLY, *window, force=force)
    if not decision["refresh"]:
        return RunResult(MONTHLY, SKIPPED, None, *_bounds_row(decision))
    return run_rollup(wh, MONTHLY, _window_bounds(decision, window), process_id, after_step)


def recover_rollup(wh: Warehouse, failed_process_id: int, process_id: int | None = None) -> RunResult:
    """Undo a failed rollup run and recompute its own range, bypassing change detection."""
    row = wh.read_ledger().where(F.col("id") == int(failed_process_id)).collect()[0]
    if row["status"] != FAILURE:
        wh.record_run(failed_process_id, row["process_config_id"], FAILURE, row["start_log_id"],
                      row["end_log_id"], row["start_date_key"], row["end_date_key"], created_at=row["created_at"])
    return run_rollup(wh, row["process_config_id"], _bounds_row(row), process_id)


def refresh_days(wh: Warehouse, days: DataFrame, process_id: int | None = None) -> RunResult:
    """A daily run over a set of calendar days, such as those a batch touched."""
    keys = days.select("date_key").distinct()
    facts = wh.read_facts(keep_month_key=True)
    span = keys.agg(F.min("date_key"), F.max("date_key")).collect()[0]
    if span[0] is None:
        return RunResult(DAILY, SKIPPED)
    inside = active_facts(facts, span[0], span[1]).join(F.broadcast(keys), "date_key", "left_semi")
    b = inside.agg(F.min("log_id"), F.max("log_id"), F.min("date_key"), F.max("date_key")).collect()[0]
    bounds = (b[0], b[1], int(span[0]), int(span[1]))
    return run_rollup(wh, DAILY, bounds, process_id, days=keys)


def refresh_months(wh: Warehouse, months: DataFrame, process_id: int | None = None) -> RunResult:
    """A monthly run over whole months, such as those a batch touched."""
    span = months.agg(F.min("calendar_year_month"), F.max("calendar_year_month")).collect()[0]
    if span[0] is None:
        return RunResult(MONTHLY, SKIPPED)
    first = dt.date.fromisoformat(span[0] + "-01")
    last_first = dt.date.fromisoformat(span[1] + "-01")
    last = (last_first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    facts = wh.read_facts(keep_month_key=True)
    bounds = date_range_bounds(facts, wh.read_dim_date(), first, last).collect()[0]
    if bounds["start_date_key"] is None:
        return RunResult(MONTHLY, SKIPPED)
    days = wh.read_dim_date().join(F.broadcast(months.distinct()), "calendar_year_month", "left_semi")
    return run_rollup(wh, MONTHLY, _bounds_row(bounds), process_id, days=days)


__all__ = ["refresh_daily", "refresh_monthly", "recover_rollup", "refresh_days", "refresh_months", "run_rollup"]
