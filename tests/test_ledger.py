"""Ledger decisions: last success, next load range and change detection."""

import datetime as dt

from sightline.operators import ledger as L
from sightline.sources.schemas import CTRL_PROCESS, RAW_LOGS

T = dt.datetime(2025, 1, 1)


def _runs(spark, rows):
    return spark.createDataFrame([(i, c, s, a, b, d1, d2, T, T) for i, c, s, a, b, d1, d2 in rows], CTRL_PROCESS)


def _log(spark, ids):
    return spark.createDataFrame([(i, T, "P", "G", "", None) for i in ids], RAW_LOGS)


def test_last_success_per_kind(spark):
    runs = _runs(spark, [
        (1, 1, "SU", 1, 10, None, None), (2, 1, "ER", 11, 20, None, None), (3, 2, "SU", 1, 10, 1, 2),
        (4, 1, "su", 11, 20, None, None), (5, 1, "SU", 11, 15, None, None), (6, 3, "PS", 1, 9, 1, 1),
    ])
    got = {r.process_config_id: r.id for r in L.last_success(runs).collect()}
    assert got == {1: 5, 2: 3}


def test_next_range_first_run_and_nothing_new(spark):
    empty_runs = _runs(spark, [])
    assert [tuple(r) for r in L.next_batch_range(_log(spark, [5, 7, 9]), empty_runs).collect()] == [(5, 9)]
    runs = _runs(spark, [(1, 1, "SU", 5, 9, None, None), (2, 1, "ER", 10, 30, None, None)])
    assert L.next_batch_range(_log(spark, [5, 7, 9]), runs).count() == 0
    # A log that shrank below the mark gives no reversed range.
    assert L.next_batch_range(_log(spark, [5, 7]), runs).count() == 0
    assert [tuple(r) for r in L.next_batch_range(_log(spark, [5, 12]), runs).collect()] == [(10, 12)]


def _bounds(spark, values):
    return spark.createDataFrame([values], "start_log_id bigint, end_log_id bigint, start_date_key int, end_date_key int")


def test_change_detection(spark):
    runs = _runs(spark, [(1, 2, "SU", 1, 9, None, 20250103), (2, 2, "ER", 1, 12, 20250101, 20250103)])
    same = _bounds(spark, (1, 9, None, 20250103))
    changed = _bounds(spark, (1, 12, 20250101, 20250103))
    nothing = _bounds(spark, (None, None, None, None))
    assert L.needs_refresh(same, runs, 2).collect()[0].refresh is False
    assert L.needs_refresh(same, runs, 2, force=True).collect()[0].refresh is True
    assert L.needs_refresh(changed, runs, 2).collect()[0].refresh is True
    assert L.needs_refresh(nothing, runs, 2).collect()[0].refresh is False
    assert L.needs_refresh(nothing, runs, 2, force=True).collect()[0].refresh is True
    # A kind with no successful run always runs.
    assert L.needs_refresh(same, runs, 3).collect()[0].refresh is True


def test_overtaken_load_cannot_commit(spark, scratch):
    import pytest

    from sightline.plans.loads import load_range
    from sightline.plans.warehouse import Warehouse
    from sightline.sources.schemas import RAW_LOGS
    from test_golden import GOLDEN_ROWS

    log = f"{scratch}/log"
    spark.createDataFrame(GOLDEN_ROWS, RAW_LOGS).write.parquet(log)
    wh = Warehouse.create(spark, f"{scratch}/wh", ("2015-08-01", "2015-10-31"), log_sources=[log])
    with pytest.raises(RuntimeError, match="given up"):
        load_range(wh, 1, 99, after_step=lambda name: load_range(wh, 1, 99) if name == "facts" else None)
    active = wh.read_facts().where("is_active")
    assert active.count() == active.select("log_id").distinct().count() == len(GOLDEN_ROWS)


def test_forced_refresh_clears_an_emptied_window(spark, scratch):
    from sightline.plans.loads import full_history_load
    from sightline.plans.refresh import refresh_daily, refresh_monthly
    from sightline.plans.warehouse import Warehouse
    from sightline.sources.schemas import RAW_LOGS
    from test_golden import GOLDEN_ROWS

    log = f"{scratch}/log"
    spark.createDataFrame(GOLDEN_ROWS, RAW_LOGS).write.parquet(log)
    wh = Warehouse.create(spark, f"{scratch}/wh", ("2015-08-01", "2015-10-31"), log_sources=[log])
    load = full_history_load(wh)
    refresh_daily(wh, "2015-09-30")
    refresh_monthly(wh, "2015-09-30")
    assert wh.read_daily().count() and wh.read_monthly().count()
    wh.record_run(load.process_id, 1, "ER", load.start_log_id, load.end_log_id)
    refresh_daily(wh, "2015-09-30", force=True)
    refresh_monthly(wh, "2015-09-30", force=True)
    assert wh.read_daily().count() == 0 and wh.read_monthly().count() == 0
