"""The ten-row golden case: two load batches, then daily and monthly rollups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightline.plans import loads, refresh
from sightline.plans.warehouse import Warehouse
from sightline.sources.schemas import RAW_LOGS

T = dt.datetime

# Made-up sightings for the test: repeats, a lower-case trailing-space
# spelling, NULL plate and location, a day outside the calendar, an id gap
# and a late row.
GOLDEN_ROWS = [
    (1, T(2015, 9, 29, 8, 0, 0), "51A-111", "G1", "G1-51A-111-20150929080000.jpg", "a"),
    (2, T(2015, 9, 29, 8, 0, 0), "51A-111", "G1", "G1-51A-111-20150929080000.jpg", "a"),
    (3, T(2015, 9, 30, 23, 59, 59), "30B-222", "G2", "", None),
    (4, T(2015, 9, 30, 9, 0, 0), "51a-111 ", "G1", "", ""),
    (5, T(2015, 9, 30, 10, 0, 0), None, "G2", "", "b"),
    (6, T(2015, 7, 15, 12, 0, 0), "30B-222", "G1", "", "c"),
    (8, T(2015, 10, 1, 0, 0, 0), "30B-222", "G2", "", "d"),
    (9, T(2015, 10, 1, 7, 30, 0), "29C-333", "G3", "", "e"),
    (10, T(2015, 9, 29, 18, 0, 0), "51A-111", "G1", "", "f"),
    (11, T(2015, 10, 1, 8, 0, 0), "29C-333", None, "", "g"),
]

EXPECTED_KEYS = {
    1: (20150929, 2, 1), 2: (20150929, 2, 1), 3: (20150930, 1, 2), 4: (20150930, 2, 1), 5: (20150930, -100, 2),
    6: (-100, 1, 1), 8: (20151001, 1, 2), 9: (20151001, 3, 3), 10: (20150929, 2, 1), 11: (20151001, 3, -100),
}

EXPECTED_DAILY = {
    (20150929, 2, "51A-111", 1, 3), (20150930, -100, None, 2, 1), (20150930, 1, "30B-222", 2, 1),
    (20150930, 2, "51A-111", 1, 1), (20151001, 1, "30B-222", 2, 1), (20151001, 3, "29C-333", -100, 1),
    (20151001, 3, "29C-333", 3, 1),
}

EXPECTED_MONTHLY = {
    ("2015-09", -100, None, 2, 1), ("2015-09", 1, "30B-222", 2, 1), ("2015-09", 2, "51A-111", 1, 4),
    ("2015-10", 1, "30B-222", 2, 1), ("2015-10", 3, "29C-333", -100, 1), ("2015-10", 3, "29C-333", 3, 1),
}


@pytest.fixture
def golden(spark, scratch):
    log = f"{scratch}/log"
    spark.createDataFrame(GOLDEN_ROWS, RAW_LOGS).write.parquet(log)
    return Warehouse.create(spark, f"{scratch}/wh", ("2015-08-01", "2015-10-31"), log_sources=[log])


def test_two_batches_resolve_keys(golden):
    first = loads.load_range(golden, 1, 6)
    assert first.unknown_keys == {"date": 1, "plate": 1, "location": 0}
    assert loads.next_range(golden) == (7, 11)
    second = loads.incremental_load(golden)
    assert (second.start_log_id, second.end_log_id) == (7, 11)
    assert loads.next_range(golden) is None
    facts = {r.log_id: (r.date_key, r.plate_key, r.location_key) for r in golden.read_facts().collect()}
    assert facts == EXPECTED_KEYS
    assert all(r.is_active for r in golden.read_facts().collect())


def test_rollups_match_golden_counts(golden):
    loads.load_range(golden, 1, 6)
    loads.incremental_load(golden)
    daily = refresh.refresh_daily(golden, "2015-10-01")
    assert (daily.start_log_id, daily.end_log_id, daily.start_date_key, daily.end_date_key) == (
        1, 11, 20150929, 20151001)
    got = {(r.date_key, r.plate_key, r.plate_number, r.location_key, r.counts) for r in golden.read_daily().collect()}
    assert got == EXPECTED_DAILY
    monthly = refresh.refresh_monthly(golden, "2015-10-01")
    assert (monthly.start_log_id, monthly.end_log_id) == (1, 11)
    got = {(r.calendar_year_month, r.plate_key, r.plate_number, r.location_key, r.counts)
           for r in golden.read_monthly().collect()}
    assert got == EXPECTED_MONTHLY
    # A second run with nothing new is skipped and changes nothing.
    assert not refresh.refresh_daily(golden, "2015-10-01").ran
    assert not refresh.refresh_monthly(golden, "2015-10-01").ran


def test_failed_batch_keeps_members_and_mark(golden):
    loads.load_range(golden, 1, 6)

    def stop(name):
        if name == "dimensions":
            raise RuntimeError("made-up failure after the dimensions grew")

    with pytest.raises(RuntimeError):
        loads.incremental_load(golden, after_step=stop)
    assert golden.read_facts().count() == 6
    assert golden.read_dim(__import__("sightline.operators.dimensions", fromlist=["PLATE"]).PLATE).count() == 3
    assert loads.next_range(golden) == (7, 11)
    loads.incremental_load(golden)
    facts = {r.log_id: (r.date_key, r.plate_key, r.location_key) for r in golden.read_facts().collect()}
    assert facts == EXPECTED_KEYS


def test_daily_replace_drops_emptied_days(golden):
    loads.load_range(golden, 1, 11)
    refresh.refresh_daily(golden, "2015-10-01")
    before = {r.date_key for r in golden.read_daily().collect()}
    assert before == {20150929, 20150930, 20151001}
    # Fail the only load: the facts vanish, and a forced rerun over the same
    # range removes every stored day of the range.
    run_id = golden.read_ledger().where(F.col("process_config_id") == 1).collect()[0]["id"]
    loads.rollback_load(golden, run_id)
    refresh.run_rollup(golden, 2, (None, None, 20150929, 20151001))
    assert golden.read_daily().count() == 0


def test_a_lost_load_is_hidden_by_the_next_one(golden):
    from sightline.operators.facts import extract_batch, key_batch, load_facts
    from sightline.operators.dimensions import LOCATION, PLATE

    loads.load_range(golden, 1, 6)
    # A run that wrote facts and then lost its driver: started, never finished.
    golden.record_run(50, 1, "PS", 7, 11)
    batch = extract_batch(golden.read_log(), 7, 11)
    keyed = key_batch(batch, golden.read_dim_date(), golden.read_dim(PLATE), golden.read_dim(LOCATION))
    golden.append_facts(load_facts(keyed, 50))
    assert golden.read_facts().where(F.col("process_id") == 50).count() == 4
    loads.incremental_load(golden)
    assert golden.read_facts().where(F.col("process_id") == 50).count() == 0
    states = {r.id: r.status for r in golden.read_ledger().collect()}
    assert states[50] == "ER"
    facts = {r.log_id: (r.date_key, r.plate_key, r.location_key) for r in golden.read_facts().collect()}
    assert facts == EXPECTED_KEYS
