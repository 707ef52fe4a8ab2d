"""Corrections, run claims and published versions on small made-up logs."""

import datetime as dt
import glob
import os
import threading

import pytest
from pyspark.sql import functions as F

from sightline.operators.dimensions import PLATE
from sightline.plans import claims, corrections, loads, publish, refresh
from sightline.plans.warehouse import Warehouse
from sightline.sources.schemas import IMAGES, RAW_LOGS

# Made-up sightings: spellings of one plate, another plate, a missing time and a missing plate.
PLATES = ["51A-123.45", "51a12345", "51A 123 45", "51A-123.45", "60C-1", None, "...", "- -"]
ROWS = [(i + 1, None if i == 20 else dt.datetime(2026, 1, 1 + i % 24, 8), PLATES[i % 8], f"G{i % 3}",
         None if i % 7 == 3 else f"G-{PLATES[i % 8]}-{i}.jpg", "note 51A-123.45") for i in range(48)]


def warehouse(spark, folder, end="2026-01-31", rows=ROWS):
    """A loaded and counted warehouse that holds its log itself."""
    wh = Warehouse.create(spark, f"{folder}/wh", ("2026-01-01", end))
    wh.append_log_segment(spark.createDataFrame(rows, RAW_LOGS), 1)
    wh.commit_log_segment(1, rows[0][0], rows[-1][0], len(rows))
    loads.incremental_load(wh)
    refresh.refresh_daily(wh, end, start="2026-01-01", end=end)
    refresh.refresh_monthly(wh, end)
    return wh


def state(wh):
    """Everything that readers see but run ids and change times."""
    tables = (wh.read_facts(), wh.read_daily(), wh.read_monthly(), wh.read_dim(PLATE), wh.read_dim_date(), wh.read_log())
    return [sorted(map(repr, table.drop("process_id", "dt_last_changed").collect())) for table in tables]


def totals(wh, *columns):
    return {tuple(row)[:-1]: row.n for row in wh.read_daily().groupBy(*columns).agg(F.sum("counts").alias("n")).collect()}


def test_stranded_facts_get_their_day(spark, scratch, monkeypatch):
    wh = warehouse(spark, scratch, end="2026-01-10")
    assert sum(totals(wh, "date_key").values()) == 20
    # The first call stops before it counts; the second only has that left to do.
    monkeypatch.setattr(corrections, "recount_stale", lambda _: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        corrections.extend_calendar(wh, "2026-01-05", "2026-01-31")
    monkeypatch.undo()
    corrections.extend_calendar(wh, "2026-01-05", "2026-01-31")
    assert wh.read_facts().where("date_key = -100").select("log_id").collect() == [(21,)]
    assert sum(totals(wh, "date_key").values()) == 47 == wh.read_monthly().agg(F.sum("counts")).collect()[0][0]
    before = state(wh)
    corrections.extend_calendar(wh, "2026-01-05", "2026-01-31")
    assert state(wh) == before


def test_merged_spellings_stay_merged(spark, scratch):
    wh = warehouse(spark, scratch)
    before = totals(wh, "date_key", "location_key")
    corrections.merge_plate_spellings(wh)
    names = [row.plate_number for row in wh.read_dim(PLATE).collect()]
    assert sorted(names) == ["- -", "...", "51A-123.45", "60C-1"] and totals(wh, "date_key", "location_key") == before
    assert wh.read_facts().join(wh.read_dim(PLATE), "plate_key", "left_anti").where("plate_key <> -100").count() == 0
    once = state(wh)
    corrections.merge_plate_spellings(wh)
    assert state(wh) == once
    # A later load knows the old spellings, and adds a new one, which the next merge takes in.
    wh.append_log_segment(spark.createDataFrame([(100 + i, ROWS[0][1], plate, "G0", "", "") for i, plate in enumerate(["51a12345 ", "51A.12345"])], RAW_LOGS), 2)
    wh.commit_log_segment(2, 100, 101, 2)
    loads.incremental_load(wh)
    keys = {row.log_id: row.plate_key for row in wh.read_facts().where("log_id IN (1, 100, 101)").collect()}
    assert keys[100] == keys[1] != keys[101] and wh.read_dim(PLATE).count() == 5
    corrections.merge_plate_spellings(wh)
    assert wh.read_facts().where("log_id = 101").first().plate_key == keys[1] and wh.read_dim(PLATE).count() == 4


def stored_text(wh, but=()):
    """All texts but notes that the files of the warehouse hold, leaving out some folders."""
    found = []
    for file in glob.glob(f"{wh.root.removeprefix('file:')}/**/*.parquet", recursive=True):
        if not any(f"/{folder}/" in file for folder in but):
            rows = wh.spark.read.parquet(file).drop("area", "content")
            found += [text for row in rows.collect() for text in row if isinstance(text, str)]
    return found


def test_an_erased_plate_is_gone(spark, scratch, monkeypatch):
    wh = warehouse(spark, scratch)
    wh.append_images(spark.createDataFrame([(1, "G-51a-123.45-1.jpg", b"x"), (2, "G-60C-1-2.jpg", b"y"), (3, None, b"z")], IMAGES), 1)
    before, log = totals(wh, "date_key", "location_key"), wh.read_log().collect()
    # The first call stops after clearing the log.
    real = corrections.rewrite
    monkeypatch.setattr(corrections, "rewrite", lambda wh, run, table, *steps: real(wh, run, table, *steps) if table == "raw_logs" else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        corrections.erase_plate(wh, ["51A-123.45", "51A12345", "51A 123 45"])
    monkeypatch.undo()
    corrections.erase_plate(wh, ["51A-123.45", "51A12345", "51A 123 45"])
    erased = {row.id for row in log if row.plate and row.plate.upper().startswith("51A")}
    for fact in wh.read_facts().collect():
        source = ROWS[fact.log_id - 1]
        assert fact.image == ("" if fact.log_id in erased and source[4] else source[4]) and fact.area == source[5]
        assert (fact.plate_key == -100) == (fact.log_id in erased or source[2] is None)
    assert totals(wh, "date_key", "location_key") == before
    assert sorted(row.capture_id for row in wh.read_images().collect()) == [2, 3]
    removable = [os.path.join(row.table_name, row.folder) for row in corrections.superseded_folders(wh).collect()]
    assert any("51A" in text.upper() for text in stored_text(wh))
    assert not any("51A" in text.upper() for text in stored_text(wh, removable))


def test_one_of_two_loads_goes_on(spark, scratch):
    log = f"{scratch}/log"
    spark.createDataFrame(ROWS, RAW_LOGS).write.parquet(log)
    wh = Warehouse.create(spark, f"{scratch}/wh", ("2026-01-01", "2026-01-31"), log_sources=[log])
    refused, outcomes = threading.Event(), []

    def load():
        try:
            outcomes.append(loads.incremental_load(wh, after_step=lambda _: refused.wait(60)).status)
        except claims.LoadBusy:
            outcomes.append("busy")
            refused.set()

    pair = [threading.Thread(target=load) for _ in range(2)]
    [thread.start() for thread in pair], [thread.join() for thread in pair]
    assert sorted(outcomes) == ["SU", "busy"] and wh.read_stored_facts().count() == len(ROWS)
    assert wh.read_ledger().count() == 1 and loads.incremental_load(wh).process_id is None
    # A load that lost its driver blocks others until it is taken over.
    spark.createDataFrame([(99, *ROWS[0][1:])], RAW_LOGS).write.mode("append").parquet(log)
    lost = claims.claim_run(wh, 1)
    with pytest.raises(claims.LoadBusy):
        loads.incremental_load(wh)
    assert loads.incremental_load(wh, take_over=True).process_id > lost


def test_readers_keep_their_version(spark, scratch):
    wh = warehouse(spark, scratch)
    with pytest.raises(LookupError):
        publish.open_published(spark, wh.root)
    publish.publish(wh)
    reader, before = publish.open_published(spark, wh.root), state(wh)
    corrections.merge_plate_spellings(wh)
    assert state(reader)[:3] == before[:3] != state(wh)[:3]

    def stop(_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        publish.publish(wh, after_step=stop)
    assert state(publish.open_published(spark, wh.root))[:3] == before[:3]
    assert publish.publish(wh) == 2
    assert state(publish.open_published(spark, wh.root)) == state(wh)
    assert state(publish.open_published(spark, wh.root, version=1))[:3] == before[:3]
    with pytest.raises(PermissionError):
        refresh.refresh_daily(reader, "2026-01-15", force=True)
