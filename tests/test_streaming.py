"""Stream loads: restart from the checkpoint, replayed micro-batches, stream equals batch."""

from pyspark.sql import functions as F

from sightline.operators.dimensions import LOCATION, PLATE
from sightline.plans import loads
from sightline.plans.warehouse import Warehouse
from sightline.sources.schemas import RAW_LOGS
from sightline.streaming.loads import log_batch_handler, start_log_stream
from test_golden import EXPECTED_KEYS, GOLDEN_ROWS

CALENDAR = ("2015-08-01", "2015-10-31")


def _natural(wh):
    plates = wh.read_dim(PLATE).select("plate_key", F.col("plate_number"))
    locations = wh.read_dim(LOCATION).select("location_key", "location_id")
    facts = wh.read_facts().where("is_active").join(plates, "plate_key", "left").join(locations, "location_key", "left")
    return sorted(tuple(r) for r in facts.select("log_id", "date_key", "plate_number", "location_id").collect())


def test_stream_restart_equals_batch(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    wh = Warehouse.create(spark, f"{scratch}/wh", CALENDAR)
    first, second = GOLDEN_ROWS[:6], GOLDEN_ROWS[6:]
    for wave in (first, second):
        spark.createDataFrame(wave, RAW_LOGS).coalesce(1).write.mode("append").parquet(landing)
        query = start_log_stream(spark, wh, landing, checkpoint, "golden", recount_days=True)
        query.awaitTermination()
        query.stop()
    facts = {r.log_id: (r.date_key, r.plate_key, r.location_key) for r in wh.read_facts().collect()}
    assert facts == EXPECTED_KEYS
    assert wh.read_ledger().where((F.col("process_config_id") == 1) & (F.col("status") == "SU")).count() == 2

    log = f"{scratch}/log"
    spark.createDataFrame(GOLDEN_ROWS, RAW_LOGS).write.parquet(log)
    batch_wh = Warehouse.create(spark, f"{scratch}/batch", CALENDAR, log_sources=[log])
    loads.full_history_load(batch_wh)
    assert _natural(wh) == _natural(batch_wh)
    daily = {(r.date_key, r.plate_key, r.location_key): r.counts for r in wh.read_daily().collect()}
    assert daily[(20150929, 2, 1)] == 3


def test_replayed_micro_batch_is_skipped(spark, scratch):
    wh = Warehouse.create(spark, f"{scratch}/wh", CALENDAR)
    handle = log_batch_handler(wh, "replay")
    batch = spark.createDataFrame(GOLDEN_ROWS[:6], RAW_LOGS)
    handle(batch, 0)
    handle(batch, 0)
    assert wh.read_facts().count() == 6
    assert wh.read_ledger().where(F.col("process_config_id") == 1).count() == 1


def test_capture_stream_appends_each_delivery_once(spark, scratch):
    import datetime as dt

    from sightline.sources.schemas import CAPTURE_FILES, CAPTURES
    from sightline.plans.ingest import quarantine_orphans
    from sightline.streaming.ingest import capture_batch_handler, start_capture_stream

    utc = dt.timezone.utc
    # Made-up upload requests for the test; request 2 is delivered twice.
    waves = [
        [(1, "51A-111", None, "G1", dt.datetime(2015, 9, 30, 1, 0, 0, tzinfo=utc)),
         (2, "30B-222", "x", "G2", dt.datetime(2015, 9, 30, 2, 0, 0, tzinfo=utc))],
        [(2, "30B-222", "x", "G2", dt.datetime(2015, 9, 30, 2, 0, 0, tzinfo=utc)),
         (3, None, None, None, dt.datetime(2015, 9, 30, 17, 0, 0, tzinfo=utc))],
    ]
    log = f"{scratch}/log"
    spark.createDataFrame(GOLDEN_ROWS, RAW_LOGS).write.parquet(log)
    wh = Warehouse.create(spark, f"{scratch}/wh", CALENDAR, log_sources=[log])
    files = spark.createDataFrame([(1, 1, b"a"), (2, 1, b"c"), (2, 2, b"d"), (3, 1, b"b"), (9, 1, b"e")], CAPTURE_FILES)
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    for wave in waves:
        spark.createDataFrame(wave, CAPTURES).coalesce(1).write.mode("append").parquet(landing)
        query = start_capture_stream(spark, wh, landing, files, checkpoint)
        query.awaitTermination()
        query.stop()
    rows = wh.read_appended_log().collect()
    assert len(rows) == 4
    assert len({r.id for r in rows}) == 4 and min(r.id for r in rows) > 11
    images = {r.image for r in rows}
    assert "G1-51A-111-20150930080000.jpg" in images and "--20151001000000.jpg" in images
    assert wh.read_log().count() == len(GOLDEN_ROWS) + 4

    # One image for each request, also when its micro-batch runs again under another name.
    capture_batch_handler(wh, files, "again")(spark.read.schema(CAPTURES).parquet(landing), 0)
    assert sorted((r.capture_id, bytes(r.content)) for r in wh.read_images().collect()) == [(1, b"a"), (2, b"d"), (3, b"b")]
    # Only the file without a request is set aside, and only once.
    for _ in range(2):
        quarantine_orphans(wh, spark.read.schema(CAPTURES).parquet(landing), files)
    assert [r.capture_id for r in wh.read_quarantine().collect()] == [9]


def test_recount_survives_a_stop_after_the_load(spark, scratch, monkeypatch):
    import pytest

    import sightline.streaming.loads as stream_loads

    wh = Warehouse.create(spark, f"{scratch}/wh", CALENDAR)
    batch = spark.createDataFrame(GOLDEN_ROWS, RAW_LOGS)

    def stop(*_):
        raise RuntimeError("stopped between load and recount")

    with monkeypatch.context() as patch:
        patch.setattr(stream_loads, "refresh_days", stop)
        with pytest.raises(RuntimeError):
            log_batch_handler(wh, "log", recount_days=True, recount_months=True)(batch, 0)
    assert wh.read_daily().count() == 0
    log_batch_handler(wh, "log", recount_days=True, recount_months=True)(batch, 0)

    clean = Warehouse.create(spark, f"{scratch}/clean", CALENDAR)
    log_batch_handler(clean, "log", recount_days=True, recount_months=True)(batch, 0)
    assert wh.read_facts().count() == len(GOLDEN_ROWS)
    for table in ("read_daily", "read_monthly"):
        rows = [sorted((r[0], r.plate_key, r.location_key, r.counts) for r in getattr(w, table)().collect()) for w in (wh, clean)]
        assert rows[0] == rows[1] and rows[0]
