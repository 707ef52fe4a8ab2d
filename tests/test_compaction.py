"""Compaction: the copy stores no row of failed or replaced runs, and reads like the original."""

import pytest
from pyspark.sql import functions as F

from sightline.plans import loads, refresh
from sightline.plans.compaction import compact_warehouse, stored_rows
from sightline.plans.warehouse import Warehouse
from sightline.sources.schemas import RAW_LOGS
from test_golden import GOLDEN_ROWS


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_copy_holds_live_rows_only(spark, scratch):
    log = f"{scratch}/log"
    spark.createDataFrame(GOLDEN_ROWS, RAW_LOGS).write.parquet(log)
    wh = Warehouse.create(spark, f"{scratch}/wh", ("2015-08-01", "2015-10-31"), log_sources=[log])

    def stop(name):
        if name == "facts":
            raise RuntimeError("stopped after writing facts")

    with pytest.raises(RuntimeError):
        loads.incremental_load(wh, after_step=stop)
    loads.incremental_load(wh)
    for _ in range(2):
        refresh.refresh_daily(wh, "2015-09-30", force=True)
        refresh.refresh_monthly(wh, "2015-09-30", force=True)

    copy = compact_warehouse(wh, f"{scratch}/copy")
    assert spark.read.parquet(f"{scratch}/wh/fct_logs").count() == 2 * len(GOLDEN_ROWS)
    assert spark.read.parquet(f"{scratch}/copy/fct_logs").count() == len(GOLDEN_ROWS)
    assert stored_rows(copy).where("table_name = 'fct_logs'").count() == len(GOLDEN_ROWS)
    for read in (Warehouse.read_facts, Warehouse.read_daily, Warehouse.read_monthly, Warehouse.read_ledger, Warehouse.read_log):
        assert _rows(read(copy)) == _rows(read(wh))
    rollups = stored_rows(copy).where(F.col("table_name") != "fct_logs").count()
    assert rollups == copy.read_daily().count() + copy.read_monthly().count()
    assert loads.incremental_load(copy).process_id is None
