"""Parameters and shared steps of the catalog's jobs and reports."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from sightline.functions.captures import DEFAULT_ZONE
from sightline.operators.ledger import last_successful_end
from sightline.plans.history import History, keyed_history
from sightline.plans.warehouse import Warehouse
from sightline.session import fresh_folder
from sightline.sources.tables import InputFolder

# The reporting calendar of the sighting history: every local date the log covers.
CALENDAR = ("2025-05-01", "2026-01-31")
ZONE = DEFAULT_ZONE
# Run id stamped on report rows that no ledger run produced.
REPORT_RUN_ID = 1


def inputs(spark: SparkSession, folder: str) -> InputFolder:
    return InputFolder(spark, folder)


def history(spark: SparkSession, folder: str) -> History:
    """The whole log keyed as one load into an empty warehouse."""
    return keyed_history(inputs(spark, folder).raw_logs(), CALENDAR)


def report_time() -> dt.datetime:
    return dt.datetime.now(ZoneInfo(ZONE)).replace(tzinfo=None, microsecond=0)


def loaded_mark(spark: SparkSession, folder: str) -> int:
    """E: the end id of the latest successful load in the given ledger."""
    end = last_successful_end(inputs(spark, folder).ctrl_process())
    if end is None:
        raise ValueError("the ledger holds no successful load")
    return end


def new_warehouse(spark: SparkSession, name: str, folder: str | None = None, *, seed_dimensions: bool = False,
                  seed_ledger: bool = False) -> Warehouse:
    """A fresh warehouse whose log is the input folder's ``raw_logs``.

    Optionally seeded with the stored dimensions and the run ledger.
    """
    src = inputs(spark, folder) if folder else None
    return Warehouse.create(
        spark, fresh_folder(spark, name), CALENDAR,
        dim_plate=src.dim_plate() if seed_dimensions and src else None,
        dim_location=src.dim_location() if seed_dimensions and src else None,
        ledger=src.ctrl_process() if seed_ledger and src else None,
        log_sources=[src.path("raw_logs")] if src else [],
        zone=ZONE,
    )


def history_warehouse(spark: SparkSession, folder: str, name: str) -> Warehouse:
    """A warehouse holding the full history loaded in one run."""
    from sightline.plans.loads import full_history_load

    wh = new_warehouse(spark, name, folder)
    full_history_load(wh)
    return wh
