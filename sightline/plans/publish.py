"""Publish a warehouse, so that every reader sees one whole version of all its tables.

The ledger decides which stored rows are visible.  A version is therefore just a copy of the
ledger, with one row for each run; no data is copied.  It is written beside the published
one, and a small file then names it as the latest.  A reader looks that up once, when it
opens the warehouse, and keeps its version whatever is loaded, counted or corrected later.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sightline.functions.captures import DEFAULT_ZONE
from sightline.plans.claims import create_once, read_small_files
from sightline.plans.runs import StepHook, step
from sightline.plans.warehouse import Warehouse
from sightline.sources.tables import write_table

VERSIONS = "published/versions"


def published_versions(wh: Warehouse) -> dict[int, str]:
    """The ledger table of each version; a version whose file is still being written has none yet."""
    files = read_small_files(wh.spark, wh.path(VERSIONS))
    return {number: text.strip() for number, text in files.items() if text.endswith("\n")}


def publish(wh: Warehouse, after_step: StepHook = None) -> int:
    """Make the warehouse as it is now the version that readers open; returns its number.

    A call that stops midway changes nothing for readers.
    """
    ledger = f"published/ledger-{uuid.uuid4().hex[:12]}"
    write_table(wh.read_ledger().withColumn("revision", F.lit(0).cast("bigint")).coalesce(1), wh.path(ledger), mode="errorifexists")
    step(after_step, "ledger")
    number = max(published_versions(wh), default=0) + 1
    while not create_once(wh.spark, f"{wh.path(VERSIONS)}/{number}", f"{ledger}\n"):
        number += 1
    return number


def open_published(spark: SparkSession, root: str, version: int | None = None, log_sources: list[str] | tuple[str, ...] = (),
                   zone: str = DEFAULT_ZONE) -> Warehouse:
    """The latest published version, or a given one, to read only."""
    wh = Warehouse.open(spark, root, log_sources, zone)
    versions = published_versions(wh)
    if not versions:
        raise LookupError(f"no version of {root} has been published")
    wh.pinned_ledger = versions[max(versions) if version is None else version]
    return wh
