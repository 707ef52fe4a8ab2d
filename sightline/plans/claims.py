"""Run ids and the right to load, each taken by one run only.

A run takes its id by creating the file ``claims/<id>``, which succeeds for one of several
runs that try at the same moment.  A load that finds another one under way stops.  A load
that lost its driver never ends, so its claim counts for ``LEASE`` only; a caller that knows
better, such as a scheduler restarting a job, takes over at once.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sightline.operators.ledger import FAILURE, LOAD, RUNNING
from sightline.plans.warehouse import Warehouse

LEASE = dt.timedelta(hours=12)


class LoadBusy(RuntimeError):
    """Another load of the same warehouse is under way."""


def _file(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file; False if it exists.  Of callers at the same moment one succeeds.

    The file system must create files atomically, as HDFS and local disks do.
    """
    system, target = _file(spark, path)
    if system.getScheme() == "file":  # Hadoop's own check for local files is not atomic
        local = target.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            with open(local, "x", encoding="utf-8") as file:
                file.write(text)
        except FileExistsError:
            return False
        return True
    try:
        stream = system.create(target, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    return True


def read_small_files(spark: SparkSession, path: str, since: float = 0) -> dict[int, str]:
    """The texts of the files in a folder that have a number for a name, if changed since then."""
    system, folder = _file(spark, path)
    found = {}
    for status in system.listStatus(folder) if system.exists(folder) else []:
        name = status.getPath().getName()
        if name.isdigit() and status.getModificationTime() >= since * 1000:
            stream = system.open(status.getPath())
            found[int(name)] = bytes(stream.readAllBytes()).decode()
            stream.close()
    return found


def claim_run(wh: Warehouse, config_id: int, take_over: bool = True, lease: dt.timedelta = LEASE) -> int:
    """A run id that no other run has.

    For a load, earlier ones that never ended are recorded as failed, which hides their
    facts.  Without ``take_over``, one claimed within the lease is still under way:
    ``LoadBusy`` is raised and nothing changes.
    """
    while True:
        # An empty claim is being written.
        claims = read_small_files(wh.spark, wh.path("claims"), time.time() - lease.total_seconds())
        running = (F.col("process_config_id") == LOAD) & (F.col("status") == RUNNING)
        last, known, open_loads = wh.read_ledger().agg(
            F.max("id"), F.collect_set(F.when(F.col("id").isin(list(claims)), F.col("id"))), F.collect_set(F.when(running, F.col("id")))).collect()[0]
        if config_id == LOAD:
            busy = [i for i, kind in claims.items() if i in open_loads or (i not in known and kind in (str(LOAD), ""))]
            if busy and not take_over:
                raise LoadBusy(f"load run {busy[0]} is under way; take over if it was lost")
            for run_id in open_loads:
                give_up(wh, run_id)
        run_id = max([last or 0, *claims]) + 1
        if create_once(wh.spark, f"{wh.path('claims')}/{run_id}", str(config_id)):
            return run_id


def release_run(wh: Warehouse, run_id: int) -> None:
    """Give back the id that this run has just claimed and had no use for."""
    system, target = _file(wh.spark, f"{wh.path('claims')}/{run_id}")
    system.delete(target, False)


def give_up(wh: Warehouse, run_id: int) -> None:
    """Record a load that never ended as failed."""
    row = wh.read_ledger().where(F.col("id") == run_id).collect()[0]
    wh.record_run(run_id, LOAD, FAILURE, row["start_log_id"], row["end_log_id"], created_at=row["created_at"])
