"""The run ledger: last successful runs, the next load range and change detection.

Each row is one run: ``process_config_id`` 1 is a load, 2 a daily rollup,
3 a monthly rollup and 4 a correction of stored rows; ``status`` 'SU' is success and 'ER' failure, anything else
is unfinished ('PS' running, 'LR' loaded and waiting to be promoted).  Loads record their inclusive log-id range; rollups also record
the date-key bounds they covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.sources.schemas import CTRL_PROCESS

LOAD, DAILY, MONTHLY, REWRITE = 1, 2, 3, 4
# Run states: success, failure, in progress, and loaded awaiting promotion.
SUCCESS, FAILURE, RUNNING, LOADED = "SU", "ER", "PS", "LR"
LEDGER_COLUMNS = [f.name for f in CTRL_PROCESS.fields]
BOUND_COLUMNS = ["start_log_id", "end_log_id", "start_date_key", "end_date_key"]


def last_success(runs: DataFrame) -> DataFrame:
    """The successful run with the highest id, for each job kind.

    Status is compared exactly.  The ledger holds one row per run, so the
    grouped ``max_by`` is a small aggregate.
    """
    best = (
        runs.where(F.col("status") == SUCCESS)
        .groupBy("process_config_id")
        .agg(F.max_by(F.struct(*LEDGER_COLUMNS), "id").alias("r"))
    )
    return best.select(*[F.col(f"r.{c}").alias(c) for c in LEDGER_COLUMNS])


def last_successful_end(runs: DataFrame, config_id: int = LOAD) -> int | None:
    """``end_log_id`` of the last successful run of one kind, or None."""
    row = last_success(runs).where(F.col("process_config_id") == config_id).select("end_log_id").collect()
    return None if not row or row[0][0] is None else int(row[0][0])


def next_batch_range(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """The id range of the next load: one row, or none when nothing is new.

    The start is the last successful load's end + 1, or the log's smallest id
    on a first load; the end is the log's largest id.  Failed, waiting and
    running loads do not move the mark.  Both inputs are reduced by one global
    aggregate over their union, so no join is needed.
    """
    last_end = last_success(runs).where(F.col("process_config_id") == LOAD).select("end_log_id")
    both = raw.select(F.col("id").cast("bigint").alias("_id"), F.lit(None).cast("bigint").alias("_end")).unionByName(
        last_end.select(F.lit(None).cast("bigint").alias("_id"), F.col("end_log_id").cast("bigint").alias("_end"))
    )
    stats = both.agg(F.min("_id").alias("lo"), F.max("_id").alias("hi"), F.max("_end").alias("mark"))
    return stats.where(
        F.col("hi").isNotNull() & (F.col("mark").isNull() | (F.col("hi") > F.col("mark")))
    ).select(
        F.coalesce(F.col("mark") + 1, F.col("lo")).cast("bigint").alias("start_log_id"),
        F.col("hi").cast("bigint").alias("end_log_id"),
    )


def needs_refresh(bounds: DataFrame, runs: DataFrame, config_id: int, force: bool = False) -> DataFrame:
    """Fresh bounds of one rollup kind and whether the rollup must run.

    ``refresh`` is false when all four bounds are NULL, or when each equals,
    NULL-safely, the same field of that kind's last successful run; ``force``
    makes it true in any case.  The join is on the kind,
    between one fresh row and at most one ledger row.
    """
    last = last_success(runs).where(F.col("process_config_id") == config_id).select(
        F.col("process_config_id").alias("_cfg"),
        F.lit(True).alias("_has_last"),
        *[F.col(c).alias(f"_last_{c}") for c in BOUND_COLUMNS],
    )
    fresh = bounds.select(F.lit(int(config_id)).alias("_cfg"), *BOUND_COLUMNS)
    joined = fresh.join(last, "_cfg", "left")
    all_null = F.lit(True)
    unchanged = F.coalesce(F.col("_has_last"), F.lit(False))
    for c in BOUND_COLUMNS:
        all_null = all_null & F.col(c).isNull()
        unchanged = unchanged & F.col(c).eqNullSafe(F.col(f"_last_{c}"))
    refresh = F.lit(bool(force)) | (~all_null & ~unchanged)
    return joined.select(
        F.col("_cfg").cast("int").alias("process_config_id"), *BOUND_COLUMNS, refresh.alias("refresh")
    )
