"""Load the sighting log as a stream: one load run per micro-batch.

Each micro-batch goes through the same load job as a batch load (grow
dimensions, write facts, commit in the ledger).  Optionally it then recounts
the days and months its rows touched, so daily and monthly counts stay
current while the log arrives, late rows included: a late row is loaded
whatever its date and its day is recounted from all facts of that day.

Event-time watermarks are not used: they would drop late rows that the
warehouse must keep.  The checkpoint records which micro-batches completed;
a micro-batch replayed after a failure is recognized by the run it already
committed and isn't loaded again, so every log row becomes exactly one fact.
Its recounts are repeated, as the failure may have come between load and recount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.plans.loads import load_batch
from sightline.plans.refresh import refresh_days, refresh_months
from sightline.plans.warehouse import Warehouse
from sightline.session import materialize
from sightline.sources.schemas import RAW_LOGS


def log_batch_handler(wh: Warehouse, stream_name: str, recount_days: bool = False, recount_months: bool = False):
    """The ``foreachBatch`` function that loads one micro-batch as one run."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = wh.stream_batch_run(stream_name, batch_id)
        if run_id is None:
            bounds = batch.agg(F.min("id"), F.max("id")).collect()[0]
            if bounds[0] is None:
                return
            run_id = load_batch(wh, batch, int(bounds[0]), int(bounds[1]), stream=(stream_name, int(batch_id))).process_id
        if not (recount_days or recount_months):
            return
        # A row for each day at most, stored because a recount reads them several times.
        days = wh.read_run_facts(run_id).where(F.col("date_key") > 0).select("date_key").distinct()
        touched = materialize(days.coalesce(1), "touched-days")
        if recount_days:
            refresh_days(wh, touched)
        if recount_months:
            months = touched.join(F.broadcast(wh.read_dim_date().select("date_key", "calendar_year_month")),
                                  "date_key").select("calendar_year_month").distinct()
            refresh_months(wh, materialize(months, "touched-months"))

    return handle


def start_log_stream(spark: SparkSession, wh: Warehouse, source: str, checkpoint: str, stream_name: str = "raw_logs",
                     files_per_batch: int = 1, recount_days: bool = False, recount_months: bool = False,
                     available_now: bool = True) -> StreamingQuery:
    """Start loading log files arriving under ``source``.

    ``available_now`` processes what is there and stops (scheduled runs);
    otherwise the query keeps polling.  Files are taken oldest first.
    """
    stream = spark.readStream.schema(RAW_LOGS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = (
        stream.writeStream.foreachBatch(log_batch_handler(wh, stream_name, recount_days, recount_months))
        .option("checkpointLocation", checkpoint)
        .queryName(f"load-{stream_name}-{abs(hash(checkpoint)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
