"""The warehouse: a folder of Parquet tables whose visibility the run ledger decides.

Plain Parquet has no update or delete, so no job rewrites another run's files:

* Facts are appended under ``process_id=<run>/month_key=<yyyymm>``.  A fact is
  visible unless its load run failed, and active once the run succeeded.
* Rollup rows are appended under ``process_id=<run>`` together with the periods
  (days or months) the run replaces.  Each period belongs to the latest
  successful run that claims it, so a successful run replaces exactly its
  periods and a failed run changes nothing.
* Dimension members are appended under ``process_id=<run>``, log rows and images
  under ``segment=<n>``.  The ledger only grows.  A ledger row is written when
  a run starts and again when it ends; the latest row of a run is its state,
  and the final row is the commit point.
* A correction writes the partitions it changes again under ``rewrite_id=<run>`` and
  names those they stand for.  Readers follow once the correction has succeeded.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.captures import DEFAULT_ZONE
from sightline.functions.calendar import DEFAULT_FISCAL_OFFSET
from sightline.operators.dates import date_dimension, extend_date_dimension
from sightline.operators.dimensions import LOCATION, PLATE, DimensionSpec, dimension_stats
from sightline.operators.ledger import DAILY, FAILURE, LEDGER_COLUMNS, LOAD, MONTHLY, REWRITE, SUCCESS
from sightline.sources import schemas as S
from sightline.sources.tables import read_table, write_table

STORED_FACTS = S.with_fields(
    S._schema(*[(f.name, f.dataType) for f in S.FCT_LOGS.fields if f.name not in ("is_active", "process_id")]),
    ("process_id", S.BIGINT), ("month_key", S.INT), ("rewrite_id", S.BIGINT),
)
REWRITE_ID = ("rewrite_id", S.BIGINT)
STORED_LEDGER = S.with_fields(S.CTRL_PROCESS, ("revision", S.BIGINT))
DAILY_PERIODS = S._schema(("date_key", S.INT), ("process_id", S.BIGINT))
MONTHLY_PERIODS = S._schema(("calendar_year_month", S.STRING), ("process_id", S.BIGINT))
STORED_LOG = S.with_fields(S.RAW_LOGS, ("segment", S.BIGINT), REWRITE_ID)
STORED_IMAGES = S.with_fields(S.IMAGES, ("segment", S.BIGINT), REWRITE_ID)
# Former spellings and keys of merged plates, and the key that took their place.
MERGED_PLATES = S._schema(
    ("plate_key", S.BIGINT), ("plate_number", S.STRING), ("survivor_key", S.BIGINT), ("process_id", S.BIGINT), REWRITE_ID,
)
# Partitions that a correction wrote anew: their folders within the table.
REWRITTEN = S._schema(("table_name", S.STRING), ("folder", S.STRING), ("process_id", S.BIGINT))
LOG_SEGMENTS = S._schema(
    ("segment", S.BIGINT), ("first_id", S.BIGINT), ("last_id", S.BIGINT), ("rows", S.BIGINT),
    ("stream", S.STRING), ("batch_id", S.BIGINT), ("committed_at", S.LOCAL_TS),
)
STREAM_CLAIMS = S._schema(("stream", S.STRING), ("batch_id", S.BIGINT), ("process_id", S.BIGINT))

ROLLUPS = {
    DAILY: ("agg_daily", "agg_daily_periods", S.AGG_DAILY, DAILY_PERIODS, "date_key"),
    MONTHLY: ("agg_monthly", "agg_monthly_periods", S.AGG_MONTHLY, MONTHLY_PERIODS, "calendar_year_month"),
}
DIMENSIONS = {PLATE.kind: "dim_plate", LOCATION.kind: "dim_location"}
# Tables whose partitions can be written anew, and what they are partitioned by.
CORRECTABLE = {
    "fct_logs": (STORED_FACTS, ["process_id", "month_key"]),
    "dim_plate": (S.with_fields(S.DIM_PLATE, ("process_id", S.BIGINT), REWRITE_ID), ["process_id"]),
    "dim_location": (S.with_fields(S.DIM_LOCATION, ("process_id", S.BIGINT), REWRITE_ID), ["process_id"]),
    "merged_plates": (MERGED_PLATES, ["process_id"]),
    "raw_logs": (STORED_LOG, ["segment"]),
    "images": (STORED_IMAGES, ["segment"]),
}


def partition_folder(table: str) -> Column:
    """The folder of a stored row within its table."""
    return F.concat_ws("/", *[F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in [*CORRECTABLE[table][1], "rewrite_id"]])


class Warehouse:
    """Paths, typed reads and appends of one warehouse folder.

    ``log_sources`` are read-only Parquet tables holding the sighting log
    (for example the operational copy); rows appended by ingestion go to the
    warehouse's own log segments.  Both together are the log.
    """

    def __init__(self, spark: SparkSession, root: str, log_sources: list[str] | tuple[str, ...] = (),
                 zone: str = DEFAULT_ZONE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_sources = list(log_sources)
        self.zone = zone
        # A reader of a published version keeps to that version's copy of the ledger.
        self.pinned_ledger: str | None = None

    # -- layout ---------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str, schema) -> DataFrame:
        return read_table(self.spark, self.path(table), schema, missing_ok=True)

    def append_rows(self, table: str, rows: DataFrame, rewrite_id: int = 0, sort_within: list[str] | None = None) -> None:
        """Append rows to a correctable table, under the partitions they name."""
        schema, partitions = CORRECTABLE[table]
        stored = rows.withColumn("rewrite_id", F.lit(int(rewrite_id)).cast("bigint")).select(*[f.name for f in schema.fields])
        write_table(stored, self.path(table), partition_by=[*partitions, "rewrite_id"], sort_within=sort_within)

    def read_stored(self, table: str) -> DataFrame:
        """The rows of a correctable table as the latest successful corrections left them.

        Whether a warehouse has been corrected at all is known from its folders, so
        that others read without further jobs.  The lists collected here have an entry
        for each correction, or for each partition one wrote anew.  As filters on the
        partitions they keep superseded files from being read.
        """
        rows = self._read(table, CORRECTABLE[table][0])
        rewritten = self._read("rewritten", REWRITTEN)
        if not rewritten.inputFiles():
            return rows
        done = [row["process_id"] for row in self.run_ids(REWRITE, (SUCCESS,)).collect()]
        replaced = rewritten.where((F.col("table_name") == table) & F.col("process_id").isin(done)).select("folder").distinct().collect()
        return rows.where(F.col("rewrite_id").isin([0, *done]) & ~partition_folder(table).isin([row["folder"] for row in replaced]))

    @classmethod
    def create(cls, spark: SparkSession, root: str, calendar: tuple[str, str], *,
               fiscal_offset: int = DEFAULT_FISCAL_OFFSET, dim_plate: DataFrame | None = None,
               dim_location: DataFrame | None = None, ledger: DataFrame | None = None,
               log_sources: list[str] | tuple[str, ...] = (), zone: str = DEFAULT_ZONE) -> "Warehouse":
        """Lay down a new warehouse: the calendar and the seeded tables.

        Tables that nothing has written yet read as empty.
        """
        wh = cls(spark, root, log_sources, zone)
        # One row per day: a single file is plenty.
        write_table(date_dimension(spark, calendar[0], calendar[1], fiscal_offset).coalesce(1), wh.path("dim_date"))

        if dim_plate is not None:
            wh.append_dim(PLATE, dim_plate, 0)
        if dim_location is not None:
            wh.append_dim(LOCATION, dim_location, 0)
        if ledger is not None:
            write_table(ledger.select(*LEDGER_COLUMNS).withColumn("revision", F.lit(0).cast("bigint")),
                        wh.path("ctrl_process"))
        return wh

    @classmethod
    def open(cls, spark: SparkSession, root: str, log_sources: list[str] | tuple[str, ...] = (),
             zone: str = DEFAULT_ZONE) -> "Warehouse":
        """An existing warehouse; fails when ``root`` holds no calendar."""
        read_table(spark, f"{root.rstrip('/')}/dim_date", S.DIM_DATE).limit(1).count()
        return cls(spark, root, log_sources, zone)

    # -- clock ----------------------------------------------------------------
    def clock(self) -> dt.datetime:
        """Local wall-clock time of the warehouse's zone, whole seconds."""
        return dt.datetime.now(ZoneInfo(self.zone)).replace(tzinfo=None, microsecond=0)

    # -- ledger ---------------------------------------------------------------
    def read_ledger(self) -> DataFrame:
        """The latest state of every run: one row per id."""
        rows = self._read(self.pinned_ledger or "ctrl_process", STORED_LEDGER)
        latest = rows.groupBy("id").agg(F.max_by(F.struct(*LEDGER_COLUMNS), "revision").alias("r"))
        return latest.select(*[F.col(f"r.{c}").alias(c) for c in LEDGER_COLUMNS])

    def next_run_id(self) -> int:
        value = self._read("ctrl_process", STORED_LEDGER).agg(F.max("id")).collect()[0][0]
        return int(value or 0) + 1

    def record_run(self, run_id: int, config_id: int, status: str, start_log_id=None, end_log_id=None,
                   start_date_key=None, end_date_key=None, created_at: dt.datetime | None = None) -> None:
        """Append one state of a run to the ledger; the latest state wins on read."""
        if self.pinned_ledger:
            raise PermissionError("a published version can only be read")
        now = self.clock()
        # Counted up per run, so that a clock set back can't revive an earlier state.
        latest = self._read("ctrl_process", STORED_LEDGER).where(F.col("id") == int(run_id)).agg(F.max("revision")).collect()[0][0]
        revision = int(latest or 0) + 1
        row = (int(run_id), int(config_id), status,
               None if start_log_id is None else int(start_log_id),
               None if end_log_id is None else int(end_log_id),
               None if start_date_key is None else int(start_date_key),
               None if end_date_key is None else int(end_date_key),
               created_at or now, now, int(revision))
        write_table(self.spark.createDataFrame([row], STORED_LEDGER).coalesce(1), self.path("ctrl_process"))

    def run_ids(self, config_id: int, statuses: tuple[str, ...] | None = None) -> DataFrame:
        runs = self.read_ledger().where(F.col("process_config_id") == config_id)
        if statuses is not None:
            runs = runs.where(F.col("status").isin(*statuses))
        return runs.select(F.col("id").alias("process_id"), "status")

    # -- calendar and dimensions ----------------------------------------------
    def read_dim_date(self) -> DataFrame:
        return self._read("dim_date", S.DIM_DATE)

    def append_dim_date(self, rows: DataFrame) -> None:
        write_table(rows, self.path("dim_date"))

    def extend_calendar(self, begin, end, fiscal_offset: int = DEFAULT_FISCAL_OFFSET) -> int:
        """Add the days of ``[begin, end]`` the calendar lacks; returns how many.

        Existing days keep their rows, so ``date_key`` stays unique.  Facts
        already loaded keep their keys until ``corrections.extend_calendar`` gives them
        theirs; rows dated on a new day resolve to it in later loads.
        """
        fresh = extend_date_dimension(self.read_dim_date(), begin, end, fiscal_offset).checkpoint(eager=True)
        added = fresh.count()
        if added:
            self.append_dim_date(fresh)
        return added

    def read_dim(self, spec: DimensionSpec) -> DataFrame:
        return self.read_stored(DIMENSIONS[spec.kind]).select(spec.key, spec.name)

    def read_lookup_dim(self, spec: DimensionSpec) -> DataFrame:
        """The dimension with the spellings of merged members, which lead to the key that took their place."""
        dim = self.read_dim(spec)
        if spec is not PLATE:
            return dim
        return dim.unionByName(self.read_stored("merged_plates").select(F.col("survivor_key").alias("plate_key"), "plate_number"))

    def largest_key(self, spec: DimensionSpec) -> tuple[int, int]:
        """Rows ever stored for a dimension, and the largest key given, also to members since removed."""
        table = DIMENSIONS[spec.kind]
        return dimension_stats(self._read(table, CORRECTABLE[table][0]), spec)

    def append_dim(self, spec: DimensionSpec, rows: DataFrame, process_id: int) -> None:
        """Add members under the run that found them, 0 for those a warehouse starts with."""
        self.append_rows(DIMENSIONS[spec.kind], rows.select(spec.key, spec.name, F.lit(int(process_id)).cast("bigint").alias("process_id")))

    # -- the log --------------------------------------------------------------
    def read_log(self) -> DataFrame:
        """Log sources plus committed appended segments, as one typed table."""
        log = self.read_appended_log()
        for source in self.log_sources:
            log = read_table(self.spark, source, S.RAW_LOGS).unionByName(log)
        return log

    def log_id_bounds(self) -> DataFrame:
        """Small table of ids that holds the log's smallest and largest id.

        Each log source contributes its own min and max, a plain aggregate
        that reads only the id column (and that a V2 Parquet reader with
        aggregate pushdown answers from file footers); appended segments
        contribute the first and last ids their commit rows recorded.  So
        finding the high-water mark never reads more than the id column.
        """
        parts = [
            read_table(self.spark, source, S.RAW_LOGS).agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
            for source in self.log_sources
        ]
        parts.append(self._read("log_segments", LOG_SEGMENTS).select(
            F.col("first_id").alias("lo"), F.col("last_id").alias("hi")))
        both = parts[0]
        for part in parts[1:]:
            both = both.unionByName(part)
        return both.select(F.explode(F.array("lo", "hi")).alias("id")).where(F.col("id").isNotNull())

    def append_log_segment(self, rows: DataFrame, segment: int) -> None:
        self.append_rows("raw_logs", rows.withColumn("segment", F.lit(int(segment)).cast("bigint")), sort_within=["id"])

    def read_appended_log(self) -> DataFrame:
        """Rows of all committed appended segments."""
        committed = self._read("log_segments", LOG_SEGMENTS).select("segment").distinct()
        return self.read_stored("raw_logs").join(F.broadcast(committed), "segment", "left_semi").select(*S.RAW_LOGS.names)

    def read_log_segment(self, segment: int) -> DataFrame:
        """The rows of one appended segment, committed or not."""
        return self.read_stored("raw_logs").where(F.col("segment") == int(segment)).select(*S.RAW_LOGS.names)

    def commit_log_segment(self, segment: int, first_id, last_id, rows: int, stream: str | None = None,
                           batch_id: int | None = None) -> None:
        row = (int(segment), first_id, last_id, int(rows), stream, batch_id, self.clock())
        write_table(self.spark.createDataFrame([row], LOG_SEGMENTS).coalesce(1), self.path("log_segments"))

    def read_log_segments(self) -> DataFrame:
        return self._read("log_segments", LOG_SEGMENTS)

    def next_segment(self) -> int:
        stored = self._read("raw_logs", STORED_LOG).select("segment")
        value = stored.agg(F.max("segment")).collect()[0][0]
        committed = self.read_log_segments().agg(F.max("segment")).collect()[0][0]
        return max(int(value or 0), int(committed or 0)) + 1

    # -- facts ----------------------------------------------------------------
    def append_facts(self, facts: DataFrame, rewrite_id: int = 0) -> None:
        month = F.when(F.col("date_key") > 0, F.floor(F.col("date_key") / 100)).otherwise(-1).cast("int")
        self.append_rows("fct_logs", facts.withColumn("month_key", month), rewrite_id, sort_within=["date_key"])

    def read_stored_facts(self) -> DataFrame:
        return self.read_stored("fct_logs")

    def read_facts(self, keep_month_key: bool = False) -> DataFrame:
        """Visible facts with ``is_active``: runs not failed; active once successful.

        The run table is one row per load run and is broadcast; the join on the
        partition column lets Spark prune the partitions of other runs.
        """
        runs = self.run_ids(LOAD).where(F.col("status") != FAILURE).select(
            "process_id", (F.col("status") == SUCCESS).alias("is_active")
        )
        facts = self.read_stored_facts().join(F.broadcast(runs), "process_id", "inner")
        cols = [f.name for f in S.FCT_LOGS.fields] + (["month_key"] if keep_month_key else [])
        return facts.select(*cols)

    def read_run_facts(self, process_id: int) -> DataFrame:
        return self.read_stored_facts().where(F.col("process_id") == int(process_id))

    # -- rollups --------------------------------------------------------------
    def append_rollup(self, config_id: int, rows: DataFrame, periods: DataFrame, process_id: int) -> None:
        """Write one rollup run's rows and the periods it replaces."""
        table, period_table, schema, period_schema, period_col = ROLLUPS[config_id]
        write_table(rows.select(*[f.name for f in schema.fields]), self.path(table), partition_by=["process_id"],
                    sort_within=[period_col])
        marks = periods.select(period_col).distinct().withColumn("process_id", F.lit(int(process_id)).cast("bigint"))
        write_table(marks.select(*[f.name for f in period_schema.fields]), self.path(period_table),
                    partition_by=["process_id"])

    def append_monthly_run(self, rows: DataFrame, process_id: int, emptied: DataFrame | None = None) -> None:
        """Write one monthly run's rows, then claim the months they cover.

        The months are read back from the run's own partition (pruned), so the
        counts are computed once.  ``emptied`` adds months that have no facts left.
        """
        table, period_table, schema, period_schema, _ = ROLLUPS[MONTHLY]
        write_table(rows.select(*[f.name for f in schema.fields]), self.path(table), partition_by=["process_id"],
                    sort_within=["calendar_year_month"])
        months = self.read_run_rollup(MONTHLY, process_id).select("calendar_year_month").distinct()
        if emptied is not None:
            months = months.unionByName(emptied.select("calendar_year_month")).distinct()
        write_table(months.withColumn("process_id", F.lit(int(process_id)).cast("bigint")),
                    self.path(period_table), partition_by=["process_id"])

    def read_run_rollup(self, config_id: int, process_id: int) -> DataFrame:
        table, _, schema, _, _ = ROLLUPS[config_id]
        return self._read(table, schema).where(F.col("process_id") == int(process_id))

    def period_owners(self, config_id: int) -> DataFrame:
        """The run each period currently belongs to: the latest successful claim.

        One row per period (day or month), so it is bounded by the calendar.
        """
        _, period_table, _, period_schema, period_col = ROLLUPS[config_id]
        claims = self._read(period_table, period_schema)
        good = self.run_ids(config_id, (SUCCESS,)).select("process_id")
        return claims.join(F.broadcast(good), "process_id", "left_semi").groupBy(period_col).agg(
            F.max("process_id").alias("process_id")
        )

    def read_rollup(self, config_id: int) -> DataFrame:
        """The current rollup table: each period's rows from its owning run."""
        table, _, schema, _, period_col = ROLLUPS[config_id]
        rows = self._read(table, schema)
        owners = F.broadcast(self.period_owners(config_id))
        return rows.join(owners, [period_col, "process_id"], "left_semi").select(*[f.name for f in schema.fields])

    def read_daily(self) -> DataFrame:
        return self.read_rollup(DAILY)

    def read_monthly(self) -> DataFrame:
        return self.read_rollup(MONTHLY)

    # -- uploads --------------------------------------------------------------
    def append_images(self, images: DataFrame, segment: int = 0) -> None:
        """Store images under the log segment they came with, 0 without one."""
        self.append_rows("images", images.withColumn("segment", F.lit(int(segment)).cast("bigint")))

    def read_images(self) -> DataFrame:
        return self.read_stored("images").select(*S.IMAGES.names)

    def append_quarantine(self, files: DataFrame) -> None:
        write_table(files.select("capture_id", "ordinal", "content"), self.path("quarantine_files"))

    def read_quarantine(self) -> DataFrame:
        return self._read("quarantine_files", S.CAPTURE_FILES)

    # -- stream bookkeeping ---------------------------------------------------
    def claim_stream_batch(self, stream: str, batch_id: int, process_id: int) -> None:
        row = (stream, int(batch_id), int(process_id))
        write_table(self.spark.createDataFrame([row], STREAM_CLAIMS).coalesce(1), self.path("stream_claims"))

    def stream_batch_run(self, stream: str, batch_id: int, config_id: int = LOAD) -> int | None:
        """The successful run that handled this micro-batch already, if any."""
        claims = self._read("stream_claims", STREAM_CLAIMS).where(
            (F.col("stream") == stream) & (F.col("batch_id") == int(batch_id))
        )
        good = self.run_ids(config_id, (SUCCESS,)).select("process_id")
        return claims.join(good, "process_id", "left_semi").agg(F.max("process_id")).collect()[0][0]


__all__ = ["Warehouse", "STORED_FACTS", "DAILY", "MONTHLY", "LOAD"]
