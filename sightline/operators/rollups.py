"""Daily and monthly counts of active facts, their windows and replacement rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.keys import UNKNOWN_KEY, date_key_of
from sightline.operators.facts import active_facts
from sightline.operators.joins import checked_broadcast

DAILY_COLUMNS = [
    "date_key", "full_date", "plate_key", "plate_number", "location_key", "counts",
    "dt_last_changed", "process_id", "is_active",
]
MONTHLY_COLUMNS = [
    "calendar_year_month", "calendar_year", "month_of_year", "plate_key", "plate_number", "location_key",
    "counts", "dt_last_changed", "process_id", "is_active",
]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def day_key(value: str | dt.date) -> int:
    d = _date(value)
    return d.year * 10000 + d.month * 100 + d.day


def trailing_days_window(as_of: str | dt.date, days: int = 3) -> tuple[dt.date, dt.date]:
    """The as-of day and the ``days - 1`` calendar days before it."""
    end = _date(as_of)
    return end - dt.timedelta(days=days - 1), end


def two_month_window(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """First day of the month before ``as_of`` to the last day of its month."""
    d = _date(as_of)
    first_this = d.replace(day=1)
    first_last = (first_this - dt.timedelta(days=1)).replace(day=1)
    next_month = (first_this + dt.timedelta(days=32)).replace(day=1)
    return first_last, next_month - dt.timedelta(days=1)


def date_range_bounds(facts: DataFrame, dim_date: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Log-id and date-key bounds of active facts dated in ``[start, end]``.

    One row; all NULL when no fact falls in the range.  Only calendar days
    count, so the unknown date never does.  The calendar rows of the range
    are a broadcast semi-join, which also prunes fact partitions by month.
    """
    lo, hi = day_key(start), day_key(end)
    days = dim_date.where(F.col("full_date").between(F.lit(_date(start)), F.lit(_date(end)))).select("date_key")
    inside = active_facts(facts, lo, hi).join(F.broadcast(days), "date_key", "left_semi")
    return inside.agg(
        F.min("log_id").cast("bigint").alias("start_log_id"),
        F.max("log_id").cast("bigint").alias("end_log_id"),
        F.min("date_key").cast("int").alias("start_date_key"),
        F.max("date_key").cast("int").alias("end_date_key"),
    )


def trailing_days_bounds(facts: DataFrame, dim_date: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Bounds for the default daily window: as-of day and the two days before."""
    return date_range_bounds(facts, dim_date, *trailing_days_window(as_of))


def two_month_bounds(facts: DataFrame, dim_date: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Bounds for the monthly window: last month and this month, whole."""
    return date_range_bounds(facts, dim_date, *two_month_window(as_of))


def _wall_clock(value: dt.datetime):
    """A local wall-clock literal, independent of the session's time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def _plate_names(dim_plate: DataFrame) -> DataFrame:
    return checked_broadcast(dim_plate.select("plate_key", "plate_number"))


def daily_counts(facts: DataFrame, dim_date: DataFrame, dim_plate: DataFrame, lo_key: int | None,
                 hi_key: int | None, process_id: int, run_time: dt.datetime) -> DataFrame:
    """Active facts counted per day, plate and location over ``[lo_key, hi_key]``.

    Counting happens first (partial then final hash aggregate) and the labels
    are joined to the much smaller result.  Repeats count; days without facts
    have no row.
    """
    counts = (
        active_facts(facts, lo_key, hi_key)
        .groupBy("date_key", "plate_key", "location_key")
        .agg(F.count(F.lit(1)).alias("counts"))
    )
    return label_daily(counts, dim_date, dim_plate, process_id, run_time)


def label_daily(counts: DataFrame, dim_date: DataFrame, dim_plate: DataFrame, process_id: int,
                run_time: dt.datetime) -> DataFrame:
    """Add calendar day, stored plate spelling and run stamps to daily counts."""
    days = F.broadcast(dim_date.select("date_key", "full_date"))
    labelled = counts.join(days, "date_key", "left").join(_plate_names(dim_plate), "plate_key", "left")
    return labelled.select(
        F.col("date_key").cast("int"),
        "full_date",
        F.col("plate_key").cast("bigint"),
        "plate_number",
        F.col("location_key").cast("bigint"),
        F.col("counts").cast("bigint"),
        _wall_clock(run_time).alias("dt_last_changed"),
        F.lit(int(process_id)).cast("bigint").alias("process_id"),
        F.lit(True).alias("is_active"),
    )


def monthly_counts(facts: DataFrame, dim_date: DataFrame, dim_plate: DataFrame, lo_key: int | None,
                   hi_key: int | None, process_id: int, run_time: dt.datetime) -> DataFrame:
    """Active facts counted per calendar month, plate and location.

    Reads the facts, never the daily rows.  The month comes from the calendar
    by a broadcast join on ``date_key`` ahead of the partial aggregate.
    """
    months = F.broadcast(dim_date.select("date_key", "calendar_year_month", "calendar_year", "month_of_year"))
    counts = (
        active_facts(facts, lo_key, hi_key)
        .join(months, "date_key", "inner")
        .groupBy("calendar_year_month", "calendar_year", "month_of_year", "plate_key", "location_key")
        .agg(F.count(F.lit(1)).alias("counts"))
    )
    labelled = counts.join(_plate_names(dim_plate), "plate_key", "left")
    return labelled.select(
        "calendar_year_month",
        F.col("calendar_year").cast("smallint"),
        F.col("month_of_year").cast("tinyint"),
        F.col("plate_key").cast("bigint"),
        "plate_number",
        F.col("location_key").cast("bigint"),
        F.col("counts").cast("bigint"),
        _wall_clock(run_time).alias("dt_last_changed"),
        F.lit(int(process_id)).cast("bigint").alias("process_id"),
        F.lit(True).alias("is_active"),
    )


def touched_months(agg_monthly: DataFrame, process_id: int) -> DataFrame:
    """The distinct months one monthly run produced: the months it replaces."""
    return agg_monthly.where(F.col("process_id") == int(process_id)).select("calendar_year_month").distinct()


def replace_daily(existing: DataFrame, fresh: DataFrame, lo_key: int, hi_key: int) -> DataFrame:
    """Stored daily rows outside ``[lo_key, hi_key]`` plus every fresh row.

    In-range stored rows vanish even on days that have no fresh row.
    """
    kept = existing.where(~F.col("date_key").between(int(lo_key), int(hi_key)))
    return kept.unionByName(fresh.select(*existing.columns))


def replace_monthly(existing: DataFrame, fresh: DataFrame, process_id: int) -> DataFrame:
    """Stored monthly rows minus older runs' rows in the months the fresh run made."""
    months = F.broadcast(touched_months(fresh, process_id))
    older_in_touched = existing.join(months, "calendar_year_month", "left_semi").where(
        F.col("process_id") < int(process_id)
    )
    kept = existing.join(
        older_in_touched.select("calendar_year_month", "plate_key", "location_key", "process_id"),
        ["calendar_year_month", "plate_key", "location_key", "process_id"],
        "left_anti",
    )
    return kept.unionByName(fresh.select(*existing.columns))


def rollback_rollup(agg: DataFrame, process_id: int) -> DataFrame:
    """Rollup rows without those of one failed run."""
    return agg.where(F.col("process_id") != int(process_id))


def rollup_reconciliation(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per month: daily and monthly totals and the keys whose sums differ.

    Both sides are reduced to one row per (month, plate, location) and grouped
    together, so a key missing on one side counts as 0 without an outer join.
    """
    d = daily.select(
        F.date_format(F.col("full_date"), "yyyy-MM").alias("calendar_year_month"),
        "plate_key", "location_key", F.col("counts").alias("_d"), F.lit(0).cast("bigint").alias("_m"),
    )
    m = monthly.select(
        "calendar_year_month", "plate_key", "location_key", F.lit(0).cast("bigint").alias("_d"),
        F.col("counts").alias("_m"),
    )
    per_key = d.unionByName(m).groupBy("calendar_year_month", "plate_key", "location_key").agg(
        F.sum("_d").alias("d"), F.sum("_m").alias("m")
    )
    return per_key.groupBy("calendar_year_month").agg(
        F.sum("d").cast("bigint").alias("daily_total"),
        F.sum("m").cast("bigint").alias("monthly_total"),
        F.count(F.when(F.col("d") != F.col("m"), 1)).cast("bigint").alias("mismatched_keys"),
    ).withColumn("agree", F.col("mismatched_keys") == 0)


def stale_days(facts: DataFrame, daily: DataFrame) -> DataFrame:
    """Calendar days whose daily counts lag the active facts.

    One row per day where the facts on that day and the daily counts stored
    for it differ, for example after late rows were loaded outside the daily
    window, or for days no daily run has covered.  Both sides are reduced per
    day and grouped together, so no outer join is needed.
    """
    f = facts.where(F.col("is_active") & (F.col("date_key") != UNKNOWN_KEY)).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_f"))
    d = daily.groupBy("date_key").agg(F.sum("counts").alias("_d"))
    both = f.select("date_key", "_f", F.lit(0).cast("bigint").alias("_d")).unionByName(
        d.select("date_key", F.lit(0).cast("bigint").alias("_f"), "_d"))
    per_day = both.groupBy("date_key").agg(F.sum("_f").cast("bigint").alias("facts"),
                                           F.sum("_d").cast("bigint").alias("counted"))
    return per_day.where(F.col("facts") != F.col("counted"))


__all__ = [
    "DAILY_COLUMNS", "MONTHLY_COLUMNS", "UNKNOWN_KEY", "date_key_of", "daily_counts", "monthly_counts",
    "date_range_bounds", "trailing_days_bounds", "two_month_bounds", "touched_months", "replace_daily",
    "replace_monthly", "rollback_rollup", "rollup_reconciliation", "day_key", "stale_days",
]
