"""The generated date dimension and calendar attributes of any dated table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.calendar import (
    CALENDAR_COLUMNS, DEFAULT_FISCAL_OFFSET, FISCAL_COLUMNS, calendar_columns, fiscal_columns,
)


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_dimension(spark: SparkSession, begin: str | dt.date, end: str | dt.date,
                   fiscal_offset: int = DEFAULT_FISCAL_OFFSET) -> DataFrame:
    """One row per day from ``begin`` to ``end``, both included; empty if begin > end.

    The days come from ``spark.range``, so the table is generated in parallel
    and a reversed range is simply empty.
    """
    first, last = _as_date(begin), _as_date(end)
    days = max((last - first).days + 1, 0)
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    base = spark.range(days).select(day.alias("_d"))
    return base.select(
        *[c.alias(n) for n, c in calendar_columns("_d").items()],
        *[c.alias(n) for n, c in fiscal_columns("_d", fiscal_offset).items()],
    )


def extend_date_dimension(dim_date: DataFrame, begin: str | dt.date, end: str | dt.date,
                          fiscal_offset: int = DEFAULT_FISCAL_OFFSET) -> DataFrame:
    """Calendar rows for the range that ``dim_date`` does not hold yet.

    Appending the result keeps ``date_key`` unique; existing rows are untouched.
    """
    fresh = date_dimension(dim_date.sparkSession, begin, end, fiscal_offset)
    return fresh.join(dim_date.select("date_key"), "date_key", "left_anti").select(*fresh.columns)


def _day_of(value: Column | str) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return F.to_date(col)


def with_calendar_attributes(df: DataFrame, date_col: str) -> DataFrame:
    """Add the 18 calendar columns for the date of ``date_col`` (NULL stays NULL)."""
    cols = calendar_columns(_day_of(date_col))
    return df.withColumns(cols)


def with_fiscal_attributes(df: DataFrame, date_col: str, fiscal_offset: int = DEFAULT_FISCAL_OFFSET) -> DataFrame:
    """Add the 5 fiscal columns for ``fiscal_offset`` months (may be negative)."""
    return df.withColumns(fiscal_columns(_day_of(date_col), fiscal_offset))


__all__ = [
    "CALENDAR_COLUMNS", "FISCAL_COLUMNS", "date_dimension", "extend_date_dimension",
    "with_calendar_attributes", "with_fiscal_attributes",
]
