"""The calendar and fiscal attributes of a day, as column expressions.

These are the 23 attribute columns of the date dimension.  They are written as
functions of any date column so that the same rules serve the dimension
generator and any table that carries a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions.keys import date_key_of

CALENDAR_COLUMNS = [
    "date_key", "full_date", "date_name", "date_name_us", "date_name_eu",
    "day_of_week", "day_name_of_week", "day_of_month", "day_of_year",
    "weekday_weekend", "week_of_year", "month_name", "month_of_year",
    "is_last_day_of_month", "calendar_quarter", "calendar_year",
    "calendar_year_month", "calendar_year_qtr",
]

FISCAL_COLUMNS = [
    "fiscal_month_of_year", "fiscal_quarter", "fiscal_year",
    "fiscal_year_month", "fiscal_year_qtr",
]

# Months added to a day to find its fiscal month; +6 puts July 2015 in fiscal 2016.
DEFAULT_FISCAL_OFFSET = 6


def _col(day: Column | str) -> Column:
    return F.col(day) if isinstance(day, str) else day


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """The 18 calendar columns for a date column, NULL for a NULL date."""
    d = _col(day)
    dow = F.dayofweek(d)
    return {
        "date_key": date_key_of(d),
        "full_date": d.cast("date"),
        "date_name": F.date_format(d, "yyyy/MM/dd"),
        "date_name_us": F.date_format(d, "MM/dd/yyyy"),
        "date_name_eu": F.date_format(d, "dd/MM/yyyy"),
        # Sunday is 1, Saturday 7.
        "day_of_week": dow.cast("tinyint"),
        "day_name_of_week": F.date_format(d, "EEEE"),
        "day_of_month": F.dayofmonth(d).cast("tinyint"),
        "day_of_year": F.dayofyear(d).cast("smallint"),
        "weekday_weekend": F.when(dow.isNull(), F.lit(None).cast("string"))
        .when(dow.isin(1, 7), F.lit("Weekend"))
        .otherwise(F.lit("Weekday")),
        # ISO week: weeks start on Monday, week 1 holds the year's first Thursday.
        "week_of_year": F.weekofyear(d).cast("tinyint"),
        "month_name": F.date_format(d, "MMMM"),
        "month_of_year": F.month(d).cast("tinyint"),
        "is_last_day_of_month": F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d.cast("date") == F.last_day(d), F.lit("Y"))
        .otherwise(F.lit("N")),
        "calendar_quarter": F.quarter(d).cast("tinyint"),
        "calendar_year": F.year(d).cast("smallint"),
        "calendar_year_month": F.date_format(d, "yyyy-MM"),
        "calendar_year_qtr": F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")),
    }


def fiscal_columns(day: Column | str, offset: int = DEFAULT_FISCAL_OFFSET) -> dict[str, Column]:
    """The 5 fiscal columns: the calendar attributes of ``day + offset months``.

    ``add_months`` clamps to the month's last day, so 2015-08-31 with offset 6
    is 2016-02-29.  The offset may be negative.
    """
    f = F.add_months(_col(day), int(offset))
    return {
        "fiscal_month_of_year": F.month(f).cast("tinyint"),
        "fiscal_quarter": F.quarter(f).cast("tinyint"),
        "fiscal_year": F.year(f).cast("int"),
        "fiscal_year_month": F.date_format(f, "yyyy-MM"),
        "fiscal_year_qtr": F.concat(F.year(f).cast("string"), F.lit("Q"), F.quarter(f).cast("string")),
    }


def iso_week_columns(day: Column | str) -> dict[str, Column]:
    """ISO week-numbering year and week of a date.

    The ISO year is the calendar year of the Thursday of the date's week, so
    2025-12-29 to 2026-01-04 is 2026 week 1.
    """
    d = _col(day)
    # dayofweek: Sunday 1 .. Saturday 7; ISO weekday Monday 1 .. Sunday 7.
    iso_weekday = F.pmod(F.dayofweek(d) + 5, F.lit(7)) + 1
    thursday = F.date_add(d, (F.lit(4) - iso_weekday).cast("int"))
    return {
        "iso_year": F.year(thursday).cast("int"),
        "iso_week": F.weekofyear(d).cast("tinyint"),
    }
