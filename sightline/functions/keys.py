"""Natural-key matching and the unknown member."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrogate key of the unknown member: a fact whose date, plate or location
# has no dimension row points here.
UNKNOWN_KEY = -100


def match_key(text: Column | str) -> Column:
    """The text two spellings must share to be the same dimension member.

    Upper-cased with trailing U+0020 spaces removed.  Nothing else is
    normalized: leading spaces, no-break spaces, accents and Unicode forms stay,
    so a decomposed spelling differs from the composed one.  NULL stays NULL and
    matches nothing; '' is an ordinary value.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.upper(F.rtrim(col))


def or_unknown(key: Column | str) -> Column:
    """A resolved surrogate key, or the unknown member when the lookup missed."""
    col = F.col(key) if isinstance(key, str) else key
    return F.coalesce(col.cast("bigint"), F.lit(UNKNOWN_KEY).cast("bigint"))


def date_key_of(day: Column | str) -> Column:
    """``yyyymmdd`` as an integer for a date column."""
    col = F.col(day) if isinstance(day, str) else day
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")
