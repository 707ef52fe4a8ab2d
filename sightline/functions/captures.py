"""Column rules of the upload side: local receive time and stored image name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Ho_Chi_Minh"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall_clock(received_at: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """A UTC instant as the local wall-clock time of ``zone``, whole seconds.

    The UTC wall clock is counted up from the instant's epoch seconds and then
    converted, so the session's time zone, whose clock may skip or repeat an
    hour, plays no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = epoch + F.make_dt_interval(secs=F.unix_seconds(_col(received_at)))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def image_file_name(location: Column | str, plate: Column | str, created_at: Column | str, has_file: Column) -> Column:
    """``<location>-<plate>-<yyyyMMddHHmmss>.jpg``, or '' when no file came.

    A NULL location or plate counts as ''; text is kept byte for byte.  Two
    captures with the same location, plate and second share a name.
    """
    name = F.concat(
        F.coalesce(_col(location), F.lit("")),
        F.lit("-"),
        F.coalesce(_col(plate), F.lit("")),
        F.lit("-"),
        F.coalesce(F.date_format(_col(created_at), "yyyyMMddHHmmss"), F.lit("")),
        F.lit(".jpg"),
    )
    return F.when(F.coalesce(has_file, F.lit(False)), name).otherwise(F.lit(""))
