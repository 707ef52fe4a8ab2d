"""One explicit schema per table; nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, BooleanType, ByteType, DateType, IntegerType, LongType, ShortType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)

BIGINT, INT, SMALLINT, TINYINT = LongType(), IntegerType(), ShortType(), ByteType()
STRING, DATE, BOOLEAN, BINARY = StringType(), DateType(), BooleanType(), BinaryType()
LOCAL_TS, UTC_TS = TimestampNTZType(), TimestampType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


RAW_LOGS = _schema(
    ("id", BIGINT), ("created_at", LOCAL_TS), ("plate", STRING), ("location", STRING), ("image", STRING),
    ("area", STRING),
)
# received_at is a UTC instant; every other timestamp is local wall clock.
CAPTURES = _schema(
    ("capture_id", BIGINT), ("plate", STRING), ("area", STRING), ("location", STRING), ("received_at", UTC_TS),
)
CAPTURE_FILES = _schema(("capture_id", BIGINT), ("ordinal", INT), ("content", BINARY))
DIM_PLATE = _schema(("plate_key", BIGINT), ("plate_number", STRING))
DIM_LOCATION = _schema(("location_key", BIGINT), ("location_id", STRING))
DIM_DATE = _schema(
    ("date_key", INT), ("full_date", DATE), ("date_name", STRING), ("date_name_us", STRING),
    ("date_name_eu", STRING), ("day_of_week", TINYINT), ("day_name_of_week", STRING), ("day_of_month", TINYINT),
    ("day_of_year", SMALLINT), ("weekday_weekend", STRING), ("week_of_year", TINYINT), ("month_name", STRING),
    ("month_of_year", TINYINT), ("is_last_day_of_month", STRING), ("calendar_quarter", TINYINT),
    ("calendar_year", SMALLINT), ("calendar_year_month", STRING), ("calendar_year_qtr", STRING),
    ("fiscal_month_of_year", TINYINT), ("fiscal_quarter", TINYINT), ("fiscal_year", INT),
    ("fiscal_year_month", STRING), ("fiscal_year_qtr", STRING),
)
CTRL_PROCESS = _schema(
    ("id", BIGINT), ("process_config_id", INT), ("status", STRING), ("start_log_id", BIGINT),
    ("end_log_id", BIGINT), ("start_date_key", INT), ("end_date_key", INT), ("created_at", LOCAL_TS),
    ("updated_at", LOCAL_TS),
)
FCT_LOGS = _schema(
    ("captured_at", LOCAL_TS), ("log_id", BIGINT), ("image", STRING), ("area", STRING), ("date_key", INT),
    ("plate_key", BIGINT), ("location_key", BIGINT), ("process_id", BIGINT), ("is_active", BOOLEAN),
)
AGG_DAILY = _schema(
    ("date_key", INT), ("full_date", DATE), ("plate_key", BIGINT), ("plate_number", STRING),
    ("location_key", BIGINT), ("counts", BIGINT), ("dt_last_changed", LOCAL_TS), ("process_id", BIGINT),
    ("is_active", BOOLEAN),
)
AGG_MONTHLY = _schema(
    ("calendar_year_month", STRING), ("calendar_year", SMALLINT), ("month_of_year", TINYINT),
    ("plate_key", BIGINT), ("plate_number", STRING), ("location_key", BIGINT), ("counts", BIGINT),
    ("dt_last_changed", LOCAL_TS), ("process_id", BIGINT), ("is_active", BOOLEAN),
)
IMAGES = _schema(("capture_id", BIGINT), ("image", STRING), ("content", BINARY))
LOAD_SUMMARY = _schema(
    ("process_id", BIGINT), ("first_log_id", BIGINT), ("last_log_id", BIGINT), ("as_of", DATE), ("facts", BIGINT),
    ("late_facts", BIGINT), ("new_plates", BIGINT), ("new_locations", BIGINT), ("unknown_dates", BIGINT),
    ("unknown_plates", BIGINT), ("unknown_locations", BIGINT),
)

INPUT_SCHEMAS = {
    "raw_logs": RAW_LOGS,
    "captures": CAPTURES,
    "capture_files": CAPTURE_FILES,
    "dim_plate": DIM_PLATE,
    "dim_location": DIM_LOCATION,
    "ctrl_process": CTRL_PROCESS,
}


def with_fields(schema: StructType, *fields: tuple) -> StructType:
    """``schema`` plus extra nullable fields."""
    return StructType(list(schema.fields) + [StructField(n, k, True) for n, k in fields])
