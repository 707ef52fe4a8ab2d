"""Every exact catalog job against its expected-result SQL, run by DuckDB on the same tables."""

import pytest

from compare import assert_same
from sightline.catalog import corrections, movements, reports, tables, uploads, warehouse_jobs

REPORTS = [
    "daily_counts", "monthly_counts", "calendar_attributes", "fiscal_attributes", "lookup_date_key",
    "date_range_bounds", "trailing_days_bounds", "two_month_bounds", "touched_months", "enrich_facts",
    "unknown_key_report", "fact_reconciliation", "weekly_counts", "fiscal_quarter_counts", "weekday_weekend_counts",
    "location_daily_totals", "distinct_plates_daily", "top_plates_monthly", "rollup_reconciliation",
]
MOVEMENTS = ["location_flows_monthly", "plate_retention_monthly", "silent_locations"]
TABLE_JOBS = [
    "lookup_plate_key", "lookup_location_key", "new_plates", "new_locations", "grow_plate_dim", "grow_location_dim",
    "canonical_plate_dim", "dimension_duplicates", "extract_batch", "next_batch_range", "last_success",
    "raw_log_profile", "table_io",
]
UPLOAD_JOBS = [
    "local_receive_time", "image_name", "redelivered_captures", "orphan_capture_files", "attach_images",
    "ingest_captures",
]
WAREHOUSE_JOBS = [
    "full_history_load", "incremental_load", "load_facts", "promote_batch", "staged_catch_up_load", "active_facts",
    "replace_daily", "replace_monthly", "needs_refresh", "refresh_daily", "refresh_daily_backfill",
    "refresh_monthly", "refresh_monthly_backfill", "monthly_history_backfill", "idempotent_rerun", "late_row_cycle",
    "warehouse_cycle", "stale_daily_days",
]

CORRECTIONS = ["extend_calendar", "erase_plate", "merge_plate_spellings", "load_run_summary"]


def _check(spark, module, name, folder):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, folder), sql, folder)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_small(spark, small, name):
    _check(spark, reports, name, small)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_odd(spark, odd, name):
    _check(spark, reports, name, odd)


@pytest.mark.parametrize("name", MOVEMENTS)
def test_movements(spark, small, odd, name):
    for folder in (small, odd):
        _check(spark, movements, name, folder)


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_table_jobs_odd(spark, odd, name):
    _check(spark, tables, name, odd)


@pytest.mark.parametrize("name", UPLOAD_JOBS)
def test_upload_jobs_odd(spark, odd, name):
    _check(spark, uploads, name, odd)


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_warehouse_jobs_small(spark, small, name):
    _check(spark, warehouse_jobs, name, small)


@pytest.mark.parametrize("name", CORRECTIONS)
def test_corrections_odd(spark, odd, name):
    _check(spark, corrections, name, odd)
