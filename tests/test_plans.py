"""Physical plan checks: pushdown, pruning, no Python in the hot path, partial top-k."""

import pytest

from sightline.catalog import reports, tables
from sightline.catalog.common import new_warehouse
from sightline.operators.facts import active_facts
from sightline.plans import loads


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_range_reaches_the_scan(spark, small):
    plan = plan_of(tables.extract_batch(spark, small))
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id," in plan


def test_counts_read_only_needed_columns(spark, small):
    plan = plan_of(reports.daily_counts(spark, small))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("area" not in line and "image" not in line for line in scans)


@pytest.mark.parametrize("name", [
    "daily_counts", "monthly_counts", "weekly_counts", "top_plates_monthly", "approx_distinct_plates_daily",
    "approx_top_plates", "location_daily_totals",
])
def test_no_python_in_report_plans(spark, small, name):
    plan = plan_of(getattr(reports, name)(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, small):
    plan = reports.top_plates_monthly(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rollup_input_prunes_month_partitions(spark, small):
    wh = new_warehouse(spark, "plan-check", small)
    loads.full_history_load(wh)
    df = active_facts(wh.read_facts(keep_month_key=True), 20251101, 20251130)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(month_key" in plan and "202511" in plan


@pytest.mark.parametrize("name", [
    "daily_counts", "monthly_counts", "weekly_counts", "top_plates_monthly", "location_daily_totals",
    "distinct_plates_daily", "weekday_weekend_counts", "fiscal_quarter_counts",
])
def test_no_single_partition_stage_in_grouped_reports(spark, small, name):
    plan = plan_of(getattr(reports, name)(spark, small))
    assert "SinglePartition" not in plan


def test_rollup_read_prunes_superseded_runs(spark, small):
    from sightline.plans import refresh

    wh = new_warehouse(spark, "plan-rollup", small)
    loads.full_history_load(wh)
    refresh.refresh_daily(wh, "2026-01-30")
    refresh.refresh_daily(wh, "2026-01-30", force=True)
    df = wh.read_daily()
    plan = plan_of(df)
    assert "dynamicpruningexpression(process_id" in plan
    assert df.select("process_id").distinct().count() == 1
