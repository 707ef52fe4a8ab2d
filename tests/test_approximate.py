"""Approximate reports against exact brute-force answers on the same facts."""

import datetime as dt

from pyspark.sql import functions as F

from sightline.catalog import reports
from sightline.catalog.common import history
from sightline.operators import analytics as A
from sightline.operators import rollups as R


def test_approx_distinct_daily_within_bounds(spark, odd):
    approx = {(r.date_key, r.location_key): r.plates for r in reports.approx_distinct_plates_daily(spark, odd).collect()}
    exact = {(r.date_key, r.location_key): r.plates for r in reports.distinct_plates_daily(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        if value < 100:
            assert approx[key] == value
        assert abs(approx[key] - value) <= 0.05 * value


def test_approx_distinct_monthly_within_bounds(spark, odd):
    h = history(spark, odd)
    months = h.dim_date.select("date_key", "calendar_year_month")
    exact_df = A.known_plate_facts(h.facts).join(months, "date_key").groupBy("calendar_year_month", "location_key").agg(
        F.count_distinct("plate_key").alias("plates"))
    exact = {(r[0], r[1]): r[2] for r in exact_df.collect()}
    approx = {(r[0], r[1]): r[2] for r in A.approx_distinct_plates_monthly(h.facts, h.dim_date).collect()}
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        if value < 100:
            assert approx[key] == value
        assert abs(approx[key] - value) <= 0.05 * value


def test_heavy_hitters_bounds(spark, odd):
    h = history(spark, odd)
    months = h.dim_date.select("date_key", "calendar_year_month")
    counts = A.known_plate_facts(h.facts).join(months, "date_key").groupBy("calendar_year_month", "plate_key").count()
    totals = {r[0]: r[1] for r in counts.groupBy("calendar_year_month").agg(F.sum("count")).collect()}
    exact = {(r[0], r[1]): r[2] for r in counts.collect()}
    got = {(r[0], r[1]): r[2] for r in A.approx_top_plates(h.facts, h.dim_date).collect()}
    for (month, plate), n in exact.items():
        if n >= 0.01 * totals[month]:
            assert (month, plate) in got
    for (month, plate), estimate in got.items():
        assert exact[(month, plate)] >= 0.005 * totals[month]
        assert abs(estimate - exact[(month, plate)]) <= 0.005 * totals[month]


def test_daily_count_quantiles_rank_bounds(spark, odd):
    h = history(spark, odd)
    daily = R.daily_counts(h.facts, h.dim_date, h.dim_plate, 20250501, 20260131, 1, dt.datetime(2026, 1, 31))
    values = {}
    for r in daily.where(F.col("plate_key") != -100).select("location_key", "counts").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r.location_key: r for r in A.approx_daily_count_quantiles(daily).collect()}
    assert got.keys() == values.keys()
    for loc, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[loc].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[loc][name]
            lo = sum(1 for v in vals if v < value)
            hi = sum(1 for v in vals if v <= value)
            target = q * n
            # Some rank of the value lies within 1% of n of the target rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
