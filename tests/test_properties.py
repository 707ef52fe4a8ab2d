"""Properties of loads: batch splits, stable keys, calendar extension, reconciliation."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sightline.operators.dimensions import LOCATION, PLATE
from sightline.operators.facts import fact_reconciliation
from sightline.operators.rollups import rollup_reconciliation
from sightline.plans import loads, refresh
from sightline.plans.warehouse import Warehouse
from sightline.session import fresh_folder
from sightline.sources.schemas import RAW_LOGS

# Made-up plate and location spellings for the generated logs: case and
# trailing-space variants of a few members, an empty text and NULL.
PLATES = ["51A-111", "51a-111 ", "30B-222", "29C-333", "", None]
LOCATIONS = ["G1", "g1", "G2 ", "G3", None]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(PLATES), st.sampled_from(LOCATIONS), st.integers(0, 70)), min_size=1, max_size=25
)


def _log(spark, rows):
    start = dt.datetime(2015, 8, 20, 12, 0, 0)
    data = [(i + 1, start + dt.timedelta(days=d), p, l, "", None) for i, (p, l, d) in enumerate(rows)]
    folder = fresh_folder(spark, "prop-log")
    spark.createDataFrame(data, RAW_LOGS).write.parquet(folder)
    return folder


def _natural_facts(wh):
    plates = wh.read_dim(PLATE).select("plate_key", "plate_number")
    locations = wh.read_dim(LOCATION).select("location_key", "location_id")
    facts = wh.read_facts().join(plates, "plate_key", "left").join(locations, "location_key", "left")
    return sorted(tuple(r) for r in facts.select("log_id", "date_key", "plate_number", "location_id").collect())


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, cuts=st.lists(st.integers(1, 24), max_size=3))
def test_batch_split_gives_same_natural_facts(spark, rows, cuts):
    log = _log(spark, rows)
    calendar = ("2015-08-01", "2015-10-31")
    whole = Warehouse.create(spark, fresh_folder(spark, "prop-whole"), calendar, log_sources=[log])
    loads.full_history_load(whole)
    split = Warehouse.create(spark, fresh_folder(spark, "prop-split"), calendar, log_sources=[log])
    seen = {}
    for cut in sorted(set(c for c in cuts if c < len(rows))) + [len(rows)]:
        start = (max(seen.get("end", 0), 0)) + 1
        if start > cut:
            continue
        loads.load_range(split, start, cut)
        seen["end"] = cut
        dim = {(r.plate_key, r.plate_number) for r in split.read_dim(PLATE).collect()}
        assert seen.get("plates", set()) <= dim, "an existing key changed"
        seen["plates"] = dim
    assert _natural_facts(split) == _natural_facts(whole)
    recon = fact_reconciliation(split.read_log(), split.read_facts()).collect()[0]
    assert (recon.raw_rows, recon.facts, recon.missing, recon.orphans, recon.doubled) == (len(rows), len(rows), 0, 0, 0)


def test_daily_sums_equal_monthly_over_whole_months(spark):
    rows = [(PLATES[i % 4], LOCATIONS[i % 4], i % 60) for i in range(40)]
    log = _log(spark, rows)
    wh = Warehouse.create(spark, fresh_folder(spark, "prop-recon"), ("2015-08-01", "2015-10-31"), log_sources=[log])
    loads.full_history_load(wh)
    refresh.refresh_daily(wh, "2015-10-31", start="2015-08-01", end="2015-10-31")
    refresh.refresh_monthly(wh, "2015-09-15")
    refresh.refresh_monthly(wh, "2015-10-15")
    recon = rollup_reconciliation(wh.read_daily(), wh.read_monthly()).collect()
    assert recon and all(r.agree for r in recon)


def test_extending_the_calendar_keeps_keys_unique(spark):
    wh = Warehouse.create(spark, fresh_folder(spark, "prop-calendar"), ("2015-08-01", "2015-08-31"))
    assert wh.extend_calendar("2015-08-15", "2015-09-10") == 10
    assert wh.extend_calendar("2015-08-15", "2015-09-10") == 0
    dim = wh.read_dim_date()
    assert dim.count() == dim.select("date_key").distinct().count() == 41
    assert dim.agg(F.max("date_key")).collect()[0][0] == 20150910
