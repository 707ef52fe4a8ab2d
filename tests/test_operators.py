"""Operator edge cases: calendar rows, time zones, image names, numbering, skew-safe lookups."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sightline.operators import dates, dimensions as D, ingest, ledger, numbering, rollups
from sightline.sources.schemas import CAPTURE_FILES, CAPTURES, CTRL_PROCESS, DIM_PLATE, RAW_LOGS

CALENDAR_EDGES = [
    # full_date, day_of_week, week_of_year, is_last_day_of_month, fiscal_year_month, fiscal_year_qtr
    ("2014-12-29", 2, 1, "N", "2015-06", "2015Q2"),
    ("2015-06-30", 3, 27, "Y", "2015-12", "2015Q4"),
    ("2015-07-01", 4, 27, "N", "2016-01", "2016Q1"),
    ("2015-08-31", 2, 36, "Y", "2016-02", "2016Q1"),
    ("2016-01-03", 1, 53, "N", "2016-07", "2016Q3"),
    ("2016-02-29", 2, 9, "Y", "2016-08", "2016Q3"),
]


def test_calendar_edge_rows(spark):
    dim = {r.full_date.isoformat(): r for r in dates.date_dimension(spark, "2014-12-01", "2016-03-31").collect()}
    for day, dow, week, last, fym, fyq in CALENDAR_EDGES:
        row = dim[day]
        assert (row.day_of_week, row.week_of_year, row.is_last_day_of_month, row.fiscal_year_month,
                row.fiscal_year_qtr) == (dow, week, last, fym, fyq)
    july = dim["2015-07-01"]
    assert (july.date_key, july.date_name, july.date_name_us, july.date_name_eu, july.day_name_of_week,
            july.day_of_year, july.weekday_weekend, july.month_name, july.calendar_year_month,
            july.calendar_year_qtr, july.fiscal_year) == (
        20150701, "2015/07/01", "07/01/2015", "01/07/2015", "Wednesday", 182, "Weekday", "July", "2015-07",
        "2015Q3", 2016)


def test_calendar_reversed_range_is_empty(spark):
    assert dates.date_dimension(spark, "2015-02-01", "2015-01-01").count() == 0


def test_extend_calendar_skips_present_days(spark):
    dim = dates.date_dimension(spark, "2015-01-01", "2015-01-31")
    extra = dates.extend_date_dimension(dim, "2015-01-20", "2015-02-10")
    assert extra.count() == 10
    assert extra.agg(F.min("date_key")).collect()[0][0] == 20150201


def test_negative_fiscal_offset(spark):
    df = spark.createDataFrame([(dt.date(2025, 7, 1),), (dt.date(2025, 6, 30),)], "d date")
    rows = {r.d.isoformat(): (r.fiscal_year_month, r.fiscal_year_qtr)
            for r in dates.with_fiscal_attributes(df, "d", -6).collect()}
    assert rows == {"2025-07-01": ("2025-01", "2025Q1"), "2025-06-30": ("2024-12", "2024Q4")}


def _captures(spark, rows):
    return spark.createDataFrame(rows, CAPTURES)


def test_local_time_and_image_name(spark):
    utc = dt.datetime(2015, 9, 30, 17, 0, 0, 999999, tzinfo=dt.timezone.utc)
    caps = _captures(spark, [(7, None, "x", "G2", utc), (8, "P", None, None, utc)])
    files = spark.createDataFrame([(7, 1, b"\xff\xd8")], CAPTURE_FILES)
    local = {r.capture_id: (r.created_at, r.local_date) for r in ingest.local_receive_time(caps).collect()}
    assert local[7] == (dt.datetime(2015, 10, 1, 0, 0, 0), dt.date(2015, 10, 1))
    names = {r.capture_id: (r.has_file, r.image) for r in ingest.image_name(caps, files).collect()}
    assert names == {7: (True, "G2--20151001000000.jpg"), 8: (False, "")}


def test_last_file_wins(spark):
    utc = dt.datetime(2015, 9, 30, 1, 0, 0, tzinfo=dt.timezone.utc)
    caps = _captures(spark, [(1, "P", None, "G", utc)])
    # Made-up file bytes for the test; the orphan file belongs to no capture.
    files = spark.createDataFrame([(1, 1, b"old"), (1, 2, b"new"), (1, 2, b"new"), (9, 1, None)], CAPTURE_FILES)
    got = [(r.capture_id, bytes(r.content)) for r in ingest.attach_images(caps, files).collect()]
    assert got == [(1, b"new")]
    orphans = [tuple(r) for r in ingest.orphan_capture_files(caps, files).collect()]
    assert orphans == [(9, 1, 1, 0)]


def test_empty_log_has_no_range(spark):
    raw = spark.createDataFrame([], RAW_LOGS)
    runs = spark.createDataFrame([], CTRL_PROCESS)
    assert ledger.next_batch_range(raw, runs).count() == 0


def test_bounds_of_empty_range_are_null(spark):
    facts = spark.createDataFrame([(1, 20150101, True)], "log_id bigint, date_key int, is_active boolean")
    dim = dates.date_dimension(spark, "2015-01-01", "2015-01-31")
    row = rollups.date_range_bounds(facts, dim, "2015-01-10", "2015-01-20").collect()
    assert [tuple(r) for r in row] == [(None, None, None, None)]


def test_duplicate_members_resolve_to_smallest_key(spark):
    dim = spark.createDataFrame([(5, "ABC"), (3, "abc "), (9, None), (4, "")], DIM_PLATE)
    rows = spark.createDataFrame(
        [(1, None, "abc", None, None, None), (2, None, None, None, None, None), (3, None, "", None, None, None),
         (4, None, "ABC ", None, None, None)], RAW_LOGS)
    got = {r.id: r.plate_key for r in D.lookup_key(rows, dim, D.PLATE).collect()}
    assert got == {1: 3, 2: -100, 3: 4, 4: -100}


def test_salted_lookup_equals_broadcast_lookup(spark, small):
    from sightline.sources.tables import InputFolder

    src = InputFolder(spark, small)
    raw, dim = src.raw_logs(), src.dim_plate()
    candidates = D.member_candidates(raw, [D.PLATE])
    hot = D.hot_match_keys(candidates, D.PLATE, raw.count())
    salted = D.lookup_key(raw, dim, D.PLATE, hot_keys=hot, broadcast_limit=0)
    plain = D.lookup_key(raw, dim, D.PLATE)
    assert hot.count() > 0
    assert sorted(map(tuple, salted.select("id", "plate_key").collect())) == sorted(
        map(tuple, plain.select("id", "plate_key").collect()))
    assert "Exchange" in salted._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab Zé", max_size=4), min_size=0, max_size=40))
def test_numbering_is_dense_and_ordered(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(3)
    got = sorted((r.w, r.k) for r in numbering.number_in_order(df, ["w"], "k", 10).collect())
    keys = sorted(k for _, k in got)
    assert keys == list(range(11, 11 + len(words)))
    by_key = [w for w, _ in sorted(got, key=lambda x: x[1])]
    assert by_key == sorted(words)


@pytest.mark.parametrize("as_of, window", [
    ("2026-01-01", ("2025-12-30", "2026-01-01")), ("2025-03-02", ("2025-02-28", "2025-03-02")),
])
def test_trailing_window_crosses_month_ends(as_of, window):
    lo, hi = rollups.trailing_days_window(as_of)
    assert (lo.isoformat(), hi.isoformat()) == window


def test_two_month_window_crosses_year_end():
    lo, hi = rollups.two_month_window("2026-01-15")
    assert (lo.isoformat(), hi.isoformat()) == ("2025-12-01", "2026-01-31")


# Plate-like text for the match-key property: ASCII, digits, separators, a
# no-break space, tabs, Vietnamese letters and a combining mark.
MATCH_ALPHABET = "abcXYZ019-.  \tđĐơƯếỗ́ß"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=MATCH_ALPHABET, max_size=12), min_size=1, max_size=30))
def test_match_key_is_upper_case_without_trailing_spaces(spark, texts):
    from sightline.functions.keys import match_key

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.k for r in df.select("t", match_key("t").alias("k")).collect()}
    assert got == {t: t.rstrip(" ").upper() for t in texts}


def test_local_time_does_not_depend_on_the_session_zone(spark):
    from sightline.functions.captures import local_wall_clock

    # The last two instants fall on either side of the hour that New York's clocks repeat.
    instants = spark.createDataFrame([(1762063200,), (1762065000,), (1762068600,)], "s long").selectExpr("timestamp_seconds(s) AS t")
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append([r[0] for r in instants.select(local_wall_clock("t").cast("string").alias("t")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == ["2025-11-02 13:00:00", "2025-11-02 13:30:00", "2025-11-02 14:30:00"]


def test_frequent_and_missing_plates_are_spread(spark):
    from sightline.operators.dimensions import PLATE, lookup_key
    from sightline.operators.facts import enrich_facts

    # Made-up sightings: a third of one plate, a third without one, the rest of many.
    rows = spark.range(9000).select("id", F.when(F.col("id") % 3 == 0, "HOT").when(F.col("id") % 3 == 1, F.concat(F.lit("P"), F.col("id") % 500)).alias("plate"))
    dim = rows.where("plate IS NOT NULL").select("plate").distinct().select(F.xxhash64("plate").alias("plate_key"), F.col("plate").alias("plate_number"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed = lookup_key(rows, dim, PLATE, broadcast_limit=0)
        assert max(row["count"] for row in keyed.groupBy(F.spark_partition_id()).count().collect()) < 3000
        assert sorted(keyed.collect()) == sorted(lookup_key(rows, dim, PLATE).select(keyed.columns).collect())
        facts = keyed.select(F.col("id").alias("log_id"), "plate_key", F.lit(20260101).alias("date_key"))
        days = spark.sql("SELECT 20260101 AS date_key, DATE'2026-01-01' AS full_date, '2026-01' AS calendar_year_month")
        enriched = enrich_facts(facts, days, dim, broadcast_limit=0)
        assert max(row["count"] for row in enriched.groupBy(F.spark_partition_id()).count().collect()) < 3000
        assert sorted(map(repr, enriched.collect())) == sorted(map(repr, enrich_facts(facts, days, dim).select(enriched.columns).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
