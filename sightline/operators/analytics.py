"""Traffic reports over the facts: weekly, fiscal, weekday, distinct and top plates.

All reports count facts on calendar days only (the unknown date counts
nowhere).  Exact distinct counts are two-level aggregates; the approximate
ones use mergeable sketches, so they can be computed per partition, combined
and even stored and merged across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.calendar import DEFAULT_FISCAL_OFFSET, fiscal_columns, iso_week_columns
from sightline.functions.keys import UNKNOWN_KEY

# log2 of the HLL sketch's bucket count: 2^14 buckets give a relative standard
# error near 0.8%, so a 5% bound holds with a wide margin; small sets stay in
# the sketch's exact list and set modes.
HLL_LG_K = 14
# Items the frequent-items sketch tracks; its count error is a small fraction
# of one month's facts, far inside the 0.5% bound.
TOP_K_TRACKED = 10_000
# Heavy hitters: report at least every plate with 1% of a month's facts and
# none with under 0.5%.  The cut sits between the two.
HEAVY_SHARE = 0.01
HEAVY_CUT = 0.0075
# Percentiles of daily sightings per plate, and the rank accuracy parameter:
# a rank error of at most n / 10000, far inside 1% of n.
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def dated_facts(facts: DataFrame) -> DataFrame:
    """Active facts on calendar days."""
    return facts.where(F.col("is_active") & (F.col("date_key") != UNKNOWN_KEY))


def with_days(facts: DataFrame, dim_date: DataFrame, columns: list[str]) -> DataFrame:
    """Dated facts with calendar columns joined from the (broadcast) calendar."""
    days = F.broadcast(dim_date.select("date_key", *columns))
    return dated_facts(facts).join(days, "date_key", "inner")


def weekly_counts(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Facts per ISO week-numbering year, ISO week, plate and location.

    A week that straddles a year end is one row per key, under its ISO year.
    """
    df = with_days(facts, dim_date, ["full_date"])
    iso = iso_week_columns("full_date")
    return (
        df.groupBy(iso["iso_year"].alias("iso_year"), iso["iso_week"].alias("iso_week"), "plate_key", "location_key")
        .agg(F.count(F.lit(1)).alias("counts"))
    )


def fiscal_quarter_counts(facts: DataFrame, dim_date: DataFrame, fiscal_offset: int = DEFAULT_FISCAL_OFFSET) -> DataFrame:
    """Facts and distinct known plates per fiscal quarter and location."""
    df = with_days(facts, dim_date, ["full_date"]).withColumn(
        "fiscal_year_qtr", fiscal_columns("full_date", fiscal_offset)["fiscal_year_qtr"]
    )
    return df.groupBy("fiscal_year_qtr", "location_key").agg(
        F.count(F.lit(1)).alias("counts"),
        F.count_distinct(F.when(F.col("plate_key") != UNKNOWN_KEY, F.col("plate_key"))).alias("plates"),
    )


def weekday_weekend_counts(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly facts per location split into weekday and weekend traffic."""
    df = with_days(facts, dim_date, ["calendar_year_month", "weekday_weekend"])
    return df.groupBy("calendar_year_month", "weekday_weekend", "location_key").agg(
        F.count(F.lit(1)).alias("counts")
    )


def location_daily_totals(facts: DataFrame) -> DataFrame:
    """Per location and day: facts, distinct known plates and unknown-plate facts."""
    known = F.when(F.col("plate_key") != UNKNOWN_KEY, F.col("plate_key"))
    return dated_facts(facts).groupBy("date_key", "location_key").agg(
        F.count(F.lit(1)).alias("counts"),
        F.count_distinct(known).alias("plates"),
        F.count(F.when(F.col("plate_key") == UNKNOWN_KEY, 1)).alias("unknown_plate"),
    )


def known_plate_facts(facts: DataFrame) -> DataFrame:
    return dated_facts(facts).where(F.col("plate_key") != UNKNOWN_KEY)


def distinct_plates_daily(facts: DataFrame) -> DataFrame:
    """Exact distinct known plates per location and day."""
    return known_plate_facts(facts).groupBy("date_key", "location_key").agg(
        F.count_distinct("plate_key").alias("plates")
    )


def plate_sketches_daily(facts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of known plates per location and day.

    Sketches are binary and mergeable: a monthly estimate can union the daily
    sketches instead of rereading facts.
    """
    return known_plate_facts(facts).groupBy("date_key", "location_key").agg(
        F.hll_sketch_agg("plate_key", lg_k).alias("sketch")
    )


def approx_distinct_plates_daily(facts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct known plates per location and day."""
    return plate_sketches_daily(facts, lg_k).select(
        "date_key", "location_key", F.hll_sketch_estimate("sketch").cast("double").alias("plates")
    )


def approx_distinct_plates_monthly(facts: DataFrame, dim_date: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct known plates per location and month, by merging day sketches."""
    months = F.broadcast(dim_date.select("date_key", "calendar_year_month"))
    merged = plate_sketches_daily(facts, lg_k).join(months, "date_key", "inner").groupBy(
        "calendar_year_month", "location_key"
    ).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        "calendar_year_month", "location_key", F.hll_sketch_estimate("sketch").cast("double").alias("plates")
    )


def top_plates_monthly(facts: DataFrame, dim_date: DataFrame, dim_plate: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most seen known plates per location and month, ranked.

    Ties go to the smaller plate key.  The rank filter lets Spark keep only the
    top ``k`` per group in each task before the shuffle, so a location with
    millions of plates never sends them all to one task.
    """
    months = F.broadcast(dim_date.select("date_key", "calendar_year_month"))
    counts = (
        known_plate_facts(facts).join(months, "date_key", "inner")
        .groupBy("calendar_year_month", "location_key", "plate_key")
        .agg(F.count(F.lit(1)).alias("counts"))
    )
    order = Window.partitionBy("calendar_year_month", "location_key").orderBy(F.desc("counts"), F.asc("plate_key"))
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = dim_plate.select("plate_key", "plate_number")
    return top.join(names, "plate_key", "left").select(
        "calendar_year_month", "location_key", F.col("rank").cast("int"), "plate_key", "plate_number",
        F.col("counts").cast("bigint"),
    )


def approx_top_plates(facts: DataFrame, dim_date: DataFrame, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Heavy-hitter plates per month from one pass of a frequent-items sketch.

    Each month keeps its fact count and a bounded sketch; no per-plate state
    grows with the data.  Plates whose estimate reaches ``HEAVY_CUT`` of the
    month's facts are reported with their estimated count.
    """
    months = F.broadcast(dim_date.select("date_key", "calendar_year_month"))
    report = int(1 / HEAVY_SHARE) * 2
    per_month = (
        known_plate_facts(facts).join(months, "date_key", "inner")
        .groupBy("calendar_year_month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.expr(f"approx_top_k(plate_key, {report}, {int(tracked)})").alias("top"),
        )
    )
    items = per_month.select("calendar_year_month", "n", F.explode("top").alias("t")).select(
        "calendar_year_month", "n", F.col("t.item").alias("plate_key"), F.col("t.count").alias("counts")
    )
    return items.where(F.col("counts") >= F.col("n") * HEAVY_CUT).select(
        "calendar_year_month", F.col("plate_key").cast("bigint"), F.col("counts").cast("bigint")
    )


def approx_daily_count_quantiles(daily: DataFrame) -> DataFrame:
    """Per location: how many daily rows and approximate p50, p90, p99 of counts.

    ``daily`` holds daily counts; unknown plates are left out.  The percentile
    sketch merges partial results, so a hot location is never gathered in one
    task.
    """
    known = daily.where(F.col("plate_key") != UNKNOWN_KEY)
    q = known.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("counts", QUANTILES, QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        F.col("location_key").cast("bigint"), F.col("n").cast("bigint"),
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )
