"""Vehicles and locations over time: moves between locations, returning plates, silent cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.keys import UNKNOWN_KEY
from sightline.operators.analytics import dated_facts
from sightline.operators.joins import checked_broadcast


def location_flows_monthly(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Moves between two locations per month, and how many plates made them.

    A move is a sighting whose plate was last seen at another location, however
    long ago; it counts in the month of the later sighting.  Sightings are put in
    order per plate and day, and days per plate, so a plate seen very often is
    spread over as many tasks as it has days.
    """
    known = dated_facts(facts).where((F.col("plate_key") != UNKNOWN_KEY) & (F.col("location_key") != UNKNOWN_KEY))
    in_day = Window.partitionBy("plate_key", "date_key").orderBy("captured_at", "log_id", "location_key")
    seen = known.select(
        "plate_key", "date_key", "location_key",
        F.lag("location_key").over(in_day).alias("before"), F.lead("location_key").over(in_day).alias("after"))
    within = seen.select("plate_key", "date_key", F.col("before").alias("from_location_key"), F.col("location_key").alias("to_location_key"))

    # Each day's first and last location carry a plate's order from one day to the next.
    days = seen.groupBy("plate_key", "date_key").agg(
        F.max(F.when(F.col("before").isNull(), F.col("location_key"))).alias("to_location_key"),
        F.max(F.when(F.col("after").isNull(), F.col("location_key"))).alias("last"))
    overnight = days.select(
        "plate_key", "date_key", F.lag("last").over(Window.partitionBy("plate_key").orderBy("date_key")).alias("from_location_key"),
        "to_location_key")

    moves = within.unionByName(overnight).where("from_location_key != to_location_key")
    months = F.broadcast(dim_date.select("date_key", "calendar_year_month"))
    route = ["calendar_year_month", "from_location_key", "to_location_key"]
    per_plate = moves.join(months, "date_key").groupBy("plate_key", *route).count()
    return per_plate.groupBy(*route).agg(F.sum("count").alias("moves"), F.count(F.lit(1)).alias("plates"))


def plate_retention_monthly(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Of the plates first seen in a month, how many are seen in each month from then on.

    A plate is reduced to its set of months, at most as many as the calendar has.
    """
    months = F.broadcast(dim_date.select("date_key", "calendar_year_month"))
    known = dated_facts(facts).where(F.col("plate_key") != UNKNOWN_KEY).join(months, "date_key")
    plates = known.groupBy("plate_key").agg(F.collect_set("calendar_year_month").alias("months"))
    return plates.select(F.array_min("months").alias("first_month"), F.explode("months").alias("calendar_year_month")).groupBy(
        "first_month", "calendar_year_month").agg(F.count(F.lit(1)).alias("plates"))


def silent_locations(facts: DataFrame, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a location that had reported before saw nothing.

    The last day is the latest one with a sighting anywhere, so a location that is
    still silent has a run that ends there.
    """
    days = F.broadcast(dim_date.select("date_key", F.col("full_date").alias("day")))
    known = dated_facts(facts).where(F.col("location_key") != UNKNOWN_KEY)
    active = known.select("location_key", "date_key").distinct().join(days, "date_key").select("location_key", "day")
    last_day = active.agg(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("location_key").orderBy("day"))
    runs = active.withColumn("following", following).select(
        "location_key", F.date_add("day", 1).alias("silent_from"),
        F.coalesce(F.date_sub("following", 1), last_day).alias("silent_to"))
    runs = runs.where("silent_from <= silent_to").withColumn("days", F.datediff("silent_to", "silent_from") + 1)
    names = checked_broadcast(dim_location.select("location_key", "location_id"))
    return runs.join(names, "location_key", "left").select("location_key", "location_id", "silent_from", "silent_to", "days")
