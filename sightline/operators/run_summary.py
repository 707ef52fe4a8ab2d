"""What each load run brought, for its operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.keys import UNKNOWN_KEY, date_key_of

# A daily refresh counts the day it runs for and this many days before it.
DAYS_BEFORE = 2


def load_run_summary(facts: DataFrame, runs: DataFrame, plates: DataFrame, locations: DataFrame) -> DataFrame:
    """One row for each run of ``runs`` (``process_id, as_of``) that loaded facts.

    ``late_facts`` are dated before the daily window of the run's day, so that no daily refresh
    of that day counts them; facts of an unknown date are never late.  ``plates`` and
    ``locations`` hold the ``process_id`` that added each member.
    """
    def unknown(key: str):
        return F.count(F.when(F.col(key) == UNKNOWN_KEY, 1))

    late = (F.col("date_key") != UNKNOWN_KEY) & (F.col("date_key") < date_key_of(F.date_sub("as_of", DAYS_BEFORE)))
    loaded = facts.join(F.broadcast(runs), "process_id").groupBy("process_id", "as_of").agg(
        F.min("log_id").alias("first_log_id"), F.max("log_id").alias("last_log_id"), F.count(F.lit(1)).alias("facts"),
        F.count(F.when(late, 1)).alias("late_facts"), unknown("date_key").alias("unknown_dates"),
        unknown("plate_key").alias("unknown_plates"), unknown("location_key").alias("unknown_locations"))
    for name, members in (("new_plates", plates), ("new_locations", locations)):
        added = members.groupBy("process_id").agg(F.count(F.lit(1)).alias(name))
        loaded = loaded.join(added, "process_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return loaded
