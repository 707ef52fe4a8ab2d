"""Pre-load profile of the sighting log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.keys import match_key


def raw_log_profile(raw: DataFrame) -> DataFrame:
    """Per local day: rows and missing or empty plates, locations and images.

    Rows without a time form one row with a NULL day.  ``plates`` counts
    distinct match keys of non-NULL plates.
    """
    return raw.groupBy(F.to_date("created_at").alias("log_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("plate").isNull(), 1)).alias("null_plate"),
        F.count(F.when(F.col("plate") == "", 1)).alias("empty_plate"),
        F.count(F.when(F.col("location").isNull(), 1)).alias("null_location"),
        F.count(F.when(F.col("location") == "", 1)).alias("empty_location"),
        F.count(F.when(F.col("image").isNotNull() & (F.col("image") != ""), 1)).alias("with_image"),
        F.count_distinct(match_key("plate")).alias("plates"),
    )
