"""Copy the sighting log out of an operational relational database.

The log is read in parallel id ranges: one small query finds the id bounds,
then ``numPartitions`` tasks each read a slice ``lower <= id < upper``.  Rows
are written to the warehouse as Parquet with the log's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources.schemas import RAW_LOGS


def read_log_from_database(spark: SparkSession, url: str, table: str = "raw_logs",
                           properties: dict | None = None, num_partitions: int = 64,
                           min_id: int | None = None) -> DataFrame:
    """Read the log table over JDBC, split into ``num_partitions`` id ranges.

    ``min_id`` restricts the copy to ids above a mark, for incremental copies.
    The id bounds come from one aggregate query pushed to the database.
    """
    props = dict(properties or {})
    where = f" WHERE id > {int(min_id)}" if min_id is not None else ""
    bounds = (
        spark.read.format("jdbc").option("url", url).options(**props)
        .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}{where}")
        .load().collect()[0]
    )
    if bounds["lo"] is None:
        return spark.createDataFrame([], RAW_LOGS)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    source = f"(SELECT id, created_at, plate, location, image, area FROM {table}{where}) src"
    df = (
        spark.read.format("jdbc").option("url", url).options(**props)
        .option("dbtable", source)
        .option("partitionColumn", "id")
        .option("lowerBound", lo)
        .option("upperBound", hi + 1)
        .option("numPartitions", max(1, min(num_partitions, hi - lo + 1)))
        .option("fetchsize", 10000)
        .load()
    )
    # Typed as the log is declared; a value that doesn't fit its type stops the import.
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_LOGS.fields])


def import_log_from_database(spark: SparkSession, url: str, target: str, table: str = "raw_logs",
                             properties: dict | None = None, num_partitions: int = 64,
                             min_id: int | None = None) -> DataFrame:
    """Copy the log into ``target`` (append) and return what was copied."""
    df = read_log_from_database(spark, url, table, properties, num_partitions, min_id)
    df.write.mode("append").parquet(target)
    return spark.read.schema(RAW_LOGS).parquet(target)
