"""Typed scan and append of Parquet tables.

Every read passes its schema, so partition discovery never retypes a column and
no file is opened to infer one.  Every write names its mode.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline.sources.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, path: str | list[str], schema: StructType, missing_ok: bool = False) -> DataFrame:
    """Scan a Parquet table (a file or a folder, or several) with its schema.

    With ``missing_ok`` a table that was never written reads as empty.
    """
    paths = [path] if isinstance(path, str) else list(path)
    try:
        return spark.read.schema(schema).parquet(*paths)
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
    """Write a DataFrame as Parquet; optionally partitioned and sorted in files.

    Sorting within partitions by a range column keeps Parquet row-group
    statistics tight, so later range filters skip row groups.
    """
    if partition_by or sort_within:
        # The writer needs rows grouped by partition value within each task;
        # sorting by the partition columns first, then the range column, serves
        # both without another shuffle.  No repartition by the partition
        # columns: one hot partition value would then land in a single task.
        df = df.sortWithinPartitions(*(list(partition_by or []) + list(sort_within or [])))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class InputFolder:
    """A folder holding the operational tables as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), INPUT_SCHEMAS[name])

    def raw_logs(self) -> DataFrame:
        return self.read("raw_logs")

    def captures(self) -> DataFrame:
        return self.read("captures")

    def capture_files(self) -> DataFrame:
        return self.read("capture_files")

    def dim_plate(self) -> DataFrame:
        return self.read("dim_plate")

    def dim_location(self) -> DataFrame:
        return self.read("dim_location")

    def ctrl_process(self) -> DataFrame:
        return self.read("ctrl_process")
