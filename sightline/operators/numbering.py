"""Dense, repeatable numbering of rows in a sort order, without one-task windows.

A global ``row_number()`` moves every row into one partition.  Instead the rows
are range-partitioned and sorted, the result is checkpointed (so partition
boundaries and row order are fixed even if tasks rerun), and each partition is
counted.  Every row then gets the rows of all earlier partitions plus its own
position within its partition.  ``monotonically_increasing_id`` supplies that
position: it is the partition's first id plus the row's index in it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.session import scratch_root


def number_in_order(df: DataFrame, order_by: list[str | Column], key_col: str, base: int = 0) -> DataFrame:
    """Add ``key_col = base + 1-based position`` of each row in ``order_by`` order.

    Ties in the order are broken arbitrarily but stably within one call.  The
    only value brought to the driver is one row count per partition, which is
    bounded by the partition count, not by the data.
    """
    scratch_root(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    sizes = {r["_part"]: (r["_rows"], r["_first"]) for r in tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")).collect()}
    parts = range(max(sizes) + 1 if sizes else 0)
    rows = [sizes.get(p, (0, 0))[0] for p in parts]
    before = [0] + list(accumulate(rows))[:-1]
    # Position of the partition's first row in the whole order, minus its first id.
    shift = [int(base) + before[p] - int(sizes.get(p, (0, 0))[1]) for p in parts]
    offset = F.element_at(F.array(*[F.lit(s).cast("bigint") for s in shift]), F.col("_part") + 1) if shift \
        else F.lit(0).cast("bigint")
    return tagged.withColumn(key_col, (offset + F.col("_seq") + F.lit(1)).cast("bigint")).drop("_part", "_seq")
