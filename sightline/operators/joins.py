"""Size-checked broadcasts and skew-safe lookups.

Broadcast policy: a side is broadcast only when its size is bounded.  Tables
bounded by construction are broadcast directly: the calendar (one row per
day), ledger runs and stream claims (one row per run), rollup period owners
(one row per day or month) and hot-key lists (at most ``1 / HOT_SHARE`` rows).
Dimensions grow with the data, so they go through ``checked_broadcast`` and
fall back to a shuffle (salted for hot keys) above ``BROADCAST_MAX_ROWS``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when its stored row count is at most this.
BROADCAST_MAX_ROWS = 2_000_000
# A match key is hot when it holds at least this share of a batch's rows; at
# most 1 / HOT_SHARE keys can qualify, which bounds the hot-key table.
HOT_SHARE = 0.001
# Number of ways a hot key's rows are split in a salted join.
SALTS = 64


def rows_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def checked_broadcast(df: DataFrame, size_source: DataFrame | None = None, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` if ``size_source`` (default ``df``) is provably small.

    ``size_source`` is typically the stored table a derived side comes from,
    whose row count bounds the derived side and is cheap to count.
    """
    if rows_at_most(size_source if size_source is not None else df, limit):
        return F.broadcast(df)
    return df


def frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """The keys that hold at least ``HOT_SHARE`` of the rows; at most ``1 / HOT_SHARE`` of them."""
    least = max(math.ceil(df.count() * HOT_SHARE), 1)
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= least).select(key)


def left_lookup(facts: DataFrame, dim: DataFrame, key: str, salt_source: str | None = None,
                hot_keys: DataFrame | None = None, broadcast_dim: bool = False) -> DataFrame:
    """Left-join a unique-keyed ``dim`` onto ``facts`` on column ``key``.

    With ``broadcast_dim`` the dimension is shipped to every task.  Otherwise
    the join shuffles; rows of ``hot_keys`` are spread over ``SALTS`` tasks by a
    hash of ``salt_source`` on the fact side while their dimension row is
    replicated once per salt, so a key holding a large share of all rows never
    lands in a single task.  Rows without a key match nothing and are spread
    likewise.  The row count of ``facts`` never changes.
    """
    if broadcast_dim or hot_keys is None or salt_source is None:
        side = F.broadcast(dim) if broadcast_dim else dim
        return facts.join(side, key, "left")
    hot = F.broadcast(hot_keys.select(key).distinct().withColumn("_hot", F.lit(True)))
    salted_facts = facts.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(F.col(salt_source)), F.lit(SALTS))).otherwise(F.lit(0)).cast("int"),
    ).drop("_hot")
    salted_dim = dim.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return salted_facts.join(salted_dim, [key, "_salt"], "left").drop("_salt")
