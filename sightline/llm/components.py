"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (long columns ``a, b``): ``node, root``.

    Nodes of one component have the same root, which is one of them.  In each
    pass every node joins the neighbour, or itself, that a hash drawn for the
    pass ranks first; links between joined nodes become links between their
    hosts.  The hash makes chains short, so the links shrink by a constant share
    a pass.  Each pass is written to the shared scratch folder; the driver only
    learns whether links are left.  Loops and repeated links are harmless.
    """
    moves: list[DataFrame] = []
    left = materialize(links.where("a != b").select("a", "b").distinct(), "links")
    while not left.isEmpty():
        rank = F.xxhash64("to", F.lit(len(moves)))
        both = left.select(F.col("a").alias("node"), F.col("b").alias("to")).unionAll(left.select("b", "a"))
        best = both.groupBy("node").agg(F.min_by("to", rank).alias("to"), F.min(rank).alias("rank"))
        host = F.when(F.col("rank") < F.xxhash64("node", F.lit(len(moves))), F.col("to")).otherwise(F.col("node"))
        moves.append(materialize(best.select("node", host.alias("host")), "hosts"))
        ends = [moves[-1].select(F.col("node").alias(x), F.col("host").alias(f"host_{x}")) for x in "ab"]
        moved = left.join(ends[0], "a").join(ends[1], "b").select(F.col("host_a").alias("a"), F.col("host_b").alias("b"))
        left = materialize(moved.where("a != b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    roots = moves.pop().withColumnRenamed("host", "root")
    while moves:
        later = roots.select(F.col("node").alias("host"), "root")
        roots = moves.pop().join(later, "host", "left").select("node", F.coalesce("root", "host").alias("root"))
    return roots
