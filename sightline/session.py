"""Session helpers: a configured SparkSession and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the warehouse jobs at scale: adaptive execution
# re-plans joins and coalesces partitions from runtime sizes and splits skewed
# join partitions; dynamic partition overwrite keeps writes to the partitions
# a run produced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "sightline", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's recommended settings.

    Without ``master`` the launcher's setting is used (``spark-submit``), or
    local mode when there is none.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and per-run scratch tables live there, so they survive the loss
    of an executor.  Only a local-mode session without the setting gets a fresh
    folder of its own; a cluster session without it is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sightline-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the scratch root for one run's tables."""
    root = scratch_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the scratch root and read it back.

    This cuts the lineage like a checkpoint, computes ``df`` once (an eager
    RDD checkpoint computes it twice), and the table survives the loss of an
    executor because the scratch root is shared.
    """
    return materialize_for_now(df, name)[0]


def materialize_for_now(df, name: str):
    """As ``materialize``, with a function that removes the table again.

    For large tables that are only needed until the next one is written.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)

    def remove() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove
