"""Session construction and the shared working folder.

Jobs that must write (day-partitioned tables, stream checkpoints, sinks)
write below the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting names shared storage; it is read from the session and never replaced.
Only a local session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "opslake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; a local session without it gets a new
    private folder, which its Spark context remembers.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; a cluster job needs a shared folder for "
            "checkpoints and written tables")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="opslake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once below the shared folder and read it back.

    Used where one derived dataset feeds several branches of a plan: the
    branches then scan a compact table instead of recomputing its lineage,
    and the lineage is cut (a lost executor re-reads files, not the chain).
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
