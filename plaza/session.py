"""Session settings and the shared folder for lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions
# (the data has hot users, posts and products).
#
# Partition sizing: scans split files at 256 MiB and adaptive execution
# coalesces shuffle output towards 256 MiB per task, so on a large cluster set
# ``spark.sql.shuffle.partitions`` high (a few times the total cores) and let
# it merge small partitions rather than spill large ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, event_log_dir: str | None = None) -> SparkSession:
    """A local session with the recommended settings (tests, small runs).

    With ``event_log_dir`` Spark writes its event log there, which holds the
    stage and task times of every job (the web UI stays off).
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("plaza")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if event_log_dir:
        builder = builder.config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", event_log_dir)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is used as it is. Only a session with no setting (a test or a
    single-machine run) gets a fresh local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="plaza-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and start a new lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared scratch folder and return the stored table.

    Every executor can read the files, so later steps neither repeat the work
    nor depend on the executor that did it. Spark plans them from the size of
    the files, so this also suits loops: behind a checkpoint it keeps its first
    estimate, which grows by each join of each round.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
