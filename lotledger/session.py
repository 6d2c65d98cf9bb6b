"""Spark session configuration, checkpointing and shared scratch storage."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return (
        SparkSession.builder.appName("lotledger")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Ingestion writes three output partitions at once; concurrent writers avoid a sort.
        .config("spark.sql.maxConcurrentOutputFileWriters", "4")
        # Micro-batches repeat the same plans. These two settings let them reuse compiled code.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Capturing the Python call site of each expression makes wide plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is not recomputed and survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_checkpoint_dir(spark))
    return df.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lotledger-"))
    return spark.sparkContext.getCheckpointDir()
