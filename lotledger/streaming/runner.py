"""Start streaming queries and replay an archived topic through them."""

from collections.abc import Callable, Iterator
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, trunc, unix_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotledger.functions.dates import utc_day
from lotledger.operators.frames import estimated_bytes, ensure_min_partitions
from lotledger.operators.skew import get_shuffle_parallelism
from lotledger.session import new_scratch_path
from lotledger.settings import settings
from lotledger.sources.dataset import TOPIC, Dataset
from lotledger.sources.files import Folder
from lotledger.sources.topic import stream_topic

# A stream job takes a streaming DataFrame of messages and returns an unstarted writer.
StreamJob = Callable[[DataFrame], DataStreamWriter]

# Without a watermark, state never expires, so it is stored off-heap in RocksDB unless the session
# config overrides these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor hosts many state stores, each with its own write buffers.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

# Target archive bytes per replay task. The data is several times larger once decompressed.
_ARCHIVE_BYTES_PER_TASK = 16 * 2**20
# Cap on the replay task count, unless the session's shuffle partition count is higher.
_TASK_COUNT_THRESHOLD = 2000


def start(
    spark: SparkSession,
    job: StreamJob,
    topic: str,
    checkpoint: str,
    batch_size: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Start a job on the topic, or resume it from its checkpoint, with the given trigger."""
    writer = job(stream_topic(spark, topic, batch_size)).option(
        "checkpointLocation", checkpoint
    )
    state_conf = {
        name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
    }
    with settings(spark, state_conf):
        return (writer.trigger(**trigger) if trigger else writer).start()


def run_available_now(
    spark: SparkSession,
    job: StreamJob,
    topic: str,
    checkpoint: str,
    batch_size: int | None = None,
) -> None:
    """Process all data available since the job's last checkpoint, then stop."""
    query = start(spark, job, topic, checkpoint, batch_size, availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(dataset: Dataset, job: StreamJob, batch_col: Column | None = None) -> None:
    """Replay the entire archived topic through a job, one batch at a time.

    The stream stops after each batch and resumes from its checkpoint, as in a scheduled run.
    ``batch_col`` assigns each message a batch number, which requires a repartitioned copy of the
    archive. By default there are two batches, and a multi-file archive is read in place.
    """
    spark = dataset.spark
    archive_df = dataset.messages()
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    files = archive_df.inputFiles()
    if batch_col is None and len(files) > 1:
        parent, _, name = unquote(min(files)).rpartition("/")
        # A file stream source requires a directory or glob, so select the first file with a glob.
        topics = [f"{parent}/{{{name}}}", dataset.path(TOPIC)]
    else:
        topics = _replay_archive(
            archive_df,
            _batch_by_id_midpoint(archive_df) if batch_col is None else batch_col,
            folder,
        )
    with settings(spark, _get_parallelism_settings(archive_df)):
        for topic in topics:
            run_available_now(spark, job, topic, (folder / "checkpoint").path)


def batch_by_utc_month() -> Column:
    """Assign one batch number per UTC calendar month of ``msg_time``, oldest first."""
    return unix_date(trunc(utc_day("msg_time"), "month"))


def _get_parallelism_settings(archive_df: DataFrame) -> dict[str, str]:
    """Return settings that scale the task count with the archive size, keeping task size stable.

    Each shuffle partition maps to a state store, which cannot be split or coalesced later.
    """
    spark = archive_df.sparkSession
    required_tasks = ceil(estimated_bytes(archive_df) / _ARCHIVE_BYTES_PER_TASK)
    max_tasks = max(get_shuffle_parallelism(spark), _TASK_COUNT_THRESHOLD)
    num_tasks = str(
        min(max(required_tasks, spark.sparkContext.defaultParallelism), max_tasks)
    )
    return {
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.files.minPartitionNum": num_tasks,
    }


def _replay_archive(
    archive_df: DataFrame, batch_col: Column, folder: Folder
) -> Iterator[str]:
    """Stage the archive partitioned by batch, yielding the inbox path as each batch is moved in."""
    staging = folder / "waiting"
    inbox = folder / "inbox"
    batched_df = ensure_min_partitions(archive_df).withColumn("delivery", batch_col)
    # Spark's default codec compresses JSON payloads poorly.
    batched_df.write.partitionBy("delivery").parquet(staging.path, compression="zstd")
    for name in sorted(
        staging.names(), key=lambda name: int(name.removeprefix("delivery="))
    ):
        staging.move(name, inbox)
        yield inbox.path


def _batch_by_id_midpoint(archive_df: DataFrame) -> Column:
    mean_id = archive_df.agg(avg("msg_id")).first()[0]
    return (col("msg_id") > lit(mean_id)).cast("int")
