"""Exactly-once writes from micro-batches to versioned tables.

Spark replays a batch if the stream stopped before committing it to the checkpoint. Each table
commit therefore records its query ID and batch ID, and already committed batches are skipped.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from lotledger.sources.tables import VersionedTable

# After this many batches, their directories are compacted into one.
BATCHES_PER_PACK = 500
# After this many batches, an updates table is rewritten to drop superseded rows.
UPDATES_PER_REWRITE = 100


def build_commit_metadata(table: VersionedTable, batch_id: int) -> dict[str, int]:
    """Build a batch's commit metadata. Batch IDs restart with each checkpoint's query ID."""
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return {f"stream {query_id}": batch_id}


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the running query has already committed this batch to the table."""
    [metadata_key] = build_commit_metadata(table, batch_id)
    return table.version().notes.get(metadata_key, -1) >= batch_id


def append_batch_idempotently(
    table: VersionedTable,
    batch_id: int,
    paths: Iterable[str],
    write_compacted: Callable[[DataFrame], Iterable[str]] | None = None,
) -> None:
    """Append a batch's output directories to the table, unless the batch is already committed.

    For a table with a custom layout, pass ``write_compacted`` to write compacted rows in that
    layout and return their directories.
    """
    if not is_batch_committed(table, batch_id):
        table.append(paths, **build_commit_metadata(table, batch_id))
    _compact_recent_batches(table, write_compacted or (lambda df: [table.write(df)]))


def write_batches(rows: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Return a writer that appends each micro-batch to the table."""
    # A replayed batch must still be computed to restore the stream's state.
    return rows.writeStream.foreachBatch(
        lambda batch_df, batch_id: append_batch_idempotently(
            table, batch_id, [table.write(batch_df)]
        )
    )


def write_updates(
    aggregated_df: DataFrame, table: VersionedTable, key: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that appends the groups updated by each batch. See :func:`get_latest_rows`.

    The cost of a batch depends on the number of updated rows, not on the table size. The table is
    periodically rewritten to drop superseded rows, which keeps reads cheap too.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(table, batch_id, [table.write(batch_df)])
        if len(table.version().paths) > UPDATES_PER_REWRITE:
            table.rewrite(lambda updates_df: get_latest_rows(updates_df, key))

    return aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)


def get_latest_rows(updates_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest update per key, defined as the row with the highest ``messages`` count."""
    value_cols = [name for name in updates_df.columns if name not in key]
    latest = max_by(struct(*value_cols), "messages").alias("newest")
    return updates_df.groupBy(*key).agg(latest).select(*key, "newest.*")


def _compact_recent_batches(table: VersionedTable, write_compacted: Callable) -> None:
    """Compact small batch directories once enough accumulate. No row is compacted twice."""
    version = table.version()
    num_compacted = version.notes.get("packed", 0)
    if len(version.paths) - num_compacted > BATCHES_PER_PACK:
        paths = [
            *version.paths[:num_compacted],
            *write_compacted(table.read_paths(version.paths[num_compacted:])),
        ]
        table.commit(paths, version, packed=len(paths))
