"""End-to-end sync job: read the topic, overwrite staging, and merge it into the record table."""

import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from lotledger.functions.text import decode_utf8
from lotledger.operators.frames import union_all
from lotledger.operators.latest import get_latest_scrapes, upsert_latest
from lotledger.operators.matching import match_join, find_unmatched_staged
from lotledger.operators.offsets import advance_offsets, get_committed_offsets
from lotledger.operators.survivorship import apply_survivorship_rules
from lotledger.plans.ingest import IngestBatch, ingest_messages
from lotledger.plans.merge import merge_into, read_merged_rows, rewrite_affected_files
from lotledger.schema import (
    ARTIST,
    DELIVERED_RECORD_SCHEMA,
    OFFSET_SCHEMA,
    QUARANTINE_SCHEMA,
)
from lotledger.sources.dataset import OFFSETS, STAGING, TOPIC, Dataset
from lotledger.sources.tables import (
    TableChangedError,
    Version,
    VersionedTable,
    create_scratch_table,
)
from lotledger.sources.topic import read_topic, read_topic_from

STAGED_PREVIEW_ROWS = 100
MERGED_PREVIEW_ROWS = 20

_log = logging.getLogger(__name__)


class BadMessagesError(ValueError):
    """Raised when a strict run finds invalid messages, before any table is modified."""

    def __init__(self, count: int, msg_id: int, msg_key: str, reason: str):
        super().__init__(
            f"{count} bad messages; the first is {msg_id}, key {msg_key!r}: {reason}"
        )
        self.count = count
        self.msg_id = msg_id
        self.msg_key = msg_key
        self.reason = reason


@dataclass(frozen=True)
class Sync:
    """Job that syncs a topic to its tables. Every run mode updates the target in one commit."""

    topic: str
    staging: VersionedTable
    target: VersionedTable
    quarantine: VersionedTable

    @classmethod
    def at(
        cls, spark: SparkSession, topic: str, staging: str, target: str, quarantine: str
    ) -> "Sync":
        """Create a job for the given locations. A table that does not exist yet starts empty."""
        return cls(
            topic,
            VersionedTable(spark, staging),
            VersionedTable(spark, target),
            VersionedTable(spark, quarantine, QUARANTINE_SCHEMA),
        )

    def run(self, strict: bool = False, preview: bool = False) -> Version:
        """Stage and merge the whole topic.

        Invalid messages overwrite the quarantine table. With ``strict``, they instead raise
        :class:`BadMessagesError` before any table changes. ``preview`` prints a few rows.
        """
        ingested = ingest_messages(self._messages(), self.staging)
        if strict:
            _require_no_rejects(ingested.rejects())
        self._load(ingested)
        return self._merge(ingested.records(), self.target.version(), preview)

    def run_latest(self, preview: bool = False) -> Version:
        """Like :meth:`run`, but merge one message per lot, ranked by source priority and recency.

        Target rows are never duplicated, older scrapes leave no stale prices, and rerunning on the
        same messages adds no rows.
        """
        ingested = ingest_messages(self._messages(), self.staging)
        self.quarantine.replace(ingested.rejects())
        staging_version = self.staging.replace(
            get_latest_scrapes(ingested.delivered_records())
        )
        latest = self.staging.read_paths(staging_version.paths, DELIVERED_RECORD_SCHEMA)
        version = rewrite_affected_files(
            self.target,
            latest,
            lambda target, batch, rule, _: upsert_latest(target, batch, rule),
        )
        if preview:
            self._preview(self.staging.read(staging_version.number), version)
        return version

    def run_incremental(self, preview: bool = False) -> Version:
        """Stage and merge messages from the committed offsets onward, and commit the new offsets.

        Offsets are stored in the target's version metadata, so they advance and roll back together
        with the data. Invalid messages are appended to the quarantine once, even across retries.
        """
        base = self.target.version()
        start_offsets = self.positions(base)
        ingested = ingest_messages(
            read_topic_from(self.target.spark, self.topic, start_offsets), self.staging
        )
        self._add_to_quarantine(ingested.rejects(), base.notes.get("offsets", []))
        self.staging.commit(ingested.record_folders)
        offset_folder = self.target.write(
            advance_offsets(start_offsets, ingested.positions())
        )
        return self._merge(ingested.records(), base, preview, offsets=[offset_folder])

    def positions(self, version: Version | None = None) -> DataFrame:
        """Return each topic partition's ``next_offset``, as committed with a target version."""
        folders = (version or self.target.version()).notes.get("offsets", [])
        return get_committed_offsets(self.target.read_paths(folders, OFFSET_SCHEMA))

    def run_resumable(self, run_id: str) -> None:
        """Stage and merge the whole topic, resuming from the last checkpoint of ``run_id``."""
        for _ in self.steps(run_id):
            pass

    def steps(self, run_id: str) -> Iterator[str]:
        """Execute a resumable run, yielding each step's name once its result is persisted.

        Checkpoints are stored under ``runs/`` in the target's folder. Readers see the previous
        target version until the last step, and repeating a completed run is a no-op.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
            raise ValueError(f"The run id {run_id!r} cannot serve as a folder name.")
        checkpoint_dir = self.target.folder / "runs" / run_id

        def run_once(step: str, action: Callable):
            if not checkpoint_dir.has(f"{step}.json"):
                checkpoint_dir.create_json(f"{step}.json", action())
            return checkpoint_dir.read_json(f"{step}.json")

        def merge_matched() -> str:
            updated = apply_survivorship_rules(match_join(target, staged, "left"))
            return self.target.write(updated.drop("merge_action"))

        base = self.target.version(
            run_once("started", lambda: self.target.version().number)
        )
        target = self.target.read_paths(base.paths)
        staged = self.staging.read(
            run_once(
                "staged",
                lambda: self._load(
                    ingest_messages(self._messages(), self.staging)
                ).number,
            )
        )
        yield "staged"
        updated_folder = run_once("matched", merge_matched)
        yield "matched"
        inserted_folder = run_once(
            "inserted", lambda: self.target.write(find_unmatched_staged(target, staged))
        )
        yield "inserted"
        try:
            self.target.commit([updated_folder, inserted_folder], base, last_run=run_id)
        except TableChangedError:
            if self.target.version(base.number + 1).paths != (
                updated_folder,
                inserted_folder,
            ):
                raise
        yield "published"

    def _messages(self) -> DataFrame:
        return read_topic(self.target.spark, self.topic)

    def _load(self, ingested: IngestBatch) -> Version:
        self.quarantine.replace(ingested.rejects())
        return self.staging.commit(ingested.record_folders)

    def _add_to_quarantine(self, rejects: DataFrame, offset_folders: list[str]) -> None:
        """Append rejects, replacing those of a failed attempt that read from the same offsets."""
        base = self.quarantine.version()
        last_attempt = base.notes.get("attempt", {})
        stale_folder = (
            last_attempt["folder"]
            if last_attempt.get("read_from") == offset_folders
            else None
        )
        folder = self.quarantine.write(rejects)
        self.quarantine.commit(
            [*(path for path in base.paths if path != stale_folder), folder],
            base,
            attempt={"read_from": offset_folders, "folder": folder},
        )

    def _merge(
        self, staged: DataFrame, base: Version, preview: bool, **metadata
    ) -> Version:
        version = merge_into(self.target, staged, base=base, **metadata)
        if preview:
            self._preview(staged, version)
        return version

    def _preview(self, staged: DataFrame, version: Version) -> None:
        staged.show(STAGED_PREVIEW_ROWS)
        read_merged_rows(self.target, version).show(MERGED_PREVIEW_ROWS)


def _require_no_rejects(rejects: DataFrame) -> None:
    first_reject = struct("msg_id", decode_utf8("msg_key"), "reason")
    count, first_reject = rejects.agg(F.count("*"), F.min(first_reject)).first()
    if count:
        raise BadMessagesError(count, *first_reject)


def _row_counts(tables: dict[str, DataFrame], *group_columns: str) -> DataFrame:
    """Return row counts per group, with one count column per table."""
    labelled = union_all(
        df.select(*group_columns, lit(name).alias("counted_as"))
        for name, df in tables.items()
    )
    return labelled.groupBy(*group_columns).agg(
        *(count_if(col("counted_as") == name).alias(name) for name in tables)
    )


def sync_auction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync, print a preview, and return the resulting record table."""
    sync = _build_scratch_sync(Dataset(spark, data_dir))
    sync.run(preview=True)
    return sync.target.read()


def sync_strict_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict sync that aborts on any invalid message, and report the outcome in one row."""
    dataset = Dataset(spark, data_dir)
    sync = _build_scratch_sync(dataset)
    sync.staging.commit([dataset.path(STAGING)])
    try:
        sync.run(strict=True)
        outcome, count, msg_id, reason = "committed", 0, None, None
    except BadMessagesError as error:
        _log.error("The run was aborted: %s", error)
        outcome, count, msg_id, reason = (
            "aborted",
            error.count,
            error.msg_id,
            error.reason,
        )
    row_counts = _row_counts(
        {"staging_rows": sync.staging.read(), "target_rows": sync.target.read()}
    )
    return row_counts.select(
        lit(outcome).alias("outcome"),
        lit(count).cast("bigint").alias("bad_messages"),
        lit(msg_id).cast("bigint").alias("first_bad_msg_id"),
        lit(reason).cast("string").alias("first_reason"),
        "*",
    )


def sync_rerun_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the same topic twice, and count rows per artist before and after each run."""
    sync = _build_scratch_sync(Dataset(spark, data_dir))
    versions = {
        "rows_before": sync.target.version(),
        "rows_after_first": sync.run(),
        "rows_after_second": sync.run(),
    }
    return _row_counts(
        {name: sync.target.read(version.number) for name, version in versions.items()},
        ARTIST,
    )


def sync_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run before its insert step, resume it, rerun it, and return the record table."""
    sync = _build_scratch_sync(Dataset(spark, data_dir))
    run_id = "backfill"
    for step in sync.steps(run_id):
        if step == "matched":
            break
    locations = [
        table.folder.path for table in (sync.staging, sync.target, sync.quarantine)
    ]
    restarted = Sync.at(spark, sync.topic, *locations)
    restarted.run_resumable(run_id)
    restarted.run_resumable(run_id)
    return restarted.target.read()


def sync_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental sync from the committed offsets, and return the record table."""
    dataset = Dataset(spark, data_dir)
    sync = _build_scratch_sync(dataset, offsets=[dataset.path(OFFSETS)])
    sync.run_incremental()
    return sync.target.read()


def sync_latest_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only the latest message for each listing, and return the record table."""
    sync = _build_scratch_sync(Dataset(spark, data_dir))
    sync.run_latest()
    return sync.target.read()


def _build_scratch_sync(dataset: Dataset, **target_metadata) -> Sync:
    return Sync(
        dataset.path(TOPIC),
        create_scratch_table(dataset.spark, STAGING),
        dataset.working_table(**target_metadata),
        create_scratch_table(dataset.spark, "quarantine", QUARANTINE_SCHEMA),
    )
