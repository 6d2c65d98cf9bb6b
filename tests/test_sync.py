from dataclasses import replace

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from lotledger.operators.offsets import filter_unread_messages
from lotledger.plans.sync import BadMessagesError, Sync
from lotledger.schema import HOUSE, MATCH_KEYS, MESSAGE_SCHEMA
from lotledger.sources.dataset import TOPIC, Dataset
from lotledger.sources.tables import TableChangedError
from tests.support import (
    JSON_INJECTION_PAYLOADS,
    to_multiset,
    frame,
    make_message,
    payload,
    record,
    write_messages,
)

STORED = [record(title="stored", category="print"), record(lot="99")]
VALID_MESSAGES = [
    make_message(1, payload(title="scraped")),
    make_message(2, payload(lot="8")),
    make_message(3, "{", "42"),
]
# A synthetic message with an unparseable payload.
MALFORMED_MESSAGE = make_message(4, b"\xff{", "artist-4")
SYNCED = [record(title="scraped", category="print"), record(lot="99"), record(lot="8")]


def open_sync(spark, base_dir) -> Sync:
    return Sync.at(
        spark,
        *(
            str(base_dir / name)
            for name in ("topic", "staging", "target", "quarantine")
        ),
    )


@pytest.fixture
def sync(spark, tmp_path) -> Sync:
    write_messages(tmp_path / "topic", VALID_MESSAGES)
    sync = open_sync(spark, tmp_path)
    sync.target.replace(frame(spark, STORED))
    sync.staging.replace(frame(spark, [record(lot="1000")]))
    return sync


def fail(*_, **__):
    raise OSError("the job was stopped")


def test_run_overwrites_staging_merges_and_quarantines(sync, tmp_path, capsys):
    write_messages(tmp_path / "topic", [MALFORMED_MESSAGE])
    sync.run(preview=True)
    assert to_multiset(sync.target.read()) == to_multiset(SYNCED)
    assert to_multiset(sync.staging.read()) == to_multiset(
        [record(title="scraped"), record(lot="8")]
    )
    assert to_multiset(sync.quarantine.read()) == to_multiset(
        [MALFORMED_MESSAGE | {"reason": "bad_json"}]
    )
    assert capsys.readouterr().out.count("scraped") == 2


def test_strict_run_commits_if_only_skipped_messages_are_malformed(sync):
    sync.run(strict=True)
    assert to_multiset(sync.target.read()) == to_multiset(SYNCED)


def test_strict_run_reports_malformed_message_without_committing(sync, tmp_path):
    write_messages(tmp_path / "topic", [make_message(9, None), MALFORMED_MESSAGE])
    with pytest.raises(BadMessagesError, match="2 bad messages.*'artist-4': bad_json"):
        sync.run(strict=True)
    tables = (sync.staging, sync.target, sync.quarantine)
    assert [table.version().number for table in tables] == [1, 1, 0]


def test_strict_run_aborts_on_json_injection_payloads(sync, tmp_path):
    write_messages(
        tmp_path / "topic",
        [make_message(*case) for case in enumerate(JSON_INJECTION_PAYLOADS, 10)],
    )
    with pytest.raises(
        BadMessagesError, match=f"{len(JSON_INJECTION_PAYLOADS)} bad messages.*bad_json"
    ):
        sync.run(strict=True)


def test_duplicate_messages_fan_out_on_each_full_run(spark, tmp_path):
    write_messages(
        tmp_path / "topic", [make_message(msg_id, payload()) for msg_id in range(3)]
    )
    sync = open_sync(spark, tmp_path)
    assert [sync.target.read(sync.run().number).count() for _ in range(3)] == [3, 9, 27]


def test_run_latest_drops_older_scrapes_and_duplicates(spark, tmp_path):
    sold_payload = payload(realized_price="US$900")
    upcoming_payload = payload()
    messages = [
        make_message(1, sold_payload, days=9),
        make_message(2, upcoming_payload),
        make_message(3, upcoming_payload),
    ]
    write_messages(tmp_path / "topic", messages)
    sync = open_sync(spark, tmp_path)
    for _ in range(2):
        sync.run_latest()
        assert to_multiset(sync.target.read()) == to_multiset(
            [record(realized_price="US$900")]
        )


def test_run_latest_deduplicates_lots_across_providers_and_spellings(spark, tmp_path):
    sold_fields = {"realized_price": "US$900"}
    short_house_fields = {HOUSE: "ALDER"}
    payloads = [
        payload("artsy", lot="1", title="By artsy"),
        payload(lot="1", title="Newer, by mutualart"),
        payload(lot="2", title="Harbour"),
        payload(lot="2", title="Harbor", **sold_fields, **short_house_fields),
        payload(lot="3"),
        payload(lot="3", **sold_fields, **short_house_fields),
        payload(lot=None, title="Red Boat"),
        payload(lot=None, title="Blue Boat"),
        payload(lot=None, title="RED BOAT", **sold_fields),
    ]
    write_messages(
        tmp_path / "topic",
        [make_message(i, value, days=i) for i, value in enumerate(payloads)],
    )
    sync = open_sync(spark, tmp_path)
    existing_rows = [
        record(lot="1"),
        record(lot="2", category="print"),
        record(lot="", title="Red Boat"),
    ]
    sync.target.replace(frame(spark, existing_rows))
    for _ in range(2):
        sync.run_latest()
        assert to_multiset(sync.target.read()) == to_multiset(
            [
                record(record_source="artsy", lot="1", title="By artsy"),
                record(lot="2", title="Harbor", category="print", **sold_fields),
                record(lot="3", **sold_fields),
                record(lot="", title="RED BOAT", **sold_fields),
                record(lot="", title="Blue Boat"),
            ]
        )


def test_run_latest_does_not_duplicate_rows_on_sample_topic(
    spark, sample_dir, tmp_path
):
    dataset = Dataset(spark, sample_dir)
    sync = replace(open_sync(spark, tmp_path), topic=dataset.path(TOPIC))
    # Merges preserve category, so store a unique ID there to track each existing row.
    row_id = monotonically_increasing_id().cast("string")
    sync.target.replace(dataset.target().withColumn("category", row_id))
    snapshots = [to_multiset(sync.target.read().select("category", *MATCH_KEYS))]
    for _ in range(3):
        sync.run_latest()
        snapshots.append(
            to_multiset(sync.target.read().select("category", *MATCH_KEYS))
        )
    assert all(snapshots[1][row] == 1 for row in snapshots[0])
    assert snapshots[0] < snapshots[1] == snapshots[2] == snapshots[3]


@pytest.mark.parametrize("last_step", ["staged", "matched", "inserted"])
def test_interrupted_run_resumes_from_checkpoint(spark, sync, tmp_path, last_step):
    for step in sync.steps("nightly"):
        if step == last_step:
            break
    assert to_multiset(sync.target.read()) == to_multiset(STORED)
    write_messages(
        tmp_path / "topic", [make_message(7, payload(lot="came after the stop: 70"))]
    )

    open_sync(spark, tmp_path).run_resumable("nightly")

    assert to_multiset(sync.target.read()) == to_multiset(SYNCED)


def test_repeating_completed_run_is_noop_even_after_later_runs(sync):
    sync.run_resumable("monday")
    sync.run_resumable("tuesday")
    versions_before = sync.target.version(), sync.staging.version()
    sync.run_resumable("monday")
    assert (sync.target.version(), sync.staging.version()) == versions_before


def test_resumed_run_does_not_overwrite_concurrent_commit(spark, sync):
    next(sync.steps("nightly"))
    sync.target.replace(frame(spark, [record(title="curated")]))
    with pytest.raises(TableChangedError):
        sync.run_resumable("nightly")
    assert to_multiset(sync.target.read()) == to_multiset([record(title="curated")])


def test_run_id_with_path_traversal_is_rejected(sync):
    with pytest.raises(ValueError, match="run id"):
        sync.run_resumable("../elsewhere")


def test_incremental_runs_read_each_message_once(sync, tmp_path):
    write_messages(tmp_path / "topic", [MALFORMED_MESSAGE])
    sync.run_incremental()
    sync.run_incremental()
    assert sync.staging.read().isEmpty()

    write_messages(
        tmp_path / "topic", [make_message(5, payload(lot="9"), partition=1, offset=0)]
    )
    sync.run_incremental()

    assert to_multiset(sync.target.read()) == to_multiset([*SYNCED, record(lot="9")])
    assert to_multiset(sync.positions()) == to_multiset([(0, 5), (1, 1)])
    assert sync.quarantine.read().count() == 1


def test_offsets_are_committed_atomically_with_target(sync, tmp_path, monkeypatch):
    write_messages(tmp_path / "topic", [MALFORMED_MESSAGE])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sync.target, "commit", fail)
        sync.run_incremental()
    assert (to_multiset(sync.target.read()), sync.positions().count()) == (
        to_multiset(STORED),
        0,
    )

    sync.run_incremental()

    assert to_multiset(sync.target.read()) == to_multiset(SYNCED)
    assert sync.quarantine.read().count() == 1


@pytest.mark.parametrize("partitions", [3, 1000, 1500])
def test_filter_unread_messages_handles_any_partition_count(
    spark, tmp_path, partitions
):
    messages = [
        make_message(partition * 2 + offset, "", partition=partition, offset=offset)
        for partition in range(partitions + 1)
        for offset in range(2)
    ]
    messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(
        write_messages(tmp_path / "topic", messages)
    )
    committed_offsets = [(partition, 1) for partition in range(partitions)]
    unread_df = filter_unread_messages(
        messages_df,
        frame(spark, committed_offsets, "msg_partition long, next_offset long"),
    )
    expected = [
        row
        for row in messages
        if row["msg_offset"] or row["msg_partition"] == partitions
    ]
    assert to_multiset(unread_df) == to_multiset(expected)
