"""Test streaming jobs with late data, restarts and redelivered batches."""

import os
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from lotledger.schema import (
    DELIVERED_RECORD_SCHEMA,
    HOUSE,
    MESSAGE_SCHEMA,
    QUARANTINE_SCHEMA,
)
from lotledger.sources.dataset import TOPIC, Dataset
from lotledger.sources.tables import VersionedTable, create_scratch_table
from lotledger.streaming import loading, loading_sql, lots, monitoring, runner, sinks
from lotledger.streaming.runner import run_available_now, replay
from tests.support import (
    START,
    to_multiset,
    frame,
    make_message,
    payload,
    record,
    run_sql,
    write_messages,
)


@pytest.fixture(params=["smoothly", "stopped after each commit"])
def feed(request, spark, tmp_path, monkeypatch):
    """Return a function that runs a job batch by batch, optionally failing after each commit."""
    original_publish = VersionedTable._publish

    def publish_and_fail(table, version):
        original_publish(table, version)
        raise OSError("the stream was stopped")

    def run_batches(job, *batches):
        for batch in batches:
            topic_path = write_messages(tmp_path / "topic", batch)
            with monkeypatch.context() as patch:
                if request.param != "smoothly":
                    patch.setattr(VersionedTable, "_publish", publish_and_fail)
                for _ in range(5):
                    try:
                        run_available_now(
                            spark, job, topic_path, str(tmp_path / "checkpoint")
                        )
                        break
                    except StreamingQueryException as error:
                        assert "the stream was stopped" in str(error)
                else:
                    pytest.fail("The stream keeps committing the same batch.")

    return run_batches


def test_valid_and_quarantined_records_are_appended_exactly_once(spark, feed):
    records = create_scratch_table(spark, "records", DELIVERED_RECORD_SCHEMA)
    quarantine = create_scratch_table(spark, "quarantine", QUARANTINE_SCHEMA)
    feed(
        partial(loading.append_records, records=records, quarantine=quarantine),
        [
            make_message(1, payload(), days=80),
            make_message(2, None),
            make_message(3, payload(), "42"),
        ],
        [make_message(4, payload(), days=-900), make_message(5, "[]")],
    )
    assert to_multiset(records.read().select("msg_id")) == to_multiset([(1,), (4,)])
    rejected_df = quarantine.read().select("msg_id", "reason")
    assert to_multiset(rejected_df) == to_multiset([(2, "no_value"), (5, "bad_json")])


def test_each_batch_is_merged_into_current_target_exactly_once(spark, feed):
    target = create_scratch_table(spark, "target")
    staging = create_scratch_table(spark, "staging")
    quarantine = create_scratch_table(spark, "quarantine", QUARANTINE_SCHEMA)
    feed(
        partial(
            loading.merge_batches, staging=staging, target=target, quarantine=quarantine
        ),
        [
            make_message(1, payload(edition="1/5")),
            make_message(2, payload(edition="2/5")),
            make_message(3, None),
        ],
        [make_message(4, payload(title="Later"))],
    )
    assert to_multiset(target.read()) == to_multiset(
        record(title="Later", edition=e) for e in ("1/5", "2/5")
    )
    assert quarantine.read().count() == 1


def test_duplicates_are_dropped_regardless_of_delay(spark, feed):
    first_occurrences = create_scratch_table(
        spark, "sightings", loading.MESSAGE_OCCURRENCE_SCHEMA
    )
    feed(
        partial(loading.append_first_sightings, sightings=first_occurrences),
        [make_message(1, "bc", "a"), make_message(2, None, "a")],
        [
            make_message(3, "bc", "a", days=900),
            make_message(4, "c", "ab"),
            make_message(5, "bc", "7"),
        ],
    )
    assert to_multiset(first_occurrences.read()) == to_multiset(
        [("a", "bc", 1), ("ab", "c", 4)]
    )


def test_batch_folders_are_compacted(spark, feed, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_PACK", 1)
    archive = create_scratch_table(spark, "archive", MESSAGE_SCHEMA)
    messages = [make_message(msg_id, "{}") for msg_id in range(5)]
    feed(partial(sinks.write_batches, table=archive), *([row] for row in messages))
    assert to_multiset(archive.read()) == to_multiset(messages)
    assert len(archive.version().paths) == 3


def test_late_message_is_counted_in_its_event_time_window(spark, feed):
    hourly = create_scratch_table(spark, "hourly", monitoring.HOURLY_SCHEMA)
    feed(
        partial(monitoring.count_outcomes, hourly=hourly),
        [make_message(1, "é", minutes=5), make_message(2, None, None, days=60)],
        [make_message(3, "[1]", minutes=59)],
    )
    assert to_multiset(monitoring.get_hourly_health(hourly)) == to_multiset(
        [(START, "bad_json", 2, 5), (START + timedelta(days=60), "skipped", 1, 0)]
    )


def test_update_table_compaction_removes_superseded_rows(spark, feed, monkeypatch):
    monkeypatch.setattr(sinks, "UPDATES_PER_REWRITE", 1)
    hourly = create_scratch_table(spark, "hourly", monitoring.HOURLY_SCHEMA)
    feed(
        partial(monitoring.count_outcomes, hourly=hourly),
        [make_message(1, None)],
        [make_message(2, None)],
    )
    assert to_multiset(hourly.read()) == to_multiset([(START, "no_value", 2, 0)])


def test_late_message_merges_two_sessions(spark, feed):
    activity = create_scratch_table(spark, "activity", monitoring.ACTIVITY_SCHEMA)
    past_session_gap = timedelta(minutes=90, microseconds=1)
    feed(
        partial(monitoring.track_activity, activity=activity),
        [
            make_message(1, ""),
            make_message(2, "", minutes=60),
            make_message(3, "", minutes=90, microseconds=1),
        ],
        [make_message(4, "", minutes=30)],
    )
    assert to_multiset(monitoring.get_current_sessions(activity)) == to_multiset(
        [
            ("artist-1", START, START + timedelta(minutes=60), 3),
            ("artist-1", START + past_session_gap, START + past_session_gap, 1),
        ]
    )


def test_each_new_lot_message_triggers_one_alert(spark, feed):
    alerts = create_scratch_table(spark, "alerts", lots.ALERT_SCHEMA)
    feed(
        partial(lots.alert_new_lots, target=frame(spark, [record()]), alerts=alerts),
        [make_message(1, payload()), make_message(2, payload(lot="8"))],
        [
            make_message(3, payload(lot="8")),
            make_message(4, payload(**{HOUSE: "Alder"})),
        ],
    )
    assert to_multiset(alerts.read().select("msg_id")) == to_multiset([(2,), (3,)])


def test_provider_messages_match_within_and_across_batches_in_either_order(spark, feed):
    mentions = create_scratch_table(spark, "mentions", lots.MENTION_SCHEMA)
    pairs = create_scratch_table(spark, "pairs", lots.PAIR_SCHEMA)
    feed(
        partial(lots.pair_providers, mentions=mentions, pairs=pairs),
        [
            make_message(1, payload()),
            make_message(2, payload("artsy")),
            make_message(3, payload(), days=70),
        ],
        [
            make_message(4, payload("artsy", **{HOUSE: "Alder"}), hours=168),
            make_message(5, payload("artsy"), hours=168, microseconds=1),
            make_message(6, payload(**{HOUSE: "Alder & Finch Rooms"}), hours=-168),
            make_message(7, payload("artsy", **{HOUSE: "Alder Rooms"}), hours=1),
        ],
    )
    pairs_df = pairs.read().select("mutualart_msg_id", "artsy_msg_id")
    assert to_multiset(pairs_df) == to_multiset([(1, 2), (1, 4), (6, 2)])


def test_alerts_read_target_once_per_stream(spark, tmp_path):
    target_path = str(tmp_path / "target")
    frame(spark, [record(), record()]).write.parquet(target_path)
    known_lots_df = lots.known_lots(spark.read.parquet(target_path))
    frame(spark, []).write.parquet(target_path, mode="overwrite")
    alerts = create_scratch_table(spark, "alerts", lots.ALERT_SCHEMA)
    for msg_id, lot in enumerate("789"):
        topic_path = write_messages(
            tmp_path / "topic", [make_message(msg_id, payload(lot=lot))]
        )

    job = partial(lots.alert_new_lots, target=known_lots_df, alerts=alerts)
    run_available_now(
        spark, job, topic_path, str(tmp_path / "checkpoint"), batch_size=1
    )

    assert (known_lots_df.count(), alerts.version().number) == (1, 3)
    assert to_multiset(alerts.read().select("lot")) == to_multiset([("8",), ("9",)])


def test_batch_with_very_late_message_reads_only_relevant_weeks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_PACK", 10)
    mentions = create_scratch_table(spark, "mentions", lots.MENTION_SCHEMA)
    pairs = create_scratch_table(spark, "pairs", lots.PAIR_SCHEMA)
    job = partial(lots.pair_providers, mentions=mentions, pairs=pairs)
    scanned_row_counts = []
    original_new_pairs = lots._new_pairs
    monkeypatch.setattr(
        lots,
        "_new_pairs",
        lambda *args: scanned_row_counts.append(args[0].count())
        or original_new_pairs(*args),
    )
    weekly_batch = [make_message(week, payload(), weeks=week) for week in range(20)]
    late_batch = [
        make_message(20, payload("artsy"), weeks=20),
        make_message(21, payload("artsy"), weeks=2),
    ]
    for batch in (weekly_batch, late_batch):
        run_available_now(
            spark,
            job,
            write_messages(tmp_path / "topic", batch),
            str(tmp_path / "progress"),
        )
    assert scanned_row_counts == [0, 4]
    pairs_df = pairs.read().select("mutualart_msg_id", "artsy_msg_id")
    assert to_multiset(pairs_df) == to_multiset([(19, 20), (1, 21), (2, 21), (3, 21)])


def test_survivorship_uses_event_time_not_arrival_order(spark, feed):
    survivors = create_scratch_table(spark, "survivors", lots.SURVIVOR_SCHEMA)
    feed(
        partial(lots.track_survivors, survivors=survivors),
        [
            make_message(1, payload("artsy"), days=5),
            make_message(2, payload(lot="8", edition="b"), days=5),
        ],
        [
            make_message(3, payload("artsy", **{HOUSE: "FINCH, Alder"}), days=4),
            make_message(4, payload(edition="1/5"), days=3),
            make_message(5, payload(lot="8", edition="a"), days=4),
        ],
    )
    survivors_df = lots.get_current_survivors(survivors).select(
        "msg_id", "lot", "edition", "messages"
    )
    assert to_multiset(survivors_df) == to_multiset(
        [(3, "7", "1/5", 3), (2, "8", "a", 2)]
    )


def test_multi_file_archive_is_replayed_in_place_regardless_of_file_age(
    spark, tmp_path
):
    archive_dir = tmp_path / f"{TOPIC}.parquet"
    for msg_id in range(3):
        write_messages(archive_dir, [make_message(msg_id, "{}")])
    os.utime(archive_dir / "0002.parquet", (10**9, 10**9))
    output_table = create_scratch_table(
        spark, "seen", StructType.fromDDL("msg_id long, file string")
    )

    def write_source_file_names(messages_df):
        files_df = messages_df.selectExpr("msg_id", "_metadata.file_name AS file")
        return sinks.write_batches(files_df, output_table)

    replay(Dataset(spark, str(tmp_path)), write_source_file_names)

    assert to_multiset(output_table.read(1)) == to_multiset([(0, "0000.parquet")])
    assert to_multiset(output_table.read()) == to_multiset(
        (msg_id, f"000{msg_id}.parquet") for msg_id in range(3)
    )


def test_survivorship_parallelism_scales_with_archive_size(
    spark, tmp_path, monkeypatch
):
    archive_dir = tmp_path / f"{TOPIC}.parquet"
    for start in (0, 300):
        write_messages(
            archive_dir,
            [make_message(i, payload(lot=i)) for i in range(start, start + 300)],
        )
    num_tasks = 2 * max(spark.sparkContext.defaultParallelism, 8)
    archive_bytes = sum(file.stat().st_size for file in archive_dir.iterdir())
    monkeypatch.setattr(
        runner, "_ARCHIVE_BYTES_PER_TASK", archive_bytes // num_tasks, raising=False
    )
    survivors = create_scratch_table(spark, "survivors", lots.SURVIVOR_SCHEMA)

    replay(
        Dataset(spark, str(tmp_path)),
        partial(lots.track_survivors, survivors=survivors),
    )

    assert len(survivors.read(1).inputFiles()) > 0.75 * num_tasks
    survivors_df = lots.get_current_survivors(survivors).select(
        "msg_id", "lot", "messages"
    )
    assert to_multiset(survivors_df) == to_multiset((i, str(i), 1) for i in range(600))


def test_stream_deduplication_keeps_one_message_per_key_and_value(spark, data_dir):
    ids_by_content = {
        (k, v): ids
        for k, v, ids in to_multiset(
            run_sql(loading_sql.MESSAGE_IDS_BY_CONTENT, data_dir)
        )
    }
    deduplicated_rows = loading.stream_drop_resends(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in deduplicated_rows) == to_multiset(
        list(ids_by_content)
    )
    assert all(
        msg_id in ids_by_content[key, value] for key, value, msg_id in deduplicated_rows
    )
