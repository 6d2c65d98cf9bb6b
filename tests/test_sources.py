import json
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lotledger.schema import MESSAGE_SCHEMA
from lotledger.session import CHECKPOINT_DIR, new_scratch_path
from lotledger.sources import topic
from lotledger.sources.files import Folder
from lotledger.sources.tables import TableChangedError, VersionedTable
from lotledger.sources.topic import from_kafka_rows, kafka_options
from tests.support import START, to_multiset, frame, record

OLD = [record(title="old")]
NEW = [record(title="new"), record(title=None)]


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path / "a table"))
    table.commit([table.write(frame(spark, OLD))], position=1)
    return table


def test_unwritten_table_is_empty(spark, tmp_path):
    df = VersionedTable(spark, str(tmp_path / "none")).read()
    assert (df.columns, df.count()) == (list(record()), 0)


def test_all_versions_remain_readable(spark, table):
    table.replace(frame(spark, NEW))
    reopened = VersionedTable(spark, table.folder.path)
    assert (to_multiset(reopened.read()), to_multiset(reopened.read(1))) == (
        to_multiset(NEW),
        to_multiset(OLD),
    )
    with pytest.raises(ValueError, match="no version 3"):
        reopened.read(3)


def test_latest_version_is_resolved_after_each_commit(table):
    for expected_version in range(2, 20):
        assert table.append([]).number == table.version().number == expected_version


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.rewrite(
            lambda df: df.withColumn("lot", raise_error("lost").cast("string"))
        )
    assert (table.version().number, to_multiset(table.read())) == (1, to_multiset(OLD))


def test_commit_rejects_stale_base_version(spark, table):
    base_version = table.version()
    table.replace(frame(spark, NEW))
    with pytest.raises(TableChangedError):
        table.commit([], base_version)
    assert to_multiset(table.read()) == to_multiset(NEW)


def test_commit_metadata_is_inherited_and_rolled_back_with_data(spark, table):
    assert table.replace(frame(spark, NEW)).notes == {"position": 1}
    table.append([], position=2, extra=True)
    table.roll_back(1)
    assert (table.version().notes, to_multiset(table.read())) == (
        {"position": 1},
        to_multiset(OLD),
    )


def test_folder_is_unused_only_if_no_retained_version_references_its_files(
    spark, table
):
    [first_path] = table.version().paths
    [second_path] = table.replace(frame(spark, NEW)).paths
    table.commit([f"{second_path}/{Folder(spark, second_path).names()[0]}"])
    table.write(frame(spark, NEW))
    assert [table.unused_folders(num_retained) for num_retained in (1, 2, 3)] == [
        [first_path],
        [first_path],
        [],
    ]
    table.roll_back(1)
    assert table.unused_folders(1) == [second_path]
    with pytest.raises(ValueError, match="current version"):
        table.unused_folders(0)


def test_adopt_requires_all_schema_columns(spark, table, tmp_path):
    valid_path = str(tmp_path / "whole")
    missing_column_path = str(tmp_path / "partial")
    frame(spark, NEW).write.parquet(valid_path)
    frame(spark, NEW).drop("lot").write.parquet(missing_column_path)
    table.adopt(valid_path)
    with pytest.raises(ValueError, match="lot"):
        table.adopt(missing_column_path)
    assert to_multiset(table.read()) == to_multiset(NEW)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert Path(first_path).parent == Path(checkpoint_dir)


def test_kafka_uri_is_parsed_into_reader_options():
    # The hostnames are placeholders; no connection is made.
    options = kafka_options("kafka://one.invalid:9092,two.invalid:9092/lots")
    assert options["kafka.bootstrap.servers"] == "one.invalid:9092,two.invalid:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("lots", "earliest")
    assert kafka_options("/archive/lots") is None


def test_kafka_rows_are_converted_to_messages_with_unique_ids(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    rows = [
        (b"k", None, partition, offset, START)
        for partition in (0, 1)
        for offset in (0, 2**40)
    ]
    messages_df = from_kafka_rows(frame(spark, rows, schema))
    assert messages_df.schema == MESSAGE_SCHEMA
    assert to_multiset(messages_df.drop("msg_id")) == to_multiset(rows)
    assert messages_df.select("msg_id").distinct().count() == len(rows)


def test_kafka_readers_use_committed_offsets_and_batch_size_limit(spark, monkeypatch):
    # A mock session captures the reader options. The hostname is a placeholder.
    mock_spark = MagicMock()
    topic_uri = "kafka://one.invalid:9092/lots"
    monkeypatch.setattr(topic, "kafka_partitions", lambda *_: [0, 1, 2])
    offsets_df = frame(
        spark, [(0, 41), (2, 7), (9, 3)], "msg_partition long, next_offset long"
    )

    topic.read_topic_from(mock_spark, topic_uri, offsets_df)
    topic.stream_topic(mock_spark, topic_uri, batch_size=500)

    options = mock_spark.read.format().options.call_args.kwargs
    assert json.loads(options["startingOffsets"]) == {
        "lots": {"0": 41, "1": -2, "2": 7}
    }
    assert (
        mock_spark.readStream.format().options.call_args.kwargs["maxOffsetsPerTrigger"]
        == "500"
    )
