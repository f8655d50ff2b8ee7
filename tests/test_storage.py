"""Tests for versioned tables, batch folders, scratch space and topic destinations."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postpulse.files import CommitLog, HadoopPath
from postpulse.scratch import Scratch, get_scratch_root
from postpulse.sinks.folders import read_folder, write_batch
from postpulse.sinks.tables import UpsertTable, VersionedTable, sum_by_key
from postpulse.sinks.topics import FolderDestination, open_destination
from postpulse.sources.lookups import read_lexicon
from postpulse.sources.topics import Topic, kafka_records
from tests.builders import timestamp_at, make_df
from tests.comparison import collect_rows

MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull()))
    assert collect_rows(VersionedTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_reader_keeps_snapshot_after_table_is_replaced(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 7).alias("id")))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == ([(0,)], [(7,)])
    (retired_folder,) = table.retired_folders()
    assert collect_rows(spark.read.parquet(retired_folder)) == [(0,)]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))

    def overwrite_partitions(rows, partitions=()):
        table.replace_partitions(
            make_df(spark, "dt DATE, n INT", rows), F.col("dt"), partitions
        )

    overwrite_partitions([(MONDAY, 1), (TUESDAY, 2)])
    overwrite_partitions([(TUESDAY, 3)])
    assert collect_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 3)]
    overwrite_partitions([], partitions=[str(MONDAY)])
    assert collect_rows(table.read()) == [(TUESDAY, 3)]
    assert len(table.retired_folders()) == 2


def test_upserts_are_idempotent_and_compaction_limits_folder_count(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key INT, n BIGINT", sum_by_key("key"), fan_in=3
    )
    assert collect_rows(table.read()) == []
    for batch_id in [0, 0, *range(1, 10), 9]:
        table.upsert(
            make_df(spark, "key INT, n BIGINT", [(batch_id % 2, 1), (7, 1)]), batch_id
        )
        table.compact()
    assert collect_rows(table.read()) == [(0, 5), (1, 5), (7, 10)]
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 2


def test_upsert_is_append_only_and_survives_concurrent_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id BIGINT", fan_in=2)
    for batch_id in range(3):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert table.retired_folders() == []

    def filter_with_concurrent_upsert(df):
        table.upsert(spark.range(3, 4), 3)
        return df.filter("id > 0")

    table.compact(filter_with_concurrent_upsert)
    assert collect_rows(table.read()) == [(1,), (2,), (3,)]
    assert len(table.current_folders()) == 2 and table.includes(3)


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    CommitLog(HadoopPath(spark, str(tmp_path))).write(1, "first")
    second_writer = CommitLog(HadoopPath(spark, str(tmp_path)))
    with pytest.raises(FileExistsError):
        second_writer.write(1, "second")
    assert (second_writer.newest(), second_writer.read(1)) == (1, "first")


def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path):
    for batch_id, row_count in [(0, 1), (1, 3), (1, 2)]:
        write_batch(spark.range(row_count), str(tmp_path), batch_id)
    assert collect_rows(read_folder(spark, str(tmp_path), "id BIGINT")) == [
        (0,),
        (0,),
        (1,),
    ]


def test_scratch_removes_only_its_own_tables(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    root = Path(get_scratch_root(spark))
    initial_paths = set(root.iterdir())
    with Scratch() as scratch:
        state_df = scratch.supersede(input_df, input_df)
        scratch.supersede(state_df, state_df)
        assert len(set(root.iterdir()) - initial_paths) == 1
    assert set(root.iterdir()) == initial_paths
    assert collect_rows(input_df) == [(0,)]


def test_kafka_uri_maps_to_connector_options(tmp_path):
    destination = open_destination("kafka://a:9092,b:9092", "1", {"linger.ms": "1"})
    assert destination.options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "kafka.acks": "1",
        "kafka.linger.ms": "1",
    }
    assert open_destination(str(tmp_path)) == FolderDestination(str(tmp_path))


def test_kafka_record_ids_are_unique_across_partitions(spark):
    schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    df = make_df(
        spark, schema, [(0, 5, timestamp_at(0), b"a"), (1, 5, timestamp_at(0), b"b")]
    )
    assert collect_rows(kafka_records(df)) == [
        (5, timestamp_at(0), b"a", 0, 5),
        (2**47 + 5, timestamp_at(0), b"b", 1, 5),
    ]


def test_max_messages_sets_max_offsets_per_trigger():
    topic = Topic("kafka://a:9092", "raw", {"security.protocol": "SSL"})
    assert "maxOffsetsPerTrigger" not in topic.kafka_options()
    assert topic.kafka_options(max_messages=500) == {
        "subscribe": "raw",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "kafka.bootstrap.servers": "a:9092",
        "kafka.security.protocol": "SSL",
    }


def test_read_lexicon_preserves_score_types_and_registers_view(spark, tmp_path):
    path = str(tmp_path / "lexicon")
    make_df(spark, "palavra STRING, negativo DOUBLE", [("mau", 0.5)]).write.parquet(
        path
    )
    read_lexicon(spark, path, view="graded")
    assert collect_rows(spark.sql("SELECT * FROM graded")) == [("mau", 0.5)]
