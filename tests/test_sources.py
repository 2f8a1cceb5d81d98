import json
import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    NOW,
    append_parquet_file,
    assert_same_rows,
    make_df,
    record,
    collect_rows,
)
from ticklane import schemas
from ticklane.sources import feed, scratch, topic
from ticklane.sources.topic import FolderTopic, KafkaTopic
from ticklane.streaming import transport
from ticklane.streaming.progress import Progress

KAFKA_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT"
)


def test_open_topic_resolves_kafka_and_folder_uris():
    # The host names are placeholders.
    assert topic.open_topic("kafka://a:9092,b:9092/ticks") == KafkaTopic(
        "a:9092,b:9092", "ticks"
    )
    assert topic.open_topic("hdfs://host/ticks") == FolderTopic("hdfs://host/ticks")


def test_kafka_read_options_set_starting_offsets():
    kafka_topic = KafkaTopic("a:9092", "ticks")
    assert kafka_topic.read_options()["startingOffsets"] == "earliest"
    assert json.loads(kafka_topic.read_options({0: 5})["startingOffsets"]) == {
        "ticks": {"0": 5}
    }


def test_converts_between_kafka_rows_and_topic_records(spark):
    records_df = topic.from_kafka(
        make_df(spark, [(None, b"{}", "ticks", 1, 7, NOW, 0)], KAFKA_SCHEMA)
    )
    assert records_df.dtypes == make_df(spark, [], schemas.TOPIC_RECORD_SCHEMA).dtypes
    assert collect_rows(records_df) == [(None, b"{}", "ticks", 1, 7, NOW, 0)]
    assert topic.to_kafka(records_df).dtypes == [("value", "binary")]
    assert collect_rows(feed.from_records(records_df)) == [("{}", NOW)]


def test_replay_starts_at_given_offsets(spark, tmp_path):
    records = [
        record(offset, "{}", partition) for offset in range(3) for partition in range(2)
    ]
    append_parquet_file(tmp_path / "topic", records, schemas.TOPIC_RECORD_SCHEMA)
    source = FolderTopic(str(tmp_path / "topic"))
    table = str(tmp_path / "replayed")
    checkpoint = Progress(str(tmp_path / "progress"))
    transport.replay_topic(spark, source, table, checkpoint, {0: 2}).awaitTermination()
    replayed_df = spark.read.parquet(table).select("msg_partition", "msg_offset")
    assert_same_rows(replayed_df, [(0, 2), (1, 0), (1, 1), (1, 2)])


def test_replay_rejects_starting_offsets_for_records_without_offsets(spark, tmp_path):
    source = FolderTopic(str(tmp_path / "topic"))
    checkpoint = Progress(str(tmp_path / "progress"))
    transport.republish_envelopes(
        make_df(spark, [(1, [])], schemas.ENVELOPE_SCHEMA), source
    )
    query = transport.replay_topic(
        spark, source, str(tmp_path / "out"), checkpoint, {0: 10**9}
    )
    with pytest.raises(PySparkException, match="without offsets"):
        query.awaitTermination()


def test_workspace_deletes_scratch_tables_on_exit(spark):
    with scratch.workspace(spark) as materialize:
        path = (
            materialize(spark.range(3).repartition(1))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert os.path.exists(path)
    assert not os.path.exists(path)


def test_folder_topic_used_as_streaming_sink_rejects_other_writers(spark, tmp_path):
    append_parquet_file(tmp_path / "frames", [("[]", NOW)], schemas.FRAME_SCHEMA)
    frames_df = feed.stream(spark, str(tmp_path / "frames"))
    target = FolderTopic(str(tmp_path / "t"))
    transport.publish_frames(
        frames_df, target, Progress(str(tmp_path / "one"))
    ).awaitTermination()
    with pytest.raises(FileExistsError):
        transport.publish_frames(frames_df, target, Progress(str(tmp_path / "other")))
    with pytest.raises(FileExistsError):
        transport.republish_envelopes(
            make_df(spark, [(1, [])], schemas.ENVELOPE_SCHEMA), target
        )
    published_df = target.read(spark).select("msg_key", "msg_value")
    assert collect_rows(published_df) == [
        (None, b'{"t_ms":1735711200000,"payload":[]}')
    ]


def test_pin_materializes_rows_under_shared_root(spark):
    materialized_df = scratch.pin(spark.range(3))
    assert materialized_df.count() == 3
    root = scratch.get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialized_df.inputFiles())


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_spark = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        scratch.get_shared_root(local_spark)
        == scratch.get_shared_root(local_spark)
        == checkpoint_dirs[1]
    )
    assert os.path.isdir(checkpoint_dirs[1])


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
