"""Tests for folder topics and the Kafka topic logic that needs no broker."""

import json
from datetime import UTC, datetime

from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from tickloom.operators.codec import to_keyed_records
from tickloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)


def records(spark, num_records=400):
    df = (
        spark.range(num_records)
        .withColumn("symbol", (F.col("id") % 40).cast("string"))
        .repartition(4)
    )
    return to_keyed_records(df, F.col("id").cast("string"), position=F.col("id"))


def test_each_key_is_written_to_one_of_five_partitions_in_order(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    assert topic.create(spark) and not topic.create(spark)
    topic.writer(spark)(records(spark), 0)
    stored_rows = topic.read(spark).collect()
    assert {row.partition_id for row in stored_rows} == {0, 1, 2, 3, 4}
    assert len({(row.record_key, row.partition_id) for row in stored_rows}) == 40
    assert [int(row.record_value) for row in sorted(stored_rows)] == list(range(400))


def test_batches_are_deduplicated_per_producer_checkpoint(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for checkpoint in ("first", "first", "second"):
        topic.writer(spark, str(tmp_path / checkpoint))(records(spark, 10), 0)
    assert topic.read(spark).count() == 20


def test_open_topic_parses_uris():
    assert open_topic("hdfs://storage/topics/raw") == FolderTopic(
        "hdfs://storage/topics/raw"
    )
    assert open_topic("/raw?maxFilesPerTrigger=5") == FolderTopic(
        "/raw", options={"maxFilesPerTrigger": "5"}
    )
    rate_limited_topic = KafkaTopic(
        "a:9092,b:9092", "raw_data", options={"maxOffsetsPerTrigger": "100"}
    )
    assert (
        open_topic("kafka://a:9092,b:9092/raw_data?maxOffsetsPerTrigger=100")
        == rate_limited_topic
    )


def test_kafka_options():
    topic = KafkaTopic("broker:9092", "raw_data", partitions=3)
    servers = {"kafka.bootstrap.servers": "broker:9092"}
    assert topic.write_options() == {**servers, "topic": "raw_data"}
    assert topic.read_options("latest") == {
        **servers,
        "subscribe": "raw_data",
        "startingOffsets": "latest",
    }
    assert json.loads(topic.read_options({1: 70})["startingOffsets"]) == {
        "raw_data": {"0": -1, "1": 70, "2": -1}
    }


def test_from_kafka_converts_messages_to_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = spark.createDataFrame(
        [(b"A", b"{}", "raw_data", 3, 70, datetime.fromtimestamp(1, UTC))], schema
    )
    assert_same_rows(from_kafka(messages), [(70, 3, 1_000_000, b"A", b"{}")])


def test_one_task_sends_each_key_to_kafka_in_order(spark):
    sent_values = {}
    for key, value, task in collect_rows(
        to_kafka(records(spark)).withColumn("task", F.spark_partition_id())
    ):
        sent_values.setdefault((key, task), []).append(int(value))
    assert len(sent_values) == 40 and all(
        values == sorted(values) for values in sent_values.values()
    )
