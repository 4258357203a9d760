"""Keyed record topics backed by Kafka or by a directory that emulates it.

Both implementations return `RECORD_SCHEMA` on read and accept the (record_key, record_value, position)
rows from `to_keyed_records` on write, so jobs run unchanged on either.
"""

import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.storage import Storage
from tickloom.sources.stored import BatchDirectorySink, cached
from tickloom.sources.tables import RECORD_SCHEMA, stream_parquet

# Topic names and default partition count.
RAW_TOPIC = "raw_data"
BAR_TOPIC = "processed_data"
NUM_PARTITIONS = 5

# Starting offsets for a reader with no checkpoint. Partitions missing from a mapping start at the latest offset.
StartingOffsets = Literal["latest", "earliest"] | Mapping[int, int]

# A `foreachBatch` callback that takes a micro-batch and its batch ID.
BatchWriter = Callable[[DataFrame, int], None]

_KAFKA_LATEST = -1


class Topic(Protocol):
    def create(self, spark: SparkSession) -> bool:
        """Create the topic if it does not exist. Return True if it was created."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch DataFrame."""

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Stream the topic from `start`, or resume from `checkpoint` if it has saved progress."""

    def writer(
        self, spark: SparkSession, checkpoint: str | None = None, in_order: bool = True
    ) -> BatchWriter:
        """Return a batch writer for the query using `checkpoint`, or for a one-off job if it is omitted.

        If all records in a batch share one position, as bars do, `in_order=False` can avoid a sort.
        """


def open_topic(address: str) -> Topic:
    """Open a topic from `kafka://host:port/name` or a directory path. Append source options as `?a=1&b=2`."""
    location, _, query = address.partition("?")
    url = urlsplit(location)
    options = dict(parse_qsl(query))
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"), options=options)
    return FolderTopic(location, options=options)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with one subdirectory per published batch.

    The producer's `position` is used as the offset, so per-key ordering is defined by the data and a hot
    key can still be written by many tasks. Offsets may therefore have gaps, and records whose relative
    order does not matter may share an offset. Batch writes are atomic and idempotent.

    Files cover consecutive offset ranges and have modification times in the same order, so readers that limit files
    or bytes per trigger still read them in order. An existing `appended_at`, as in replayed history, is preserved.
    """

    path: str
    partitions: int = NUM_PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> bool:
        storage = Storage(spark)
        if storage.exists(self.path):
            return False
        storage.make_folder(self.path)
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        records = stream_parquet(spark, self.path, RECORD_SCHEMA, **self.options)
        for partition, offset, appended_us in self.fix_start(spark, checkpoint, start):
            # Offsets restart with each new producer, so also use the append time to detect unread records.
            is_newer = F.col("appended_at") > F.timestamp_micros(
                F.lit(appended_us).cast("long")
            )
            is_unread = (F.col("log_offset") >= offset) | is_newer
            records = records.filter((F.col("partition_id") != partition) | is_unread)
        return records

    def fix_start(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets
    ) -> list[tuple[int, int, int | None]]:
        """Return the starting positions for `checkpoint`, resolving and persisting them on the first call."""
        return Storage(spark).remember(
            f"{checkpoint}/start.json", lambda: self._first_positions(spark, start)
        )

    def writer(
        self, spark: SparkSession, checkpoint: str | None = None, in_order: bool = True
    ) -> BatchWriter:
        self.create(spark)
        storage = Storage(spark)
        # Batch IDs start at 0 for every checkpoint, so each checkpoint needs its own producer ID.
        new_id = uuid.uuid4().hex[:12]
        producer_id = (
            storage.remember(f"{checkpoint}/producer.json", lambda: new_id)
            if checkpoint
            else new_id
        )
        staging_sink, last_mtime_ms = (
            BatchDirectorySink(
                f"{self.path}/_drafts/{producer_id}", sort_by=["log_offset"]
            ),
            0,
        )

        def publish_batch(records: DataFrame, batch_id: int) -> None:
            nonlocal last_mtime_ms
            staging_dir, target_dir = (
                staging_sink.folder_of(batch_id),
                f"{self.path}/{producer_id}-{batch_id:010d}",
            )
            if in_order:
                with cached(self._stored(records)) as topic_records:
                    staging_sink.write(
                        topic_records.repartitionByRange("log_offset", "record_key"),
                        batch_id,
                    )
                for file in sorted(
                    storage.find(f"{staging_dir}/part-*"),
                    key=lambda name: (len(name), name),
                ):
                    last_mtime_ms = max(last_mtime_ms + 1, time.time_ns() // 1_000_000)
                    storage.set_time(file, last_mtime_ms)
            else:
                staging_sink.write(self._stored(records), batch_id)
            if storage.exists(staging_dir) and not storage.exists(target_dir):
                storage.move(staging_dir, target_dir)

        return publish_batch

    def _stored(self, records: DataFrame) -> DataFrame:
        return records.select(
            F.col("position").alias("log_offset"),
            F.pmod(F.hash("record_key"), F.lit(self.partitions))
            .cast("long")
            .alias("partition_id"),
            (
                "appended_at"
                if "appended_at" in records.columns
                else F.current_timestamp().alias("appended_at")
            ),
            "record_key",
            "record_value",
        )

    def _first_positions(
        self, spark: SparkSession, start: StartingOffsets
    ) -> list[tuple[int, int, int | None]]:
        """Return (partition, first unread offset, last append time) tuples. The time is None for explicit offsets."""
        if start == "earliest":
            return []
        explicit_offsets = {} if start == "latest" else start
        end_aggs = F.max("log_offset") + 1, F.unix_micros(F.max("appended_at"))
        end_positions = (
            self.read(spark).groupBy("partition_id").agg(*end_aggs).collect()
        )
        default_positions = [
            tuple(row)
            for row in end_positions
            if row.partition_id not in explicit_offsets
        ]
        return default_positions + [
            (partition, offset, None) for partition, offset in explicit_offsets.items()
        ]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Writes are at-least-once: retried batches are republished."""

    servers: str
    name: str
    partitions: int = NUM_PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> bool:
        jvm = spark.sparkContext._jvm
        optional = jvm.java.util.Optional
        new_topic = jvm.org.apache.kafka.clients.admin.NewTopic(
            self.name, optional.of(self.partitions), optional.empty()
        )
        with self._admin(spark) as admin:
            try:
                admin.createTopics([new_topic]).all().get()
            except Py4JJavaError as error:
                if "TopicExistsException" not in str(error):
                    raise
                return False
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options("earliest")).load()
        )

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        options = self.read_options(
            start, None if isinstance(start, str) else self._partition_count(spark)
        )
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def writer(
        self, spark: SparkSession, checkpoint: str | None = None, in_order: bool = True
    ) -> BatchWriter:
        def publish_batch(records: DataFrame, batch_id: int) -> None:
            to_kafka(records).write.format("kafka").options(
                **self.write_options()
            ).save()

        return publish_batch

    def read_options(
        self, start: StartingOffsets, num_partitions: int | None = None
    ) -> dict[str, str]:
        if not isinstance(start, str):
            offsets = {
                str(p): start.get(p, _KAFKA_LATEST)
                for p in range(num_partitions or self.partitions)
            }
            start = json.dumps({self.name: offsets})
        return {**self._connection(), "subscribe": self.name, "startingOffsets": start}

    def write_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _partition_count(self, spark: SparkSession) -> int:
        with self._admin(spark) as admin:
            return len(
                admin.describeTopics([self.name])
                .allTopicNames()
                .get()[self.name]
                .partitions()
            )

    @contextmanager
    def _admin(self, spark: SparkSession) -> Iterator:
        client_config = {
            k.removeprefix("kafka."): v
            for k, v in self._connection().items()
            if k.startswith("kafka.")
        }
        admin = (
            spark.sparkContext._jvm.org.apache.kafka.clients.admin.AdminClient.create(
                client_config
            )
        )
        try:
            yield admin
        finally:
            admin.close()


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return messages.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").cast("long").alias("partition_id"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records for Spark's Kafka sink. Kafka keeps send order, so each key is sent in order by a single task."""
    sorted_records = records.repartition("record_key").sortWithinPartitions("position")
    return sorted_records.select(
        F.col("record_key").alias("key"), F.col("record_value").alias("value")
    )
