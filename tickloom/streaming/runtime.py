"""Helpers for starting, draining and stopping streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import is_local, scoped_conf
from tickloom.sources.storage import Storage
from tickloom.sources.topics import BatchWriter

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, str | bool]
EVERY_SECOND: Trigger = {"processingTime": "1 second"}
EVERY_MINUTE: Trigger = {"processingTime": "1 minute"}
WITHOUT_PAUSE: Trigger = {"processingTime": "0 seconds"}
UNTIL_CAUGHT_UP: Trigger = {"availableNow": True}

FAN_OUT_SETTING = "spark.tickloom.fanOut"
DEFAULT_FAN_OUT = 8

_FILE_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def get_stream_parallelism(spark: SparkSession) -> int:
    """Return the tasks per micro-batch stage: the shuffle partition count, capped at one per core in local mode."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )


def fan_out(spark: SparkSession, checkpoint: str) -> int:
    """Return the number of keys to split a hot key into. The initial value is persisted in the checkpoint and reused."""
    configured_fan_out = int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT)))
    return Storage(spark).remember(
        f"{checkpoint}/fan_out.json", lambda: configured_fan_out
    )


def stream_conf(
    spark: SparkSession, tasks: int | None = None, checkpoint: str | None = None
) -> AbstractContextManager[None]:
    """Temporarily apply streaming settings. An existing checkpoint keeps its original state partition count."""
    conf = {
        "spark.sql.shuffle.partitions": tasks or get_stream_parallelism(spark),
        # A `FolderTopic` has one subdirectory per batch, and Spark would otherwise run a listing task for each.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_stream_parallelism(
            spark
        ),
    }
    if is_local(spark) or (checkpoint and Storage(spark).is_on_disk(checkpoint)):
        # On a local or mounted disk, the default checkpoint file manager spawns several processes per file rename.
        conf[_FILE_MANAGER_SETTING] = spark.conf.get(
            _FILE_MANAGER_SETTING, _PLAIN_FILE_MANAGER
        )
    return scoped_conf(spark, conf)


def start_stream(
    rows: DataFrame,
    output: str | BatchWriter,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
    mode: str = "append",
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start a query that writes to `output`: either a table path (exactly-once file sink) or a batch writer."""
    writer = (
        rows.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if isinstance(output, str):
        return writer.format(file_format).start(output)
    return writer.foreachBatch(output).start()


def process_available_input(
    spark: SparkSession, start: Callable[[Trigger], StreamingQuery]
) -> None:
    """Run a query over all currently available input, then stop it."""
    with stream_conf(spark), Stages([start(UNTIL_CAUGHT_UP)]) as stages:
        stages.wait()


@dataclass(frozen=True)
class Stages:
    """Streaming queries that run together, ordered upstream first. Exiting the `with` block stops them all."""

    queries: Sequence[StreamingQuery]

    def drain(self) -> None:
        """Block until every stage has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(
        self, should_stop: Callable[[], bool] = lambda: False, poll_seconds: float = 0.1
    ) -> None:
        """Block until `should_stop` returns True or a stage terminates. If a stage failed, raise its exception."""
        while not should_stop():
            if any(query.awaitTermination(poll_seconds) for query in self.queries):
                return

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "Stages":
        return self

    def __exit__(self, *error: object) -> None:
        self.stop()
