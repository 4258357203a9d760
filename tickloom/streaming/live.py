"""The live pipeline: feed frames -> raw topic -> one-second bars -> bar topic -> consumer.

Each stage is a streaming query with its own checkpoint and can also run independently.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import SECOND
from tickloom.functions.documents import to_document
from tickloom.functions.trades import arrival_order
from tickloom.operators.bars import decode_ticks_with_arrival_order, build_partial_bars
from tickloom.operators.feed import to_tick_records
from tickloom.operators.published_bars import bar_records, read_bars
from tickloom.sources.feed import stream_frames, build_watchlist, with_frame_ids
from tickloom.sources.stored import cached
from tickloom.sources.topics import BatchWriter, StartingOffsets, Topic
from tickloom.streaming.runtime import EVERY_SECOND, Stages, Trigger, start_stream

OUTPUT_FORMATS = ("parquet", "text")
_PRINTED_AT_ONCE = 100_000


def start_ingestion(
    frames: DataFrame,
    watchlist: DataFrame,
    raw_topic: Topic,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
) -> StreamingQuery:
    """Publish the payload of every subscribed tick frame to the raw topic, keyed by symbol."""
    output = raw_topic.writer(frames.sparkSession, checkpoint)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        output(to_tick_records(with_frame_ids(batch_df, batch_id), watchlist), batch_id)

    return start_stream(frames, publish_batch, checkpoint, trigger)


def start_bar_job(
    spark: SparkSession,
    raw_topic: Topic,
    output: BatchWriter,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
    start: StartingOffsets = "latest",
    width: int = SECOND,
) -> StreamingQuery:
    """Aggregate each micro-batch into bars and immediately write them to `output` as bar topic records.

    The job is stateless and keeps late ticks, so one interval may be emitted as several partial bars.
    """

    def publish_batch(ticks: DataFrame, batch_id: int) -> None:
        if not ticks.isEmpty():
            output(
                bar_records(build_partial_bars(ticks, width), position=F.lit(batch_id)),
                batch_id,
            )

    return start_stream(
        decode_ticks_with_arrival_order(raw_topic.stream(spark, checkpoint, start)),
        publish_batch,
        checkpoint,
        trigger,
    )


def start_bar_publisher(
    spark: SparkSession,
    raw_topic: Topic,
    bar_topic: Topic,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
    start: StartingOffsets = "latest",
    width: int = SECOND,
) -> StreamingQuery:
    """Start the bar job from `raw_topic` to `bar_topic`. No feed or watchlist is required."""
    batch_writer = bar_topic.writer(spark, checkpoint, in_order=False)
    return start_bar_job(
        spark, raw_topic, batch_writer, checkpoint, trigger, start, width
    )


def start_read_back(
    spark: SparkSession,
    bar_topic: Topic,
    output: str | None,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
    start: StartingOffsets = "latest",
    output_format: str = "parquet",
) -> StreamingQuery:
    """Decode the bar topic to the `output` directory as `parquet` or `text`, or to the console if `output` is None.

    Text and console output contain one JSON line per bar.
    """
    bars = read_bars(bar_topic.stream(spark, checkpoint, start))
    json_line = to_document(*map(F.col, bars.columns)).cast("string").alias("line")
    if output is None:
        return start_stream(
            bars.select(arrival_order().alias("order"), json_line),
            _print_lines,
            checkpoint,
            trigger,
        )
    output_df = bars.select(json_line) if output_format == "text" else bars
    return start_stream(
        output_df, output, checkpoint, trigger, file_format=output_format
    )


def _print_lines(lines: DataFrame, batch_id: int) -> None:
    """Print a batch of any size in order, chunk by chunk. Unlike the console sink, this supports checkpoint recovery."""
    with cached(lines) as lines:
        partitioned = lines.repartitionByRange(
            lines.count() // _PRINTED_AT_ONCE + 1, "order", "line"
        )
        for (line,) in (
            partitioned.sortWithinPartitions("order", "line")
            .select("line")
            .toLocalIterator()
        ):
            print(line)


@dataclass(frozen=True)
class LiveSettings:
    """Source and sink settings for the live pipeline. The default symbols are used if `watchlist` is None."""

    feed_path: str
    raw_topic: Topic
    bar_topic: Topic
    checkpoints: str
    watchlist: DataFrame | None = None
    output: str | None = None
    feed_format: str = "parquet"
    start: StartingOffsets = "latest"
    width: int = SECOND
    trigger: Trigger = field(default_factory=lambda: EVERY_SECOND)


def start_live(spark: SparkSession, settings: LiveSettings) -> Stages:
    """Create the topics if needed and start all three stages. If any stage fails to start, stop the others."""
    cfg = settings
    ingestion_checkpoint, bars_checkpoint, read_back_checkpoint = (
        f"{cfg.checkpoints}/{stage}" for stage in ("ingestion", "bars", "read_back")
    )
    # A new topic has no history to skip, and reading from "earliest" ensures that no record is missed.
    raw_start = "earliest" if cfg.raw_topic.create(spark) else cfg.start
    bar_start = "earliest" if cfg.bar_topic.create(spark) else "latest"
    watchlist = build_watchlist(spark) if cfg.watchlist is None else cfg.watchlist

    # Start consumers before producers so that "latest" is resolved before anything is published.
    queries = []
    try:
        queries.append(
            start_read_back(
                spark,
                cfg.bar_topic,
                cfg.output,
                read_back_checkpoint,
                cfg.trigger,
                bar_start,
            )
        )
        queries.append(
            start_bar_publisher(
                spark,
                cfg.raw_topic,
                cfg.bar_topic,
                bars_checkpoint,
                cfg.trigger,
                raw_start,
                cfg.width,
            )
        )
        frames = stream_frames(spark, cfg.feed_path, cfg.feed_format)
        queries.append(
            start_ingestion(
                frames, watchlist, cfg.raw_topic, ingestion_checkpoint, cfg.trigger
            )
        )
    except BaseException:
        Stages(queries).stop()
        raise
    return Stages(queries[::-1])
