"""Live input sources: feed frames from the landing directory, and the watchlist."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.sources.tables import stream_parquet

# Default watchlist channel and symbols, used unless overridden in the settings.
TRADES_CHANNEL = "trades"
DEFAULT_SYMBOLS = ("2330", "0050", "00670L", "2454", "2603")

FEED_FORMATS = ("parquet", "json", "text")

_FRAME_SCHEMA = "frame_id bigint, frame_text string"
_IDS_PER_BATCH = 2**36


def stream_frames(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream frames from a feed client's landing directory as `frame_id` and `frame_text`.

    Parquet and JSON Lines files contain both columns. Text files contain one raw frame per line; these
    frames carry their source file `block` instead of an ID until `with_frame_ids` assigns one.
    """
    if file_format == "parquet":
        return stream_parquet(spark, path, _FRAME_SCHEMA)
    if file_format == "json":
        return spark.readStream.schema(_FRAME_SCHEMA).json(
            path, recursiveFileLookup=True
        )
    if file_format == "text":
        block = F.struct(
            *[
                f"_metadata.file_{name}"
                for name in ("modification_time", "path", "block_start")
            ]
        )
        lines = spark.readStream.text(path, recursiveFileLookup=True)
        return lines.select(block.alias("block"), F.col("value").alias("frame_text"))
    raise ValueError(
        f"frames can be landed as {', '.join(FEED_FORMATS)}, not as {file_format}"
    )


def with_frame_ids(frames: DataFrame, batch_id: int) -> DataFrame:
    """Add `frame_id` to a micro-batch if missing, ordered by batch, file modification time, file path and line."""
    if "frame_id" in frames.columns:
        return frames
    # A single task reads each block, so its line IDs are consecutive. The global window sees only one row per block.
    lines = frames.withColumn("line", F.monotonically_increasing_id())
    block_stats = lines.groupBy("block").agg(
        F.max("line").alias("last_line"), F.count("*").alias("n_lines")
    )
    running_count = F.sum("n_lines").over(Window.orderBy("block"))
    running_count = F.when(running_count <= _IDS_PER_BATCH, running_count).otherwise(
        F.raise_error("too many frames for one batch")
    )
    block_offsets = block_stats.select(
        "block", (running_count - 1 - F.col("last_line")).alias("shift")
    )
    frame_id = F.col("line") + F.col("shift") + batch_id * _IDS_PER_BATCH
    return lines.join(block_offsets, "block").select(
        frame_id.alias("frame_id"), "frame_text"
    )


def build_watchlist(
    spark: SparkSession,
    symbols: Iterable[str] = DEFAULT_SYMBOLS,
    channel: str = TRADES_CHANNEL,
) -> DataFrame:
    """Build a watchlist of `symbols` for a single channel."""
    symbol_col = F.explode(F.lit(list(symbols)).cast("array<string>"))
    return spark.range(0, 1, numPartitions=1).select(
        symbol_col.alias("symbol"), F.lit(channel).alias("channel")
    )
