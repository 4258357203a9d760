"""Bars and price lines that are emitted once, after their window closes.

These streams are intended for append mode. State is kept only for open windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import SECOND
from tickloom.functions.trades import vwap
from tickloom.operators.averages import MOVING_AVERAGE_SECONDS
from tickloom.operators.bars import finalize_bars, aggregate_ticks
from tickloom.operators.codec import TICK, DocumentFormat, Field
from tickloom.sources.topics import Topic
from tickloom.streaming.arrival_clock import ALLOWED_LATENESS, drop_late_ticks
from tickloom.streaming.runtime import EVERY_SECOND, Trigger, start_stream

# Message format for a published point on the live price line.
PRICE_POINT = DocumentFormat(
    [
        Field("symbol", "text", "symbol"),
        Field("start", "zoned_time", "bar_start"),
        Field("vwap_price_per_sec", "number", "vwap_price_per_sec"),
        Field("moving_avg", "number", "moving_avg"),
        Field("n_bars", "integer", "n_bars"),
    ]
)


def final_bars(
    ticks: DataFrame, width: int = SECOND, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Build one complete bar per symbol and `width`-second window from ticks at most `lateness` seconds late.

    In update mode, each bar is emitted immediately and re-emitted in full whenever it changes.
    """
    aggregates = aggregate_ticks(
        drop_late_ticks(ticks, lateness=lateness), _bar_window(width), "symbol"
    )
    return finalize_bars(
        aggregates.withColumn("bar_start", F.col("window.start")), width
    )


def deduplicated_bars(
    ticks: DataFrame, width: int = SECOND, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Build final bars from deduplicated trades, keeping the earliest arrival of each trade.

    Uses an aggregation because `dropDuplicates` keeps an arbitrary duplicate within a micro-batch.
    """
    fallback_key = F.when(
        F.col("symbol").isNull() | F.col("serial").isNull(), F.col("tick_id")
    )
    first_received = F.min_by(
        F.struct("price", "trade_size"), F.struct("arrival_us", "tick_id")
    )
    return (
        drop_late_ticks(ticks, lateness=lateness)
        .groupBy(
            F.unix_micros("trade_time"),
            _bar_window(width),
            "symbol",
            "serial",
            fallback_key,
        )
        .agg(first_received.alias("first"))
        .select("window", "symbol", "first.*")
        .groupBy("window", "symbol")
        .agg(
            F.count("*").alias("n_ticks"),
            F.sum("trade_size").alias("size_per_sec"),
            vwap().alias("vwap_price_per_sec"),
        )
        .select(
            "symbol",
            F.col("window.start").alias("bar_start"),
            "n_ticks",
            "size_per_sec",
            "vwap_price_per_sec",
        )
    )


def price_line(
    records: DataFrame,
    seconds: int = MOVING_AVERAGE_SECONDS,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute the final VWAP of each traded second and its moving average over `seconds` from raw topic records.

    A window slides over the final bars in one-second steps and emits a point only if its last second has a bar.
    """
    ticks = TICK.only("symbol", "trade_time", "price", "trade_size").decode(records)
    bars = (
        drop_late_ticks(ticks, "appended_at", lateness)
        .groupBy(_bar_window(SECOND), "symbol")
        .agg(vwap().alias("price"))
    )
    moving_averages = (
        bars.withColumn("second", F.unix_seconds("window.start"))
        .groupBy(F.window("window", f"{seconds} seconds", "1 second"), "symbol")
        .agg(
            F.max("second").alias("second"),
            F.max_by("price", "second").alias("vwap_price_per_sec"),
            F.avg("price").alias("moving_avg"),
            F.count("price").alias("n_bars"),
        )
    )
    return (
        moving_averages.filter(F.col("second") + 1 == F.unix_seconds("window.end"))
        .withColumn("bar_start", F.timestamp_seconds("second"))
        .select(PRICE_POINT.columns)
    )


def start_price_line(
    records: DataFrame, topic: Topic, checkpoint: str, trigger: Trigger = EVERY_SECOND
) -> StreamingQuery:
    """Publish each `price_line` point once, keyed by symbol."""
    points = PRICE_POINT.encode(
        price_line(records), position=F.unix_seconds("bar_start")
    )
    return start_stream(
        points, topic.writer(records.sparkSession, checkpoint), checkpoint, trigger
    )


def _bar_window(width: int) -> Column:
    return F.window("trade_time", f"{width} seconds")
