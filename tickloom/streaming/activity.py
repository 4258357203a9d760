"""Live views of trading activity: bursts of trades and the most traded symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MINUTE
from tickloom.functions.trades import is_trade, trade_aggregates, vwap
from tickloom.operators.market import top_n_per_group
from tickloom.session import scoped_conf
from tickloom.sources.topics import BatchWriter
from tickloom.streaming.arrival_clock import drop_late_ticks
from tickloom.streaming.runtime import EVERY_SECOND, Trigger, start_stream

BURST_SCHEMA = """symbol string, first_time timestamp, last_time timestamp, n_trades bigint, total_size bigint,
    vwap double"""
LEADER_SCHEMA = (
    "window_start timestamp, place int, symbol string, total_size bigint, vwap double"
)


def start_bursts(
    ticks: DataFrame,
    output: str | BatchWriter,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
    gap_seconds: int = 5,
) -> StreamingQuery:
    """Append trade bursts to `output`: per-symbol session windows that end after a gap longer than `gap_seconds`."""
    bursts = (
        drop_late_ticks(ticks, keep=is_trade())
        .groupBy("symbol", F.session_window("trade_time", f"{gap_seconds} seconds"))
        .agg(*trade_aggregates())
        .drop("session_window")
    )
    # Sessions are shuffled by symbol only. Merge them within each partition first to reduce skew from hot symbols.
    with scoped_conf(
        ticks.sparkSession,
        {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True},
    ):
        return start_stream(bursts, output, checkpoint, trigger)


def start_volume_leaders(
    ticks: DataFrame,
    output: BatchWriter,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
    places: int = 10,
    width: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
) -> StreamingQuery:
    """Write the top `places` symbols by volume to `output` as each sliding window closes."""
    totals = (
        drop_late_ticks(ticks, keep=is_trade())
        .groupBy(
            F.window("trade_time", f"{width} seconds", f"{slide_seconds} seconds"),
            "symbol",
        )
        .agg(F.sum("trade_size").alias("total_size"), vwap().alias("vwap"))
        .select(
            F.col("window.start").alias("window_start"), "symbol", "total_size", "vwap"
        )
    )

    def write_top_symbols(batch_df: DataFrame, batch_id: int) -> None:
        """Rank and write each micro-batch independently, since all rows of a window are emitted in the same batch."""
        ranked = top_n_per_group(
            batch_df, ["window_start"], [F.desc("total_size"), "symbol"], places
        )
        output(
            ranked.select("window_start", "place", "symbol", "total_size", "vwap"),
            batch_id,
        )

    return start_stream(totals, write_top_symbols, checkpoint, trigger)
