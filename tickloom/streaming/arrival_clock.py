"""Arrival-time watermarks for streams windowed by trade time.

A watermark on `trade_time` is vulnerable to bad timestamps: one tick dated tomorrow would close today's
windows and cause all subsequent ticks to be dropped. Here, a tick's lateness depends only on its own
arrival, and a window closes once arrival time passes its end plus the allowed lateness. As long as
batches are in arrival order, no accepted tick is dropped, regardless of batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, add_seconds

ALLOWED_LATENESS = MINUTE

END_OF_INPUT_MICROS = 2**62


def end_of_input() -> Column:
    """Return the sentinel arrival time that, on an otherwise empty row, signals the end of the input."""
    return F.timestamp_micros(F.lit(END_OF_INPUT_MICROS))


def with_arrival_watermark(
    df: DataFrame, arrival_col: str, keep: Column, lateness: int = 0
) -> DataFrame:
    """Set a watermark `lateness` seconds behind the latest arrival across all rows, then filter by `keep`.

    Query progress reports `n_arrived` and `n_kept` under the `arrivals` observed metrics.
    """
    # Add one second because Spark treats rows exactly at the watermark as late.
    watermarked = df.withWatermark(arrival_col, f"{lateness + 1} seconds")
    # `observe` blocks predicate pushdown, so rows that are filtered out still advance the watermark.
    return watermarked.observe(
        "arrivals", F.count("*").alias("n_arrived"), F.count_if(keep).alias("n_kept")
    ).filter(keep)


def drop_late_ticks(
    ticks: DataFrame,
    arrival_col: str = "received_at",
    lateness: int = ALLOWED_LATENESS,
    keep: Column | None = None,
) -> DataFrame:
    """Return ticks that arrived within `lateness` seconds, ready to be windowed by `trade_time`.

    `arrival_col` is replaced by `arrival_us` because a stream can have only one event-time column.
    """
    is_on_time = F.col(arrival_col) <= add_seconds("trade_time", lateness)
    watermarked = with_arrival_watermark(
        ticks, arrival_col, is_on_time if keep is None else is_on_time & keep, lateness
    )
    # Spark identifies the event-time column by its metadata, so copy that metadata to `trade_time`.
    return (
        watermarked.withMetadata("trade_time", watermarked.schema[arrival_col].metadata)
        .withColumn("arrival_us", F.unix_micros(arrival_col))
        .drop(arrival_col)
    )
