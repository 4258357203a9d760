"""Build VWAP bars per symbol and time window from ticks or finer-grained bars.

A `Part` describes a partial aggregate of a bar; `merge_partial_aggregates` combines these, and
`finalize_bars` derives the prices. Merging is associative and commutative, so Spark pre-aggregates
before the shuffle, and batch jobs, streaming jobs, rollups and repairs all share the same steps.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY, HOUR, MINUTE, SECOND, floor_time, add_seconds
from tickloom.functions.trades import (
    arrival_order,
    event_order,
    with_sort_key,
    trade_value,
)
from tickloom.operators.codec import TICK

ROLLUP_WIDTHS = (5 * SECOND, MINUTE, 5 * MINUTE, HOUR, DAY)

BAR_INPUT = TICK.only(
    "symbol", "trade_time", "price", "trade_size", "volume", "is_continuous"
)


class Part(NamedTuple):
    """A bar's partial aggregate: three sums and three `with_sort_key` values. The defaults read an already merged row."""

    n_parts: Column | str = "n_parts"
    traded_value: Column | str = "traded_value"
    traded_size: Column | str = "traded_size"
    last_time: Column | str = "last_time"
    last_volume: Column | str = "last_volume"
    last_flag: Column | str = "last_flag"


def merge_partial_aggregates(
    df: DataFrame, *keys: Column | str, part: Part = Part(), also: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial aggregates by `keys`, and compute any extra aggregates in `also`."""
    columns = part._asdict()
    return df.groupBy(*keys).agg(
        *[
            F.sum(columns[name]).alias(name)
            for name in ("n_parts", "traded_value", "traded_size")
        ],
        *[
            F.max(columns[name]).alias(name)
            for name in ("last_time", "last_volume", "last_flag")
        ],
        *also,
    )


def aggregate_ticks(
    ticks: DataFrame, *keys: Column | str, tie_breaker: str = "tick_id"
) -> DataFrame:
    """Build partial aggregates by `keys` from ticks with a non-null `trade_time`, taking last values in event order."""
    valid_ticks = ticks.filter(F.col("trade_time").isNotNull()).withColumn(
        "order", event_order(tie_breaker)
    )
    # In event order the last timestamp is the maximum, so it needs no sort key.
    return merge_partial_aggregates(
        valid_ticks,
        *keys,
        part=_tick_to_partial_aggregate(
            last_time=F.struct(F.col("trade_time").alias("value"))
        ),
    )


def finalize_bars(
    aggregates: DataFrame, width: int | Column = SECOND, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert merged aggregates to bars, appending the `keep` columns."""
    return aggregates.select(
        "symbol",
        "bar_start",
        add_seconds("bar_start", width).alias("bar_end"),
        F.try_divide("traded_value", "traded_size").alias("vwap_price_per_sec"),
        F.col("traded_size").alias("size_per_sec"),
        F.col("last_volume.value").alias("volume_till_now"),
        F.col("last_time.value").alias("last_data_time"),
        F.col("last_flag.value").alias("is_continuous"),
        *keep,
    )


def bar_start(width: int = SECOND) -> Column:
    """Return the start time of the bar that a tick belongs to."""
    return floor_time("trade_time", width).alias("bar_start")


def vwap_bars(
    ticks: DataFrame, width: int = SECOND, tie_breaker: str = "tick_id"
) -> DataFrame:
    """Build one complete bar per symbol and `width`-second window, taking last values in event order."""
    return finalize_bars(
        aggregate_ticks(ticks, bar_start(width), "symbol", tie_breaker=tie_breaker),
        width,
    )


def decode_ticks_with_arrival_order(records: DataFrame) -> DataFrame:
    """Decode raw topic records into the bar input columns and arrival `order`, dropping ticks with a null `trade_time`."""
    ticks = BAR_INPUT.decode(records).filter(F.col("trade_time").isNotNull())
    return ticks.select(*BAR_INPUT.columns, arrival_order().alias("order"))


def build_partial_bars(
    ticks: DataFrame, width: int = SECOND, per: Sequence[str] = ()
) -> DataFrame:
    """Build partial bars with `traded_value` from `decode_ticks_with_arrival_order` output, taking last values in arrival order."""
    part = _tick_to_partial_aggregate(
        last_time=with_sort_key("trade_time", F.col("order"))
    )
    return finalize_bars(
        merge_partial_aggregates(ticks, bar_start(width), "symbol", *per, part=part),
        width,
        [*per, "traded_value"],
    )


def build_partial_bars_per_trigger(
    records: DataFrame, trigger_seconds: int = SECOND
) -> DataFrame:
    """Build the partial bars that a streaming job would publish if it read the raw topic every `trigger_seconds`."""
    batched = decode_ticks_with_arrival_order(records).withColumn(
        "batch_time", floor_time("order.appended_at", trigger_seconds)
    )
    partial_bars = build_partial_bars(batched, per=["batch_time"])
    return partial_bars.select(
        "batch_time", *partial_bars.drop("batch_time", "traded_value").columns
    )


def rollup_bars(
    aggregates: DataFrame, widths: Sequence[int] = ROLLUP_WIDTHS
) -> DataFrame:
    """Roll up partial aggregates of the smallest width into bars of every width.

    Each width is aggregated in separate tasks, so no task has to sort one copy of its input per width.
    """
    if any(width % min(widths) for width in widths):
        raise ValueError(f"every width must be a multiple of the narrowest: {widths}")

    def rollup_to_width(width: int) -> DataFrame:
        start = floor_time("bar_start", width).alias("bar_start")
        return merge_partial_aggregates(aggregates, start, "symbol").withColumn(
            "width_seconds", F.lit(width)
        )

    merged = reduce(DataFrame.unionByName, map(rollup_to_width, sorted(set(widths))))
    return finalize_bars(
        merged, F.col("width_seconds"), keep=["width_seconds", "n_parts"]
    ).select(
        "width_seconds",
        "symbol",
        "bar_start",
        F.col("n_parts").alias("n_ticks"),
        F.col("size_per_sec").alias("total_size"),
        F.col("vwap_price_per_sec").alias("vwap"),
        "last_data_time",
        "volume_till_now",
        "is_continuous",
    )


def _tick_to_partial_aggregate(last_time: Column) -> Part:
    last_values = [
        with_sort_key(name, F.col("order")) for name in ("volume", "is_continuous")
    ]
    return Part(F.lit(1), trade_value(), "trade_size", last_time, *last_values)
