"""Market-wide metrics: top movers, breadth and turnover."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import split_for_stable_sum
from tickloom.functions.trades import trade_value
from tickloom.operators.series import (
    symbol_day_window,
    close_price,
    open_price,
    aggregate_per_minute,
    filter_trades,
)

SEGMENTS = ("exchange_code", "market", "security_type")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows per `keys`, with their rank in `place`. Each task keeps only its local top rows."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= top_n)


def find_top_movers(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each minute's top gainers and losers, ranked by the ratio of close price to open price."""
    ratio = F.col("rounded_ratio")
    moves = (
        aggregate_per_minute(ticks, (close_price() / open_price()).alias("price_ratio"))
        .withColumn("rounded_ratio", F.round("price_ratio", 9))
        .filter(ratio != 1)
        .withColumn("direction", F.when(ratio > 1, "up").otherwise("down"))
    )
    largest_move_first = F.when(ratio > 1, -ratio).otherwise(ratio)
    ranked = top_n_per_group(
        moves, ["minute_start", "direction"], [largest_move_first, "symbol"], top_n
    )
    return ranked.select("minute_start", "direction", "place", "symbol", "price_ratio")


def compute_market_breadth(ticks: DataFrame) -> DataFrame:
    """Compute per-minute counts of symbols that are up, down and flat on the day, and an equal-weighted index.

    A symbol remains a constituent in minutes without trades. Instead of forward-filling those minutes, each
    traded minute emits the delta in the symbol's contribution, and deltas are summed cumulatively over the day.
    """
    day_window = symbol_day_window("minute_start")
    close = F.col("close_price")
    day_open = F.col("day_open")
    ratio_parts = split_for_stable_sum("ratio", close / day_open)
    contributions = {
        "n_up": (close > day_open).cast("long"),
        "n_down": (close < day_open).cast("long"),
        "n_flat": (close == day_open).cast("long"),
        **ratio_parts,
    }
    deltas = (
        aggregate_per_minute(ticks, open_price(), close_price())
        .withColumn("day_open", F.first("open_price").over(day_window))
        .withColumns(
            {
                name: value - F.zeroifnull(F.lag(value).over(day_window))
                for name, value in contributions.items()
            }
        )
        .groupBy("trade_date", "minute_start")
        .agg(
            F.count("*").alias("n_active"),
            *[F.sum(name).alias(name) for name in contributions]
        )
    )
    cumulative_window = Window.partitionBy("trade_date").orderBy("minute_start")
    n_constituents = F.col("n_up") + F.col("n_down") + F.col("n_flat")
    return deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in contributions}
    ).select(
        "minute_start",
        "n_up",
        "n_down",
        "n_flat",
        "n_active",
        (100 * sum(map(F.col, ratio_parts)) / n_constituents).alias("index_level"),
    )


def rollup_turnover(ticks: DataFrame) -> DataFrame:
    """Roll up daily trading totals over the segment hierarchy; `depth` is the number of segments grouped by.

    Trades are pre-aggregated by symbol so that the grouping sets and distinct counts expand fewer rows.
    """
    symbol_totals = (
        filter_trades(ticks)
        .groupBy("trade_date", *SEGMENTS, "symbol")
        .agg(
            F.count("*").alias("n_trades"),
            F.sum("trade_size").alias("size"),
            F.sum(trade_value()).alias("value"),
        )
    )
    grouping_sets = [
        ["trade_date", *SEGMENTS[:depth]] for depth in range(len(SEGMENTS) + 1)
    ]
    totals = symbol_totals.groupingSets(grouping_sets, "trade_date", *SEGMENTS).agg(
        (len(SEGMENTS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("n_trades").alias("n_trades"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.sum("size").alias("total_size"),
        F.sum("value").alias("turnover"),
    )
    return totals.select(
        "trade_date",
        "depth",
        *SEGMENTS,
        "n_trades",
        "n_symbols",
        "total_size",
        "turnover"
    )
