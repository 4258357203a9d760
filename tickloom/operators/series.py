"""Base price series used by most analytics.

Aggregate trades to seconds or minutes first wherever possible. This allows partial aggregation before
the shuffle and leaves at most 86,400 rows per symbol and day, regardless of trading volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, SECOND, floor_time, add_seconds, utc_date
from tickloom.functions.trades import event_order, is_trade
from tickloom.operators.ordered import OrderedGroups

SYMBOL_DAY = ("symbol", "trade_date")


def filter_trades(ticks: DataFrame) -> DataFrame:
    """Filter ticks to trades and add their UTC `trade_date` and `event_order`."""
    return ticks.filter(is_trade()).withColumns(
        {"trade_date": utc_date("trade_time"), "event_order": event_order()}
    )


def order_trades(ticks: DataFrame, *extra_columns: str) -> OrderedGroups:
    """Group trades by symbol and day in event order, keeping id, time, serial, price and any `extra_columns`."""
    trades = filter_trades(ticks).select(
        *SYMBOL_DAY, "tick_id", "trade_time", "serial", "price", *extra_columns
    )
    return OrderedGroups.of(trades, SYMBOL_DAY, event_order())


def open_price() -> Column:
    """Return an aggregate for the first price, for use on the output of `filter_trades`."""
    return F.min_by("price", "event_order").alias("open_price")


def close_price() -> Column:
    """Return an aggregate for the last price, for use on the output of `filter_trades`."""
    return F.max_by("price", "event_order").alias("close_price")


def aggregate_per_second(ticks: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate trades by symbol and second (`bar_start`) and add `trade_date`."""
    return _aggregate_per_window(ticks, SECOND, "bar_start", aggregates)


def aggregate_per_minute(ticks: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate trades by symbol and minute (`minute_start`) and add `trade_date`."""
    return _aggregate_per_window(ticks, MINUTE, "minute_start", aggregates)


def compute_minute_returns(ticks: DataFrame) -> DataFrame:
    """Compute the close-to-close `log_return` and `gap_minutes` between consecutive traded minutes of a day."""
    day_window = symbol_day_window("minute_start")
    log_return = F.log(F.col("close_price") / F.lag("close_price").over(day_window))
    gap_minutes = (
        F.unix_seconds("minute_start")
        - F.unix_seconds(F.lag("minute_start").over(day_window))
    ) / MINUTE
    return (
        aggregate_per_minute(ticks, close_price())
        .select(
            *SYMBOL_DAY,
            "minute_start",
            log_return.alias("log_return"),
            gap_minutes.alias("gap_minutes")
        )
        .filter(F.col("log_return").isNotNull())
    )


def symbol_day_window(sort_key: Column | str) -> WindowSpec:
    """Return a window partitioned by symbol and day. Use only on rows aggregated to seconds or coarser."""
    return Window.partitionBy(*SYMBOL_DAY).orderBy(sort_key)


def with_day_overlap(
    df: DataFrame, time_column: str, overlap_seconds: int
) -> DataFrame:
    """Copy each day's last `overlap_seconds` into the next `trade_date`, so `symbol_day_window` can span midnight.

    A negative `overlap_seconds` copies the start of each day into the previous date instead.
    """
    trade_dates = F.array_distinct(
        F.array(
            utc_date(time_column), utc_date(add_seconds(time_column, overlap_seconds))
        )
    )
    return df.withColumn("trade_date", F.explode(trade_dates))


def drop_day_overlap(df: DataFrame, time_column: str) -> DataFrame:
    """Drop the duplicate rows added by `with_day_overlap`."""
    return df.filter(F.col("trade_date") == utc_date(time_column))


def _aggregate_per_window(
    ticks: DataFrame, window_seconds: int, start: str, aggregates: tuple[Column, ...]
) -> DataFrame:
    grouped = filter_trades(ticks).groupBy(
        floor_time("trade_time", window_seconds).alias(start), "symbol"
    )
    return grouped.agg(*aggregates).withColumn("trade_date", utc_date(start))
