"""Per-symbol trading summaries: candles, daily reports, volatility and volume profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, floor_time, second_of_day
from tickloom.functions.trades import trade_aggregates, trade_value, vwap
from tickloom.operators.ordered import (
    ALL_ROWS,
    ROWS_SO_FAR,
    OrderedGroups,
    group_aggregate,
    previous,
    sum_before,
)
from tickloom.operators.series import (
    SYMBOL_DAY,
    symbol_day_window,
    close_price,
    open_price,
    aggregate_per_minute,
    aggregate_per_second,
    filter_trades,
    order_trades,
)


def build_minute_candles(ticks: DataFrame) -> DataFrame:
    """Compute OHLC prices, VWAP, volume and trade count per symbol and minute."""
    candles = aggregate_per_minute(
        ticks,
        *_ohlc(),
        vwap().alias("vwap"),
        F.sum("trade_size").alias("total_size"),
        F.count("*").alias("n_trades"),
    )
    return candles.select("symbol", *candles.drop(*SYMBOL_DAY).columns)


def compute_daily_summary(ticks: DataFrame) -> DataFrame:
    """Summarize prices, turnover, auction volume and change from the previous close per symbol and day."""
    daily_summary = (
        filter_trades(ticks)
        .groupBy(*SYMBOL_DAY)
        .agg(
            *_ohlc(),
            F.count("*").alias("n_trades"),
            F.sum("trade_size").alias("total_size"),
            F.sum(trade_value()).alias("turnover"),
            vwap().alias("vwap"),
            F.sum(
                F.when(~F.col("is_continuous"), F.col("trade_size")).otherwise(0)
            ).alias("auction_size"),
        )
    )
    previous_close = F.lag("close_price").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return daily_summary.withColumn("prev_close", previous_close).withColumn(
        "close_ratio", F.col("close_price") / F.col("prev_close")
    )


def compute_daily_volatility(ticks: DataFrame) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and day from per-second closes."""
    close = F.col("close_price")
    day_window = symbol_day_window("bar_start")
    per_second = aggregate_per_second(ticks, close_price()).withColumns(
        {
            "log_return": F.log(close / F.lag(close).over(day_window)),
            "drawdown": 1
            - close / F.max(close).over(day_window.rowsBetween(*ROWS_SO_FAR)),
        }
    )
    return per_second.groupBy(*SYMBOL_DAY).agg(
        F.count("log_return").alias("n_returns"),
        F.sqrt(F.zeroifnull(F.sum(F.col("log_return") * F.col("log_return")))).alias(
            "volatility"
        ),
        F.max("drawdown").alias("max_drawdown"),
    )


def compute_price_profile(ticks: DataFrame) -> DataFrame:
    """Compute volume and its cumulative share per symbol, day and price, flagging the day's highest-volume price."""
    size = F.col("total_size")
    peak_key = F.struct(size.alias("size"), (-F.col("price")).alias("lowness"))
    price_levels = (
        filter_trades(ticks)
        .groupBy(*SYMBOL_DAY, "price")
        .agg(F.count("*").alias("n_trades"), F.sum("trade_size").alias("total_size"))
    )
    by_price = OrderedGroups.of(
        price_levels, SYMBOL_DAY, F.col("price"), source=filter_trades(ticks)
    ).with_columns(
        size_below=sum_before(size),
        day_size=group_aggregate(F.sum, size),
        strongest=group_aggregate(F.max, peak_key),
    )
    return by_price.rows.select(
        *SYMBOL_DAY,
        "price",
        "n_trades",
        "total_size",
        ((F.col("size_below") + size) / F.col("day_size")).alias("cumulative_share"),
        (peak_key == F.col("strongest")).alias("is_peak"),
    )


def compute_volume_curve(ticks: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Compute each symbol's average share of daily volume in each intraday time slot."""
    slot = (
        (second_of_day(floor_time("trade_time", slot_minutes * MINUTE)) / MINUTE)
        .cast("int")
        .alias("slot_minute")
    )
    volume_share = F.col("size") / F.sum("size").over(Window.partitionBy(*SYMBOL_DAY))
    per_slot = (
        filter_trades(ticks)
        .groupBy(*SYMBOL_DAY, slot)
        .agg(F.sum("trade_size").alias("size"))
        .withColumn("share", volume_share)
        .groupBy("symbol", "slot_minute")
        .agg(F.count("*").alias("n_days"), F.sum("share").alias("shares"))
    )
    # Each day's volume shares sum to one, so a symbol's total equals its number of trading days.
    slot_window = Window.partitionBy("symbol").orderBy("slot_minute")
    n_trading_days = F.round(F.sum("shares").over(slot_window.rowsBetween(*ALL_ROWS)))
    return per_slot.select(
        "symbol",
        "slot_minute",
        "n_days",
        (F.col("shares") / n_trading_days).alias("mean_share"),
        (F.sum("shares").over(slot_window) / n_trading_days).alias("cumulative_share"),
    )


def build_volume_bars(ticks: DataFrame, bars_per_day: int = 50) -> DataFrame:
    """Build up to `bars_per_day` bars of roughly equal volume per symbol and day, without splitting trades."""
    size = F.col("trade_size")
    ordered = order_trades(ticks, "trade_size")
    with_totals = ordered.with_columns(
        size_before=sum_before(size), day_size=group_aggregate(F.sum, size)
    ).rows
    bar_number = F.call_function(
        "div",
        F.col("size_before").cast("decimal(20, 0)") * bars_per_day,
        F.col("day_size"),
    )
    return with_totals.groupBy(
        *SYMBOL_DAY, bar_number.cast("int").alias("bar_number")
    ).agg(*trade_aggregates())


def find_trading_phase_runs(ticks: DataFrame) -> DataFrame:
    """Group consecutive trades into runs of auction or continuous trading. A null flag continues the current run."""
    flag = F.col("is_continuous")
    previous_flag = F.col("flag_before")
    starts_run = (
        F.col("tick_before").isNull()
        | (flag.isNotNull() & ~flag.eqNullSafe(previous_flag))
    ).cast("long")
    with_run_counts = (
        order_trades(ticks, "trade_size", "is_continuous")
        .with_columns(
            flag_before=previous(flag), tick_before=previous(F.col("tick_id"))
        )
        .with_columns(runs_before=sum_before(starts_run))
    )
    return with_run_counts.rows.groupBy(
        *SYMBOL_DAY,
        (F.col("runs_before") + starts_run).alias("run_number"),
        F.coalesce(flag, previous_flag).alias("is_continuous"),
    ).agg(*trade_aggregates())


def _ohlc() -> list[Column]:
    return [
        open_price(),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        close_price(),
    ]
