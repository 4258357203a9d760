"""Moving average crossover backtest. All windows run over one-second bars partitioned by symbol and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.trades import vwap
from tickloom.operators.averages import (
    MOVING_AVERAGE_SECONDS,
    UPPER_TOLERANCE_FACTOR,
    LOWER_TOLERANCE_FACTOR,
)
from tickloom.operators.ordered import EARLIER_ROWS, ROWS_SO_FAR
from tickloom.operators.series import symbol_day_window, aggregate_per_second


def backtest_crossovers(
    ticks: DataFrame, window_seconds: int = MOVING_AVERAGE_SECONDS
) -> DataFrame:
    """Return one row per round trip, buying when the one-second VWAP rises above its moving average and selling when it falls below.

    Orders fill at the first quote after the signal bar: buys at the ask, sells at the bid. Open positions are closed at
    the day's last quote. `day_growth` is the day's cumulative product of `price_ratio`. Days are backtested independently.
    """
    quote = F.struct("trade_time", "bid", "ask")
    valid_quote_order = F.when(
        (F.col("bid") > 0) & (F.col("ask") >= F.col("bid")), F.col("event_order")
    )
    quotes = F.min_by(quote, valid_quote_order).alias("first_quote"), F.max_by(
        quote, valid_quote_order
    ).alias("last_quote")
    bars = aggregate_per_second(ticks, vwap().alias("vwap"), *quotes).withColumn(
        "second", F.unix_seconds("bar_start")
    )

    day_window = symbol_day_window("second")
    following_window = symbol_day_window(F.desc("second")).rowsBetween(*EARLIER_ROWS)
    ratio = F.col("vwap") / F.avg("vwap").over(
        day_window.rangeBetween(1 - window_seconds, 0)
    )
    was_holding = F.coalesce(
        F.last("is_buy", ignorenulls=True).over(day_window.rowsBetween(*EARLIER_ROWS)),
        F.lit(False),
    )
    signals = (
        bars.withColumn(
            "fill", F.last("first_quote", ignorenulls=True).over(following_window)
        )
        .withColumn(
            "close", F.first("last_quote", ignorenulls=True).over(following_window)
        )
        .withColumn(
            "is_buy",
            F.when(ratio > UPPER_TOLERANCE_FACTOR, True).when(
                ratio < LOWER_TOLERANCE_FACTOR, False
            ),
        )
        .withColumn("was_holding", was_holding)
        .filter(F.col("is_buy") != F.col("was_holding"))
    )
    price_ratio = F.col("sale.bid") / F.col("fill.ask")
    return (
        signals.withColumn("sale", F.coalesce(F.lead("fill").over(day_window), "close"))
        .filter(F.col("is_buy") & F.col("fill").isNotNull())
        .select(
            "symbol",
            F.col("bar_start").alias("signal_start"),
            F.col("fill.trade_time").alias("entry_time"),
            F.col("fill.ask").alias("entry_price"),
            F.col("sale.trade_time").alias("exit_time"),
            F.col("sale.bid").alias("exit_price"),
            price_ratio.alias("price_ratio"),
            F.product(price_ratio)
            .over(day_window.rowsBetween(*ROWS_SO_FAR))
            .alias("day_growth"),
        )
    )
