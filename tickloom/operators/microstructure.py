"""Market microstructure metrics: bid-ask spreads, order flow and markouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, floor_time, micros_between, utc_date
from tickloom.functions.trades import event_order, quote_side
from tickloom.operators.instants import value_as_of, with_asof_lookups
from tickloom.operators.ordered import OrderedGroups, following, previous
from tickloom.operators.series import (
    SYMBOL_DAY,
    close_price,
    filter_trades,
    order_trades,
)


def compute_daily_spreads(ticks: DataFrame) -> DataFrame:
    """Compute the maximum, mean and time-weighted mean bid-ask spread per symbol and day."""
    bid, ask = F.col("bid"), F.col("ask")
    quotes = ticks.filter(
        F.col("symbol").isNotNull()
        & F.col("trade_time").isNotNull()
        & (bid > 0)
        & (ask >= bid)
    )
    quotes = quotes.select("symbol", "tick_id", "trade_time", "serial", "bid", "ask")
    ordered = OrderedGroups.of(
        quotes.withColumn("trade_date", utc_date("trade_time")),
        SYMBOL_DAY,
        event_order(),
    )
    quote_duration = micros_between("trade_time", "replaced_at")
    return (
        ordered.with_columns(replaced_at=following(F.col("trade_time")))
        .rows.groupBy(*SYMBOL_DAY)
        .agg(
            F.count("*").alias("n_quotes"),
            F.max(ask - bid).alias("max_spread"),
            F.avg(10_000 * (ask - bid) / ((ask + bid) / 2)).alias("mean_spread_bps"),
            F.try_divide(
                F.sum((ask - bid) * quote_duration), F.sum(quote_duration)
            ).alias("time_weighted_spread"),
        )
    )


def compute_order_flow(ticks: DataFrame) -> DataFrame:
    """Compute buy and sell volume per symbol and minute using the quote rule, falling back to the tick rule."""
    tick_direction = F.nullifzero(F.signum(F.col("price") - F.col("price_before")))
    classified = (
        order_trades(ticks, "trade_size", "bid", "ask")
        .with_columns(price_before=previous(F.col("price")))
        .with_columns(move_before=previous(tick_direction))
        .rows.withColumn(
            "side", F.coalesce(quote_side(), tick_direction, "move_before", F.lit(0))
        )
    )

    def sum_volume(side: int) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("trade_size")).otherwise(0))

    return classified.groupBy(
        "symbol", floor_time("trade_time", MINUTE).alias("minute_start")
    ).agg(
        sum_volume(1).alias("buy_size"),
        sum_volume(-1).alias("sell_size"),
        sum_volume(0).alias("unknown_size"),
    )


def compute_markouts(
    ticks: DataFrame, horizons: Sequence[int] = (1, 5, 60)
) -> DataFrame:
    """Return each trade with `price_after_<H>s`, the symbol's last price as of H seconds after the trade."""
    markout_columns = {
        f"price_after_{seconds}s": value_as_of("close_price", seconds)
        for seconds in horizons
    }
    markouts = with_asof_lookups(
        filter_trades(ticks),
        {"close_price": close_price()},
        previous,
        horizons,
        markout_columns,
    )
    return markouts.select("tick_id", "symbol", "trade_time", "price", *markout_columns)
