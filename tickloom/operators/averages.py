"""Price averages: moving, cumulative, exponential and per-trade trailing VWAPs."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import split_for_stable_sum
from tickloom.functions.trades import trade_value, vwap
from tickloom.operators.bars import bar_start
from tickloom.operators.instants import value_as_of, with_asof_lookups
from tickloom.operators.ordered import EARLIER_ROWS, ROWS_SO_FAR, sum_before
from tickloom.operators.series import (
    SYMBOL_DAY,
    symbol_day_window,
    aggregate_per_second,
    filter_trades,
    with_day_overlap,
    drop_day_overlap,
)

MOVING_AVERAGE_SECONDS = 5

# Price ratios between these bounds are treated as rounding error rather than a price change.
LOWER_TOLERANCE_FACTOR = 0.999999999
UPPER_TOLERANCE_FACTOR = 1.000000001


def with_moving_average(
    bars: DataFrame, price_column: str, window_seconds: int = MOVING_AVERAGE_SECONDS
) -> DataFrame:
    """Add `moving_avg` and `n_bars`: the mean and count of each symbol's prices over the last `window_seconds`.

    The window is time-based rather than row-based, and may be up to a day long. Also adds `trade_date`.
    """
    trailing_window = symbol_day_window("_second").rangeBetween(1 - window_seconds, 0)
    averaged = (
        with_day_overlap(bars, "bar_start", window_seconds - 1)
        .withColumn("_second", F.unix_seconds("bar_start"))
        .withColumns(
            {
                "moving_avg": F.avg(price_column).over(trailing_window),
                "n_bars": F.count(price_column).over(trailing_window),
            }
        )
    )
    return drop_day_overlap(averaged, "bar_start").drop("_second")


def compute_vwap_moving_average(
    ticks: DataFrame, window_seconds: int = MOVING_AVERAGE_SECONDS
) -> DataFrame:
    """Return each symbol's one-second VWAPs with their moving average."""
    bars = (
        ticks.where(F.col("trade_time").isNotNull())
        .groupBy(bar_start(), "symbol")
        .agg(vwap().alias("vwap_price_per_sec"))
    )
    averaged = with_moving_average(bars, "vwap_price_per_sec", window_seconds)
    return averaged.select(
        "symbol", "bar_start", "vwap_price_per_sec", "moving_avg", "n_bars"
    )


def detect_crossovers(
    ticks: DataFrame, window_seconds: int = MOVING_AVERAGE_SECONDS
) -> DataFrame:
    """Return the one-second bars where a symbol's VWAP crosses its moving average."""
    ratio = F.col("vwap") / F.col("moving_avg")
    preceding_window = symbol_day_window("bar_start").rowsBetween(*EARLIER_ROWS)
    return (
        with_moving_average(
            aggregate_per_second(ticks, vwap().alias("vwap")), "vwap", window_seconds
        )
        .withColumn(
            "direction",
            F.when(ratio > UPPER_TOLERANCE_FACTOR, "up").when(
                ratio < LOWER_TOLERANCE_FACTOR, "down"
            ),
        )
        .withColumn(
            "side_before", F.last("direction", ignorenulls=True).over(preceding_window)
        )
        .where(F.col("direction") != F.col("side_before"))
        .select("symbol", "bar_start", "direction", "vwap", "moving_avg")
    )


def compute_intraday_running_stats(ticks: DataFrame) -> DataFrame:
    """Compute cumulative size, VWAP, high and low from the start of the day through each traded second."""
    bars = aggregate_per_second(
        ticks,
        F.sum(trade_value()).alias("value"),
        F.sum("trade_size").alias("size"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    )
    running_window = symbol_day_window("bar_start").rowsBetween(*ROWS_SO_FAR)
    return bars.select(
        "symbol",
        "bar_start",
        F.sum("size").over(running_window).alias("day_size"),
        (
            F.sum("value").over(running_window) / F.sum("size").over(running_window)
        ).alias("day_vwap"),
        F.max("high").over(running_window).alias("day_high"),
        F.min("low").over(running_window).alias("day_low"),
    )


def compute_trailing_vwaps(
    ticks: DataFrame, spans: Sequence[int] = (5, 60, 300)
) -> DataFrame:
    """Return each trade with `vwap_<S>s` and `size_<S>s` over the S seconds up to and including its timestamp."""
    value_components = split_for_stable_sum("value", F.sum(trade_value()))

    def trailing_sum(column: str, seconds: int) -> Column:
        return value_as_of(column, 0) - value_as_of(column, -seconds)

    sizes = {f"size_{s}s": trailing_sum("size", s) for s in spans}
    vwaps = {
        f"vwap_{s}s": sum(trailing_sum(name, s) for name in value_components)
        / trailing_sum("size", s)
        for s in spans
    }
    offsets = [0, *(-seconds for seconds in spans)]
    return with_asof_lookups(
        filter_trades(ticks),
        {"size": F.sum("trade_size"), **value_components},
        sum_before,
        offsets,
        vwaps | sizes,
    )


def compute_emas(
    ticks: DataFrame, fast_bars: int = 5, slow_bars: int = 60
) -> DataFrame:
    """Compute `ema_fast` and `ema_slow` over each symbol's full history of one-second VWAPs.

    The recurrence is linear, so each day reduces to a decay factor and a weighted sum. A prefix scan
    over these gives each day's initial EMA, so the days can then be processed independently.
    """
    alphas = {"ema_fast": 2 / (fast_bars + 1), "ema_slow": 2 / (slow_bars + 1)}
    bars = aggregate_per_second(ticks, vwap().alias("vwap"))

    def compute_day_emas(day_bars: pa.Table, initial_emas: pa.Table) -> pa.Table:
        day_bars = day_bars.drop_columns("trade_date").sort_by("second")
        for name, alpha in alphas.items():
            seeded_prices = pd.Series(
                np.concatenate([initial_emas[name], day_bars["vwap"]])
            )
            day_bars = day_bars.append_column(
                name,
                [seeded_prices.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]],
            )
        return day_bars

    return (
        bars.select(*SYMBOL_DAY, F.unix_seconds("bar_start").alias("second"), "vwap")
        .groupBy(*SYMBOL_DAY)
        .cogroup(_compute_initial_emas(bars, alphas).groupBy(*SYMBOL_DAY))
        .applyInArrow(
            compute_day_emas,
            "symbol string, second bigint, vwap double, ema_fast double, ema_slow double",
        )
        .select(
            "symbol", F.timestamp_seconds("second").alias("bar_start"), "vwap", *alphas
        )
    )


def _compute_initial_emas(bars: DataFrame, alphas: dict[str, float]) -> DataFrame:
    """Return each EMA's value before the day's first bar, per symbol and day."""
    ranked_bars = bars.withColumn(
        "age", F.row_number().over(symbol_day_window(F.desc("bar_start"))) - 1
    )
    daily_summaries = ranked_bars.groupBy(*SYMBOL_DAY).agg(
        F.count("*").alias("n_bars"),
        F.min_by("vwap", "bar_start").alias("first"),
        *[
            F.sum(alpha * F.col("vwap") * F.pow(F.lit(1 - alpha), "age")).alias(name)
            for name, alpha in alphas.items()
        ],
    )

    def propagate_emas(history: pa.Table) -> pa.Table:
        history = history.sort_by("trade_date")
        initial_emas = history.select(SYMBOL_DAY)
        for name, alpha in alphas.items():
            daily_coeffs = zip(
                (1 - alpha) ** history["n_bars"].to_numpy(), history[name].to_numpy()
            )
            values = accumulate(
                daily_coeffs,
                lambda ema, coeffs: ema * coeffs[0] + coeffs[1],
                initial=history["first"][0].as_py(),
            )
            initial_emas = initial_emas.append_column(name, [list(values)[:-1]])
        return initial_emas

    schema = "symbol string, trade_date date, ema_fast double, ema_slow double"
    return daily_summaries.groupBy("symbol").applyInArrow(propagate_emas, schema)
