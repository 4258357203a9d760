"""Forecast each symbol's next-minute trading volume with ridge regression on the log scale."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, second_of_day
from tickloom.functions.numbers import clamp
from tickloom.models.holdout import fit_linear_score, last_trade_date
from tickloom.operators.ordered import EARLIER_ROWS
from tickloom.operators.series import (
    symbol_day_window,
    aggregate_per_minute,
    with_day_overlap,
    drop_day_overlap,
)
from tickloom.sources.storage import materialize

_RECENT_MINUTES = (5, 30)

# Pseudo-count that shrinks small-sample means towards their prior.
_PRIOR_EXAMPLES = 3

# Approximately the log of the largest 64-bit integer.
_MAX_LOG_SIZE = 44.0


def forecast_volume(ticks: DataFrame) -> DataFrame:
    """Return the actual `next_size` and predicted `forecast_size` for each traded minute of the last day."""
    minutes = materialize(_build_examples(ticks))
    last_day = last_trade_date(ticks)
    examples = materialize(
        _with_history(
            _with_history(minutes, minutes, "symbol"), minutes, "minute_of_day"
        )
    )
    training = examples.filter(F.col("trade_date") < last_day)
    score = fit_linear_score(
        LinearRegression(regParam=0.01, solver="normal"), training, _build_features()
    )
    forecast = (
        F.lit(0.0) if score is None else F.expm1(clamp(score, 0.0, _MAX_LOG_SIZE))
    )
    return examples.filter(F.col("trade_date") == last_day).select(
        "symbol", "minute_start", "next_size", forecast.alias("forecast_size")
    )


def _build_examples(ticks: DataFrame) -> DataFrame:
    minutes = aggregate_per_minute(
        ticks, F.sum("trade_size").alias("size"), F.count("*").alias("n_trades")
    )
    day_window = symbol_day_window("minute")
    next_size = F.when(
        F.lead("minute").over(day_window) == F.col("minute") + 1,
        F.lead("size").over(day_window),
    ).otherwise(0)
    elapsed_minutes = F.col("minute") - F.first("minute").over(day_window) + 1
    moving_averages = {
        f"recent_{n}": F.sum(F.log1p("size")).over(day_window.rangeBetween(1 - n, 0))
        / F.least(elapsed_minutes, F.lit(n))
        for n in _RECENT_MINUTES
    }
    minutes_with_overlap = (
        with_day_overlap(minutes, "minute_start", -MINUTE)
        .withColumn("minute", F.floor(F.unix_seconds("minute_start") / MINUTE))
        .withColumns({"next_size": next_size, **moving_averages})
    )
    return drop_day_overlap(minutes_with_overlap, "minute_start").withColumns(
        {
            "label": F.log1p("next_size"),
            "minute_of_day": F.floor(second_of_day("minute_start") / MINUTE),
        }
    )


def _with_history(examples: DataFrame, minutes: DataFrame, key: str) -> DataFrame:
    """Add `by_<key>`, a struct of cumulative totals for the same `key` over all previous days."""
    aggregates = {
        "n": F.count("*"),
        "label": F.sum("label"),
        "traded": F.count_if(F.col("next_size") > 0),
    }
    history_window = (
        Window.partitionBy(key).orderBy("trade_date").rowsBetween(*EARLIER_ROWS)
    )
    daily_totals = minutes.groupBy(key, "trade_date").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    history = F.struct(
        *[
            F.zeroifnull(F.sum(name).over(history_window)).alias(name)
            for name in aggregates
        ]
    )
    return examples.join(
        daily_totals.select(key, "trade_date", history.alias(f"by_{key}")),
        [key, "trade_date"],
    )


def _build_features() -> dict[str, Column]:
    def smoothed_mean(key: str, field: str, prior: Column) -> Column:
        return (F.col(f"by_{key}.{field}") + _PRIOR_EXAMPLES * prior) / (
            F.col(f"by_{key}.n") + _PRIOR_EXAMPLES
        )

    mean_log_size = smoothed_mean(
        "symbol", "label", F.col(f"recent_{max(_RECENT_MINUTES)}")
    )
    # Low when trading usually stops market-wide in the next minute: before auctions and at the close.
    trade_probability = smoothed_mean("minute_of_day", "traded", F.lit(0.75))
    return {
        "own_size": F.log1p("size"),
        "own_trades": F.log("n_trades"),
        **{f"recent_{n}": F.col(f"recent_{n}") for n in _RECENT_MINUTES},
        "usual_size": mean_log_size,
        "market_goes_on": trade_probability,
        "usual_size_if_it_does": mean_log_size * trade_probability,
    }
