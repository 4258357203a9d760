"""Logistic regression on bars and quotes that predicts whether a symbol's next one-second VWAP is higher."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import add_seconds, utc_date
from tickloom.functions.numbers import clamp
from tickloom.functions.trades import has_spread, vwap
from tickloom.models.holdout import fit_linear_score, last_trade_date
from tickloom.operators.averages import MOVING_AVERAGE_SECONDS, UPPER_TOLERANCE_FACTOR
from tickloom.operators.series import (
    symbol_day_window,
    close_price,
    aggregate_per_second,
    with_day_overlap,
    drop_day_overlap,
)
from tickloom.sources.storage import materialize

# Keeps probabilities strictly between 0 and 1, even when all training examples have the same label.
_MAX_LOG_ODDS = 8.0


def predict_direction(ticks: DataFrame, horizon: int = 5) -> DataFrame:
    """Return label `went_up` and prediction `p_up` for last-day bars whose next bar is within `horizon` seconds."""
    examples = materialize(_build_examples(ticks, horizon))
    test_date = last_trade_date(ticks)
    # Split on the label's date to avoid leakage: a bar just before midnight may get its label from the test day.
    train_df = examples.filter(utc_date("next_start") < test_date).withColumn(
        "label", F.col("went_up").cast("double")
    )
    score = fit_linear_score(
        LogisticRegression(regParam=0.01, tol=1e-4, maxIter=50),
        train_df,
        _build_features(),
    )
    p_up = (
        F.lit(0.5)
        if score is None
        else 1 / (1 + F.exp(-clamp(score, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
    )
    return examples.filter(F.col("trade_date") == test_date).select(
        "symbol", "bar_start", "went_up", p_up.alias("p_up")
    )


def _build_examples(ticks: DataFrame, horizon: int) -> DataFrame:
    last_quote = F.max_by(
        F.struct("bid", "ask"), F.when(has_spread(), F.col("event_order"))
    ).alias("quote")
    bars = aggregate_per_second(
        ticks,
        vwap().alias("vwap"),
        close_price(),
        last_quote,
        F.count("*").alias("n_trades"),
    )
    day_window = symbol_day_window("second")
    enriched_bars = (
        with_day_overlap(bars, "bar_start", -horizon)
        .withColumn("second", F.unix_seconds("bar_start"))
        .withColumns(
            {
                "vwap_before": F.lag("vwap").over(day_window),
                "moving_avg": F.avg("vwap").over(
                    day_window.rangeBetween(1 - MOVING_AVERAGE_SECONDS, 0)
                ),
                "next_start": F.lead("bar_start").over(day_window),
                "went_up": F.lead("vwap").over(day_window) / F.col("vwap")
                > UPPER_TOLERANCE_FACTOR,
            }
        )
    )
    return drop_day_overlap(enriched_bars, "bar_start").filter(
        F.col("next_start") <= add_seconds("bar_start", horizon)
    )


def _build_features() -> dict[str, Column]:
    """Build features that are known at bar close and bounded so that price outliers cannot dominate the fit."""
    price = F.col("vwap")
    bid = F.col("quote.bid")
    ask = F.col("quote.ask")
    spread_position = clamp((2 * price - bid - ask) / (ask - bid), -2.0, 2.0)

    def bounded_log_ratio(reference_col: str) -> Column:
        return F.tanh(2_000 * F.log(price / F.col(reference_col)))

    return {
        "place_in_spread": spread_position,
        "at_a_quote": F.abs(spread_position),
        "from_close": bounded_log_ratio("close_price"),
        "from_bar_before": bounded_log_ratio("vwap_before"),
        "from_moving_avg": bounded_log_ratio("moving_avg"),
        "activity": F.log("n_trades"),
    }
