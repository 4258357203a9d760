"""Price impact: the sensitivity of a symbol's one-minute return to order flow imbalance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.trades import quote_side
from tickloom.operators.series import close_price, open_price, aggregate_per_minute

_EPSILON = 1e-9


def fit_price_impact(ticks: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Fit a per-symbol OLS regression of one-minute return (basis points) on order flow imbalance (-1 to 1).

    The coefficients are computed from running moments, so all symbols are fitted in one aggregation.
    """
    observations = aggregate_per_minute(
        ticks,
        (
            F.sum(F.zeroifnull(quote_side()) * F.col("trade_size"))
            / F.sum("trade_size")
        ).alias("x"),
        (10_000 * F.log(close_price() / open_price())).alias("y"),
    )
    slope = F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    r_squared = F.try_divide(slope * F.covar_pop("x", "y"), F.var_pop("y"))
    return (
        observations.groupBy("symbol")
        .agg(
            F.count("*").alias("n_minutes"),
            _snap_to_zero(slope).alias("slope"),
            _snap_to_zero(F.avg("y") - slope * F.avg("x")).alias("intercept"),
            F.when(_has_variance("y"), _snap_to_zero(r_squared)).alias("r_squared"),
            _has_variance("x").alias("has_line"),
        )
        .filter((F.col("n_minutes") >= min_minutes) & F.col("has_line"))
        .drop("has_line")
    )


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
