"""Column expressions for ticks: trade predicates, sort keys and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_trade() -> Column:
    """Return true for ticks with a symbol, a trade time, and a positive price and size."""
    return (
        F.col("symbol").isNotNull()
        & F.col("trade_time").isNotNull()
        & (F.col("price") > 0)
        & (F.col("trade_size") > 0)
    )


def has_spread() -> Column:
    """Return true where the bid is positive and the ask exceeds it."""
    return (F.col("bid") > 0) & (F.col("ask") > F.col("bid"))


def quote_side() -> Column:
    """Return 1 for a trade at or above the ask, -1 at or below the bid, or null if the quotes are inconclusive."""
    return F.when(
        has_spread(),
        F.when(F.col("price") >= F.col("ask"), 1).when(
            F.col("price") <= F.col("bid"), -1
        ),
    )


def serial_number() -> Column:
    """Parse `serial` as a 64-bit integer; return null for other text."""
    return F.when(
        F.col("serial").rlike(r"\A[+-]?[0-9]+\z"), F.col("serial").try_cast("long")
    )


def event_order(tie_breaker: str = "tick_id") -> Column:
    """Return a sort key that orders trades by event time, then serial; non-integer serials sort first."""
    return F.struct(
        F.col("trade_time").alias("time"),
        serial_number().alias("serial"),
        F.col(tie_breaker).alias("id"),
    )


def arrival_order() -> Column:
    """Return a sort key that orders records by their arrival in a topic."""
    return F.struct("appended_at", "partition_id", "log_offset")


def with_sort_key(value_col: str, sort_key: Column) -> Column:
    """Return a struct of `sort_key` and `value_col`, or null if the value is null.

    The `max` of these structs holds the latest non-null value. Unlike `last`, it does not depend on row
    order, and partial results can be stored and merged with another `max`.
    """
    return F.when(
        F.col(value_col).isNotNull(),
        F.struct(sort_key.alias("order"), F.col(value_col).alias("value")),
    )


def trade_value() -> Column:
    """Return a tick's notional value (price times size)."""
    return F.col("price") * F.col("trade_size")


def vwap() -> Column:
    """Return the volume-weighted average price aggregate. Ticks with a null price count only in the denominator."""
    return F.try_divide(F.sum(trade_value()), F.sum("trade_size"))


def trade_aggregates() -> list[Column]:
    """Return aggregates that summarize a group of trades: first and last time, count, total size and VWAP."""
    return [
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
        F.count("*").alias("n_trades"),
        F.sum("trade_size").alias("total_size"),
        vwap().alias("vwap"),
    ]
