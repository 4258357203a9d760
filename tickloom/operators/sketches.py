"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.operators.series import SYMBOL_DAY, filter_trades
from tickloom.sources.stored import MergedTable

# The KLL sketch is exact up to this many values. Beyond that, 99% of ranks have an error below 0.1%.
_KLL_SIZE = 3_000

# 2 ** 15 HyperLogLog registers take at most 32 KiB and give a standard error of 0.6%.
_LOG_REGISTERS = 15


def quantiles(value: Column | str, percentiles: list[int], name: str) -> list[Column]:
    """Return `p<percent>_<name>` aggregates that share one KLL sketch. Each is a 64-bit integer from the input."""
    ranks = F.lit([percent / 100 for percent in percentiles])
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(value, _KLL_SIZE), ranks
    )
    return [
        estimates[index].alias(f"p{percent}_{name}")
        for index, percent in enumerate(percentiles)
    ]


def estimate_size_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate trade size quantiles per symbol and day. Rows with a null `trade_date` cover all days."""
    return (
        filter_trades(ticks)
        .groupingSets([list(SYMBOL_DAY), ["symbol"]], *SYMBOL_DAY)
        .agg(
            F.count("*").alias("n_trades"),
            F.max("trade_size").alias("max_size"),
            *quantiles("trade_size", [50, 90, 99], "size"),
        )
    )


def store_daily_sketches(ticks: DataFrame, path: str) -> DataFrame:
    """Merge complete arrival days into each trade date's trade and symbol HLL sketches, and return the full table."""
    # The length prefix distinguishes ("1", "23") from ("12", "3") and avoids empty strings, which sketches ignore.
    symbol_key = F.concat_ws(":", F.length("symbol"), "symbol")
    trade_key = F.concat_ws(":", F.unix_date("trade_date"), symbol_key, "serial")
    table = MergedTable(
        path,
        "trade_date date, n_ticks bigint, trades binary, symbols binary",
        _merge_sketches,
    )
    table.apply(
        ticks.dropna(subset=["symbol", "trade_time", "serial"])
        .withColumn("trade_date", utc_date("trade_time"))
        .groupBy("trade_date", utc_date("received_at").alias("load_date"))
        .agg(
            F.count("*").alias("n_ticks"),
            F.hll_sketch_agg(trade_key, _LOG_REGISTERS).alias("trades"),
            F.hll_sketch_agg(symbol_key, _LOG_REGISTERS).alias("symbols"),
        )
    )
    return table.read(ticks.sparkSession)


def _merge_sketches(parts: DataFrame) -> DataFrame:
    unions = [F.hll_union_agg(name).alias(name) for name in ("trades", "symbols")]
    return parts.groupBy("trade_date").agg(F.sum("n_ticks").alias("n_ticks"), *unions)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades and symbols per day over any date range. A null `trade_date` marks the grand total."""
    return sketches.rollup("trade_date").agg(
        F.sum("n_ticks").alias("n_ticks"),
        F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("est_trades"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("est_symbols"),
    )
