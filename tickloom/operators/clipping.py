"""VWAPs with outliers removed by iterative sigma clipping.

Trades at the same price are kept or removed together, so each window is first aggregated by price level.
A typical window's levels are collected and clipped in a single array. Windows with too many trades
for one task stay distributed, and require one aggregation and one join per iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, floor_time
from tickloom.operators.ordered import get_rows_per_slice
from tickloom.operators.series import filter_trades
from tickloom.sources.storage import materialize

_WINDOW_KEYS = ["symbol", "window_start"]

# Tolerance relative to the mean; prevents rounding errors from clipping nearly equal prices.
_TOLERANCE = 0.000001


def compute_sigma_clipped_vwaps(
    ticks: DataFrame, width: int = 5 * MINUTE, n_sigma: float = 3.0
) -> DataFrame:
    """Compute the VWAP per symbol and window, clipping until all prices are within `n_sigma` standard deviations of the mean."""
    if n_sigma < 1:
        raise ValueError(f"clipping at {n_sigma} deviations could remove every trade")
    windowed = filter_trades(ticks).withColumn(
        "window_start", floor_time("trade_time", width)
    )
    levels = windowed.groupBy(*_WINDOW_KEYS, "price").agg(
        F.count("*").alias("n"), F.sum("trade_size").alias("size")
    )
    skewed_keys = materialize(
        windowed.groupBy(_WINDOW_KEYS)
        .count()
        .filter(F.col("count") > get_rows_per_slice(ticks.sparkSession))
    )
    if skewed_keys.isEmpty():
        clipped = _clip_in_arrays(levels, n_sigma)
    else:
        clipped = _clip_in_arrays(
            levels.join(skewed_keys, _WINDOW_KEYS, "left_anti"), n_sigma
        ).unionByName(
            _clip_by_joins(levels.join(skewed_keys, _WINDOW_KEYS, "left_semi"), n_sigma)
        )
    inlier_size = F.when(~F.col("is_removed"), F.col("size"))
    return clipped.groupBy(_WINDOW_KEYS).agg(
        F.sum("n").alias("n_trades"),
        F.sum(F.when(F.col("is_removed"), F.col("n")).otherwise(0)).alias("n_removed"),
        F.max("passes").alias("n_rounds"),
        (F.sum(F.col("price") * inlier_size) / F.sum(inlier_size)).alias("vwap"),
    )


def _is_outlier(price: Column, moments: Column, n_sigma: float) -> Column:
    """Check whether `price` is outside the clipping bounds. `moments` holds the prices' count, sum and sum of squares."""
    mean = moments[1] / moments[0]
    stddev = F.sqrt(F.greatest(moments[2] / moments[0] - mean * mean, F.lit(0.0)))
    return F.abs(price - mean) > n_sigma * stddev + _TOLERANCE * mean


def _moment_terms(price: Column, n: Column) -> list[Column]:
    return [n.cast("double"), n * price, n * price * price]


def _clip_in_arrays(levels: DataFrame, n_sigma: float) -> DataFrame:
    def build_state(
        remaining_levels: Column, previous_count: Column, iterations: Column
    ) -> Column:
        return F.struct(
            remaining_levels.alias("kept"),
            previous_count.alias("size_before"),
            iterations.alias("passes"),
        )

    def accumulate_moments(acc: Column, level: Column) -> Column:
        return F.array(
            *[
                acc[k] + term
                for k, term in enumerate(_moment_terms(level["price"], level["n"]))
            ]
        )

    def clip_once(state: Column, _: Column) -> Column:
        remaining_levels = state["kept"]
        inliers = F.aggregate(
            remaining_levels,
            F.lit([0.0, 0.0, 0.0]),
            accumulate_moments,
            lambda moments: F.filter(
                remaining_levels,
                lambda level: ~_is_outlier(level["price"], moments, n_sigma),
            ),
        )
        has_converged = F.size(remaining_levels) == state["size_before"]
        return F.when(has_converged, state).otherwise(
            build_state(inliers, F.size(remaining_levels), state["passes"] + 1)
        )

    # Every iteration but the last removes at least one level, so the level count bounds the number of iterations.
    final_state = F.aggregate(
        "levels", build_state(F.col("levels"), F.lit(-1), F.lit(-1)), clip_once
    )
    return (
        levels.groupBy(_WINDOW_KEYS)
        .agg(F.collect_list(F.struct("price", "n", "size")).alias("levels"))
        .withColumn("settled", final_state)
        .select(
            *_WINDOW_KEYS,
            "levels",
            "settled.passes",
            F.array_min("settled.kept.price").alias("low"),
            F.array_max("settled.kept.price").alias("high"),
        )
        .select("*", F.inline("levels"))
        .withColumn("is_removed", ~F.col("price").between(F.col("low"), F.col("high")))
        .drop("levels", "low", "high")
    )


def _clip_by_joins(levels: DataFrame, n_sigma: float) -> DataFrame:
    is_removed = F.col("passes") > 0
    moment_sums = F.array(
        *[F.sum(term) for term in _moment_terms(F.col("price"), F.col("n"))]
    )
    levels = materialize(levels.withColumn("passes", F.lit(0)))
    for iteration in count(1):
        moments = (
            levels.filter(~is_removed)
            .groupBy(_WINDOW_KEYS)
            .agg(moment_sums.alias("moments"))
        )
        is_new_outlier = ~is_removed & _is_outlier(
            F.col("price"), F.col("moments"), n_sigma
        )
        flagged = levels.join(moments, _WINDOW_KEYS).withColumn(
            "passes", F.when(is_new_outlier, iteration).otherwise(F.col("passes"))
        )
        levels = materialize(flagged.drop("moments"))
        if levels.filter(F.col("passes") == iteration).isEmpty():
            return levels.withColumn("is_removed", is_removed)
