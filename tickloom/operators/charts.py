"""Price series for charts: forward-filled to one-second resolution, or downsampled for an overview."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY
from tickloom.functions.trades import vwap
from tickloom.operators.averages import MOVING_AVERAGE_SECONDS
from tickloom.operators.series import (
    SYMBOL_DAY,
    symbol_day_window,
    aggregate_per_second,
    with_day_overlap,
    drop_day_overlap,
)

_AREA_TOLERANCE = 0.000001


def forward_fill_chart(
    prices: DataFrame,
    max_fill_seconds: int = 30,
    window_seconds: int = MOVING_AVERAGE_SECONDS,
) -> DataFrame:
    """Forward-fill (symbol, bar_start, price) rows each second for up to `max_fill_seconds`, and add a moving average."""
    gap_seconds = (
        F.lead("second").over(symbol_day_window("second")) - F.col("second") - 1
    )
    trailing_window = symbol_day_window("chart_second").rangeBetween(
        1 - window_seconds, 0
    )
    chart = (
        with_day_overlap(prices, "bar_start", max_fill_seconds + window_seconds - 1)
        .withColumn("second", F.unix_seconds("bar_start"))
        .withColumn(
            "last_age", F.least(gap_seconds, F.lit(max_fill_seconds)).cast("int")
        )
        .withColumn("age_seconds", F.explode(F.sequence(F.lit(0), "last_age")))
        .withColumn("chart_second", F.col("second") + F.col("age_seconds"))
        .withColumns(
            {
                "chart_time": F.timestamp_seconds("chart_second"),
                "moving_avg": F.avg("price").over(trailing_window),
            }
        )
    )
    return drop_day_overlap(chart, "chart_time").select(
        "symbol", "chart_time", "price", "age_seconds", "moving_avg"
    )


def downsample_chart(ticks: DataFrame, max_points: int = 50) -> DataFrame:
    """Downsample one-second VWAPs to at most `max_points` per symbol and day with Largest-Triangle-Three-Buckets (LTTB)."""
    if max_points < 3:
        raise ValueError(f"a thinned line needs at least 3 points, not {max_points}")

    def downsample_day(day_bars: pa.Table) -> pa.Table:
        day_bars = day_bars.sort_by("second")
        indices = _select_lttb_indices(
            day_bars["second"].to_numpy() % DAY, day_bars["vwap"].to_numpy(), max_points
        )
        return day_bars.take(indices).append_column(
            "point_number", [np.arange(1, len(indices) + 1, dtype=np.int32)]
        )

    return (
        aggregate_per_second(ticks, vwap().alias("vwap"))
        .select(*SYMBOL_DAY, F.unix_seconds("bar_start").alias("second"), "vwap")
        .groupBy(*SYMBOL_DAY)
        .applyInArrow(
            downsample_day,
            "symbol string, trade_date date, second bigint, vwap double, point_number int",
        )
        .select(
            *SYMBOL_DAY,
            "point_number",
            F.timestamp_seconds("second").alias("bar_start"),
            "vwap",
        )
    )


def _select_lttb_indices(x: np.ndarray, y: np.ndarray, max_points: int) -> list[int]:
    """Return the indices of both endpoints and of the point with the largest triangle area in each bucket."""
    n = len(x)
    if n <= max_points:
        return list(range(n))
    edges = [
        bucket * (n - 2) // (max_points - 2) + 1 for bucket in range(max_points - 1)
    ]
    indices = [0]
    for current_bucket, next_bucket in pairwise(
        slice(start, end) for start, end in pairwise([*edges, n])
    ):
        x0, y0 = x[indices[-1]], y[indices[-1]]
        areas = (
            np.abs(
                (x[current_bucket] - x0) * (y[next_bucket].mean() - y0)
                - (x[next_bucket].mean() - x0) * (y[current_bucket] - y0)
            )
            / 2
        )
        indices.append(
            current_bucket.start
            + int(np.argmax(areas >= areas.max() - _AREA_TOLERANCE))
        )
    return [*indices, n - 1]
