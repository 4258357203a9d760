"""Detection of intraday peaks and troughs per symbol, each confirmed by a price reversal.

The scan over a day is sequential, but its state is small: a direction and the running extreme. A day
that is too large for one task is split into slices and processed in three phases:

1. For each slice, find the *entry points*: the few early trades at which an incoming scan can make its
   first state transition. Compute the slice's exit state for each one.
2. Chain these results across the day's slices to determine each slice's entry state.
3. Scan all slices in parallel from their entry states.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.operators.ordered import ORDER, SLICE
from tickloom.operators.series import order_trades

# Ratios are compared as if rounded to nine decimal places.
_ROUNDING_TOLERANCE = 0.5e-9

_DAY_FIELDS = [("symbol", pa.string()), ("day", pa.int32())]
_TRADE_FIELDS = [
    ("tick_id", pa.int64()),
    ("micros", pa.int64()),
    ("price", pa.float64()),
]
_STATE_FIELDS = [("rising", pa.bool_()), ("turns", pa.int64()), *_TRADE_FIELDS]
_ENTRY_STATE_SCHEMA = pa.schema([*_DAY_FIELDS, (SLICE, pa.int32()), *_STATE_FIELDS])
_EXIT_STATE_SCHEMA = pa.schema(
    [
        *_ENTRY_STATE_SCHEMA,
        ("step", pa.int64()),
        ("step_rising", pa.bool_()),
        ("step_price", pa.float64()),
    ]
)
_TURNING_POINT_SCHEMA = pa.schema(
    [*_DAY_FIELDS, *_STATE_FIELDS, ("confirmed_micros", pa.int64())]
)

_INITIAL_STATE = {"rising": True, "turns": 0, "price": 0.0}

# A state transition: the index of the trade that becomes the extreme, and whether the trend is then rising.
_Step = tuple[int, bool]


def detect_swings(ticks: DataFrame, reversal: float = 0.005) -> DataFrame:
    """Return one row per peak or trough confirmed by an opposite move of `reversal`, numbered within its day."""
    ordered = order_trades(ticks)
    detector = _SwingDetector(
        1 - reversal + _ROUNDING_TOLERANCE, 1 + reversal - _ROUNDING_TOLERANCE
    )
    columns = [
        "symbol",
        F.unix_date("trade_date").alias("day"),
        SLICE,
        F.unix_micros("trade_time").alias("micros"),
        F.col(ORDER)["serial"].alias("serial"),
        "tick_id",
        "price",
    ]
    entry_states = (
        ordered.split_rows.select(columns)
        .groupBy("symbol", "day", SLICE)
        .applyInArrow(
            lambda trades: detector.exits(trades), from_arrow_schema(_EXIT_STATE_SCHEMA)
        )
        .groupBy("symbol", "day")
        .applyInArrow(
            lambda exit_states: detector.entries(exit_states),
            from_arrow_schema(_ENTRY_STATE_SCHEMA),
        )
    )
    return (
        ordered.rows.select(columns)
        .groupBy("symbol", "day", SLICE)
        .cogroup(entry_states.groupBy("symbol", "day", SLICE))
        .applyInArrow(
            lambda trades, entry_state: detector.turns(trades, entry_state),
            from_arrow_schema(_TURNING_POINT_SCHEMA),
        )
        .select(
            "symbol",
            F.date_from_unix_date("day").alias("trade_date"),
            (F.col("turns") + 1).alias("turn_number"),
            F.when(F.col("rising"), "peak").otherwise("trough").alias("kind"),
            "tick_id",
            F.timestamp_micros("micros").alias("trade_time"),
            "price",
            F.timestamp_micros("confirmed_micros").alias("confirmed_at"),
        )
    )


@dataclass(frozen=True)
class _SwingDetector:
    """Per-slice swing detection. The scan state is the direction, the turn count and the trade at the extreme."""

    falls_below: float
    rises_from: float

    def exits(self, trades: pa.Table) -> pa.Table:
        """Phase 1: compute the exit state for each of a slice's entry points."""
        trades = _sort_by_event_order(trades)
        prices = trades["price"].to_numpy().tolist()
        cache, rows = {}, []
        # When consecutive highs (or lows) have the same outcome, only the last one is needed.
        runs = groupby(
            self._openings(prices),
            lambda step: (step[1], self._outcome(prices, step, cache)),
        )
        for (rising, ((exit_index, exit_rising), n_turns)), run in runs:
            *_, (index, _) = run
            entry_point = {
                "step": index,
                "step_rising": rising,
                "step_price": prices[index],
            }
            rows.append(
                {
                    **_get_row(trades, exit_index),
                    "rising": exit_rising,
                    "turns": n_turns,
                    **entry_point,
                }
            )
        return pa.Table.from_pylist(rows, _EXIT_STATE_SCHEMA)

    def entries(self, exit_states: pa.Table) -> pa.Table:
        """Phase 2: chain the exit states of a day's slices to determine each slice's entry state."""
        state, rows = _INITIAL_STATE, []
        sorted_exits = exit_states.sort_by(
            [(SLICE, "ascending"), ("step", "ascending")]
        ).to_pylist()
        for slice_id, group in groupby(sorted_exits, itemgetter(SLICE)):
            entry_points = list(group)
            rows.append({**entry_points[0], **state, SLICE: slice_id})
            prices = [point["step_price"] for point in entry_points]
            if first_step := next(
                self._steps(prices, 0, state["rising"], state["price"]), None
            ):
                index, rising = first_step
                exit_state = next(
                    point
                    for point in entry_points[index:]
                    if point["step_rising"] == rising
                )
                state = {
                    **exit_state,
                    "turns": state["turns"]
                    + (rising != state["rising"])
                    + exit_state["turns"],
                }
        return pa.Table.from_pylist(rows, _ENTRY_STATE_SCHEMA)

    def turns(self, trades: pa.Table, entry_state: pa.Table) -> pa.Table:
        """Phase 3: return the turning points confirmed in a slice. `entry_state` is empty if the day was not split."""
        trades = _sort_by_event_order(trades)
        first_trade = _get_row(trades, 0)
        state = (
            entry_state.to_pylist()[0]
            if entry_state.num_rows
            else {**first_trade, **_INITIAL_STATE}
        )
        steps = self._steps(
            trades["price"].to_numpy().tolist(), 0, state["rising"], state["price"]
        )
        # Index -1 refers to the extreme from the entry state.
        indices, rising = np.array([(-1, state["rising"]), *steps]).T
        turn_steps = np.flatnonzero(np.diff(rising))
        return pa.table(
            {
                **{
                    name: pa.repeat(
                        pa.scalar(first_trade[name], dtype), len(turn_steps)
                    )
                    for name, dtype in _DAY_FIELDS
                },
                "rising": rising[turn_steps] == 1,
                "turns": state["turns"] + np.arange(len(turn_steps)),
                **{
                    name: np.append(trades[name], state[name])[indices[turn_steps]]
                    for name, _ in _TRADE_FIELDS
                },
                "confirmed_micros": trades["micros"].take(indices[turn_steps + 1]),
            }
        )

    def _steps(
        self, prices: list[float], start: int, rising: bool, extreme: float
    ) -> Iterator[_Step]:
        """Scan prices from index `start`, yielding a step whenever the running extreme changes."""
        for index in range(start, len(prices)):
            price = prices[index]
            if not (price > extreme if rising else price < extreme):
                if self.falls_below <= price / extreme < self.rises_from:
                    continue
                rising = not rising
            extreme = price
            yield index, rising

    def _outcome(
        self, prices: list[float], first_step: _Step, cache: dict
    ) -> tuple[_Step, int]:
        """Return the last step and turn count of the scan from `first_step`. Memoized, as scans converge quickly."""
        (index, rising), path = first_step, [first_step]
        for step in self._steps(prices, index + 1, rising, prices[index]):
            path.append(step)
            if step in cache:
                break
        last_step, n_turns = cache.setdefault(path[-1], (path[-1], 0))
        for (_, next_rising), (index, rising) in pairwise(reversed(path)):
            n_turns += rising != next_rising
            cache[index, rising] = last_step, n_turns
        return last_step, n_turns

    def _openings(self, prices: list[float]) -> Iterator[_Step]:
        """Yield entry points: new highs and lows, until their range forces a transition from any entry state."""
        high, low = 0.0, float("inf")
        for index, price in enumerate(prices):
            if price > high:
                high = price
                yield index, True
            if price < low:
                low = price
                yield index, False
            if low / high < self.falls_below:
                return


def _get_row(table: pa.Table, index: int) -> dict:
    return table.slice(index, 1).to_pylist()[0]


def _sort_by_event_order(trades: pa.Table) -> pa.Table:
    return trades.sort_by(
        [(name, "ascending") for name in ("micros", "serial", "tick_id")],
        null_placement="at_start",
    )
