"""Streaming alerts for price jumps and for watched symbols that stop receiving ticks."""

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    utc_date,
)
from tickloom.functions.numbers import exceeds_tolerance
from tickloom.functions.trades import is_trade, vwap
from tickloom.operators.feed import SUBSCRIPTION_KEYS
from tickloom.streaming.arrival_clock import drop_late_ticks
from tickloom.streaming.runtime import DEFAULT_FAN_OUT

# The end-of-input sentinel overflows pandas timestamps, so the watermark is capped in the year 2255.
_MAX_PANDAS_MICROS = 9 * 10**15

_ARRIVAL_SPAN_SCHEMA = (
    "day int, symbol string, slot bigint, first_us bigint, last_us bigint"
)
_SILENCE_STATE_SCHEMA = "clock bigint, symbols array<string>, last_heard array<bigint>"
_SILENCE_EVENT_SCHEMA = "symbol string, event string, since_us bigint, until_us bigint"


def price_jumps(
    ticks: DataFrame, tolerance: float = 0.01, salts: int = DEFAULT_FAN_OUT
) -> DataFrame:
    """Return trades whose price deviates by more than `tolerance` from the symbol's VWAP in the previous clock minute.

    A stream-stream join buffers each trade until that minute is final, after which state on both sides expires.
    The (symbol, minute) join key is salted with `salts` values to spread hot symbols across that many tasks.
    """
    trades = drop_late_ticks(ticks, keep=is_trade())
    minute_vwaps = (
        trades.groupBy(F.window("trade_time", "1 minute"), "symbol")
        .agg(vwap().alias("prior_vwap"))
        .withColumn("salt", F.explode(F.lit(list(range(salts)))))
        .select(
            F.struct(
                "symbol", F.unix_seconds("window.end").alias("minute"), "salt"
            ).alias("prior_key"),
            F.window_time("window").alias("prior_end"),
            "prior_vwap",
        )
    )
    minute = F.unix_seconds(floor_time("trade_time", MINUTE)).alias("minute")
    join_key = F.struct(
        "symbol", minute, F.pmod(F.hash("tick_id"), F.lit(salts)).alias("salt")
    )
    # The join keys already imply this time range, but Spark needs it to evict rows from state.
    in_next_minute = F.expr(
        "trade_time > prior_end AND trade_time <= prior_end + INTERVAL 1 MINUTE"
    )
    return (
        trades.select("tick_id", "symbol", "trade_time", "price", join_key.alias("key"))
        .join(minute_vwaps, (F.col("key") == F.col("prior_key")) & in_next_minute)
        .select("tick_id", "symbol", "trade_time", "price", "prior_vwap")
        .withColumn("price_ratio", F.col("price") / F.col("prior_vwap"))
        .where(exceeds_tolerance(F.col("price_ratio"), tolerance))
    )


def detect_silences(
    ticks: DataFrame,
    watchlist: DataFrame,
    threshold_seconds: int = MINUTE,
    n_groups: int = DEFAULT_FAN_OUT,
) -> DataFrame:
    """Emit events for watched symbols that receive no ticks for more than `threshold_seconds`.

    A silence is `raised` as soon as other ticks show that it exceeds the threshold. It ends with
    `resumed`, or with `day_ended` at the day's last arrival. `silence_us` is its duration so far.
    Symbols are hashed into `n_groups` state groups, and the feed's latest arrival time is replicated to each.
    """
    subscriptions = (
        watchlist.select(SUBSCRIPTION_KEYS)
        .distinct()
        .withColumn("watched", F.col("symbol"))
    )
    arrivals = ticks.join(subscriptions, SUBSCRIPTION_KEYS, "left").select(
        F.unix_date(utc_date("received_at")).alias("day"),
        F.col("watched").alias("symbol"),
        F.when(
            F.col("watched").isNotNull(),
            F.unix_seconds(floor_time("received_at", threshold_seconds)),
        ).alias("slot"),
        F.unix_micros("received_at").alias("micros"),
    )
    symbol_group = F.array(F.pmod(F.hash("symbol"), F.lit(n_groups)))
    target_groups = F.when(
        F.col("symbol").isNull(), F.lit(list(range(n_groups)))
    ).otherwise(symbol_group)
    events = (
        arrivals.mapInArrow(_preaggregate_arrivals, _ARRIVAL_SPAN_SCHEMA)
        .withColumn("group", F.explode(target_groups))
        .withColumn(
            "heard_at",
            F.timestamp_micros(F.least("last_us", F.lit(_MAX_PANDAS_MICROS))),
        )
        .withWatermark("heard_at", "1 second")
        .groupBy("day", "group")
        .applyInPandasWithState(
            _SilenceMonitor(threshold_seconds * MICROS_PER_SECOND).update,
            _SILENCE_EVENT_SCHEMA,
            _SILENCE_STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return events.select(
        "symbol",
        "event",
        F.timestamp_micros("since_us").alias("silent_since"),
        F.when(F.col("event") == "resumed", F.timestamp_micros("until_us")).alias(
            "resumed_at"
        ),
        (F.col("until_us") - F.col("since_us")).alias("silence_us"),
    )


def _preaggregate_arrivals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce arrivals to the first and last per symbol and time slot before the shuffle.

    A slot is too short to contain a reportable silence, so none are lost.
    Rows with a null symbol carry each day's feed time: the latest arrival across all ticks.
    """
    aggregations = [("micros", "min"), ("micros", "max")]
    for batch in batches:
        arrivals = pa.Table.from_batches([batch])
        symbol_spans = (
            arrivals.drop_null()
            .group_by(["day", "symbol", "slot"], use_threads=False)
            .aggregate(aggregations)
        )
        feed_spans = arrivals.group_by("day", use_threads=False).aggregate(aggregations)
        spans = pa.concat_tables([symbol_spans, feed_spans], promote_options="default")
        yield from spans.rename_columns(
            {"micros_min": "first_us", "micros_max": "last_us"}
        ).to_batches()


@dataclass(frozen=True)
class _SilenceMonitor:
    """Tracks the feed time and each symbol's last arrival per (day, group). State expires when the day ends."""

    limit: int

    def update(
        self, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        feed_time, symbols, arrival_times = (
            state.get if state.exists else (None, [], [])
        )
        last_seen = dict(zip(symbols, arrival_times))
        if state.hasTimedOut:
            events = [
                (s, "day_ended", since, feed_time)
                for s, since in last_seen.items()
                if self._over(since, feed_time)
            ]
            state.remove()
        else:
            spans = pd.concat(batches)
            current_time = max(int(spans["last_us"].max()), feed_time or 0)
            events = list(
                self._advance(
                    last_seen, spans.dropna(subset="symbol"), feed_time, current_time
                )
            )
            state.update((current_time, list(last_seen), list(last_seen.values())))
            midnight_ms = (int(key[0]) + 1) * DAY * 1_000
            state.setTimeoutTimestamp(max(midnight_ms, state.getCurrentWatermarkMs()))
        if events:
            yield pd.DataFrame(
                events, columns=["symbol", "event", "since_us", "until_us"]
            )

    def _advance(
        self,
        last_seen: dict[str, int],
        spans: pd.DataFrame,
        previous_time: int | None,
        current_time: int,
    ) -> Iterator[tuple]:
        """Update `last_seen` in place and yield the silence events between `previous_time` and `current_time`."""
        for row in spans.sort_values("first_us").itertuples():
            since = last_seen.get(row.symbol, row.first_us)
            if self._over(since, row.first_us):
                if not self._over(since, previous_time):
                    yield row.symbol, "raised", since, row.first_us
                yield row.symbol, "resumed", since, row.first_us
            last_seen[row.symbol] = max(since, row.last_us)
        for symbol, since in last_seen.items():
            if self._over(since, current_time) and not self._over(since, previous_time):
                yield symbol, "raised", since, current_time

    def _over(self, since: int, until: int | None) -> bool:
        return until is not None and until - since > self.limit
