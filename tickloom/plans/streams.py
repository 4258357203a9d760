"""Stateful streaming jobs, each run against a stored table until all input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans import sql
from tickloom.sources.storage import get_job_dir
from tickloom.sources.stored import BatchDirectorySink, read_stored
from tickloom.sources.tables import read_table, stream_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import activity, alerts, final_bars, monitors
from tickloom.streaming.replay import Replay
from tickloom.streaming.runtime import process_available_input, fan_out, start_stream
from tickloom.streaming.stores import PriceBoard

_TRADE = ("symbol", "trade_time", "price", "trade_size")
_BAR_TICK = (*_TRADE, "volume", "is_continuous", "serial", "tick_id")


def _build_tick_replay(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    return Replay(
        read_table(spark, data_dir, "ticks").select("received_at", *columns),
        "received_at",
        closing=True,
    )


def _replay_to_table(
    replay: Replay, job: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `job` on the replayed stream, write its output to a table and return that table."""
    stream_df = job(replay.stream())
    output_path = f"{replay.folder}/output"
    replay.play(
        lambda trigger: start_stream(stream_df, output_path, replay.checkpoint, trigger)
    )
    return read_stored(replay.spark, output_path, stream_df.schema)


def stream_final_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each one-second bar exactly once, including ticks that arrive up to one minute late."""
    return _replay_to_table(
        _build_tick_replay(spark, data_dir, *_BAR_TICK), final_bars.final_bars
    )


STREAM_FINAL_BARS_SQL = f"WITH {sql.TICKS} SELECT {sql.BAR} FROM timed WHERE {sql.WITHIN_ALLOWED_LATENESS} GROUP BY symbol, bar_start"


def stream_revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each bar immediately in update mode, and re-emit it in full when late ticks change it.

    Returns all revisions. Their count depends on micro-batch boundaries, but the latest always equals the final bar.
    """
    replay = _build_tick_replay(spark, data_dir, *_BAR_TICK)
    bars = final_bars.final_bars(replay.stream())
    sink = BatchDirectorySink(f"{replay.folder}/versions")
    replay.play(
        lambda trigger: start_stream(
            bars, sink.write, replay.checkpoint, trigger, mode="update"
        )
    )
    return sink.revisions(spark, bars.schema, keys=["symbol", "bar_start"])


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final one-second bars after deduplicating resent trades."""
    return _replay_to_table(
        _build_tick_replay(spark, data_dir, *_TRADE, "serial", "tick_id"),
        final_bars.deduplicated_bars,
    )


STREAM_DEDUP_BARS_SQL = f"""
WITH {sql.TICKS},
once AS (
    SELECT * FROM timed WHERE {sql.WITHIN_ALLOWED_LATENESS}
    QUALIFY symbol IS NULL OR serial IS NULL
         OR row_number() OVER (PARTITION BY symbol, trade_time, serial ORDER BY received_at, tick_id) = 1)
SELECT symbol, bar_start, count(*) AS n_ticks, {sql.TOTAL_SIZE} AS size_per_sec, {sql.VWAP} AS vwap_price_per_sec
FROM once GROUP BY ALL
"""


def stream_moving_avg_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish final per-second prices and their five-second moving average to a topic, then read them back."""
    records = read_table(spark, data_dir, "raw_records").select(
        "appended_at", "record_value"
    )
    replay = Replay(records, "appended_at", closing=True)
    topic = FolderTopic(f"{replay.folder}/price_line")
    replay.play(
        lambda trigger: final_bars.start_price_line(
            replay.stream(), topic, replay.checkpoint, trigger
        )
    )
    return final_bars.PRICE_POINT.decode(topic.read(spark)).select(
        final_bars.PRICE_POINT.columns
    )


STREAM_MOVING_AVG_5S_SQL = f"""
WITH {sql.RAW_TICKS},
in_time AS (SELECT * FROM raw_ticks WHERE epoch_us(appended_at) - epoch_us(trade_time) <= 60000000)
{sql.moving_average("in_time")}
"""


def stream_latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live snapshot of each symbol's latest price, quotes and cumulative volume."""
    job_dir = get_job_dir(spark, "board")
    ticks = stream_table(spark, data_dir, "ticks")
    checkpoint = f"{job_dir}/checkpoint"
    board = PriceBoard(f"{job_dir}/board", fan_out(spark, checkpoint))
    process_available_input(
        spark, lambda trigger: board.start(ticks, checkpoint, trigger)
    )
    return board.read(spark)


STREAM_LATEST_PRICE_BOARD_SQL = f"""
WITH {sql.TICKS}
SELECT symbol, arg_max(price, seq) AS price, arg_max(bid, seq) AS bid, arg_max(ask, seq) AS ask,
       arg_max(volume, seq) AS volume, arg_max(is_continuous, seq) AS is_continuous,
       max(trade_time) AS last_data_time, count(*) AS n_ticks
FROM timed WHERE symbol IS NOT NULL GROUP BY symbol
"""


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts, split at gaps over five seconds, with total size and VWAP."""
    replay = _build_tick_replay(spark, data_dir, *_TRADE)
    output_path = f"{replay.folder}/bursts"
    replay.play(
        lambda trigger: activity.start_bursts(
            replay.stream(), output_path, replay.checkpoint, trigger
        )
    )
    return read_stored(spark, output_path, activity.BURST_SCHEMA)


STREAM_TRADING_BURSTS_SQL = f"""
WITH {sql.TICKS},
spaced AS (
    SELECT *, epoch_us(trade_time) - lag(epoch_us(trade_time)) OVER (PARTITION BY symbol ORDER BY seq) AS gap
    FROM trades WHERE {sql.WITHIN_ALLOWED_LATENESS})
SELECT symbol, {sql.SPAN_TOTALS}
FROM (SELECT *, count(*) FILTER (gap > 5000000) OVER (PARTITION BY symbol ORDER BY seq) AS burst FROM spaced)
GROUP BY symbol, burst
"""


def stream_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten symbols by volume over a five-minute window that slides every minute."""
    replay = _build_tick_replay(spark, data_dir, *_TRADE)
    sink = BatchDirectorySink(f"{replay.folder}/leaders")
    replay.play(
        lambda trigger: activity.start_volume_leaders(
            replay.stream(), sink.write, replay.checkpoint, trigger
        )
    )
    return sink.read(spark, activity.LEADER_SCHEMA)


STREAM_VOLUME_LEADERS_SQL = f"""
WITH {sql.TICKS},
totals AS (
    SELECT minute_start - to_minutes(back) AS window_start, symbol, {sql.TOTAL_SIZE} AS total_size, {sql.VWAP} AS vwap
    FROM (SELECT *, unnest(range(5)) AS back FROM trades WHERE {sql.WITHIN_ALLOWED_LATENESS}) GROUP BY ALL)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY total_size DESC, symbol) AS INTEGER) AS place,
       symbol, total_size, vwap
FROM totals QUALIFY place <= 10
"""


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on trades whose price deviates by more than 1% from the symbol's VWAP for the previous minute."""
    replay = _build_tick_replay(spark, data_dir, *_TRADE, "tick_id")
    return _replay_to_table(
        replay,
        lambda ticks: alerts.price_jumps(
            ticks, salts=fan_out(spark, replay.checkpoint)
        ),
    )


STREAM_PRICE_JUMP_ALERTS_SQL = f"""
WITH {sql.TICKS},
in_time AS (SELECT * FROM trades WHERE {sql.WITHIN_ALLOWED_LATENESS}),
priors AS (
    SELECT symbol, minute_start + INTERVAL 1 MINUTE AS minute_start, {sql.VWAP} AS prior_vwap FROM in_time GROUP BY ALL)
SELECT tick_id, symbol, trade_time, price, prior_vwap, price / prior_vwap AS price_ratio
FROM in_time JOIN priors USING (symbol, minute_start)
WHERE round(price / prior_vwap, 9) NOT BETWEEN 0.99 AND 1.01
"""


def stream_stale_symbol_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed staleness alerts for watchlist symbols that received no ticks for over a minute."""
    watchlist = read_table(spark, data_dir, "subscriptions")
    replay = _build_tick_replay(spark, data_dir, "channel", "symbol")
    n_groups = fan_out(spark, replay.checkpoint)
    events = _replay_to_table(
        replay,
        lambda ticks: alerts.detect_silences(ticks, watchlist, n_groups=n_groups),
    )
    return events.filter(F.col("event") != "raised").drop("event")


STREAM_STALE_SYMBOL_ALERTS_SQL = f"""
WITH arrivals AS (
    SELECT *, {sql.day_of("received_at")} AS arrival_date, max(received_at) OVER (PARTITION BY arrival_date) AS day_end
    FROM ticks),
heard AS (
    SELECT DISTINCT symbol, received_at, arrival_date, day_end
    FROM arrivals SEMI JOIN subscriptions USING (channel, symbol))
SELECT symbol, received_at AS silent_since,
       lead(received_at) OVER (PARTITION BY symbol, arrival_date ORDER BY received_at) AS resumed_at,
       epoch_us(coalesce(resumed_at, day_end)) - epoch_us(received_at) AS silence_us
FROM heard QUALIFY silence_us > 60000000
"""


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed latency quantiles per exchange and minute."""
    return _replay_to_table(
        _build_tick_replay(spark, data_dir, "exchange_code", "trade_time"),
        monitors.delay_quantiles,
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's hot keys in the raw topic using bounded memory."""
    job_dir = get_job_dir(spark, "hot-keys")
    daily_hot_keys = monitors.find_frequent_keys(
        stream_table(spark, data_dir, "raw_records")
    )
    sink = BatchDirectorySink(f"{job_dir}/updates")
    process_available_input(
        spark,
        lambda trigger: start_stream(
            daily_hot_keys, sink.write, f"{job_dir}/checkpoint", trigger, mode="update"
        ),
    )
    return monitors.explode_hot_keys(
        sink.latest(spark, daily_hot_keys.schema, keys=["append_date"])
    )
