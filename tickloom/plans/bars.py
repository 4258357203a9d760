"""Jobs that aggregate historical ticks into bars and maintain the bar tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bar_store, bars, clipping, quality, summaries
from tickloom.plans import sql
from tickloom.sources.storage import get_job_dir
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.runtime import process_available_input
from tickloom.streaming.stores import start_bar_table

BACKFILL_DAYS_SETTING = "spark.tickloom.backfillDays"


def vwap_bars_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one complete VWAP bar per symbol and second."""
    return bars.vwap_bars(read_table(spark, data_dir, "ticks"))


VWAP_BARS_1S_SQL = (
    f"WITH {sql.TICKS} SELECT {sql.BAR} FROM timed GROUP BY symbol, bar_start"
)


def settled_vwap_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build final one-second bars from the latest version of each trade, excluding bad prints."""
    ticks = read_table(spark, data_dir, "ticks").select(
        *bars.BAR_INPUT.columns, "serial", "tick_id"
    )
    return ticks.transform(quality.settled_trades).transform(bars.vwap_bars)


SETTLED_VWAP_BARS_SQL = f"""
WITH {sql.TICKS},
latest AS (
    SELECT tick_id FROM timed
    QUALIFY serial IS NULL OR tick_id = max(tick_id) OVER (PARTITION BY symbol, trade_date, serial)),
settled AS (
    SELECT * FROM trades SEMI JOIN latest USING (tick_id)
    WINDOW near AS ({sql.SYMBOL_DAY} ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
    QUALIFY count(*) OVER near < 5 OR round(price / median(price) OVER near, 9) BETWEEN 0.98 AND 1.02)
SELECT {sql.BAR} FROM settled GROUP BY symbol, bar_start
"""


def bar_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bar rollups at intervals from five seconds to one day, so that charts can zoom out."""
    rollups = bar_store.store_rollups(
        read_table(spark, data_dir, "ticks"), get_job_dir(spark, "rollups")
    )
    return rollups.drop("trade_date")


BAR_ROLLUPS_SQL = f"""
WITH {sql.TICKS},
widened AS (SELECT * EXCLUDE (bar_start), unnest([5, 60, 300, 3600, 86400]) AS width_seconds FROM timed)
SELECT width_seconds, symbol, time_bucket(to_seconds(width_seconds), trade_time) AS bar_start, count(*) AS n_ticks,
       {sql.TOTAL_SIZE} AS total_size, {sql.VWAP} AS vwap, max(trade_time) AS last_data_time,
       arg_max(volume, seq) AS volume_till_now, arg_max(is_continuous, seq) AS is_continuous
FROM widened GROUP BY ALL
"""


def feed_replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table of one-second bars directly from landed feed frames, e.g. after an outage."""
    days_setting = spark.conf.get(BACKFILL_DAYS_SETTING, None)
    days = (
        [date.fromisoformat(day.strip()) for day in days_setting.split(",")]
        if days_setting
        else None
    )
    return bar_store.backfill_bars(
        read_table(spark, data_dir, "feed_frames"), get_job_dir(spark, "backfill"), days
    )


FEED_REPLAY_BACKFILL_SQL = f"""
WITH {sql.FRAMES},
once AS (
    SELECT *, row_number() OVER (ORDER BY trade_time, {sql.SERIAL_NUMBER} NULLS FIRST, frame_id) AS seq
    FROM (SELECT DISTINCT ON (frame_id) * FROM frame_ticks WHERE trade_time IS NOT NULL))
SELECT {sql.day_of("bar_start")} AS trade_date, {sql.BAR} FROM once GROUP BY symbol, bar_start
"""


def late_tick_bar_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ticks into a bar table incrementally by arrival date, updating earlier bars with late-arriving ticks."""
    table = bar_store.get_loaded_bar_table(get_job_dir(spark, "loaded-bars"))
    bar_store.apply_loads(table, read_table(spark, data_dir, "ticks"))
    return table.read(spark).drop("trade_date")


LATE_TICK_BAR_REPAIR_SQL = f"""
WITH {sql.TICKS}
SELECT {sql.BAR}, count(DISTINCT {sql.day_of("received_at")}) AS n_loads, max({sql.day_of("received_at")}) AS last_load
FROM timed GROUP BY symbol, bar_start
"""


def bar_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert partial bars from the bar topic into a table of complete bars, ignoring replayed records."""
    table = bar_store.PublishedBarTable(get_job_dir(spark, "bar-table"))
    process_available_input(
        spark,
        lambda trigger: start_bar_table(
            stream_table(spark, data_dir, "bar_records"), table, trigger
        ),
    )
    return table.read(spark)


BAR_TABLE_UPSERT_SQL = f"""
WITH {sql.PARTIAL_BARS},
ranked AS (SELECT *, row_number() OVER (ORDER BY last_data_time NULLS FIRST, seq) AS recency FROM pieces)
SELECT symbol, bar_start, count(*) AS n_pieces, {sql.TOTAL_SIZE} AS size_per_sec, {sql.VWAP} AS vwap_price_per_sec,
       max(last_data_time) AS last_data_time, arg_max(volume_till_now, recency) AS volume_till_now,
       arg_max(is_continuous, recency) AS is_continuous
FROM ranked GROUP BY symbol, bar_start
"""


def ohlc_candles_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC candles with their VWAP."""
    return summaries.build_minute_candles(read_table(spark, data_dir, "ticks"))


OHLC_CANDLES_1M_SQL = f"""
WITH {sql.TICKS}
SELECT symbol, minute_start, arg_min(price, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, seq) AS close_price, {sql.VWAP} AS vwap, {sql.TOTAL_SIZE} AS total_size, count(*) AS n_trades
FROM trades GROUP BY ALL
"""


def equal_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build up to 50 bars of roughly equal traded volume per symbol and day."""
    return summaries.build_volume_bars(read_table(spark, data_dir, "ticks"))


EQUAL_VOLUME_BARS_SQL = f"""
WITH {sql.TICKS},
placed AS (
    SELECT *, sum(trade_size) OVER ({sql.SYMBOL_DAY} ORDER BY seq) - trade_size AS size_before,
           sum(trade_size) OVER ({sql.SYMBOL_DAY}) AS day_size
    FROM trades)
SELECT symbol, trade_date, CAST(50 * size_before // day_size AS INTEGER) AS bar_number, {sql.SPAN_TOTALS}
FROM placed GROUP BY ALL
"""


def clipped_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute VWAPs, iteratively sigma-clipping prices until no outliers remain."""
    return clipping.compute_sigma_clipped_vwaps(read_table(spark, data_dir, "ticks"))
