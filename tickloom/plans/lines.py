"""Price series jobs: moving averages, charts and swing points."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import averages, backtest, charts, published_bars, swings
from tickloom.plans import sql
from tickloom.sources.tables import read_table


def moving_avg_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's one-second VWAPs and their five-second moving average."""
    return averages.compute_vwap_moving_average(read_table(spark, data_dir, "ticks"))


MOVING_AVG_5S_SQL = f"WITH {sql.TICKS} {sql.moving_average('timed')}"


def moving_avg_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the one-second bars where the VWAP crosses its five-second moving average."""
    return averages.detect_crossovers(read_table(spark, data_dir, "ticks"))


MOVING_AVG_CROSSOVERS_SQL = f"""
WITH {sql.TICKS},
sided AS (
    SELECT symbol, bar_start,
           CASE WHEN vwap_price_per_sec / moving_avg > 1.000000001 THEN 'up'
                WHEN vwap_price_per_sec / moving_avg < 0.999999999 THEN 'down' END AS direction,
           vwap_price_per_sec AS vwap, moving_avg
    FROM ({sql.moving_average("trades")}))
SELECT * FROM sided WHERE direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol, {sql.day_of("bar_start")} ORDER BY bar_start)
"""


def moving_avg_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying above the five-second moving average and selling below it, with one row per round trip."""
    return backtest.backtest_crossovers(read_table(spark, data_dir, "ticks"))


MOVING_AVG_BACKTEST_SQL = f"""
WITH {sql.TICKS},
sided AS (
    SELECT *, vwap / avg(vwap) OVER ({sql.SYMBOL_DAY} ORDER BY epoch_us(bar_start) RANGE 4000000 PRECEDING) AS ratio,
           CASE WHEN ratio > 1.000000001 THEN 'buy' WHEN ratio < 0.999999999 THEN 'sell' END AS side
    FROM (SELECT symbol, trade_date, bar_start, {sql.VWAP} AS vwap FROM trades GROUP BY ALL)),
signals AS (
    SELECT * FROM sided WHERE side IS NOT NULL
    QUALIFY side <> lag(side, 1, 'sell') OVER ({sql.SYMBOL_DAY} ORDER BY bar_start)),
quotes AS (SELECT * FROM trades WHERE bid > 0 AND ask >= bid),
quoted_seconds AS (
    SELECT symbol, trade_date, bar_start, min(seq) AS fill, max(max(seq)) OVER ({sql.SYMBOL_DAY}) AS day_close
    FROM quotes GROUP BY symbol, trade_date, bar_start),
filled AS (
    SELECT s.*, fill, coalesce(lead(fill) OVER in_turn, day_close) AS sale
    FROM signals s ASOF LEFT JOIN quoted_seconds q
    ON s.symbol = q.symbol AND s.trade_date = q.trade_date AND s.bar_start < q.bar_start
    WINDOW in_turn AS (PARTITION BY s.symbol, s.trade_date ORDER BY s.bar_start))
SELECT f.symbol, f.bar_start AS signal_start, bought.trade_time AS entry_time, bought.ask AS entry_price,
       sold.trade_time AS exit_time, sold.bid AS exit_price, sold.bid / bought.ask AS price_ratio,
       product(price_ratio) OVER (PARTITION BY f.symbol, f.trade_date ORDER BY f.bar_start) AS day_growth
FROM filled f JOIN quotes bought ON bought.seq = fill JOIN quotes sold ON sold.seq = sale WHERE side = 'buy'
"""


def running_day_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running intraday VWAP, volume, high and low for each second with trades."""
    return averages.compute_intraday_running_stats(read_table(spark, data_dir, "ticks"))


RUNNING_DAY_VWAP_SQL = f"""
WITH {sql.TICKS}
SELECT DISTINCT ON (symbol, bar_start) symbol, bar_start, CAST(sum(trade_size) OVER so_far AS BIGINT) AS day_size,
       sum(price * trade_size) OVER so_far / sum(trade_size) OVER so_far AS day_vwap,
       max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low
FROM trades WINDOW so_far AS ({sql.SYMBOL_DAY} ORDER BY bar_start)
"""


def moving_vwap_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 5-, 60- and 300-second VWAPs as price benchmarks for each trade."""
    trailing_vwaps = averages.compute_trailing_vwaps(
        read_table(spark, data_dir, "ticks"), spans=(5, 60, 300)
    )
    return trailing_vwaps.select(
        "tick_id", "symbol", "trade_time", "vwap_5s", "vwap_60s", "vwap_300s", "size_5s"
    )


MOVING_VWAP_SPANS_SQL = f"""
WITH {sql.TICKS}
SELECT tick_id, symbol, trade_time,
       sum(price * trade_size) OVER s5 / sum(trade_size) OVER s5 AS vwap_5s,
       sum(price * trade_size) OVER s60 / sum(trade_size) OVER s60 AS vwap_60s,
       sum(price * trade_size) OVER s300 / sum(trade_size) OVER s300 AS vwap_300s,
       CAST(sum(trade_size) OVER s5 AS BIGINT) AS size_5s
FROM trades
WINDOW s5 AS (PARTITION BY symbol ORDER BY epoch_us(trade_time) RANGE 4999999 PRECEDING),
       s60 AS (PARTITION BY symbol ORDER BY epoch_us(trade_time) RANGE 59999999 PRECEDING),
       s300 AS (PARTITION BY symbol ORDER BY epoch_us(trade_time) RANGE 299999999 PRECEDING)
"""


def ema_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 60-period exponential moving averages of one-second bars over each symbol's full history."""
    return averages.compute_emas(read_table(spark, data_dir, "ticks"))


def price_chart_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-second price chart from published bars, forward-filling short gaps and adding a moving average."""
    return charts.forward_fill_chart(
        published_bars.compute_published_prices(
            read_table(spark, data_dir, "bar_records")
        )
    )


PRICE_CHART_PER_SECOND_SQL = f"""
WITH {sql.PARTIAL_BARS},
traded AS (
    SELECT symbol, time_bucket(INTERVAL 1 SECOND, bar_start) AS traded_at, {sql.VWAP} AS price
    FROM pieces WHERE symbol IS NOT NULL AND price IS NOT NULL AND trade_size > 0 GROUP BY ALL),
chart AS (
    SELECT symbol, traded_at + to_seconds(age) AS chart_time, arg_min(price, age) AS price,
           CAST(min(age) AS INTEGER) AS age_seconds
    FROM (SELECT *, unnest(range(31)) AS age FROM traded) GROUP BY ALL)
SELECT *, avg(price) OVER (PARTITION BY symbol ORDER BY epoch_us(chart_time) RANGE 4000000 PRECEDING) AS moving_avg
FROM chart
"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the price series to 50 points per symbol and day, preserving its shape."""
    return charts.downsample_chart(read_table(spark, data_dir, "ticks"))


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the swing highs and lows confirmed by a 0.5% reversal, per symbol and day."""
    return swings.detect_swings(read_table(spark, data_dir, "ticks"))
