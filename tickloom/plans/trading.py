"""Per-symbol and market-wide trading reports."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import market, microstructure, sketches, summaries
from tickloom.plans import sql
from tickloom.sources.storage import get_job_dir
from tickloom.sources.tables import read_table


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily OHLC prices, turnover, auction volume and change from the previous close."""
    return summaries.compute_daily_summary(read_table(spark, data_dir, "ticks"))


DAILY_SYMBOL_SUMMARY_SQL = f"""
WITH {sql.TICKS},
days AS (
    SELECT symbol, trade_date, arg_min(price, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
           arg_max(price, seq) AS close_price, count(*) AS n_trades, {sql.TOTAL_SIZE} AS total_size,
           sum(price * trade_size) AS turnover, {sql.VWAP} AS vwap,
           CAST(coalesce(sum(trade_size) FILTER (NOT is_continuous), 0) AS BIGINT) AS auction_size
    FROM trades GROUP BY ALL)
SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close,
       close_price / prev_close AS close_ratio
FROM days
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility and maximum drawdown from per-second closes."""
    return summaries.compute_daily_volatility(read_table(spark, data_dir, "ticks"))


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.TICKS},
moves AS (
    SELECT *, ln(closing / lag(closing) OVER so_far) AS r, 1 - closing / max(closing) OVER so_far AS drawdown
    FROM (SELECT symbol, trade_date, bar_start, arg_max(price, seq) AS closing FROM trades GROUP BY ALL)
    WINDOW so_far AS ({sql.SYMBOL_DAY} ORDER BY bar_start))
SELECT symbol, trade_date, count(r) AS n_returns, sqrt(coalesce(sum(r * r), 0)) AS volatility,
       max(drawdown) AS max_drawdown
FROM moves GROUP BY ALL
"""


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume profile by price level."""
    return summaries.compute_price_profile(read_table(spark, data_dir, "ticks"))


VOLUME_AT_PRICE_SQL = f"""
WITH {sql.TICKS}
SELECT *, sum(total_size) OVER (whole_day ORDER BY price) / sum(total_size) OVER whole_day AS cumulative_share,
       row_number() OVER (whole_day ORDER BY total_size DESC, price) = 1 AS is_peak
FROM (SELECT symbol, trade_date, price, count(*) AS n_trades, {sql.TOTAL_SIZE} AS total_size FROM trades GROUP BY ALL)
WINDOW whole_day AS ({sql.SYMBOL_DAY})
"""


def intraday_volume_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's average intraday volume distribution, used to schedule VWAP orders."""
    return summaries.compute_volume_curve(read_table(spark, data_dir, "ticks"))


INTRADAY_VOLUME_CURVE_SQL = f"""
WITH {sql.TICKS},
shares AS (
    SELECT *, CAST(floor(epoch(CAST(trade_time AT TIME ZONE 'UTC' AS TIME)) / 300) * 5 AS INTEGER) AS slot_minute,
           trade_size / sum(trade_size) OVER ({sql.SYMBOL_DAY})
               / count(DISTINCT trade_date) OVER (PARTITION BY symbol) AS part
    FROM trades)
SELECT *, sum(mean_share) OVER (PARTITION BY symbol ORDER BY slot_minute) AS cumulative_share
FROM (SELECT symbol, slot_minute, count(DISTINCT trade_date) AS n_days, sum(part) AS mean_share
      FROM shares GROUP BY ALL)
"""


def trading_phase_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's day into consecutive runs of auction or continuous trading, with a VWAP per run."""
    return summaries.find_trading_phase_runs(read_table(spark, data_dir, "ticks"))


TRADING_PHASE_RUNS_SQL = f"""
WITH {sql.TICKS},
phased AS (SELECT *, last_value(is_continuous IGNORE NULLS) OVER ({sql.SYMBOL_DAY} ORDER BY seq) AS phase FROM trades),
marked AS (
    SELECT *, row_number() OVER so_far = 1 OR phase IS DISTINCT FROM lag(phase) OVER so_far AS is_new
    FROM phased WINDOW so_far AS ({sql.SYMBOL_DAY} ORDER BY seq)),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER ({sql.SYMBOL_DAY} ORDER BY seq) AS run_number FROM marked)
SELECT symbol, trade_date, run_number, phase AS is_continuous, {sql.SPAN_TOTALS} FROM numbered GROUP BY ALL
"""


def quote_spread_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily bid-ask spread, as both a per-quote and a time-weighted average."""
    return microstructure.compute_daily_spreads(read_table(spark, data_dir, "ticks"))


QUOTE_SPREAD_DAILY_SQL = f"""
WITH {sql.TICKS},
quotes AS (
    SELECT *, epoch_us(lead(trade_time) OVER ({sql.SYMBOL_DAY} ORDER BY seq)) - epoch_us(trade_time) AS stood
    FROM timed WHERE symbol IS NOT NULL AND bid > 0 AND ask >= bid)
SELECT symbol, trade_date, count(*) AS n_quotes, max(ask - bid) AS max_spread,
       avg(20000 * (ask - bid) / (ask + bid)) AS mean_spread_bps,
       sum((ask - bid) * stood) / nullif(sum(stood), 0) AS time_weighted_spread
FROM quotes GROUP BY ALL
"""


def order_flow_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer- and seller-initiated volume per symbol and minute."""
    return microstructure.compute_order_flow(read_table(spark, data_dir, "ticks"))


ORDER_FLOW_PER_MINUTE_SQL = f"""
WITH {sql.TICKS},
stepped AS (SELECT *, nullif(lag(price) OVER ({sql.SYMBOL_DAY} ORDER BY seq), price) AS left_price FROM trades),
sided AS (
    SELECT *, coalesce({sql.QUOTE_SIDE},
                       sign(price - last_value(left_price IGNORE NULLS) OVER ({sql.SYMBOL_DAY} ORDER BY seq))) AS side
    FROM stepped)
SELECT symbol, minute_start, CAST(sum(if(side = 1, trade_size, 0)) AS BIGINT) AS buy_size,
       CAST(sum(if(side = -1, trade_size, 0)) AS BIGINT) AS sell_size,
       CAST(sum(if(side IS NULL, trade_size, 0)) AS BIGINT) AS unknown_size
FROM sided GROUP BY ALL
"""


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's price as of 1, 5 and 60 seconds later."""
    return microstructure.compute_markouts(read_table(spark, data_dir, "ticks"))


TRADE_MARKOUTS_SQL = f"""
WITH {sql.TICKS},
instants AS (SELECT symbol, trade_time, arg_max(price, seq) AS price FROM trades GROUP BY ALL)
SELECT t.tick_id, t.symbol, t.trade_time, t.price,
       a.price AS price_after_1s, b.price AS price_after_5s, c.price AS price_after_60s
FROM trades t
ASOF JOIN instants a ON a.symbol = t.symbol AND t.trade_time + INTERVAL 1 SECOND >= a.trade_time
ASOF JOIN instants b ON b.symbol = t.symbol AND t.trade_time + INTERVAL 5 SECOND >= b.trade_time
ASOF JOIN instants c ON c.symbol = t.symbol AND t.trade_time + INTERVAL 60 SECOND >= c.trade_time
"""


def top_movers_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five gainers and top five losers for each minute."""
    return market.find_top_movers(read_table(spark, data_dir, "ticks"))


TOP_MOVERS_PER_MINUTE_SQL = f"""
WITH {sql.TICKS},
moves AS (
    SELECT *, round(price_ratio, 9) AS r, if(r > 1, 'up', 'down') AS direction
    FROM (SELECT symbol, minute_start, arg_max(price, seq) / arg_min(price, seq) AS price_ratio
          FROM trades GROUP BY ALL))
SELECT minute_start, direction,
       CAST(row_number() OVER (PARTITION BY minute_start, direction ORDER BY abs(r - 1) DESC, symbol) AS INT) AS place,
       symbol, price_ratio
FROM moves WHERE r <> 1 QUALIFY place <= 5
"""


def market_breadth_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute advance/decline counts relative to the day's open, and an equal-weighted index."""
    return market.compute_market_breadth(read_table(spark, data_dir, "ticks"))


MARKET_BREADTH_PER_MINUTE_SQL = f"""
WITH {sql.TICKS},
closes AS (SELECT symbol, minute_start, arg_max(price, seq) AS closing FROM trades GROUP BY ALL),
members AS (
    SELECT * FROM (SELECT DISTINCT trade_date, minute_start FROM trades)
    JOIN (SELECT symbol, trade_date, arg_min(price, seq) AS opening, min(minute_start) AS joined
          FROM trades GROUP BY ALL) USING (trade_date)
    WHERE minute_start >= joined)
SELECT m.minute_start, count(*) FILTER (closing > opening) AS n_up, count(*) FILTER (closing < opening) AS n_down,
       count(*) FILTER (closing = opening) AS n_flat, count(*) FILTER (c.minute_start = m.minute_start) AS n_active,
       100 * avg(closing / opening) AS index_level
FROM members m ASOF JOIN closes c ON m.symbol = c.symbol AND m.minute_start >= c.minute_start
GROUP BY m.minute_start
"""


def market_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily trading activity by exchange, market and security type, with subtotals."""
    return market.rollup_turnover(read_table(spark, data_dir, "ticks"))


MARKET_TURNOVER_ROLLUP_SQL = f"""
WITH {sql.TICKS}
SELECT trade_date, CAST(3 - bit_count(grouping(exchange_code, market, security_type)) AS INTEGER) AS depth,
       exchange_code, market, security_type, count(*) AS n_trades, count(DISTINCT symbol) AS n_symbols,
       {sql.TOTAL_SIZE} AS total_size, sum(price * trade_size) AS turnover
FROM trades GROUP BY trade_date, ROLLUP (exchange_code, market, security_type)
"""


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-tail trade size quantiles per symbol, by day and across all days."""
    return sketches.estimate_size_quantiles(read_table(spark, data_dir, "ticks"))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store compact daily sketches and use them to estimate distinct trade and symbol counts."""
    daily_sketches = sketches.store_daily_sketches(
        read_table(spark, data_dir, "ticks"), get_job_dir(spark, "sketches")
    )
    return sketches.estimate_distinct_counts(daily_sketches)
