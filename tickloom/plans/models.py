"""Modelling jobs over tick data: correlations, factors, forecasts, clustering and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.models import (
    direction,
    factor,
    impact,
    liquidity,
    regimes,
    surveillance,
    volume,
)
from tickloom.operators import correlation
from tickloom.plans import sql
from tickloom.sources.feed import TRADES_CHANNEL
from tickloom.sources.tables import read_table


def watchlist_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five peers by one-minute return correlation for each symbol with a trades subscription."""
    trade_subscriptions = read_table(spark, data_dir, "subscriptions").filter(
        F.col("channel") == TRADES_CHANNEL
    )
    return correlation.find_most_correlated_peers(
        read_table(spark, data_dir, "ticks"), trade_subscriptions
    )


WATCHLIST_CORRELATED_PEERS_SQL = f"""
WITH {sql.TICKS},
moves AS (
    SELECT symbol, minute_start, ln(closing / lag(closing) OVER ({sql.SYMBOL_DAY} ORDER BY minute_start)) AS r
    FROM (SELECT symbol, trade_date, minute_start, arg_max(price, seq) AS closing FROM trades GROUP BY ALL)),
eligible AS (
    SELECT *, sum(r * r) OVER history AS squares FROM moves WINDOW history AS (PARTITION BY symbol)
    QUALIFY count(r) OVER history >= 10 AND squares > 0),
pairs AS (
    SELECT a.symbol, b.symbol AS peer, sum(a.r * b.r) / sqrt(max(a.squares) * max(b.squares)) AS correlation
    FROM eligible a JOIN eligible b ON a.minute_start = b.minute_start AND a.symbol <> b.symbol
    WHERE a.symbol IN (SELECT symbol FROM subscriptions WHERE channel = 'trades') GROUP BY ALL)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, peer) AS INT) AS place,
       peer, correlation
FROM pairs WHERE round(correlation, 6) > 0 QUALIFY place <= 5
"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components linked by correlated one-minute returns."""
    return correlation.find_correlated_groups(read_table(spark, data_dir, "ticks"))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dominant common factor in one-minute returns and return each symbol's loading."""
    return factor.fit_market_factor(read_table(spark, data_dir, "ticks"))


def price_impact_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress one-minute returns on order flow imbalance for each symbol."""
    return impact.fit_price_impact(read_table(spark, data_dir, "ticks"))


PRICE_IMPACT_REGRESSION_SQL = f"""
WITH {sql.TICKS},
points AS (
    SELECT symbol, minute_start, sum(coalesce({sql.QUOTE_SIDE}, 0) * trade_size) / sum(trade_size) AS x,
           10000 * ln(arg_max(price, seq) / arg_min(price, seq)) AS y
    FROM trades GROUP BY ALL),
fitted AS (
    SELECT symbol, count(*) AS n_minutes, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
           CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r2
    FROM points GROUP BY symbol HAVING count(*) >= 10 AND count(DISTINCT x) > 1)
SELECT symbol, n_minutes, if(abs(b) < 1e-9, 0, b) AS slope, if(abs(a) < 1e-9, 0, a) AS intercept,
       if(abs(r2) < 1e-9, 0, r2) AS r_squared
FROM fitted
"""


def next_bar_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next one-second price is higher; train on earlier days, score the last."""
    return direction.predict_direction(read_table(spark, data_dir, "ticks"))


def next_minute_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next-minute volume; train on earlier days, score the last."""
    return volume.forecast_volume(read_table(spark, data_dir, "ticks"))


def symbol_liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four liquidity classes by activity, trade size and spread."""
    return liquidity.cluster_by_liquidity(read_table(spark, data_dir, "ticks"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's minutes as calm or turbulent using a hidden Markov model of returns."""
    return regimes.label_regimes(read_table(spark, data_dir, "ticks"))


def unusual_trading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for surveillance: each traded minute's distance from the symbol's baseline."""
    return surveillance.score_minutes(read_table(spark, data_dir, "ticks"))
