"""Named queries for market analytics over the typed tick history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticklane.operators import backtest, bars, correlation, returns, trends
from ticklane.sources.capture import DEFAULT_NOW, Capture


def latest_quotes(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the latest quote for each symbol, with a staleness flag."""
    return bars.get_latest_quotes(Capture(spark, data_dir).ticks(), now)


def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles for each symbol."""
    return bars.build_candles(Capture(spark, data_dir).ticks())


def price_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price and volume at one-minute, five-minute, hourly and daily granularity."""
    return bars.compute_rollups(Capture(spark, data_dir).ticks())


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticks at which the short moving average crosses the long one."""
    return trends.find_crossovers(Capture(spark, data_dir).ticks())


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving average crossover strategy against buy-and-hold for each symbol."""
    return backtest.crossover_backtest(Capture(spark, data_dir).ticks())


def ema_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both exponential moving averages for each tick."""
    return trends.compute_emas(Capture(spark, data_dir).ticks())


def hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per symbol and hour."""
    return returns.compute_hourly_volatility(Capture(spark, data_dir).ticks())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price anomalies: non-positive prices and single-tick spikes."""
    return returns.find_spikes(Capture(spark, data_dir).ticks())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each symbol's tick-to-tick price moves."""
    return returns.compute_move_quantiles(Capture(spark, data_dir).ticks())


def symbol_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's next return on its previous return."""
    return returns.fit_autoregression(Capture(spark, data_dir).ticks())


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly log returns for each pair of symbols."""
    return correlation.compute_correlations(Capture(spark, data_dir).ticks())


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of symbols linked by correlation, directly or transitively."""
    return correlation.find_comoving_groups(Capture(spark, data_dir).ticks())
