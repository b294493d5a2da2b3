"""Signal queries that complement the dashboard: trends, whales, approximations and models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.functions import clock
from tickweir.models import clipping, pressure_trend, trade_outliers, volatility_steps
from tickweir.models import volatility_forecast as forecasting
from tickweir.operators import signals, sketches, whales
from tickweir.sources.tables import read_table

log = logging.getLogger(__name__)


def trailing_volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute ratio of trailing five-minute volume to its trailing-hour average."""
    return signals.trailing_volume_ratio(read_table(spark, data_dir, "trades"))


def volume_peak_followthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether abnormal volume predicts a large price move in the next five minutes."""
    return signals.volume_followthrough(read_table(spark, data_dir, "trades"))


def sell_pressure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive net-selling minutes and flag those that accelerate."""
    return signals.find_sell_streaks(read_table(spark, data_dir, "trades"))


def whale_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change in the minute after each whale trade."""
    return whales.price_impact(read_table(spark, data_dir, "trades"))


def whale_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders above the whale threshold, including those split into small fills."""
    return whales.large_orders(read_table(spark, data_dir, "trade_messages"))


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade notional quantiles per symbol to help assess the whale threshold."""
    return sketches.notional_quantiles(read_table(spark, data_dir, "trades"))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buy and sell orders per symbol and day."""
    return sketches.distinct_orders(read_table(spark, data_dir, "trade_messages"))


def clipped_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly baseline price after sigma-clipping outliers."""
    return clipping.clipped_baseline(read_table(spark, data_dir, "trades"))


def volatility_steps_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the color thresholds of each symbol's volatility panel from its history."""
    return volatility_steps.fit(read_table(spark, data_dir, "trades"))


def pressure_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next-minute return on each minute's buy-sell imbalance, per symbol."""
    return pressure_trend.fit(read_table(spark, data_dir, "trades"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility one minute ahead and log the errors on the held-out latest day."""
    trades = read_table(spark, data_dir, "trades")
    latest_day = clock.get_latest_date(trades.filter(F.col("price") > 0), "traded_at")
    forecasts = forecasting.forecast(trades, held_out_from=latest_day)
    log.info(
        "volatility forecast for %s: %s",
        latest_day,
        forecasting.evaluate_holdout(forecasts),
    )
    return forecasts


def learned_trade_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score for each trade from its price move, size and timing."""
    return trade_outliers.score(read_table(spark, data_dir, "trade_messages"))
