"""Dashboard queries over the landed trades table.

Queries that accept a ``selection`` default to all symbols and the full history unless noted.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickweir.defaults import DASHBOARD_SYMBOLS, WHALE_THRESHOLD
from tickweir.functions import clock
from tickweir.jobs.trades import store_rollups
from tickweir.operators import bands, dashboard, panels, ranges
from tickweir.operators.dashboard import DEFAULT_VIEW, View
from tickweir.operators.panels import SELECT_ALL, Selection
from tickweir.sinks.stores import DAY_COLUMN
from tickweir.sources.tables import read_table
from tickweir.workspace import new_scratch_path


def dashboard_refresh(
    spark: SparkSession, data_dir: str, *, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the data points of all 14 panel queries, by default for the last 30 minutes."""
    return dashboard.refresh(_read_trades(spark, data_dir), view)


def dashboard_legends(
    spark: SparkSession, data_dir: str, *, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the panel legend and tile values, by default for the last 30 minutes."""
    return dashboard.legends(_read_trades(spark, data_dir), view)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's panel series over the full history."""
    return dashboard.series_summary(_read_trades(spark, data_dir))


def price_series(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each symbol's price points, numbered in time order."""
    return panels.price_series(_read_trades(spark, data_dir, selection))


def quantity_series(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return trade quantities on a shared time axis, by default for the dashboard symbols."""
    if selection.symbols is None:
        selection = replace(selection, symbols=DASHBOARD_SYMBOLS)
    return panels.quantity_series(_read_trades(spark, data_dir, selection))


def whale_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = SELECT_ALL,
    limit: float = WHALE_THRESHOLD,
) -> DataFrame:
    """Return trades whose notional value exceeds ``limit``, numbered in time order."""
    return panels.whale_series(_read_trades(spark, data_dir, selection), limit)


def last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each symbol."""
    return panels.last_price(_read_trades(spark, data_dir))


def latest_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent landed trades."""
    return panels.get_latest_trades(_read_trades(spark, data_dir), 20)


def count_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed trades per symbol."""
    return panels.count_by_symbol(_read_trades(spark, data_dir))


def trades_per_minute(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count trades per minute."""
    return panels.trade_counts(_read_trades(spark, data_dir, selection))


def volatility_1m(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute price volatility per symbol and minute."""
    return panels.volatility(_read_trades(spark, data_dir, selection))


def volatility_1h(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute hourly price volatility per symbol, useful when few minutes have multiple trades."""
    return panels.volatility(_read_trades(spark, data_dir, selection), clock.HOUR)


def pressure_1m(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute buy and sell volume per symbol and minute."""
    return panels.pressure(_read_trades(spark, data_dir, selection))


def taker_pressure_1m(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute buy and sell volume per symbol and minute, attributing trades to the taker side."""
    return panels.pressure(_read_trades(spark, data_dir, selection), by_taker=True)


def volume_5m(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Sum traded quantity per symbol and five-minute bucket."""
    return panels.volume(_read_trades(spark, data_dir, selection))


def volume_1h(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Sum traded quantity per symbol and hour, and include its five-minute average."""
    return panels.hourly_volume(_read_trades(spark, data_dir, selection))


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each five-minute volume with the five-minute average for its hour."""
    return panels.volume_anomaly(_read_trades(spark, data_dir))


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a color band to each minute's volatility using per-symbol thresholds."""
    minute_volatility = volatility_1m(spark, data_dir).drop("price_count")
    return bands.with_band(
        minute_volatility, read_table(spark, data_dir, "band_steps"), "volatility"
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a color band to each symbol's latest price using per-symbol thresholds."""
    latest_prices = last_price(spark, data_dir).drop("trade_id")
    return bands.with_band(
        latest_prices, read_table(spark, data_dir, "band_steps"), "price"
    )


def trades_total_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades in each requested time range for the trades-received tile."""
    requests = read_table(spark, data_dir, "panel_requests")
    return ranges.trade_totals(_read_trades(spark, data_dir), requests)


def price_legend_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price panel's legend values for each requested symbol and time range."""
    requests = read_table(spark, data_dir, "panel_requests")
    return ranges.price_legends(_read_trades(spark, data_dir), requests)


def panel_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one-minute, five-minute, hourly and daily rollups, and read them back."""
    rollups = store_rollups(
        _read_trades(spark, data_dir), new_scratch_path(spark, "rollups")
    ).read()
    keys = ["symbol", "bucket_width"]
    return rollups.select(*keys, *rollups.drop(*keys, DAY_COLUMN).columns)


def _read_trades(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    return selection.apply(read_table(spark, data_dir, "trades"))
