"""Time series and legend statistics for all dashboard panels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import DASHBOARD_SYMBOLS, DEFAULT_RANGE_SECONDS, FLOW_SYMBOLS
from tickweir.files import Folder, input_paths
from tickweir.functions import clock, market
from tickweir.operators import panels

# The statistics that each series shows in its legend or tile.
LEGENDS = {
    "price": ("last", "min", "max"),
    "quantity": ("last", "max"),
    "volatility": ("mean", "max", "last"),
    "buy_volume": ("sum", "last"),
    "sell_volume": ("sum", "last"),
    "volume_5m": ("mean", "max", "last"),
    "volume_1h": ("mean", "max", "last"),
    "trade_count": ("sum",),
    "whale": ("count",),
}
_SUMMARY_COLUMN = {
    "count": "point_count",
    "last": "newest_value",
    "min": "min_value",
    "max": "max_value",
    "mean": "mean_value",
    "sum": "sum_value",
}


@dataclass(frozen=True)
class PanelSymbols:
    """The symbols shown in each panel. Trade counts and whale trades always cover all symbols."""

    price: Sequence[str] = DASHBOARD_SYMBOLS
    last_price: Sequence[str] = DASHBOARD_SYMBOLS
    quantity: Sequence[str] = DASHBOARD_SYMBOLS
    volatility: Sequence[str] = DASHBOARD_SYMBOLS
    pressure: Sequence[str] = FLOW_SYMBOLS
    volume: Sequence[str] = FLOW_SYMBOLS


@dataclass(frozen=True)
class View:
    """The dashboard's symbol and time range settings.

    ``end`` defaults to the latest trade, and ``start`` to 30 minutes before the end.
    """

    symbols: PanelSymbols = PanelSymbols()
    start: datetime | None = None
    end: datetime | None = None

    def pinned(self, trades: DataFrame) -> "View":
        """Return the view with ``start`` resolved to a constant, so scans can prune older data."""
        if self.start is not None:
            return self
        end = self.end or _get_latest_trade_time(trades) or clock.EPOCH
        return replace(self, start=end - timedelta(seconds=DEFAULT_RANGE_SECONDS))


DEFAULT_VIEW = View()


def refresh(trades: DataFrame, view: View = DEFAULT_VIEW) -> DataFrame:
    """Compute all dashboard data points. Last prices ignore the time range."""
    view = view.pinned(trades)
    return points(trades, _get_last_prices(trades, view), view)


def points(trades: DataFrame, last_prices: DataFrame, view: View) -> DataFrame:
    """Compute the same points as ``refresh``, given the output of ``panels.last_price``.

    ``view.start`` must already be set.
    """
    last_prices = last_prices.select(
        F.lit("last_price").alias("series"),
        "symbol",
        F.col("traded_at").alias("point_time"),
        F.col("price").alias("point_value"),
    )
    return last_prices.unionByName(_points_in_range(trades, view).drop("trade_id"))


def legends(trades: DataFrame, view: View = DEFAULT_VIEW) -> DataFrame:
    """Compute the statistics listed in ``LEGENDS`` for each series with points in the time range."""
    legend_stats = [
        F.struct(
            F.lit(reducer).alias("reducer"),
            F.col(column).cast("double").alias("legend_value"),
            F.col("series")
            .isin([s for s in LEGENDS if reducer in LEGENDS[s]])
            .alias("shown"),
        )
        for reducer, column in _SUMMARY_COLUMN.items()
    ]
    return (
        _summarize(_points_in_range(trades, view.pinned(trades)))
        .select("series", "symbol", F.inline(F.array(*legend_stats)))
        .filter("shown")
        .drop("shown")
    )


def series_summary(trades: DataFrame) -> DataFrame:
    """Compute the count, latest value, min, max, mean and sum per symbol and series."""
    per_trade = {
        "price": F.col("price"),
        "quantity": F.col("quantity"),
        "whale": _whale_value(),
    }
    summaries = [
        F.struct(F.lit(name).alias("series"), *_summary_aggregates(value, "traded_at"))
        for name, value in per_trade.items()
    ]
    return (
        trades.groupBy("symbol")
        .agg(F.array(*summaries).alias("summaries"))
        .select("symbol", F.inline("summaries"))
        .filter(F.col("point_count") > 0)
        .unionByName(_summarize(_bucket_points(trades)))
    )


def _get_latest_trade_time(trades: DataFrame) -> datetime | None:
    """Return the latest trade time, reading only the latest non-empty day partition if possible."""
    if "day" in trades.columns:
        folders = [Folder(trades.sparkSession, path) for path in input_paths(trades)]
        days = {
            name.removeprefix("day=")
            for folder in folders
            for name in folder.glob("day=[0-9]*")
        }
        for day in sorted(days, reverse=True):
            if latest_time := clock.newest(
                trades.filter(F.col("day") == day), "traded_at"
            ):
                return latest_time
    return clock.newest(trades, "traded_at")


def _get_last_prices(trades: DataFrame, view: View) -> DataFrame:
    """Return each symbol's last price.

    Earlier history is scanned only for symbols with no trades since ``view.start``.
    """
    recent_trades = panels.Selection(view.symbols.last_price, view.start).apply(trades)
    active_symbols = recent_trades.agg(F.collect_set("symbol")).first()[0]
    inactive_selection = panels.Selection(
        [name for name in view.symbols.last_price if name not in active_symbols]
    )
    return panels.last_price(recent_trades.union(inactive_selection.apply(trades)))


def _points_in_range(trades: DataFrame, view: View) -> DataFrame:
    """Compute the points of all series that are filtered by the view's time range."""
    trades_in_range = panels.Selection(start=view.start, end=view.end).apply(trades)
    panel_filters = {
        panel: F.col("symbol").isin(list(symbols))
        for panel, symbols in vars(view.symbols).items()
    }
    null_symbol = F.lit(None).cast("string")
    per_trade = _unstack(
        trades_in_range.withColumnRenamed("traded_at", "point_time"),
        {
            "price": (panel_filters["price"], F.col("price")),
            "quantity": (panel_filters["quantity"], F.col("quantity")),
            "whale": (market.is_whale(), market.notional()),
        },
    ).withColumn("symbol", F.when(F.col("series") != "whale", F.col("symbol")))
    trades_to_bucket = trades_in_range.filter(
        panel_filters["volatility"]
        | panel_filters["pressure"]
        | panel_filters["volume"]
    )
    per_bucket = _bucket_points(trades_to_bucket).filter(
        F.when(F.col("series") == "volatility", panel_filters["volatility"])
        .when(
            F.col("series").isin("buy_volume", "sell_volume"), panel_filters["pressure"]
        )
        .otherwise(panel_filters["volume"])
    )
    counts = panels.trade_counts(trades_in_range).select(
        F.lit("trade_count").alias("series"),
        null_symbol.alias("symbol"),
        F.col("bucket_start").alias("point_time"),
        F.col("trade_count").cast("double").alias("point_value"),
    )
    return per_trade.unionByName(per_bucket).unionByName(
        counts, allowMissingColumns=True
    )


def _bucket_points(trades: DataFrame) -> DataFrame:
    """Compute the points of the five bucketed series from a single per-minute aggregation."""
    minute_stats = panels.group_by_bucket(trades, clock.MINUTE).agg(
        market.volatility().alias("volatility"),
        F.sum("quantity").alias("volume"),
        market.side_volume(market.BUYING).alias("bought"),
        market.side_volume(market.SELLING).alias("sold"),
        F.bool_or(F.col("is_buyer_maker") == market.BUYING).alias("any_buying"),
        F.bool_or(F.col("is_buyer_maker") == market.SELLING).alias("any_selling"),
    )
    per_minute = _unstack(
        minute_stats.withColumns(
            {
                "point_time": F.col("bucket_start"),
                "trade_id": F.lit(None).cast("bigint"),
            }
        ),
        {
            "volatility": (F.lit(True), F.col("volatility")),
            "buy_volume": (F.col("any_buying"), F.col("bought")),
            "sell_volume": (F.col("any_selling"), -F.col("sold")),
            "volume_5m": (F.lit(True), F.col("volume")),
            "volume_1h": (F.lit(True), F.col("volume")),
        },
    )
    bucket_seconds = (
        F.when(F.col("series") == "volume_5m", clock.FIVE_MINUTES)
        .when(F.col("series") == "volume_1h", clock.HOUR)
        .otherwise(clock.MINUTE)
    )
    return per_minute.groupBy(
        "series",
        "symbol",
        clock.bucket_start("point_time", bucket_seconds).alias("point_time"),
        "trade_id",
    ).agg(F.sum("point_value").alias("point_value"))


def _unstack(df: DataFrame, series: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Unpivot to one point per row and series. ``series`` maps names to (filter, value) pairs."""
    point_structs = [
        F.struct(
            F.lit(name).alias("series"),
            condition.alias("drawn"),
            value.alias("point_value"),
        )
        for name, (condition, value) in series.items()
    ]
    return (
        df.select("symbol", "point_time", "trade_id", F.inline(F.array(*point_structs)))
        .filter("drawn")
        .drop("drawn")
    )


def _summarize(points_df: DataFrame) -> DataFrame:
    value = F.col("point_value")
    return (
        points_df.filter(value.isNotNull())
        .groupBy("symbol", "series")
        .agg(*_summary_aggregates(value, "point_time"))
    )


def _summary_aggregates(value: Column, time_col: str) -> list[Column]:
    return [
        F.count(value).alias("point_count"),
        F.max(market.time_ordered_struct(value, time_col))["value"].alias(
            "newest_value"
        ),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.sum(value).alias("sum_value"),
    ]


def _whale_value() -> Column:
    return F.when(market.is_whale(), market.notional())
