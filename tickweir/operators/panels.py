"""Dashboard panel queries over the ``trades`` table.

Bucketed panels are plain aggregations, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickweir.defaults import WHALE_THRESHOLD
from tickweir.functions import clock, market
from tickweir.operators.slicing import with_row_number, stage_with_row_number
from tickweir.schemas import TRADE_COLUMNS

_BUCKETS_PER_HOUR = clock.HOUR // clock.FIVE_MINUTES
_QUOTE_COIN = "USDT"


@dataclass(frozen=True)
class Selection:
    """A dashboard filter on symbols and an inclusive time range. ``None`` means unrestricted."""

    symbols: Sequence[str] | None = None
    start: datetime | None = None
    end: datetime | None = None

    def apply(self, trades: DataFrame) -> DataFrame:
        """Filter trades to the selection, pruning partitions if the table is partitioned by ``day``."""
        if self.symbols is not None:
            trades = trades.filter(F.col("symbol").isin(list(self.symbols)))
        if self.start is not None:
            trades = trades.filter(
                F.col("traded_at") >= clock.timestamp_literal(self.start)
            )
            if "day" in trades.columns:
                trades = trades.filter(
                    F.col("day") >= clock.utc_day(clock.timestamp_literal(self.start))
                )
        if self.end is not None:
            trades = trades.filter(
                F.col("traded_at") <= clock.timestamp_literal(self.end)
            )
            if "day" in trades.columns:
                trades = trades.filter(
                    F.col("day") <= clock.utc_day(clock.timestamp_literal(self.end))
                )
        return trades


SELECT_ALL = Selection()


def price_series(trades: DataFrame) -> DataFrame:
    """Return each symbol's prices, numbered in time order."""
    order_by = ["traded_at", "trade_id", "price"]
    points = with_row_number(
        trades.select("symbol", *order_by), ["symbol"], order_by, "point_no"
    )
    return points.select("symbol", "point_no", *order_by)


def quantity_series(trades: DataFrame) -> DataFrame:
    """Return the quantities of all symbols on one time axis, with series labels such as 'BTC Volume'."""
    symbol = F.col("symbol")
    base_asset = F.left(symbol, F.length(symbol) - len(_QUOTE_COIN))
    coin = F.when(symbol.endswith(_QUOTE_COIN), base_asset).otherwise(symbol)
    series = F.concat(coin, F.lit(" Volume")).alias("series")
    order_by = ["traded_at", "symbol", "trade_id", "quantity"]
    points = with_row_number(trades.select(*order_by), [], order_by, "point_no")
    return points.select("point_no", series, "traded_at", "trade_id", "quantity")


def whales(trades: DataFrame, limit: float = WHALE_THRESHOLD) -> DataFrame:
    """Return whale trades (those worth more than ``limit``) with their ``notional`` value."""
    return trades.filter(market.is_whale(limit)).select(
        "symbol", "traded_at", "trade_id", market.notional().alias("notional")
    )


def whale_series(trades: DataFrame, limit: float = WHALE_THRESHOLD) -> DataFrame:
    """Return whale trades across all symbols, numbered in time order."""
    whale_trades = whales(trades, limit)
    order_by = ["traded_at", "trade_id", "symbol", "notional"]
    return stage_with_row_number(whale_trades, [], order_by, "whale_no").select(
        "whale_no", *whale_trades.columns
    )


def last_price(trades: DataFrame) -> DataFrame:
    """Return the latest trade for each symbol, even if its price is null."""
    latest_trade = F.max(F.struct("traded_at", "trade_id", "price")).alias("newest")
    return trades.groupBy("symbol").agg(latest_trade).select("symbol", "newest.*")


def get_latest_trades(trades: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest ``count`` trades, numbered from newest to oldest."""
    order_by = [
        "traded_at",
        "trade_id",
        "symbol",
        "price",
        "quantity",
        "is_buyer_maker",
    ]
    return (
        trades.orderBy(*[F.desc(name) for name in order_by])
        .limit(count)
        .agg(F.sort_array(F.collect_list(F.struct(*order_by)), asc=False).alias("rows"))
        .select(F.posexplode("rows"))
        .select(
            (F.col("pos") + 1).alias("row_no"),
            *[f"col.{name}" for name in TRADE_COLUMNS],
        )
    )


def count_by_symbol(trades: DataFrame) -> DataFrame:
    """Count trades per symbol."""
    return trades.groupBy("symbol").agg(F.count("*").alias("trade_count"))


def trade_counts(trades: DataFrame, seconds: int = clock.MINUTE) -> DataFrame:
    """Count trades per time bucket across all symbols."""
    return trades.groupBy(_bucket(seconds)).agg(F.count("*").alias("trade_count"))


def group_by_bucket(trades: DataFrame, seconds: int) -> GroupedData:
    """Group trades by ``symbol`` and ``bucket_start``."""
    return trades.groupBy("symbol", _bucket(seconds))


def volatility(trades: DataFrame, seconds: int = clock.MINUTE) -> DataFrame:
    """Compute the sample standard deviation of price per symbol and bucket."""
    return group_by_bucket(trades, seconds).agg(
        F.count("price").alias("price_count"), market.volatility().alias("volatility")
    )


def pressure(
    trades: DataFrame, seconds: int = clock.MINUTE, by_taker: bool = False
) -> DataFrame:
    """Compute buy volume and negated sell volume per symbol and bucket.

    The dashboard attributes each trade to the maker side (the resting order). ``by_taker`` attributes
    it to the taker side, which is the usual convention.
    """
    buy_side = market.BUYING
    sell_side = market.SELLING
    if by_taker:
        buy_side, sell_side = sell_side, buy_side
    return group_by_bucket(trades, seconds).agg(
        market.side_volume(buy_side).alias("buy_volume"),
        (-market.side_volume(sell_side)).alias("sell_volume"),
    )


def volume(trades: DataFrame, seconds: int = clock.FIVE_MINUTES) -> DataFrame:
    """Sum the traded quantity per symbol and bucket."""
    return group_by_bucket(trades, seconds).agg(F.sum("quantity").alias("volume"))


def hourly_volume(trades: DataFrame) -> DataFrame:
    """Compute the total volume and the average five-minute volume per symbol and hour."""
    hourly = volume(trades, clock.HOUR)
    return hourly.withColumn("volume_div12", F.col("volume") / _BUCKETS_PER_HOUR)


def volume_anomaly(trades: DataFrame) -> DataFrame:
    """Compute the ratio of each five-minute volume to the average for its hour.

    One aggregate per hour holds all twelve buckets. This avoids a join or window, and in a streaming
    query a new trade updates every ratio in its hour at once.
    """
    bucket_index = F.floor(
        F.pmod(F.unix_seconds("traded_at"), clock.HOUR) / clock.FIVE_MINUTES
    )
    bucket_aggregates = [
        F.struct(
            F.bool_or(F.col("slot") == index).alias("traded"),
            F.sum(F.when(F.col("slot") == index, F.col("quantity"))).alias("volume"),
        )
        for index in range(_BUCKETS_PER_HOUR)
    ]
    hourly = group_by_bucket(trades.withColumn("slot", bucket_index), clock.HOUR).agg(
        F.array(*bucket_aggregates).alias("slots"),
        (F.sum("quantity") / _BUCKETS_PER_HOUR).alias("hourly_mean"),
    )
    return (
        hourly.select("*", F.posexplode("slots").alias("index", "slot"))
        .filter("slot.traded")
        .select(
            "symbol",
            clock.plus_seconds(
                "bucket_start", F.col("index") * clock.FIVE_MINUTES
            ).alias("bucket_start"),
            F.col("slot.volume").alias("volume_5m"),
            "hourly_mean",
            F.try_divide("slot.volume", "hourly_mean").alias("ratio"),
        )
    )


def _bucket(seconds: int) -> Column:
    return clock.bucket_start("traded_at", seconds).alias("bucket_start")
