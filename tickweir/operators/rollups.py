"""Rollups at four bucket widths, used to serve panels over long time ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.functions import clock, market
from tickweir.operators import moments

BUCKET_WIDTHS = {
    "1m": clock.MINUTE,
    "5m": clock.FIVE_MINUTES,
    "1h": clock.HOUR,
    "1d": clock.DAY,
}

_ADDITIVE_COLUMNS = (
    "trade_count",
    "whale_count",
    "volume",
    "buy_volume",
    "sell_volume",
)


def build_rollups(trades: DataFrame) -> DataFrame:
    """Return one row per symbol, width and bucket by merging one-minute partial aggregates."""
    buckets = [
        F.struct(
            F.lit(label).alias("bucket_width"),
            clock.bucket_start("minute", seconds).alias("bucket_start"),
        )
        for label, seconds in BUCKET_WIDTHS.items()
    ]
    return moments.merge_partials(
        _aggregate_by_minute(trades).select("*", F.inline(F.array(*buckets))),
        ["symbol", "bucket_width", "bucket_start"],
        *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS],
        F.min("first_point")["value"].alias("first_price"),
        F.max("last_point")["value"].alias("last_price"),
    ).withColumnRenamed("std_price", "volatility")


def _aggregate_by_minute(trades: DataFrame) -> DataFrame:
    minute = clock.bucket_start("traded_at", clock.MINUTE).alias("minute")
    return trades.groupBy(minute, "symbol").agg(
        F.count("*").alias("trade_count"),
        F.count_if(market.is_whale()).alias("whale_count"),
        F.sum("quantity").alias("volume"),
        market.side_volume(market.BUYING).alias("buy_volume"),
        (-market.side_volume(market.SELLING)).alias("sell_volume"),
        F.min(market.time_ordered_struct("price")).alias("first_point"),
        F.max(market.time_ordered_struct("price")).alias("last_point"),
        *moments.price_aggregates(),
    )
