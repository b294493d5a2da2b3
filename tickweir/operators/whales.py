"""Analysis of very large (whale) trades: their underlying orders and price impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import WHALE_THRESHOLD
from tickweir.functions import clock, market
from tickweir.functions.columns import computed_once
from tickweir.functions.numbers import parse_finite_double
from tickweir.operators import panels
from tickweir.operators.joins import look_up
from tickweir.operators.messages import arrival_order_struct, has_trade_key
from tickweir.operators.timeline import Timeline, just_after
from tickweir.workspace import materialize


def price_impact(
    trades: DataFrame,
    threshold: float = WHALE_THRESHOLD,
    horizon_seconds: int = clock.MINUTE,
) -> DataFrame:
    """Return each whale trade with the last price before it and as of ``horizon_seconds`` later.

    This is an as-of join. Each whale trade adds two markers to a timeline, and a running maximum
    finds the latest price before each marker, with no limit on staleness.
    """
    whales = materialize(panels.whales(trades, threshold), "whales")
    horizon = just_after(clock.plus_seconds("traded_at", horizon_seconds))
    marker_times = F.posexplode(F.array("traded_at", horizon)).alias("look", "at")
    markers = whales.select("symbol", "traded_at").distinct().select("*", marker_times)
    valid_trades = trades.filter(F.col("price") > 0)
    last_point = F.max(market.time_ordered_struct("price"))
    marker_index = F.col("look")
    price = F.col("newest.value")
    asof_prices = (
        Timeline(valid_trades, [last_point.alias("last_point")], markers, ["look"])
        .with_max_before("last_point", "newest")
        .filter("not is_trades")
        .groupBy("symbol", "traded_at")
        .agg(
            F.max(F.when(marker_index == 0, price)).alias("price_before"),
            F.max(F.when(marker_index == 1, price)).alias("price_after"),
        )
    )
    return look_up(
        whales, materialize(asof_prices, "answers"), ["symbol", "traded_at"]
    ).withColumn("price_change", F.try_divide("price_after", "price_before") - 1)


def large_orders(messages: DataFrame, threshold: float = WHALE_THRESHOLD) -> DataFrame:
    """Find taker orders whose notional exceeds ``threshold``, deduplicating redelivered fills."""
    is_buyer_maker = F.col("is_buyer_maker")
    taker_order_id = F.when(is_buyer_maker, F.col("seller_id")).otherwise(
        F.col("buyer_id")
    )
    is_valid = (
        has_trade_key()
        & is_buyer_maker.isNotNull()
        & clock.is_storable_ms("trade_time")
    )
    notional = parse_finite_double("price") * parse_finite_double("quantity")
    fill = arrival_order_struct(
        "is_buyer_maker", taker_order_id.alias("order_id"), "trade_time", "value"
    )
    return (
        computed_once(messages.filter(is_valid), "value", notional)
        .filter(F.col("value").isNotNull())
        .groupBy("trade_id", "symbol")
        .agg(F.min(fill).alias("fill"))
        .select("symbol", "fill.*")
        .filter(F.col("order_id").isNotNull())
        .groupBy("symbol", "is_buyer_maker", "order_id")
        .agg(
            F.timestamp_millis(F.min("trade_time")).alias("first_fill_at"),
            F.count("*").alias("fill_count"),
            F.sum("value").alias("notional"),
            F.max("value").alias("largest_fill"),
        )
        .filter(
            (F.col("notional") > threshold - 0.01)
            & (F.round("notional", 2) > threshold)
        )
    )
