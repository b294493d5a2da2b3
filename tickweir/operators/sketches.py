"""Approximate aggregations using mergeable sketches, whose size does not grow with group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import LATENESS_SECONDS
from tickweir.functions import clock, market
from tickweir.operators.risk import is_scorable

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14


def notional_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate notional quantiles and exact trade and whale counts per symbol."""
    return (
        trades.filter((F.col("price") > 0) & (F.col("quantity") > 0))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(market.is_whale()).alias("whale_count"),
            *_approx_quantiles(
                market.notional(), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
            ),
        )
    )


def feed_latency(messages: DataFrame) -> DataFrame:
    """Compute latency percentiles and late message counts per arrival hour."""
    latency_ms = F.unix_millis("arrived_at") - F.col("trade_time")
    return (
        messages.filter(clock.is_storable_ms("trade_time"))
        .groupBy(clock.bucket_start("arrived_at", clock.HOUR).alias("bucket_start"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(latency_ms > LATENESS_SECONDS * 1000).alias("over_1s_count"),
            *_approx_quantiles(
                latency_ms, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
        )
    )


def distinct_orders(messages: DataFrame) -> DataFrame:
    """Estimate the number of distinct buy and sell orders per symbol and day."""
    return (
        messages.filter(is_scorable())
        .groupBy(
            "symbol", clock.utc_day(F.timestamp_millis("trade_time")).alias("row_date")
        )
        .agg(
            F.count("*").alias("message_count"),
            _approx_count_distinct("buyer_id").alias("buy_orders"),
            _approx_count_distinct("seller_id").alias("sell_orders"),
        )
        .withColumn("row_date", F.col("row_date").cast("string"))
    )


def _approx_quantiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def _approx_count_distinct(column: str) -> Column:
    sketch = F.hll_sketch_agg(column, DISTINCT_PRECISION)
    # Union the sketch with itself, because an unmerged sketch's estimate depends on input order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
