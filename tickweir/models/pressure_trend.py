"""Linear regression of the next minute's price return on the current buy-sell imbalance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions import clock, market
from tickweir.operators.slicing import Slices, get_slice_row_limit
from tickweir.workspace import materialize

_MINUTE_KEYS = ["bucket_start", "symbol"]
_BASIS_POINTS = 10_000


def fit(trades: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit a per-symbol OLS regression of the next minute's return (in basis points) on imbalance."""
    symbol_window = Window.partitionBy("symbol").orderBy("bucket_start")
    gap_seconds = clock.seconds_between(
        "bucket_start", F.lead("bucket_start").over(symbol_window)
    )
    return_bps = _BASIS_POINTS * (
        F.lead("level").over(symbol_window) / F.col("level") - 1
    )
    pairs = (
        _aggregate_by_minute(trades)
        .withColumn("move", F.when(gap_seconds == clock.MINUTE, return_bps))
        .filter(F.col("move").isNotNull())
    )

    x_varies = F.min("imbalance") < F.max("imbalance")
    y_varies = F.min("move") < F.max("move")
    covariance = F.covar_pop("imbalance", "move")
    slope = F.when(x_varies, F.try_divide(covariance, F.var_pop("imbalance")))
    reverse_slope = F.try_divide(covariance, F.var_pop("move"))
    return (
        pairs.groupBy("symbol")
        .agg(
            F.count("*").alias("pair_count"),
            slope.alias("slope"),
            (F.avg("move") - slope * F.avg("imbalance")).alias("intercept"),
            F.when(y_varies, slope * reverse_slope).alias("r_squared"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def _aggregate_by_minute(trades: DataFrame) -> DataFrame:
    """Compute each minute's ``imbalance`` and ``level`` (the median price, robust to bad prints).

    The median is derived from a cumulative price histogram. Unlike Spark's ``median``, this never
    holds all of a minute's prices in memory.
    """
    valid_trades = trades.filter(
        (F.col("price") > 0) & (F.col("quantity") > 0)
    ).withColumn("bucket_start", clock.bucket_start("traded_at", clock.MINUTE))
    buy_volume, sell_volume = (
        F.zeroifnull(market.side_volume(s)) for s in (market.BUYING, market.SELLING)
    )
    imbalance = ((buy_volume - sell_volume) / (buy_volume + sell_volume)).alias(
        "imbalance"
    )
    totals = materialize(
        valid_trades.groupBy(*_MINUTE_KEYS).agg(
            F.count("*").alias("trades"), imbalance
        ),
        "minutes",
    )
    max_trade_count = totals.agg(F.zeroifnull(F.max("trades"))).first()[0]
    count_below = F.col("below")
    return (
        _cumulative_histogram(valid_trades, max_trade_count)
        .join(totals, _MINUTE_KEYS)
        .filter(
            (F.col("trades") / 2).between(count_below, count_below + F.col("at_price"))
        )
        .groupBy(*_MINUTE_KEYS, "imbalance")
        .agg(F.avg("price").alias("level"))
    )


def _cumulative_histogram(trades: DataFrame, max_trade_count: int) -> DataFrame:
    """Count the trades at (``at_price``) and below (``below``) each price, per symbol and minute.

    Minutes are split into slices only if the largest, with ``max_trade_count`` trades, exceeds the
    per-task row limit.
    """
    histogram = trades.groupBy(*_MINUTE_KEYS, "price").agg(
        F.count("*").alias("at_price")
    )
    if max_trade_count > get_slice_row_limit(trades.sparkSession):
        histogram = materialize(histogram, "histogram")
        slices = Slices.of_staged(histogram, _MINUTE_KEYS, ["price"])
        return slices.with_sum_before(histogram, "at_price", "below")
    preceding_window = (
        Window.partitionBy(*_MINUTE_KEYS)
        .orderBy("price")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return histogram.withColumn(
        "below", F.zeroifnull(F.sum("at_price").over(preceding_window))
    )
