"""Market warning signals that the dashboard panels are meant to surface.

Every window function here runs over one row per minute, so its input scales with the length of the
history rather than the number of trades.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions import clock, market
from tickweir.functions.columns import is_true
from tickweir.operators import panels
from tickweir.operators.joins import look_up
from tickweir.operators.slicing import Slices
from tickweir.workspace import materialize


def trailing_volume_ratio(trades: DataFrame) -> DataFrame:
    """Compute, per minute, the ratio of trailing five-minute volume to its trailing-hour mean."""
    time_window = Window.partitionBy("symbol").orderBy(F.unix_seconds("bucket_start"))

    def trailing_volume(seconds: int):
        return F.zeroifnull(
            F.sum("volume").over(time_window.rangeBetween(1 - seconds, 0))
        )

    return (
        panels.volume(trades, clock.MINUTE)
        .select(
            "symbol",
            "bucket_start",
            trailing_volume(clock.FIVE_MINUTES).alias("volume_5m"),
            (trailing_volume(clock.HOUR) / (clock.HOUR // clock.FIVE_MINUTES)).alias(
                "hourly_mean"
            ),
        )
        .withColumn("ratio", F.try_divide("volume_5m", "hourly_mean"))
    )


def volume_followthrough(trades: DataFrame) -> DataFrame:
    """Summarize the absolute change in median price over the next five minutes by relative volume.

    ``volume_multiple`` is a bucket's volume divided by its trailing-hour mean, rounded down. Price
    moves are in basis points.
    """
    time_window = Window.partitionBy("symbol").orderBy(F.unix_seconds("bucket_start"))
    hourly_volume = F.sum("volume").over(time_window.rangeBetween(1 - clock.HOUR, 0))
    ratio = clock.HOUR // clock.FIVE_MINUTES * F.col("volume") / hourly_volume
    gap_seconds = clock.seconds_between(
        "bucket_start", F.lead("bucket_start").over(time_window)
    )
    return (
        _volumes_and_median_prices(
            trades.filter((F.col("price") > 0) & (F.col("quantity") > 0))
        )
        .select(
            "symbol",
            F.floor(F.round(ratio, 6)).cast("int").alias("volume_multiple"),
            (
                10_000 * F.abs(F.lead("level").over(time_window) / F.col("level") - 1)
            ).alias("move"),
            (gap_seconds == clock.FIVE_MINUTES).alias("is_followed"),
        )
        .filter("is_followed")
        .groupBy("symbol", "volume_multiple")
        .agg(
            F.count("*").alias("bucket_count"),
            F.avg("move").alias("mean_move"),
            F.median("move").alias("median_move"),
        )
    )


def find_sell_streaks(trades: DataFrame, min_minutes: int = 2) -> DataFrame:
    """Find runs of consecutive minutes of net selling, flagging those where it rose each minute."""
    sold, bought = (
        F.zeroifnull(market.side_volume(s)) for s in (market.SELLING, market.BUYING)
    )
    net_sell_minutes = (
        panels.group_by_bucket(trades, clock.MINUTE)
        .agg(F.round(sold - bought, 6).alias("net"))
        .filter(F.col("net") > 0)
    )
    time_window = Window.partitionBy("symbol").orderBy("bucket_start")
    gap_seconds = clock.seconds_between(
        F.lag("bucket_start").over(time_window), "bucket_start"
    )
    return (
        net_sell_minutes.withColumns(
            {
                "opens": ~is_true(gap_seconds == clock.MINUTE),
                "rises": F.col("net") > F.lag("net").over(time_window),
            }
        )
        .withColumn("streak", F.count_if("opens").over(time_window))
        .groupBy("symbol", "streak")
        .agg(
            F.min("bucket_start").alias("first_minute"),
            F.max("bucket_start").alias("last_minute"),
            F.count("*").alias("minute_count"),
            F.sum("net").alias("net_sold"),
            F.bool_and(F.col("opens") | F.col("rises")).alias("accelerating"),
        )
        .filter(F.col("minute_count") >= min_minutes)
        .drop("streak")
    )


def find_trade_count_drops(
    trades: DataFrame, baseline_minutes: int = 30, min_ratio: float = 0.25
) -> DataFrame:
    """Find minutes whose trade count is below ``min_ratio`` times the preceding minutes' mean.

    Each active minute's count is exploded over the following ``baseline_minutes``. This generates
    only the relevant empty minutes, so an outlier timestamp cannot force decades of gap filling.
    """
    counts = panels.trade_counts(trades)
    last_minute = counts.agg(F.max("bucket_start")).scalar()
    offset = F.col("ahead")
    count = F.col("trade_count")
    return (
        counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_minutes)))
        )
        .groupBy(
            clock.plus_seconds("bucket_start", offset * clock.MINUTE).alias(
                "bucket_start"
            )
        )
        .agg(
            F.sum(F.when(offset == 0, count).otherwise(0)).alias("trade_count"),
            (F.sum(F.when(offset > 0, count).otherwise(0)) / baseline_minutes).alias(
                "baseline"
            ),
        )
        .filter(
            (count < F.col("baseline") * min_ratio)
            & (F.col("bucket_start") <= last_minute)
        )
    )


def _volumes_and_median_prices(trades: DataFrame) -> DataFrame:
    """Compute the volume and median price per symbol and five-minute bucket.

    Avoids Spark's ``median``, which would hold all of a bucket's prices in one task.
    """
    keys = ["symbol", "bucket_start"]
    bucket = clock.bucket_start("traded_at", clock.FIVE_MINUTES).alias("bucket_start")
    aggregates = F.count("*").alias("rows"), F.sum("quantity").alias("part")
    prices = materialize(
        trades.groupBy("symbol", bucket, "price").agg(*aggregates), "prices"
    )
    totals = prices.groupBy(*keys).agg(
        F.sum("rows").alias("total"), F.sum("part").alias("volume")
    )
    ranked = Slices.of_staged(prices, keys, ["price"]).with_sum_before(
        prices, "rows", "below"
    )
    is_median = F.col("total").between(
        2 * F.col("below"), 2 * (F.col("below") + F.col("rows"))
    )
    median_rows = look_up(ranked, materialize(totals, "buckets"), keys).filter(
        is_median
    )
    return median_rows.groupBy(*keys).agg(
        F.max("volume").alias("volume"), F.avg("price").alias("level")
    )
