"""Per-symbol risk thresholds, calibrated as a quantile of historical scores."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions import clock
from tickweir.functions.numbers import round_half_up


def calibrate_risk_thresholds(
    scored_trades: DataFrame, test_day: date, percentile: int = 99
) -> DataFrame:
    """Compute each symbol's risk threshold and count its alerts from ``test_day`` onwards.

    The threshold is the exact ``percentile`` of the scores before ``test_day``. Scores are rounded
    to three decimals, and a z-score over 101 prices cannot exceed 10. A symbol's histogram
    therefore has fewer than 200,000 rows, regardless of the number of trades.
    """
    is_test = clock.utc_day("event_time") >= F.lit(test_day)
    histogram = (
        scored_trades.filter(F.col("risk_score").isNotNull())
        .groupBy("symbol", round_half_up("risk_score", 3).alias("score"))
        .agg(F.count_if(~is_test).alias("train"), F.count_if(is_test).alias("test"))
    )
    symbol_window = Window.partitionBy("symbol")
    running_window = symbol_window.orderBy("score").rowsBetween(
        Window.unboundedPreceding, 0
    )
    meets_percentile = (
        F.sum("train").over(running_window) * 100
        >= F.sum("train").over(symbol_window) * percentile
    )
    return (
        histogram.withColumn("candidate", F.when(meets_percentile, F.col("score")))
        .withColumn("limit", F.min("candidate").over(symbol_window))
        .groupBy("symbol")
        .agg(
            F.sum("train").alias("train_count"),
            F.min("limit").alias("learned_limit"),
            F.sum("test").alias("test_count"),
            F.sum(
                F.when(F.col("score") > F.col("limit"), F.col("test")).otherwise(0)
            ).alias("test_alerts"),
        )
        .filter(F.col("train_count") > 0)
    )
