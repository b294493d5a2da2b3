"""Partial price aggregates that can be merged into exact overall statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def price_aggregates(weight: int | Column = 1) -> list[Column]:
    """Return partial aggregate expressions that count each price ``weight`` times."""
    count = F.count("price") * weight
    return [
        count.alias("price_count"),
        F.avg("price").alias("mean_price"),
        (F.var_pop("price") * count).alias("scatter"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def merge_partials(
    partials: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge partials by ``keys`` into count, mean, min, max, ``std_price`` and ``extra_aggregates``.

    The total ``scatter`` (sum of squared deviations) is that within the partials plus that between
    their means. Unlike a raw sum of squares, this avoids catastrophic cancellation when prices are
    large and close together.
    """
    group_window = Window.partitionBy(*keys)
    count = F.col("price_count")
    mean = F.col("mean_price")
    overall_mean = F.try_divide(
        F.sum(count * mean).over(group_window), F.sum(count).over(group_window)
    )
    std = (
        F.when(F.sum(count) < 2, None)
        .when(F.min("min_price") == F.max("max_price"), 0.0)
        .otherwise(F.sqrt(F.sum("scatter") / (F.sum(count) - 1)))
    )
    return (
        partials.withColumn(
            "scatter", F.col("scatter") + count * F.pow(mean - overall_mean, 2)
        )
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("price_count"),
            F.try_divide(F.sum(count * mean), F.sum(count)).alias("mean_price"),
            std.alias("std_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            *extra_aggregates,
        )
    )
