"""Hourly price baselines, computed by iterative sigma clipping."""

import sys
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickweir.functions import clock
from tickweir.functions.columns import is_true
from tickweir.operators import moments
from tickweir.operators.joins import get_broadcast_row_limit, look_up
from tickweir.operators.slicing import get_slice_row_limit
from tickweir.workspace import materialize

# Pickle this module by value so executors can run its UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HOUR_KEYS = ["symbol", "bucket_start"]
_SHRINK_FACTOR = 4
_BASELINE_TYPE = pa.struct(
    [
        ("rounds", pa.int32()),
        ("kept_count", pa.int64()),
        ("removed_count", pa.int64()),
        ("mean_price", pa.float64()),
        ("std_price", pa.float64()),
    ]
)


def clipped_baseline(trades: DataFrame, sigmas: float = 5.0) -> DataFrame:
    """Return the sigma-clipped price mean and standard deviation per symbol and hour.

    Trades are scanned once to build hourly price histograms. A histogram that fits in one task
    runs all its iterations in that task. Larger ones are clipped with distributed aggregations.
    """
    hour = clock.bucket_start("traded_at", clock.HOUR).alias("bucket_start")
    priced_trades = trades.where(F.col("price").isNotNull())
    histogram = materialize(
        priced_trades.groupBy("symbol", hour, "price").count(), "histogram"
    )
    row_limit = get_slice_row_limit(trades.sparkSession)
    hour_sizes = histogram.groupBy(*_HOUR_KEYS).agg(
        (F.count("*") > row_limit).alias("is_large")
    )
    large_hours = materialize(hour_sizes.where("is_large"), "large-hours")
    if large_hours.isEmpty():
        return _clip_locally(histogram, sigmas)
    flagged = look_up(histogram, large_hours, _HOUR_KEYS)
    is_large = is_true(F.col("is_large"))
    large_histogram = materialize(flagged.where(is_large).drop("is_large"), "histogram")
    local_baselines = _clip_locally(flagged.where(~is_large), sigmas)
    return local_baselines.unionByName(_clip_distributed(large_histogram, sigmas))


def _clip_locally(histogram: DataFrame, sigmas: float) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_BASELINE_TYPE))
    def clip(batch: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(batch.value_lengths().to_numpy())
        prices, counts = (
            np.split(c.to_numpy(), end_offsets)[:-1] for c in batch.flatten().flatten()
        )
        return pa.array(
            map(partial(_clip_hour, sigmas), prices, counts), _BASELINE_TYPE
        )

    hourly_bins = histogram.groupBy(*_HOUR_KEYS).agg(
        F.collect_list(F.struct("price", "count")).alias("bars")
    )
    clipped = hourly_bins.select(
        *_HOUR_KEYS, clip(F.sort_array("bars")).alias("baseline")
    )
    return clipped.select(*_HOUR_KEYS, "baseline.*")


def _clip_hour(sigmas: float, prices: np.ndarray, counts: np.ndarray) -> tuple:
    """Clip distinct ``prices`` weighted by ``counts`` and return the ``_BASELINE_TYPE`` fields."""
    total_count = int(counts.sum())
    for iteration in count():
        kept_count = int(counts.sum())
        if len(prices) == 1:
            return (
                iteration,
                kept_count,
                total_count - kept_count,
                prices[0],
                0.0 if kept_count > 1 else None,
            )
        mean = (prices * counts).sum() / kept_count
        std = np.sqrt((np.square(prices - mean) * counts).sum() / (kept_count - 1))
        is_outlier = np.round(np.abs(prices - mean) / (std or np.inf), 6) > sigmas
        if not is_outlier.any() or is_outlier.all():
            return iteration, kept_count, total_count - kept_count, mean, std
        prices = prices[~is_outlier]
        counts = counts[~is_outlier]


def _clip_distributed(histogram: DataFrame, sigmas: float) -> DataFrame:
    """Clip with one distributed aggregation per iteration, skipping hours that have converged.

    Once most of the histogram has converged, it is rematerialized without those rows so later
    iterations scan less data.
    """
    spark = histogram.sparkSession

    def is_outlier(price_col: str) -> Column:
        abs_z_score = F.try_divide(
            F.abs(F.col(price_col) - F.col("mean_price")), F.col("std_price")
        )
        return is_true((abs_z_score > sigmas) & (F.round(abs_z_score, 6) > sigmas))

    iteration_stats = []
    inliers = histogram
    materialized_count = histogram.count()
    for iteration in count():
        stats = materialize(_weighted_price_stats(inliers), "clipping")
        iteration_stats.append(stats.withColumn("rounds", F.lit(iteration)))
        unconverged = stats.where(is_outlier("min_price") | is_outlier("max_price"))
        hour_count, unconverged_bin_count = unconverged.agg(
            F.count("*"), F.sum("different_prices")
        ).first()
        if not hour_count:
            break
        can_broadcast = hour_count <= get_broadcast_row_limit(spark)
        in_range = F.col("price").between(F.col("min_price"), F.col("max_price"))
        inliers = look_up(histogram, unconverged, _HOUR_KEYS, can_broadcast).where(
            in_range & ~is_outlier("price")
        )
        if materialized_count > max(
            _SHRINK_FACTOR * unconverged_bin_count, get_slice_row_limit(spark)
        ):
            histogram = inliers = materialize(
                inliers.select(*histogram.columns), "histogram"
            )
            materialized_count = unconverged_bin_count

    return (
        reduce(DataFrame.union, iteration_stats)
        .groupBy(*_HOUR_KEYS)
        .agg(
            F.max("rounds").alias("rounds"),
            F.min("price_count").alias("kept_count"),
            (F.max("price_count") - F.min("price_count")).alias("removed_count"),
            F.max_by("mean_price", "rounds").alias("mean_price"),
            F.max_by("std_price", "rounds").alias("std_price"),
        )
    )


def _weighted_price_stats(histogram: DataFrame) -> DataFrame:
    """Compute frequency-weighted price statistics per symbol and hour.

    Spark has no weighted variance, so prices with equal counts are aggregated without weights and
    the partial aggregates are merged.
    """
    partials = histogram.groupBy(*_HOUR_KEYS, "count").agg(
        *moments.price_aggregates(F.col("count")), F.count("*").alias("prices")
    )
    return moments.merge_partials(
        partials, _HOUR_KEYS, F.sum("prices").alias("different_prices")
    )
