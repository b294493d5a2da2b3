"""Color thresholds for the volatility panels, fitted by k-means on each symbol's log volatility."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.operators import panels

# Pickle this module by value so executors can run its UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD_COLUMNS = ("yellow_from", "orange_from", "red_from")

_NUM_BANDS = len(THRESHOLD_COLUMNS) + 1
_BIN_WIDTH = 0.002
_MAX_ITERATIONS = 10_000


def minute_volatility(trades: DataFrame) -> DataFrame:
    """Return the volatility of each symbol and minute with at least two distinct positive prices."""
    return panels.volatility(trades.where(F.col("price") > 0)).where(
        F.col("volatility") > 0
    )


def fit(trades: DataFrame, min_minutes: int = 20) -> DataFrame:
    """Fit three ascending thresholds per symbol, or nulls if its values cannot form four bands.

    Spark aggregates the minutes into a histogram with narrow bins, so each symbol is fitted on at
    most a few thousand rows regardless of its history length. The lowest values get separate bins,
    so four distinct values always produce four bins.
    """
    log_volatility = F.col("value")
    rank = F.dense_rank().over(Window.partitionBy("symbol").orderBy("rounded"))
    histogram = (
        minute_volatility(trades)
        .select("symbol", F.log("volatility").alias("value"))
        .withColumn("rounded", F.round(log_volatility, 6))
        .withColumn("low_rank", F.least(rank, F.lit(_NUM_BANDS)))
        .groupBy(
            "symbol", "low_rank", F.floor(F.col("rounded") / _BIN_WIDTH).alias("cell")
        )
        .agg(
            F.count("*").alias("minutes"),
            F.sum(log_volatility).alias("total"),
            F.min(log_volatility).alias("low"),
            F.max(log_volatility).alias("high"),
        )
    )
    schema = "symbol string, minute_count bigint, " + ", ".join(
        f"{name} double" for name in THRESHOLD_COLUMNS
    )
    thresholds = histogram.groupBy("symbol").applyInPandas(_fit_symbol, schema)
    return thresholds.where(F.col("minute_count") >= min_minutes)


def _fit_symbol(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("low")
    thresholds = (
        np.exp(_fit_kmeans_boundaries(cells))
        if len(cells) >= _NUM_BANDS
        else [None] * len(THRESHOLD_COLUMNS)
    )
    row = {"symbol": cells["symbol"].iloc[0], "minute_count": cells["minutes"].sum()}
    return pd.DataFrame([row | dict(zip(THRESHOLD_COLUMNS, thresholds))])


def _fit_kmeans_boundaries(cells: pd.DataFrame) -> np.ndarray:
    """Run Lloyd's algorithm on sorted histogram bins and return the band boundaries.

    Each band is the contiguous range of bins between two ``edges``.
    """
    cumulative_counts = np.concatenate([[0], cells["minutes"].cumsum()])
    cumulative_sums = np.concatenate([[0], cells["total"].cumsum()])
    bin_means = (cells["total"] / cells["minutes"]).to_numpy()
    bin_min = cells["low"].to_numpy()
    bin_max = cells["high"].to_numpy()

    def ensure_nonempty_bands(inner_edges: np.ndarray) -> np.ndarray:
        edges = {0, len(cells), *inner_edges}
        widest_gaps_first = iter(
            np.argsort(bin_max[:-1] - bin_min[1:], kind="stable") + 1
        )
        while len(edges) <= _NUM_BANDS:
            edges.add(next(widest_gaps_first))
        return np.array(sorted(edges))

    quartiles = np.searchsorted(
        cumulative_counts, cumulative_counts[-1] * np.arange(1, _NUM_BANDS) / _NUM_BANDS
    )
    edges = ensure_nonempty_bands(quartiles)
    for _ in range(_MAX_ITERATIONS):
        centroids = np.diff(cumulative_sums[edges]) / np.diff(cumulative_counts[edges])
        midpoints = (centroids[:-1] + centroids[1:]) / 2
        previous_edges, edges = edges, ensure_nonempty_bands(
            np.searchsorted(bin_means, midpoints)
        )
        if np.array_equal(edges, previous_edges):
            break
    else:
        raise RuntimeError(f"the steps of {cells['symbol'].iloc[0]!r} do not settle")

    # Leave a margin on both sides of each boundary so rounding cannot change a value's band.
    lower = bin_max[edges[1:-1] - 1]
    upper = bin_min[edges[1:-1]]
    margin = np.minimum((upper - lower) / 2, 1e-7)
    return np.clip(midpoints, lower + margin, upper - margin).round(11)
