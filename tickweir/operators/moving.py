"""Moving price statistics per symbol.

Spark re-aggregates the entire sliding window frame for every row, which makes a 101-row standard
deviation cost ten times as much as the preceding shuffle and sort. Instead, Spark only slices and
sorts the trades, and one vectorized pass over each slice computes the window statistics.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tickweir.operators.slicing import OVERLAP_COLUMN, SLICE_COLUMN, Slices

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATISTICS = ("adapted_mean", "adapted_std", "z_score", "mean_abs_z")

# Flags enough trailing rows of each symbol to cover the window lookback, with a few false positives.
NEAR_END = "near_end"

# Squaring a price whose binary exponent exceeds this magnitude risks overflowing or underflowing a double.
_MAX_BINARY_EXPONENT = 400


def moving_statistics(
    trades: DataFrame,
    order_by: Sequence[str],
    price_frame: int,
    z_frame: int,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``STATISTICS`` and ``NEAR_END`` to rows with a non-null ``symbol`` and a ``price`` column.

    ``order_by`` must be unique within a symbol. A window frame covers the current and preceding rows.
    Rows with a null price or z-score count toward the frame size but are excluded from its aggregates.
    """
    slices = Slices(trades, ["symbol"], order_by, price_frame + z_frame - 2, row_count)
    padded = slices.with_lookback(trades)
    sorted_trades = padded.drop(SLICE_COLUMN).sortWithinPartitions("symbol", *order_by)
    statistic_fields = [StructField(name, DoubleType()) for name in STATISTICS]
    schema = StructType(
        [*trades.schema, *statistic_fields, StructField(NEAR_END, BooleanType())]
    )
    return sorted_trades.mapInArrow(
        partial(_compute_slice_statistics, price_frame, z_frame), schema
    )


def _compute_slice_statistics(
    price_frame: int, z_frame: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute statistics for a sorted slice, keeping one Arrow batch and its lookback rows in memory."""
    lookback_batches: list[pa.RecordBatch] = []
    for batch in batches:
        series = pa.Table.from_batches(
            [*lookback_batches, batch.select(["symbol", "price"])]
        )
        lookback_batches = series.slice(
            max(0, len(series) - price_frame - z_frame)
        ).to_batches()
        row_offsets = _rows_before(series["symbol"])
        mean, std, z_score = _describe_frames(
            series["price"].to_numpy(), row_offsets, price_frame
        )
        mean_abs_z = _frame_means(np.abs(z_score), row_offsets, z_frame)
        for name, values in zip(STATISTICS, (mean, std, z_score, mean_abs_z)):
            batch_values = values[len(series) - len(batch) :]
            batch = batch.append_column(
                name, pa.array(batch_values, mask=np.isnan(batch_values))
            )
        near_end = (
            _rows_after(row_offsets)[len(series) - len(batch) :] < price_frame + z_frame
        )
        batch = batch.append_column(NEAR_END, pa.array(near_end))
        yield batch.filter(pc.invert(batch[OVERLAP_COLUMN])).drop_columns(
            [OVERLAP_COLUMN]
        )


def _rows_before(symbols: pa.ChunkedArray) -> np.ndarray:
    """Return each row's zero-based offset within its run of rows with the same symbol."""
    index = np.arange(len(symbols))
    is_group_start = np.concatenate(
        [[True], pc.not_equal(symbols[1:], symbols[:-1]).to_numpy()]
    )
    return index - np.maximum.accumulate(np.where(is_group_start, index, 0))


def _rows_after(row_offsets: np.ndarray) -> np.ndarray:
    """Count the rows of the same symbol after each row, given the offsets from ``_rows_before``."""
    group_sizes = np.diff(np.flatnonzero(row_offsets == 0), append=len(row_offsets))
    return np.repeat(group_sizes, group_sizes) - 1 - row_offsets


class _Sums(NamedTuple):
    """Count and sum of the values in the window ending at each row."""

    count: np.ndarray
    total: np.ndarray

    def preceded_by(self, previous: "_Sums") -> "_Sums":
        return _Sums(self.count + previous.count, self.total + previous.total)


class _Moments(NamedTuple):
    """Moments of the window ending at each row, centered on the window's latest value.

    Centering on a value inside the window keeps tiny price moves exact and prevents an outlier
    from causing rounding errors after it has left the window.
    """

    count: np.ndarray
    newest: np.ndarray
    total: np.ndarray
    squares: np.ndarray

    def preceded_by(self, previous: "_Moments") -> "_Moments":
        newest = np.where(self.count > 0, self.newest, previous.newest)
        shift = previous.newest - newest
        shifted_total = previous.total + previous.count * shift
        return _Moments(
            self.count + previous.count,
            newest,
            self.total + shifted_total,
            self.squares + previous.squares + shift * (previous.total + shifted_total),
        )


def _frame_means(
    values: np.ndarray, row_offsets: np.ndarray, frame_size: int
) -> np.ndarray:
    """Return the moving mean at each row. NaN represents null."""
    not_null = ~np.isnan(values)
    sums = _expand_to_frame(
        _Sums(not_null.astype(float), np.where(not_null, values, 0.0)),
        row_offsets,
        frame_size,
    )
    with np.errstate(invalid="ignore"):
        return sums.total / sums.count


def _describe_frames(
    values: np.ndarray, row_offsets: np.ndarray, frame_size: int
) -> list[np.ndarray]:
    """Return the moving mean, sample standard deviation and z-score at each row. NaN represents null."""
    not_null = ~np.isnan(values)
    values = np.where(not_null, values, 0.0)
    if np.abs(np.frexp(values)[1]).max() > _MAX_BINARY_EXPONENT:
        values = values.astype(np.longdouble)
    zeros = np.zeros_like(values)
    moments = _expand_to_frame(
        _Moments(not_null.astype(values.dtype), values, zeros, zeros),
        row_offsets,
        frame_size,
    )
    with np.errstate(all="ignore"):
        mean_offset = moments.total / moments.count
        std = np.sqrt(
            (moments.squares - moments.total * mean_offset) / (moments.count - 1)
        )
        z_score = np.where(not_null & (std > 0), (0.0 - mean_offset) / std, np.nan)
        return [
            statistic.astype(np.float64)
            for statistic in (moments.newest + mean_offset, std, z_score)
        ]


def _expand_to_frame(
    row_aggregates: _Sums | _Moments, row_offsets: np.ndarray, frame_size: int
) -> _Sums | _Moments:
    """Expand single-row aggregates to ``frame_size`` rows by double-and-add: 1, 2, 3, 6, 12, ... 101."""

    def lag(aggregates, periods: int):
        shifted_arrays = [np.roll(array, periods) for array in aggregates]
        cross_symbol_indices = np.flatnonzero(row_offsets < periods)
        for array in shifted_arrays:
            array[cross_symbol_indices] = 0
        return aggregates._make(shifted_arrays)

    aggregates, length = row_aggregates, 1
    for bit in f"{frame_size:b}"[1:]:
        aggregates, length = aggregates.preceded_by(lag(aggregates, length)), length * 2
        if bit == "1":
            aggregates, length = (
                aggregates.preceded_by(lag(row_aggregates, length)),
                length + 1,
            )
    return aggregates
