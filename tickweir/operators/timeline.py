"""A time-ordered union of trades and query markers, used instead of a range or as-of join.

A *marker* is a point-in-time query over a symbol's trades strictly before its timestamp ``at``. No
query distinguishes the trades between two adjacent markers, so they are pre-aggregated map-side.
The data left to shuffle and sort scales with the number of markers and minutes, not trades.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.functions import clock
from tickweir.functions.columns import ColumnOrName, with_rank
from tickweir.operators.joins import get_broadcast_row_limit, look_up
from tickweir.operators.slicing import Slices
from tickweir.workspace import materialize

# A one-second bucket has this many distinct timestamps, so no marker array needs to be longer.
MAX_MARKS_PER_BUCKET = clock.MICROS_PER_SECOND

# This many markers in an array take about as much space as one narrow row.
_MARKERS_PER_ROW = 8


class Timeline:
    """``markers`` (with ``symbol`` and ``at``) interleaved with per-segment trade ``aggregates``.

    ``tie_breakers`` order markers with the same timestamp. ``is_trades`` is false for marker rows.
    """

    def __init__(
        self,
        trades: DataFrame,
        aggregates: Sequence[Column],
        markers: DataFrame,
        tie_breakers: Sequence[str],
    ):
        segments = (
            _with_segment_start(trades, markers)
            .groupBy("at", "symbol")
            .agg(*aggregates)
        )
        combined = segments.withColumn("is_trades", F.lit(True)).unionByName(
            markers.withColumn("is_trades", F.lit(False)), allowMissingColumns=True
        )
        self._rows = materialize(combined, "timeline")
        self._slices = Slices.of_staged(
            self._rows, ["symbol"], ["at", "is_trades", *tie_breakers]
        )

    def with_sum_before(self, value: ColumnOrName, name: str) -> DataFrame:
        """Return all rows with the sum of ``value`` over preceding rows of the same symbol."""
        return self._slices.with_sum_before(self._rows, value, name)

    def with_max_before(self, value: ColumnOrName, name: str) -> DataFrame:
        """Return all rows with the max of ``value`` over preceding rows of the same symbol."""
        return self._slices.with_max_before(self._rows, value, name)


def just_after(timestamp: ColumnOrName) -> Column:
    """Add one microsecond, so a marker at the result includes the trades at ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + 1)


def _with_segment_start(trades: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``at``: the time bucket's latest marker at or before the trade, else the bucket start."""

    def group_markers(width: int):
        return markers.groupBy(
            "symbol", clock.bucket_start("at", width).alias("bucket")
        )

    stats = (
        group_markers(clock.MINUTE)
        .count()
        .agg(F.count("*"), F.sum("count"), F.max("count"))
    )
    minute_count, marker_count, max_bucket_size = stats.fillna(0).first()
    width = clock.MINUTE if max_bucket_size <= MAX_MARKS_PER_BUCKET else clock.SECOND
    marker_arrays = group_markers(width).agg(
        F.sort_array(F.collect_set("at")).alias("marks")
    )
    estimated_rows = (
        minute_count * clock.MINUTE // width + marker_count // _MARKERS_PER_ROW
    )
    can_broadcast = estimated_rows <= get_broadcast_row_limit(trades.sparkSession)
    return (
        trades.withColumn("bucket", clock.bucket_start("traded_at", width))
        .transform(look_up, marker_arrays, ["bucket", "symbol"], can_broadcast)
        .transform(
            with_rank,
            "passed",
            just_after("traded_at"),
            F.col("marks"),
            max_bucket_size,
        )
        .withColumn("at", F.coalesce(F.get("marks", F.col("passed") - 1), "bucket"))
    )
