"""Skew-resistant window computations over series of any length.

A window partitioned by symbol sends every trade of the busiest symbol to one task. Time buckets do
not help, since any number of trades can share a timestamp during a burst. ``Slices`` instead
range-partitions on the full sort key into slices of roughly equal row count. Each slice is one task
and receives the little state it needs from earlier slices (their last rows, or a running total).

Slice boundaries are literals in the query plan. Slice assignment therefore depends only on the row,
and a retried task sees exactly the same input.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickweir.functions.columns import ColumnOrName, computed_once, is_true
from tickweir.workspace import materialize

SLICE_ROWS_SETTING = "spark.tickweir.sliceRows"
DEFAULT_SLICE_ROWS = 2_000_000
MAX_SLICES = 1 << 17

SLICE_COLUMN = "_slice"
OVERLAP_COLUMN = "_borrowed"
_POSITION_COLUMN = "_place"

# Small tables are still spread across all cores, down to _MIN_SLICE_ROWS per slice. Intermediate
# results use a larger minimum, since slicing them costs two extra passes.
_MIN_SLICE_ROWS = 8192
_MIN_DERIVED_SLICE_ROWS = 200_000

_MIN_KEYS_PER_SLICE = 512
_KEYS_PER_SORT_TASK = 1_000_000
_BOUNDARY_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class _SliceBoundary(NamedTuple):
    """A slice's last key and the first key of its overlap with the next slice, both as JSON."""

    last: str
    lent_from: str


class Slices:
    """Range partitioning of all series, sorted by ``group_by`` and then ``order_by`` (nulls first).

    ``group_by`` identifies a series and may be empty. Rows with equal keys go to the same slice,
    so ``order_by`` should end in a tie-breaker, or such rows should be aggregated first. The
    methods accept any DataFrame with the same set of keys as ``df``, so boundaries can be sampled
    from a cheaper form of the data. The constructor scans the key columns once if an approximate
    ``row_count`` is given, and twice otherwise. ``max_rows`` overrides the session's slice size,
    which is useful for wide rows.
    """

    def __init__(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        lookback: int = 1,
        row_count: int | None = None,
        min_rows: int = _MIN_SLICE_ROWS,
        max_rows: int | None = None,
    ):
        self.by = list(group_by)
        self.order = list(order_by)
        keys = df.select(*group_by, *order_by)
        self._key = F.struct(*group_by, *order_by)
        self._key_type = keys.schema
        row_count = keys.count() if row_count is None else row_count
        max_rows = max_rows or get_slice_row_limit(df.sparkSession)
        self._cuts = _sample_boundaries(keys, row_count, lookback, min_rows, max_rows)

    @classmethod
    def of_staged(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "Slices":
        """Create slices for an intermediate result, which often fits in a single slice."""
        return cls(df, group_by, order_by, min_rows=_MIN_DERIVED_SLICE_ROWS)

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def one_by_one(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield each slice in order. Rows are materialized by slice, so each is read only once."""
        if len(self) == 1:
            yield df
            return
        staged = materialize(
            self._label(df).repartitionById(len(self), SLICE_COLUMN), "slices"
        )
        for slice_id in range(len(self)):
            yield staged.filter(F.col(SLICE_COLUMN) == slice_id).drop(SLICE_COLUMN)

    def with_lookback(self, df: DataFrame) -> DataFrame:
        """Repartition by slice, copying at least ``lookback`` preceding rows into each partition.

        The copied rows are flagged in ``OVERLAP_COLUMN``.
        """
        slice_id = F.col(SLICE_COLUMN)
        in_overlap = self._key >= F.get(
            self._literal([b.lent_from for b in self._cuts]), slice_id
        )
        slice_ids = F.when(in_overlap, F.array(slice_id, slice_id + 1)).otherwise(
            F.array(slice_id)
        )
        return (
            self._label(df)
            .select(
                *df.columns, F.posexplode(slice_ids).alias(OVERLAP_COLUMN, SLICE_COLUMN)
            )
            .withColumn(OVERLAP_COLUMN, F.col(OVERLAP_COLUMN) > 0)
            .repartitionById(len(self), SLICE_COLUMN)
        )

    def with_previous(
        self, df: DataFrame, columns: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        """Add ``columns`` lagged by one row within each series (null for the first row)."""
        lagged = {
            name: F.lag(value).over(self._window()) for name, value in columns.items()
        }
        return (
            self.with_lookback(df)
            .withColumns(lagged)
            .filter(~F.col(OVERLAP_COLUMN))
            .drop(SLICE_COLUMN, OVERLAP_COLUMN)
        )

    def with_sum_before(
        self, df: DataFrame, value: ColumnOrName, name: str
    ) -> DataFrame:
        """Add ``name`` as the sum of ``value`` over preceding rows in the series (0 if none)."""
        return self._accumulate(
            df,
            value,
            name,
            F.sum,
            lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
        )

    def with_max_before(
        self, df: DataFrame, value: ColumnOrName, name: str
    ) -> DataFrame:
        """Add ``name`` as the max of ``value`` over preceding rows in the series (null if none)."""
        return self._accumulate(df, value, name, F.max, F.greatest)

    def _accumulate(self, df, value, name, aggregate, combine) -> DataFrame:
        """Combine a running aggregate within each slice with the aggregate of preceding slices."""
        labeled = computed_once(self._label(df), SLICE_COLUMN, F.col(SLICE_COLUMN))
        preceding_rows = self._window().rowsBetween(Window.unboundedPreceding, -1)
        partials = labeled.repartitionById(len(self), SLICE_COLUMN).withColumn(
            name, aggregate(value).over(preceding_rows)
        )
        if len(self) == 1:
            return partials.withColumn(name, combine(F.col(name), F.lit(None))).drop(
                SLICE_COLUMN
            )

        series_window = Window.partitionBy(*self.by).orderBy(SLICE_COLUMN)
        preceding_slices = series_window.rowsBetween(Window.unboundedPreceding, -1)
        join_key = F.struct(SLICE_COLUMN, *self.by)
        carryover = (
            labeled.groupBy(SLICE_COLUMN, *self.by)
            .agg(aggregate(value).alias("_total"))
            .select(
                join_key.alias("_piece"),
                aggregate("_total").over(preceding_slices).alias("_carried"),
                F.row_number().over(series_window).alias("_piece_no"),
            )
            .filter(F.col("_piece_no") > 1)
        )
        # At most one series spans each boundary, so at most about MAX_SLICES rows are broadcast.
        join_cond = [
            F.col(key).eqNullSafe(F.col("_piece")[key])
            for key in (SLICE_COLUMN, *self.by)
        ]
        return (
            partials.join(F.broadcast(carryover), join_cond, "left")
            .withColumn(name, combine(F.col(name), F.col("_carried")))
            .drop(SLICE_COLUMN, *carryover.columns)
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(SLICE_COLUMN, *self.by).orderBy(*self.order)

    def _label(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, the number of boundaries below the row's key, by binary search."""
        df = df.withColumns({SLICE_COLUMN: F.lit(0), "_key": self._key})
        upper_bounds = [b.last for b in self._cuts]
        for bit in reversed(range(len(upper_bounds).bit_length())):
            midpoints = self._literal(upper_bounds[(1 << bit) - 1 :: 2 << bit])
            is_above = is_true(F.col("_key") > F.get(midpoints, SLICE_COLUMN))
            df = df.withColumn(
                SLICE_COLUMN, F.col(SLICE_COLUMN) * 2 + is_above.cast("int")
            )
        return df.drop("_key")

    def _literal(self, keys: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(keys)}]"),
            ArrayType(self._key_type),
            _BOUNDARY_JSON_OPTIONS,
        )


def last_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows of each series.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle.
    Above it, each series is first salted across all partitions and limited there.
    """

    def limit_per_group(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        rank_window = Window.partitionBy(*keys).orderBy(
            *[F.desc(name) for name in order_by]
        )
        ranked = df.withColumn("_age", F.row_number().over(rank_window))
        return ranked.filter(F.col("_age") <= count).drop("_age")

    get_conf = df.sparkSession.conf.get
    if count > int(get_conf("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*order_by), int(get_conf("spark.sql.shuffle.partitions"))
        )
        df = limit_per_group(df, *group_by, salt)
    return limit_per_group(df, *group_by)


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add ``name`` as the 1-based row number within each series.

    Ties are broken by position in the Parquet file, so even heavily duplicated rows are spread
    across slices. Input without file metadata is materialized to Parquet first.
    """
    try:
        indexed = _with_file_position(df)
    except AnalysisException:
        return stage_with_row_number(df, group_by, order_by, name)
    return _number_sliced_rows(
        indexed, Slices(indexed, group_by, [*order_by, _POSITION_COLUMN]), name
    )


def stage_with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Like ``with_row_number``, but materialize first. Use for small, costly-to-compute inputs."""
    indexed = _with_file_position(materialize(df, "numbering"))
    return _number_sliced_rows(
        indexed,
        Slices.of_staged(indexed, group_by, [*order_by, _POSITION_COLUMN]),
        name,
    )


def get_slice_row_limit(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per slice, and thus per task."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _number_sliced_rows(indexed: DataFrame, slices: Slices, name: str) -> DataFrame:
    running_counts = slices.with_sum_before(indexed, F.lit(1), name)
    return running_counts.withColumn(name, F.col(name) + 1).drop(_POSITION_COLUMN)


def _with_file_position(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    # Size and mtime distinguish files well enough and cost far less per row than the file name.
    file_hash = F.hash(metadata["file_size"], metadata["file_modification_time"])
    return df.withColumn(_POSITION_COLUMN, file_hash + metadata["row_index"])


def _sample_boundaries(
    keys: DataFrame, row_count: int, lookback: int, min_rows: int, max_rows: int
) -> list[_SliceBoundary]:
    """Return ordered slice boundaries, taken at even intervals from a sorted random key sample.

    Sampling affects only the partitioning, never the results. Sampled keys belong to real rows, so
    an overlap starting at a slice's ``lookback``-th last sampled key has at least that many rows.
    """
    spark = keys.sparkSession
    slices_for_cores = min(spark.sparkContext.defaultParallelism, row_count // min_rows)
    slices_for_size = math.ceil(row_count / max_rows)
    if slices_for_size > MAX_SLICES:
        raise ValueError(
            f"{row_count} rows need more than {MAX_SLICES} slices of {max_rows} rows; "
            f"set {SLICE_ROWS_SETTING} to at least {math.ceil(row_count / MAX_SLICES)}"
        )
    num_slices = min(
        max(slices_for_cores, slices_for_size), row_count // (2 * lookback)
    )
    if num_slices <= 1:
        return []

    stride = min(max(_MIN_KEYS_PER_SLICE, 32 * lookback), row_count // num_slices)
    # The lower 33 bits of these IDs hold the row index within each partition.
    reverse_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    candidates = (
        keys.sample(0.98 * num_slices * stride / row_count, seed=1)
        .repartitionByRange(
            math.ceil(num_slices * stride / _KEYS_PER_SORT_TASK), *keys.columns
        )
        .distinct()
        .sortWithinPartitions(*[F.desc(name) for name in keys.columns])
        .select(F.spark_partition_id(), reverse_index, F.struct(*keys.columns))
        .toDF("part", "from_end", "key")
        .filter((F.col("from_end") % stride).isin(0, lookback - 1))
        .withColumn("key", F.to_json("key", _BOUNDARY_JSON_OPTIONS))
    )
    keys_by_pos = {
        (partition, -index): key for partition, index, key in candidates.collect()
    }
    boundaries = [
        _SliceBoundary(
            keys_by_pos[partition, pos], keys_by_pos[partition, pos + 1 - lookback]
        )
        for partition, pos in sorted(keys_by_pos)
        if pos % stride == 0 and (partition, pos + 1 - lookback) in keys_by_pos
    ]
    return boundaries[:-1]
