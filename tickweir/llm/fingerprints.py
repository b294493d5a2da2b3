"""Document fingerprints: the ``size`` smallest hashes of a text's word shingles.

A bottom-k sketch is a uniform sample of the shingles, consistent across texts (Broder, "On the
resemblance and containment of documents"). It is a sorted array of longs, so merging and comparing
use built-in Spark functions. Estimates are exact until a sketch is full, and beyond that have a
standard error of about ``size ** -0.5`` or less.

Null, empty and blank texts produce an empty sketch. Comparisons with a null sketch return null.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions.columns import ColumnOrName, as_column, bind
from tickweir.llm.texts import map_texts, iter_shingle_hashes, sorted_unique

_HASH_RANGE = 2.0**63

# Up to this rank, Spark applies the window group limit in each task before the shuffle.
_MAX_SIZE = 1000


@dataclass(frozen=True)
class BottomK:
    """Builds and compares sketches of ``size`` hashes over shingles of ``width`` words."""

    size: int = 128
    width: int = 5

    def __post_init__(self):
        if not 2 <= self.size <= _MAX_SIZE or self.width < 1:
            raise ValueError(
                f"size must be from 2 to {_MAX_SIZE}, and width at least 1"
            )

    def sketch(self, text: ColumnOrName) -> Column:
        """Compute the sketch of a text. Long texts are sketched in chunks and then merged."""
        return map_texts(
            partial(_compute_sketches, self.size, self.width),
            pa.list_(pa.int64()),
            text,
        )

    def merge(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.size)

    def merge_groups(
        self, df: DataFrame, group_cols: Sequence[str], sketch_col: str
    ) -> DataFrame:
        """Merge the sketches in ``sketch_col`` into one row per group, including null keys.

        Each task emits at most ``size`` hashes per group, regardless of group size.
        """
        hashes = df.select(
            F.struct(*group_cols).alias("group"),
            F.explode_outer(sketch_col).alias("hash"),
        )
        hash_window = Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
        return (
            hashes.distinct()
            .withColumn("rank", F.row_number().over(hash_window))
            .filter(F.col("rank") <= self.size)
            .groupBy("group")
            .agg(F.sort_array(F.collect_list("hash")).alias("merged"))
            .select("group.*", F.col("merged").alias(sketch_col))
        )

    def resemblance(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""

        def estimate_jaccard(
            left_count: Column, right_count: Column, overlap: Column
        ) -> Column:
            union_count = left_count + right_count - overlap
            return F.when(union_count == 0, 1.0).otherwise(overlap / union_count)

        return self._compare(left, right, estimate_jaccard)

    def containment(self, query: ColumnOrName, reference: ColumnOrName) -> Column:
        """Estimate the fraction of ``query`` shingles in ``reference``; 1 if ``query`` is empty.

        Returns null if ``reference`` is so much larger that no ``query`` hash is in its range.
        """

        def estimate_containment(
            query_count: Column, reference_count: Column, overlap: Column
        ) -> Column:
            is_empty = (F.array_size(query) == 0) & reference_count.isNotNull()
            return F.when(is_empty, 1.0).otherwise(F.try_divide(overlap, query_count))

        return self._compare(query, reference, estimate_containment)

    def distinct_shingles(self, sketch: ColumnOrName) -> Column:
        """Estimate the number of distinct shingles from the density of the smallest hashes."""
        estimate = (self.size - 1) * _HASH_RANGE / (F.get(sketch, self.size - 1) + 1.0)
        return F.coalesce(estimate, F.array_size(sketch).cast("double"))

    def _compare(self, left: ColumnOrName, right: ColumnOrName, estimator) -> Column:
        """Apply ``estimator`` to the sketch and intersection sizes in the hash range both cover."""
        last_idx = self.size - 1
        max_hash = F.least(
            F.get(left, last_idx), F.get(right, last_idx), F.lit(2**63 - 1)
        )

        def count_hashes(limit: Column) -> Column:
            sketches = (
                as_column(left),
                as_column(right),
                F.array_intersect(left, right),
            )
            return F.array(
                *[F.array_size(F.filter(s, lambda h: h <= limit)) for s in sketches]
            )

        return bind(
            bind(max_hash, count_hashes),
            lambda counts: estimator(counts[0], counts[1], counts[2]),
        )


def serialize_sketch(sketch: ColumnOrName) -> Column:
    """Serialize a sketch as its hash count, a colon, and 16 hexadecimal digits per hash."""
    digits = F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
    return F.concat(F.array_size(sketch).cast("string"), F.lit(":"), digits)


def _compute_sketches(
    size: int, width: int, texts: Iterator[str]
) -> Iterator[np.ndarray]:
    for text in texts:
        sketch = np.empty(0, np.uint64)
        for hashes in iter_shingle_hashes(text, width):
            # With the top bit zero, hashes sort the same as signed and unsigned integers.
            sketch = sorted_unique([sketch, hashes >> np.uint64(1)])[:size]
        yield sketch.astype(np.int64)
