"""Blocking for set similarity joins: any two similar sets are assigned to the same block.

Similar sets differ in at most D elements. If the hash range is split into D + 1 + S parts, at
least S + 1 parts are identical in both (Deng et al., "An Efficient Partition Based Method for Exact
Set Similarity Joins"). A part's signature covers several shingles from across a text, so unrelated
texts rarely share one. The S extra parts let each set drop its most frequent signatures, which
come from boilerplate, without missing any match.

D depends on the size of the smaller set, so sizes are rounded up to size classes. A set has
signatures for every class that could contain a match of equal or smaller size.
"""

import bisect
import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.llm.components import connected_components
from tickweir.llm.staging import materialize
from tickweir.llm.texts import GOLDEN_RATIO_64

# Maximum set size per class. A signature stores its size class in its lowest byte.
_SIZE_CLASS_LIMITS = [math.ceil(4 * (4 / 3) ** step) for step in range(75)]
_SIZE_CLASS_MASK = 0xFF

# A signature is hot if its sample count reaches the threshold. This only affects the join strategy.
_SAMPLE_SETS = 20_000
_HOT_SIGNATURE_THRESHOLD = 10
_MAX_HOT_SIGNATURES = 200_000


def compute_part_signatures(hashes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the signatures of a sorted set of 64-bit hashes, as longs."""
    min_class = bisect.bisect_left(
        _SIZE_CLASS_LIMITS, math.ceil(threshold * len(hashes))
    )
    max_class = bisect.bisect_left(_SIZE_CLASS_LIMITS, len(hashes))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    signatures = [np.empty(0, np.int64)]
    for size_class in range(min_class, max_class + 1):
        max_diff = _max_difference(size_class, threshold)
        if max_diff and len(hashes):
            parts = np.arange(
                max_diff + 1 + _num_extra_parts(max_diff), dtype=np.uint64
            )
            starts = np.searchsorted(hashes, parts * np.uint64(2**64 // len(parts)))
            part_hashes = (
                prefix_sums[np.append(starts[1:], len(hashes))]
                - prefix_sums[starts]
                + parts * GOLDEN_RATIO_64
            )
            signatures.append(
                part_hashes.view(np.int64) & ~_SIZE_CLASS_MASK | size_class
            )
    return np.concatenate(signatures)


def find_blocks(
    sets: DataFrame, target_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``set_no`` and ``block`` for the ``target_sets`` (set_no) that may match one another.

    ``sets`` (set_no, signatures) may contain duplicates of targets, which can appear in the result.
    """
    size_class = F.col("signature").bitwiseAND(_SIZE_CLASS_MASK).cast("int")
    extra_parts = [
        _num_extra_parts(_max_difference(i, threshold))
        for i in range(len(_SIZE_CLASS_LIMITS))
    ]
    frequency_window = Window.partitionBy("set_no", size_class).orderBy(
        F.desc("holders"), "signature"
    )
    # Edges to a hub connect all sets that share a signature without generating every pair.
    edges = (
        _find_shared_signatures(sets)
        # Avoid a semi join: Spark would push it down to the scan and shuffle all signatures.
        .join(target_sets.select("set_no"), "set_no")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") > F.get(F.lit(extra_parts), size_class))
        .select("set_no", "hub")
    )
    return connected_components(edges).toDF("set_no", "block")


def _find_shared_signatures(sets: DataFrame) -> DataFrame:
    """Return each set's shared signatures, with a set count (``holders``) and one set as ``hub``.

    To avoid skew, hot signatures take both values from a broadcast sample instead of a shuffle.
    """

    def explode_signatures(df: DataFrame) -> DataFrame:
        return df.select("set_no", F.explode("signatures").alias("signature"))

    sample_interval = sets.count() // _SAMPLE_SETS + 1
    hot_signatures = (
        explode_signatures(sets.filter(F.xxhash64("set_no") % sample_interval == 0))
        .groupBy("signature")
        .agg(
            (F.count("*") * sample_interval).alias("holders"),
            F.min("set_no").alias("hub"),
        )
        .filter(F.col("holders") >= _HOT_SIGNATURE_THRESHOLD * sample_interval)
        .orderBy(F.desc("holders"), "signature")
        .limit(_MAX_HOT_SIGNATURES)
    )
    hot_signatures = F.broadcast(materialize(hot_signatures, "hot-signatures"))
    signature_window = Window.partitionBy("signature")
    return (
        explode_signatures(sets)
        .join(hot_signatures, "signature", "anti")
        .withColumn("holders", F.count("*").over(signature_window))
        .withColumn("hub", F.min("set_no").over(signature_window))
        .filter(F.col("holders") > 1)
        .unionByName(explode_signatures(sets).join(hot_signatures, "signature"))
    )


def _max_difference(size_class: int, threshold: Fraction) -> int:
    numerator, denominator = threshold.as_integer_ratio()
    return _SIZE_CLASS_LIMITS[size_class] * (denominator - numerator) // numerator


def _num_extra_parts(max_diff: int) -> int:
    return max_diff // 5 + 1
