"""Prefix filtering to split large blocks that are connected only by a common passage.

Sort the shingles of a block in one global order, rarest first. Two similar sets must then share a
shingle in their prefixes, because the required overlap has to fit from their first common shingle
onwards (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning"). It is
therefore enough to group the sets that share a prefix shingle. A common passage sorts too late to
connect any sets.

Shingles that occur in exactly the same sets are collapsed into one weighted bundle. Shingles that
occur in most of the block form a single tail bundle, which sorts last.

In a large cluster of near duplicates, scattered edits put each shingle in different sets, so the
shingles do not collapse. Sets already known to be connected are therefore merged into one unit with
the union of their shingles. A unit overlaps another at least as much as any of its sets does, and
requires only the overlap of its smallest set, so no edge between units is lost.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.llm.components import connected_components
from tickweir.llm.staging import materialize
from tickweir.llm.texts import map_texts, iter_shingle_hashes, sorted_unique
from tickweir.operators.joins import look_up

_SIGN_BIT = -(2**63)


def split_blocks(
    members: DataFrame, width: int, threshold: Fraction, unit_col: str = "set_no"
) -> DataFrame:
    """Split the blocks of ``members`` (block, set_no, n_shingles, text) into smaller blocks.

    Similar sets are never separated. Sets with the same value in ``unit_col`` stay together, and
    edges among them are ignored. Units with too many unique shingles to reach the required overlap
    are dropped. Unit ids must be non-negative, and a unit must not span blocks.
    """
    size, min_size = (
        F.max(name).over(Window.partitionBy("unit")) for name in ("size", "smallest")
    )
    rarity_window = Window.partitionBy("unit").orderBy("cost", "shingle")
    offset = F.sum("weight").over(
        rarity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numerator, denominator = threshold.as_integer_ratio()
    # Bundles are graph nodes with negative ids, which connect units without a pairwise join.
    edges = (
        _held_bundles(_aggregate_units(members, width, unit_col))
        .withColumn(
            "is_early",
            (size - F.zeroifnull(offset)) * denominator >= min_size * numerator,
        )
        .filter(F.col("is_early") & (F.col("cost") > 0))
        .select(
            "unit", F.xxhash64("block", "shingle").bitwiseOR(_SIGN_BIT).alias("bundle")
        )
    )
    blocks = (
        connected_components(edges).toDF(unit_col, "block").filter(F.col(unit_col) >= 0)
    )
    reassigned = look_up(
        members.drop("block"), materialize(blocks, "finer-blocks"), [unit_col]
    )
    return reassigned.filter(F.col("block").isNotNull())


def _aggregate_units(members: DataFrame, width: int, unit_col: str) -> DataFrame:
    """Return each ``unit`` with its distinct ``shingles`` and the size of its ``smallest`` set."""
    shingles = map_texts(
        partial(_signed_shingle_sets, width), pa.list_(pa.int64()), "text"
    )
    units = (
        members.withColumn("shingles", shingles)
        .groupBy("block", F.col(unit_col).alias("unit"))
        .agg(
            F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("shingles"),
            F.min("n_shingles").alias("smallest"),
        )
    )
    return materialize(
        units.withColumn("size", F.size("shingles").cast("long")), "units"
    )


def _held_bundles(units: DataFrame) -> DataFrame:
    """Return the bundles of each unit, keyed by ``shingle``, with their ``weight`` and ``cost``.

    The weight is the bundle's shingle count, and the cost is the number of other units containing
    it divided by the weight. Every unit also gets a row for the tail bundle, which has a null key
    and an infinite cost, and carries the unit's ``size`` and ``smallest``.
    """
    sizes = materialize(
        units.groupBy("block").agg(F.count("*").alias("units")), "block-sizes"
    )
    postings = look_up(units, sizes, ["block"]).select(
        "block", "units", "unit", F.explode("shingles").alias("shingle")
    )
    frequency = F.col("holders")
    bundles = materialize(
        postings.groupBy("block", "units", "shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("unit").alias("unit"),
            F.bit_xor(F.xxhash64("unit")).alias("holders_hash"),
        )
        .filter(frequency * 2 <= F.col("units"))
        .groupBy("block", "holders", "unit", "holders_hash")
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
        .withColumn("cost", (frequency - 1) / F.col("weight"))
        .drop("holders", "holders_hash"),
        "bundles",
    )
    exclusive = bundles.filter(F.col("cost") == 0)
    shared = look_up(
        postings.drop("units"),
        bundles.filter(F.col("cost") > 0).drop("unit"),
        ["block", "shingle"],
    )
    tail = units.select(
        "block", "unit", "size", "smallest", F.lit(math.inf).alias("cost")
    )
    rare = exclusive.unionByName(shared.filter(F.col("cost").isNotNull()))
    return rare.unionByName(tail, allowMissingColumns=True)


def _signed_shingle_sets(width: int, texts: Iterator[str]) -> Iterator[np.ndarray]:
    return (
        sorted_unique(iter_shingle_hashes(text, width)).view(np.int64) for text in texts
    )
