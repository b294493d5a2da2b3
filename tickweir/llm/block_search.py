"""Set similarity search within blocks of any size. A link is a pair of similar sets.

Each block is partitioned into tiles. For each tile pair, a task indexes one tile and runs the
T-occurrence search from ``divide_skip`` for every set in the other. It emits each set's link count
and local connected component, never the pairs themselves.

Counting all links requires comparing every tile pair. Finding connected components is cheaper: a
first pass over small adjacent tiles connects most of a large near-duplicate cluster, and sets that
are already connected need not be compared. Only the remaining sets are then searched against their
whole block, after ``prefix_filter`` has split it as far as possible.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions.columns import is_true
from tickweir.llm.components import connected_components
from tickweir.llm.divide_skip import InvertedIndex
from tickweir.llm.prefix_filter import split_blocks
from tickweir.llm.staging import materialize
from tickweir.llm.texts import iter_shingle_hashes, sorted_unique
from tickweir.operators.joins import look_up

# Per-document overhead, in shingles, so that the tile size also bounds the documents per tile.
_DOCUMENT_WEIGHT = 250

# First-pass tiles are smaller than full tiles by this factor.
_FIRST_PASS_SCALE = 16

# Posting lists up to this length are cheap, even if they contain most of a task's sets.
_SHORT_LIST_LENGTH = 16


@dataclass(frozen=True)
class BlockSearch:
    """Finds similar sets in ``members`` (block, set_no, copies, n_shingles, text).

    The input is scanned several times. Results have one row per task and linked set: ``set_no``,
    the number of ``links`` to documents found by the task, and a connected set in ``joined_to``.
    """

    width: int
    threshold: Fraction
    tile_shingles: int

    def all_links(self, members: DataFrame) -> DataFrame:
        """Find all links, counting each once per endpoint."""
        sub_blocks = split_blocks(members, self.width, self.threshold)
        tiled = _assign_tiles(sub_blocks, F.lit(False), self.tile_shingles)
        return self._search(tiled, _tiles_to_compare())

    def connecting_links(self, members: DataFrame) -> DataFrame:
        """Find a subset of links that yields the same connected components as ``all_links``."""
        tiled = _assign_tiles(
            members, F.lit(False), self.tile_shingles / _FIRST_PASS_SCALE
        )
        tile = F.col("tile")
        last_tile = F.col("open_tiles") - 1
        adjacent_tiles = F.sequence(
            F.greatest(tile - 1, F.lit(0)), F.least(tile + 1, last_tile)
        )
        first_pass_links = self._search(tiled, adjacent_tiles)
        multi_tile_blocks = tiled.filter(last_tile > 1)
        if multi_tile_blocks.isEmpty():
            return first_pass_links
        groups = connected_components(
            first_pass_links.select("set_no", "joined_to")
        ).toDF("set_no", "group")
        with_units = _assign_units(multi_tile_blocks, groups)
        sub_blocks = split_blocks(
            with_units, self.width, self.threshold, "unit"
        ).select(*members.columns)
        flagged = look_up(
            sub_blocks, _find_largest_group_members(sub_blocks, groups), ["set_no"]
        )
        retiled = _assign_tiles(
            flagged, is_true(F.col("is_joined")), self.tile_shingles
        )
        return first_pass_links.union(self._search(retiled, _tiles_to_compare()))

    def _search(self, tiled: DataFrame, candidate_tiles: Column) -> DataFrame:
        tile = F.col("tile")
        other_tile = F.col("other")
        width = self.width
        threshold = self.threshold
        tile_pairs = (
            tiled.withColumn("other", F.explode(candidate_tiles))
            .withColumns(
                {
                    "asking": F.least(tile, other_tile),
                    "indexed": F.greatest(tile, other_tile),
                }
            )
            .select("block", "asking", "indexed", "tile", "set_no", "copies", "text")
            .groupBy("block", "asking", "indexed")
        )
        schema = "set_no long, links long, joined_to long"
        links = tile_pairs.applyInArrow(
            lambda tile_pair: _search_tile_pair(tile_pair, width, threshold), schema
        )
        return materialize(links, "links")


def _assign_tiles(
    members: DataFrame, is_joined: Column, tile_shingles: float
) -> DataFrame:
    """Add a ``tile`` column, numbering each block's ``open_tiles`` before its ``joined_tiles``."""

    def count_tiles(condition: Column) -> Column:
        weight = F.sum(F.when(condition, F.col("n_shingles") + _DOCUMENT_WEIGHT))
        return F.least(F.ceil(weight / tile_shingles), F.count_if(condition))

    open_tiles = F.col("open_tiles")
    joined_tiles = F.col("joined_tiles")
    tile_counts = members.groupBy("block").agg(
        count_tiles(~is_joined).alias("open_tiles"),
        count_tiles(is_joined).alias("joined_tiles"),
    )
    non_default_counts = materialize(
        tile_counts.filter((open_tiles != 1) | (joined_tiles != 0)), "tile-counts"
    )
    set_hash = F.xxhash64("set_no")
    tile = F.when(is_joined, open_tiles + F.pmod(set_hash, joined_tiles))
    return (
        look_up(members, non_default_counts, ["block"])
        .fillna({"open_tiles": 1, "joined_tiles": 0})
        .withColumn("tile", tile.otherwise(F.pmod(set_hash, open_tiles)))
    )


def _tiles_to_compare() -> Column:
    """Return the candidate tiles: all tiles for an open tile, only open tiles for a joined tile."""
    open_tiles = F.col("open_tiles")
    count = open_tiles + F.when(
        F.col("tile") < open_tiles, F.col("joined_tiles")
    ).otherwise(0)
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))


def _assign_units(tiled: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a ``unit`` column: the minimum set_no per group and range of first-pass tiles.

    Each range is the size of a full tile, so a unit fits in one task regardless of group size.
    """
    unit_window = Window.partitionBy(
        "group", F.floor(F.col("tile") / _FIRST_PASS_SCALE)
    )
    unit = F.min("set_no").over(unit_window).alias("unit")
    units = materialize(
        tiled.join(groups, "set_no").select("set_no", unit), "set-units"
    )
    return look_up(tiled, units, ["set_no"]).withColumn(
        "unit", F.coalesce("unit", "set_no")
    )


def _find_largest_group_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``set_no`` and an ``is_joined`` flag for the members of each block's largest group."""
    group_sizes = members.join(groups, "set_no").groupBy("block", "group").count()
    largest = group_sizes.groupBy("block").agg(
        F.max_by("group", "count").alias("group")
    )
    flags = materialize(
        largest.select("group", F.lit(True).alias("is_joined")), "largest-groups"
    )
    return materialize(
        look_up(groups, flags, ["group"]).filter("is_joined").drop("group"), "joined"
    )


def _search_tile_pair(tile_pair: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Find all links between two tiles, or within one, and aggregate to one row per linked set."""
    sets = [
        sorted_unique(iter_shingle_hashes(text.as_py(), width))
        for text in tile_pair["text"]
    ]
    tile, set_ids, copies = (
        tile_pair[name].to_numpy() for name in ("tile", "set_no", "copies")
    )
    query_rows = np.flatnonzero(tile == tile_pair["asking"].to_numpy())
    indexed_rows = np.flatnonzero(tile == tile_pair["indexed"].to_numpy())
    link_counts = np.zeros(len(sets), np.int64)
    labels = np.arange(len(sets))
    for query, matches in _find_similar_sets(sets, query_rows, indexed_rows, threshold):
        link_counts[query] += copies[matches].sum()
        link_counts[matches] += copies[query]
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[labels[matches]] = True
        labels[merge_mask[labels]] = labels[query]
    result = pa.table(
        {"set_no": set_ids, "links": link_counts, "joined_to": set_ids[labels]}
    )
    return result.filter(link_counts > 0)


def _find_similar_sets(
    sets: Sequence[np.ndarray],
    query_rows: np.ndarray,
    indexed_rows: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query row with its matching indexed rows. Each pair is reported once."""
    if not len(indexed_rows):
        return
    records = _flip_majority_shingles(sets)
    set_sizes, record_sizes = (
        np.array([len(tokens) for tokens in arrays]) for arrays in (sets, records)
    )
    index = InvertedIndex([records[row] for row in indexed_rows])
    numerator, denominator = threshold.as_integer_ratio()
    is_unvisited = np.ones(len(sets), bool)
    for query in query_rows:
        is_unvisited[query] = False
        min_set_overlap = -(
            -numerator * (set_sizes[query] + set_sizes) // (numerator + denominator)
        )
        # Two records have the same symmetric difference as their original sets.
        min_overlap = (
            min_set_overlap
            - (set_sizes[query] - record_sizes[query] + set_sizes - record_sizes) // 2
        )
        is_candidate = (
            is_unvisited
            & (min_overlap <= np.minimum(record_sizes[query], record_sizes))
        )[indexed_rows]
        min_overlap = min_overlap[indexed_rows].clip(min=0)
        is_match = is_candidate & (min_overlap == 0)
        is_match[index.search(records[query], min_overlap * is_candidate)] = True
        yield query, indexed_rows[is_match]


def _flip_majority_shingles(sets: Sequence[np.ndarray]) -> Sequence[np.ndarray]:
    """Convert sets to index records, inverting membership of shingles that occur in most sets.

    With thousands of near-duplicates, almost every posting list would contain almost every set.
    Indexing the sets that lack such a shingle instead keeps the lists short and preserves pairwise
    Hamming distances.
    """
    if len(sets) <= _SHORT_LIST_LENGTH:
        return sets
    shingles, frequencies = np.unique(np.concatenate(sets), return_counts=True)
    majority_shingles = shingles[frequencies > max(len(sets) // 2, _SHORT_LIST_LENGTH)]
    return [
        np.setxor1d(shingle_set, majority_shingles, assume_unique=True)
        for shingle_set in sets
    ]
