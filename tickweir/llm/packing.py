"""Best-fit bin packing of token pieces into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. Best-fit
decreasing can therefore assign them in batches, so the plan size depends on the sequence capacity
rather than the corpus size. Each piece is then joined to its slot by its rank among pieces of the
same length.
"""

import bisect
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.llm.hash_order import HashOrder
from tickweir.llm.staging import materialize


class SlotAllocation(NamedTuple):
    """An assignment of ``count`` pieces of the same ``length`` to consecutive sequences.

    Piece ranks start at ``first_rank`` and sequence ids at ``first_sequence``. Each sequence holds
    ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing on ``histogram``, which maps each length to its piece count.

    Each length splits at most two sequence ranges, and filling a range uses over half its remaining
    capacity. The plan therefore has at most about ``2 * capacity * log2(capacity)`` entries.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    plan = []
    ranges = [_SequenceRange(capacity, 0, sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            free_space, start, n_sequences = ranges.pop(
                bisect.bisect_left(ranges, (length,))
            )
            # A sequence remains the best fit until no more pieces of this length fit in it.
            per_sequence = min(free_space // length, n_pieces - rank)
            n_used = min(n_sequences, (n_pieces - rank) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    n_used * per_sequence,
                    start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            bisect.insort(
                ranges,
                _SequenceRange(free_space - per_sequence * length, start, n_used),
            )
            if n_used < n_sequences:
                bisect.insort(
                    ranges,
                    _SequenceRange(free_space, start + n_used, n_sequences - n_used),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length, any other columns).

    Both are zero-based and contiguous, and overwrite existing columns of the same name. Every row
    gets its own slot, even with a null or duplicate id. Pieces of equal length are assigned in hash
    order. Empty input returns an empty DataFrame. Raises ValueError if a length is null or outside
    1 to ``capacity``.
    """
    sort_key = F.xxhash64("doc_id", "piece")
    order = HashOrder(
        materialize(pieces, "pieces"), F.col("length"), sort_key, F.lit(1)
    )
    histogram = dict(order.totals().select("group.value", "total").take(capacity + 1))
    plan = pa.Table.from_pylist(
        [allocation._asdict() for allocation in plan_slots(histogram, capacity)],
        pa.schema([(name, pa.int64()) for name in SlotAllocation._fields]),
    )

    slot_index = F.col("before") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    join_condition = (
        (F.col("row.length") == F.col("length"))
        & (slot_index >= 0)
        & (slot_index < F.col("count"))
    )
    packed_piece = (
        F.col("row")
        .withField(
            "sequence_id",
            F.col("first_sequence") + F.call_function("div", slot_index, per_sequence),
        )
        .withField(
            "offset",
            F.col("first_offset") + slot_index % per_sequence * F.col("length"),
        )
    )
    return (
        order.prefix_sums()
        .join(
            F.broadcast(pieces.sparkSession.createDataFrame(plan)),
            join_condition,
            "left",
        )
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
