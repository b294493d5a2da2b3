"""Stateful risk scoring across micro-batches.

Each batch is scored by the sliced batch operator, together with a small amount of state from the
previous batch: each symbol's latest scored trades, and pending trades still ahead of the watermark.
Each batch is sorted once. History for symbols with no trades due is carried forward unchanged.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import LATENESS_SECONDS
from tickweir.functions import clock
from tickweir.functions.columns import is_true
from tickweir.operators import risk
from tickweir.operators.joins import get_broadcast_row_limit, look_up
from tickweir.operators.moving import NEAR_END
from tickweir.operators.slicing import Slices, last_rows
from tickweir.streaming.carry import BatchState
from tickweir.workspace import cached, side_by_side


class Watermark(Enum):
    """Determines when a trade is due for scoring and when it is dropped as late.

    ``SHARED`` derives the watermark from the maximum event time across all symbols. It drops only
    trades that sort before an already scored trade of the same symbol.
    ``SHARED_STRICT`` advances a global watermark on every arrival and drops trades at or behind it.
    Trades dated after their arrival do not advance it, so one skewed clock cannot make others late.
    ``PER_SYMBOL`` tracks a separate watermark for each symbol, advanced on every arrival.

    With the last two policies, the result does not depend on batch boundaries.
    """

    SHARED = "shared"
    SHARED_STRICT = "shared-strict"
    PER_SYMBOL = "per-symbol"


@dataclass(frozen=True)
class ScoringSettings:
    """Risk rules, watermark policy and allowed lateness for a stream."""

    rules: risk.RiskRules = risk.DEFAULT_RULES
    watermark: Watermark = Watermark.SHARED
    lateness_seconds: int = LATENESS_SECONDS


DEFAULT_SCORING = ScoringSettings()


class ScoredBatch(NamedTuple):
    """The result of one batch: the scored trades and the trades dropped as late."""

    scored: DataFrame
    late: DataFrame
    late_count: int


@dataclass(frozen=True)
class Scorer:
    """Scores the consecutive batches of one query.

    ``tie_breakers`` uniquely identify a trade. They are the secondary sort keys after
    ``trade_time`` for scoring order, and after ``arrival_time`` for arrival order.
    """

    checkpoint: str
    arrival_time: str
    tie_breakers: Sequence[str]
    settings: ScoringSettings = DEFAULT_SCORING

    @contextmanager
    def step(self, batch_df: DataFrame, batch_number: int) -> Iterator[ScoredBatch]:
        """Score a batch of cached, scorable trades. Write the results inside the ``with`` block."""
        batch_df = self._with_times(batch_df)
        state = BatchState(self._as_pending(batch_df), self.checkpoint, batch_number)
        history_df = state.received.filter("scored")
        with ExitStack() as stack:
            if self.settings.watermark is Watermark.SHARED:
                flagged_df = self._judge_by_history(
                    batch_df, history_df if batch_number else None
                )
            else:
                flagged_df = stack.enter_context(
                    cached(self._judge_in_turn(batch_df, state.received))
                )
            symbol_stats = stack.enter_context(
                cached(_summarize_by_symbol(flagged_df, state.received))
            )
            agg_exprs = (
                F.count("*"),
                F.sum("trades"),
                F.sum("late"),
                F.unix_seconds(F.max("newest")),
            )
            symbol_count, row_count, late_count, max_event_time = symbol_stats.agg(
                *agg_exprs
            ).first()

            is_per_symbol = self.settings.watermark is Watermark.PER_SYMBOL
            max_event_time = (
                F.col("newest")
                if is_per_symbol
                else F.timestamp_seconds(F.lit(max_event_time))
            )
            combined_df = state.received.unionByName(
                self._as_pending(flagged_df.filter(~F.col("late")))
            )
            can_broadcast = symbol_count <= get_broadcast_row_limit(
                batch_df.sparkSession
            )
            # A symbol's history is needed as soon as its oldest pending trade is due.
            due_time = F.when(F.col("scored"), F.col("oldest_waiting")).otherwise(
                F.col("event_time")
            )
            combined_df = look_up(
                combined_df, symbol_stats, ["symbol"], can_broadcast
            ).select(
                *combined_df.columns,
                self._is_behind(due_time, max_event_time).alias("due")
            )

            due_df = combined_df.filter("due").drop("due", "event_time")
            scored_df = risk.score(
                due_df, self.tie_breakers, self.settings.rules, row_count or 0
            )
            stack.enter_context(cached(scored_df))
            submit = stack.enter_context(side_by_side(batch_df.sparkSession))
            submit(
                state.hand_on,
                self._left_over(scored_df, combined_df.filter("not due").drop("due")),
            )
            late_df = flagged_df.filter("late") if late_count else flagged_df.limit(0)
            yield ScoredBatch(
                scored_df.filter(~F.col("scored")), late_df, late_count or 0
            )

    @property
    def _order(self) -> list[str]:
        return ["trade_time", *self.tie_breakers]

    def _with_times(self, batch_df: DataFrame) -> DataFrame:
        """Add ``event_time``, and copy it to ``clock_time`` where it may advance the watermark."""
        event_time = clock.event_time("trade_time")
        is_strict = self.settings.watermark is Watermark.SHARED_STRICT
        clock_time = (
            F.when(event_time <= F.col(self.arrival_time), event_time)
            if is_strict
            else event_time
        )
        return batch_df.withColumns(
            {"event_time": event_time, "clock_time": clock_time}
        )

    def _as_pending(self, trades: DataFrame) -> DataFrame:
        scored_flag = F.lit(False).alias("scored")
        return trades.select(
            "symbol", *self._order, "price", "event_time", "clock_time", scored_flag
        )

    def _left_over(self, scored_df: DataFrame, not_due_df: DataFrame) -> DataFrame:
        """Build the next batch's state, taking the new history from the tails of the sorted slices."""
        slice_tails = self._as_pending(scored_df.filter(NEAR_END)).withColumn(
            "scored", F.lit(True)
        )
        history_df = last_rows(
            slice_tails, ["symbol"], self._order, self.settings.rules.lookback
        )
        return history_df.unionByName(not_due_df.hint("rebalance"))

    def _is_behind(self, event_time: Column, max_event_time: Column) -> Column:
        """Check whether ``event_time`` is at or behind the watermark set by ``max_event_time``."""
        return is_true(
            event_time
            <= clock.plus_seconds(max_event_time, -self.settings.lateness_seconds)
        )

    def _judge_by_history(
        self, batch_df: DataFrame, history_df: DataFrame | None
    ) -> DataFrame:
        """Add a ``late`` flag for trades that sort before their symbol's last scored trade."""
        if history_df is None:
            return batch_df.withColumn("late", F.lit(False))
        sort_key = F.struct(*self._order)
        high_water_marks = history_df.groupBy("symbol").agg(
            F.max(sort_key).alias("mark")
        )
        is_late = is_true(sort_key < F.col("mark")).alias("late")
        return look_up(batch_df, high_water_marks, ["symbol"]).select(
            *batch_df.columns, is_late
        )

    def _judge_in_turn(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Add a ``late`` flag for trades at or behind the watermark set by earlier arrivals."""
        partition_keys = (
            ["symbol"] if self.settings.watermark is Watermark.PER_SYMBOL else []
        )
        arrival_slices = Slices(
            batch_df, partition_keys, [self.arrival_time, *self.tie_breakers]
        )
        running_max_df = arrival_slices.with_max_before(
            batch_df, "clock_time", "newest_before"
        )
        if partition_keys:
            high_water_marks = state_df.groupBy(*partition_keys).agg(
                F.max("clock_time").alias("mark")
            )
            enriched_df = look_up(running_max_df, high_water_marks, partition_keys)
        else:
            enriched_df = running_max_df.withColumn(
                "mark", F.lit(clock.newest(state_df, "clock_time"))
            )
        is_late = self._is_behind(
            F.col("event_time"), F.greatest("mark", "newest_before")
        )
        return enriched_df.select(*batch_df.columns, is_late.alias("late"))


def _summarize_by_symbol(flagged_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return each symbol's trade count, late count, max ``clock_time`` and earliest pending time."""
    is_pending = ~F.coalesce("late", "scored")
    return (
        flagged_df.unionByName(state_df, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trades"),
            F.count_if("late").alias("late"),
            F.max("clock_time").alias("newest"),
            F.min(F.when(is_pending, F.col("event_time"))).alias("oldest_waiting"),
        )
    )
