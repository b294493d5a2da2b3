"""State persisted between micro-batches as Parquet in a job's checkpoint directory.

Spark's keyed state would route all of a symbol's trades in a batch through one task, which does not
scale to a backlog of the highest-volume symbol. Tables can be read and written in parallel.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.files import Folder
from tickweir.functions import clock
from tickweir.operators.panels import Selection
from tickweir.schemas import TRADE_COLUMNS, TRADES
from tickweir.sinks.table import Table

_MICROS_PER_MINUTE = clock.MINUTE * clock.MICROS_PER_SECOND


class BatchState:
    """A small state table with the schema of ``template_df``, passed from batch to batch.

    Batches alternate between two directories, so a retried batch can still read the previous
    batch's state.
    """

    def __init__(self, template_df: DataFrame, checkpoint: str, batch_number: int):
        def get_state_table(batch: int) -> Table:
            return Table(
                template_df.sparkSession,
                f"{checkpoint}/carry/{batch % 2}",
                template_df.schema,
            )

        self.received = (
            get_state_table(batch_number - 1).read()
            if batch_number
            else template_df.limit(0)
        )
        self._next = get_state_table(batch_number)

    def hand_on(self, df: DataFrame) -> DataFrame:
        """Save ``df`` as the state for the next batch and return the saved rows."""
        self._next.overwrite(df)
        return self._next.read()


class RecentTrades:
    """A sliding window of the trades within ``range_seconds`` of the latest trade.

    Trades are stored in a ring buffer of one-minute partitions. A batch rewrites only the
    partitions it adds to and clears those that have expired.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, range_seconds: int):
        self._range = range_seconds * clock.MICROS_PER_SECOND
        self._slots = range_seconds // clock.MINUTE + 2
        self._notes = Folder(spark, f"{checkpoint}/range-start")
        partitions = {"slot": F.pmod(_minute(F.col("traded_at")), self._slots)}
        schema = f"{TRADES}, batch_number bigint, slot bigint"
        self._table = Table(spark, f"{checkpoint}/recent", schema, partitions)
        self._table.create()

    def add(self, trades: DataFrame, batch_number: int) -> datetime:
        """Add a micro-batch of trades and return the updated window start."""
        by_minute = trades.groupBy(_minute(F.col("traded_at")).alias("minute"))
        max_timestamps = by_minute.agg(F.unix_micros(F.max("traded_at")))
        latest_by_minute = dict(
            max_timestamps.orderBy(F.desc("minute")).take(self._slots)
        )
        previous_starts = [
            int(value)
            for value in [self._notes.read_note(str((batch_number - 1) % 2))]
            if value
        ]
        candidate_starts = [
            *previous_starts,
            *(latest - self._range for latest in latest_by_minute.values()),
        ]
        if not candidate_starts:
            return clock.EPOCH
        start_micros = max(candidate_starts)

        changed_minutes = {
            minute
            for minute, latest in latest_by_minute.items()
            if latest >= start_micros
        }
        for previous_start in previous_starts:
            expired = range(
                previous_start // _MICROS_PER_MINUTE, start_micros // _MICROS_PER_MINUTE
            )
            changed_minutes.update(expired[: self._slots])
        slots = sorted({minute % self._slots for minute in changed_minutes})
        # A failed attempt at this batch may already have written some of its trades.
        is_prior_batch = F.col("batch_number") < batch_number
        existing = self._table.read().filter(F.col("slot").isin(slots) & is_prior_batch)
        incoming = trades.select(
            *TRADE_COLUMNS, F.lit(batch_number).cast("bigint").alias("batch_number")
        )
        window_start = clock.EPOCH + timedelta(microseconds=start_micros)
        in_window = Selection(start=window_start).apply(
            existing.drop("slot").unionByName(incoming)
        )
        self._table.replace_partitions(self._table.gathered(in_window), "slot", slots)
        self._notes.write_note(str(batch_number % 2), str(start_micros))
        return window_start

    def since(self, start: datetime) -> DataFrame:
        """Return all trades in the window beginning at ``start``."""
        return Selection(start=start).apply(self._table.read())

    def first_minute(self, start: datetime) -> DataFrame:
        """Return the trades in the window's first minute, pruning all other partitions."""
        slot = F.pmod(_minute(clock.timestamp_literal(start)), self._slots)
        return self.since(start).filter(F.col("slot") == slot)


def _minute(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(timestamp) / clock.MINUTE)
