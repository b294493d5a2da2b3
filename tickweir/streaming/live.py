"""Dashboard panels updated incrementally from a stream of trades."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickweir.defaults import DEFAULT_RANGE_SECONDS, LATENESS_SECONDS, WHALE_THRESHOLD
from tickweir.functions import clock, market
from tickweir.operators import dashboard, panels
from tickweir.session import ROCKSDB_STATE_CONFIG, tuned
from tickweir.sinks.snapshots import SnapshotStore
from tickweir.sinks.table import BatchId, Table
from tickweir.streaming import runner
from tickweir.streaming.carry import BatchState, RecentTrades

CLOSED_WIDTHS = {"5m": clock.FIVE_MINUTES, "1h": clock.HOUR}

DASHBOARD_POINTS_SCHEMA = (
    "series string, symbol string, point_time timestamp, point_value double"
)

_SHARD_COLUMN = "shard"
_NUM_SHARDS = 8

# Spark's watermark starts in 1970 and would drop older rows, so shift event time forward this far.
_FOUR_CENTURIES = 146_097 * clock.DAY


def read_result(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Read a job's current ``output``. Use ``SnapshotStore`` to read tiles and the dashboard."""
    return spark.read.schema(schema).parquet(output).select(*schema.names)


def start_panel(
    panel: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    output: str,
    checkpoint: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Upsert ``panel(rows)`` into a table, keyed by its columns up to and including ``bucket_start``.

    Accepts any time-bucketed function from ``operators.panels``. There is no watermark, so late
    rows are always included; the state store holds one entry per bucket, on disk. The table is
    partitioned by UTC hour, and each batch rewrites only the affected partitions.
    """
    panel_df = panel(rows)
    keys = panel_df.columns[: panel_df.columns.index("bucket_start") + 1]
    partition_exprs = {"hour": clock.utc_hour("bucket_start")}
    return _start_upserts(
        panel_df, keys, partition_exprs, output, checkpoint, continuous
    )


def start_last_price(
    trades: DataFrame, output: str, checkpoint: str, *, continuous: bool = False
) -> StreamingQuery:
    """Upsert each symbol's latest row into ``output``. An older trade never replaces a newer one."""
    partition_exprs = {_SHARD_COLUMN: F.pmod(F.xxhash64("symbol"), _NUM_SHARDS)}
    last_prices = panels.last_price(trades)
    return _start_upserts(
        last_prices, ["symbol"], partition_exprs, output, checkpoint, continuous
    )


def start_whales(
    trades: DataFrame,
    output: str,
    checkpoint: str,
    *,
    limit: float = WHALE_THRESHOLD,
    continuous: bool = False,
) -> StreamingQuery:
    """Append trades with a notional value above ``limit`` to ``output`` as they arrive."""
    writer = runner.file_append_writer(panels.whales(trades, limit), output)
    return runner.start_query(writer, "whales", checkpoint, continuous)


def closed_volumes(
    trades: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Aggregate volume per symbol and window. A window is final once the watermark passes its end."""
    shifted_df = trades.withColumn(
        "traded_at", clock.plus_seconds("traded_at", _FOUR_CENTURIES)
    )
    watermarked_df = shifted_df.withWatermark(
        "traded_at", f"{lateness_seconds} seconds"
    )
    volume_dfs = [
        watermarked_df.groupBy("symbol", F.window("traded_at", f"{seconds} seconds"))
        .agg(F.count("*").alias("trade_count"), F.sum("quantity").alias("volume"))
        .select(
            "symbol",
            F.lit(label).alias("bucket_width"),
            clock.plus_seconds("window.start", -_FOUR_CENTURIES).alias("bucket_start"),
            "trade_count",
            "volume",
        )
        for label, seconds in CLOSED_WIDTHS.items()
    ]
    return reduce(DataFrame.union, volume_dfs)


def start_closed_volumes(
    trades: DataFrame, output: str, checkpoint: str, *, continuous: bool = False
) -> StreamingQuery:
    """Append each five-minute and hourly volume once, when its window closes, then evict its state."""
    writer = runner.file_append_writer(closed_volumes(trades), output)
    return runner.start_query(writer, "closed_volumes", checkpoint, continuous)


def tiles(trades: DataFrame) -> DataFrame:
    """Compute tile metrics per symbol over all the given trades."""
    return _finalize_tiles(_to_partial_tiles(trades))


def start_tiles(
    trades: DataFrame,
    output: str,
    checkpoint: str,
    *,
    range_seconds: int = DEFAULT_RANGE_SECONDS,
    continuous: bool = False,
) -> StreamingQuery:
    """Publish per-symbol metrics for the range ending at the latest trade to a ``SnapshotStore``.

    The job keeps partial aggregates per symbol and minute as state. The range start is not aligned
    to a minute, so only the first minute is recomputed from individual trades.
    """
    snapshot_store = SnapshotStore(trades.sparkSession, output, tiles(trades).schema)
    recent_trades = RecentTrades(trades.sparkSession, checkpoint, range_seconds)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        range_start = recent_trades.add(batch_df, batch_id.number)
        state = BatchState(_to_partial_tiles(batch_df), checkpoint, batch_id.number)
        combined_df = state.received.union(_to_partial_tiles(batch_df))
        in_range_df = combined_df.filter(
            F.col("minute") > clock.timestamp_literal(range_start)
        )
        minute_tiles = state.hand_on(_merge_tiles(in_range_df, "minute", "symbol"))
        partial_tiles = minute_tiles.union(
            _to_partial_tiles(recent_trades.first_minute(range_start))
        )
        snapshot_store.publish(_finalize_tiles(partial_tiles), batch_id)

    return runner.start_query(
        runner.foreach_batch_writer(trades, process_batch),
        "tiles",
        checkpoint,
        continuous,
    )


def start_dashboard(
    trades: DataFrame,
    output: str,
    checkpoint: str,
    *,
    symbols: dashboard.PanelSymbols = dashboard.PanelSymbols(),
    range_seconds: int = DEFAULT_RANGE_SECONDS,
    continuous: bool = False,
) -> StreamingQuery:
    """Publish all panel points for the range ending at the latest trade to a ``SnapshotStore``.

    The job's state holds the trades in the range. Outside it, only the last prices are retained.
    """
    snapshot_store = SnapshotStore(trades.sparkSession, output, DASHBOARD_POINTS_SCHEMA)
    recent_trades = RecentTrades(trades.sparkSession, checkpoint, range_seconds)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        range_start = recent_trades.add(batch_df, batch_id.number)
        batch_last_prices = panels.last_price(
            panels.Selection(symbols.last_price).apply(batch_df)
        )
        state = BatchState(batch_last_prices, checkpoint, batch_id.number)
        last_prices = state.hand_on(
            panels.last_price(state.received.union(batch_last_prices))
        )
        view = dashboard.View(symbols, range_start)
        snapshot_store.publish(
            dashboard.points(recent_trades.since(range_start), last_prices, view),
            batch_id,
        )

    return runner.start_query(
        runner.foreach_batch_writer(trades, process_batch),
        "dashboard",
        checkpoint,
        continuous,
    )


def _to_partial_tiles(trades: DataFrame) -> DataFrame:
    return trades.select(
        clock.bucket_start("traded_at", clock.MINUTE).alias("minute"),
        "symbol",
        F.lit(1).cast("bigint").alias("trade_count"),
        F.when(market.is_whale(), 1).otherwise(0).cast("bigint").alias("whale_count"),
        F.col("quantity").alias("volume"),
        F.col("price").alias("min_price"),
        F.col("price").alias("max_price"),
        market.time_ordered_struct("price").alias("last_point"),
    )


def _merge_tiles(partial_tiles: DataFrame, *keys: str) -> DataFrame:
    return partial_tiles.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("trade_count", "whale_count", "volume")],
        F.min("min_price").alias("min_price"),
        *[F.max(name).alias(name) for name in ("max_price", "last_point")],
    )


def _finalize_tiles(partial_tiles: DataFrame) -> DataFrame:
    merged_df = _merge_tiles(partial_tiles, "symbol")
    return merged_df.withColumn("last_price", F.col("last_point.value")).drop(
        "last_point"
    )


def _start_upserts(
    updates: DataFrame,
    keys: Sequence[str],
    partition_exprs: dict[str, Column],
    output: str,
    checkpoint: str,
    continuous: bool,
) -> StreamingQuery:
    """Upsert each batch's changed rows. They hold totals, so replaying a batch is idempotent."""
    table = Table(
        updates.sparkSession,
        output,
        updates.withColumns(partition_exprs).schema,
        partition_exprs,
    )
    table.create()

    # Stage the changes: the upsert reads them several times, but the stateful stage should run once.
    staging_table = Table(updates.sparkSession, f"{checkpoint}/changes", updates.schema)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.is_empty():
            table.append(table.gathered(batch_df))
        else:
            staging_table.overwrite(batch_df)
            table.upsert(staging_table.read(), keys)

    writer = runner.foreach_batch_writer(updates, process_batch).outputMode("update")
    with tuned(updates.sparkSession, ROCKSDB_STATE_CONFIG):
        return runner.start_query(writer, "panel", checkpoint, continuous)
