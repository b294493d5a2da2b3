"""Streaming panel queries that process all available input and then read back their output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickweir.operators import panels
from tickweir.sinks.snapshots import SnapshotStore
from tickweir.sources.tables import stream_table
from tickweir.streaming import dedup, live, runner
from tickweir.workspace import new_scratch_path

Panel = Callable[[DataFrame], DataFrame]
Job = Callable[[DataFrame, str, str], StreamingQuery]


def stream_trades_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed trades per minute."""
    return _run_panel(spark, data_dir, panels.trade_counts)


def stream_volatility_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price volatility per symbol and minute from the trade stream."""
    return _run_panel(spark, data_dir, panels.volatility)


def stream_pressure_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell volume per symbol and minute from the trade stream."""
    return _run_panel(spark, data_dir, panels.pressure)


def stream_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each five-minute volume in the stream to the average for its hour."""
    return _run_panel(spark, data_dir, panels.volume_anomaly)


def stream_volume_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volumes for the five-minute and hourly windows closed by the watermark."""
    return _run_job(spark, data_dir, live.start_closed_volumes, live.closed_volumes)


def stream_whales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each streamed trade whose notional value exceeds the whale threshold."""
    return _run_job(spark, data_dir, live.start_whales, panels.whales)


def stream_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each symbol from the trade stream."""
    return _run_job(spark, data_dir, live.start_last_price, panels.last_price)


def stream_dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's tile metrics for the last 30 minutes of the stream."""
    trades = stream_table(spark, data_dir, "trades")
    return SnapshotStore(
        spark, _run_to_completion(trades, live.start_tiles), live.tiles(trades).schema
    ).read()


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of all 14 panel series for the last 30 minutes of the stream."""
    output_dir = _run_to_completion(
        stream_table(spark, data_dir, "trades"), live.start_dashboard
    )
    return SnapshotStore(spark, output_dir, live.DASHBOARD_POINTS_SCHEMA).read()


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered trades in the message stream, and read the result back."""
    work_dir = new_scratch_path(spark, "dedup")
    messages = stream_table(spark, data_dir, "trade_messages")
    runner.monitor_queries(
        dedup.start_dedup(messages, f"{work_dir}/messages", f"{work_dir}/checkpoint")
    )
    return dedup.deduplicated_messages_table(spark, f"{work_dir}/messages").read()


def _run_panel(spark: SparkSession, data_dir: str, panel: Panel) -> DataFrame:
    return _run_job(spark, data_dir, partial(live.start_panel, panel), panel)


def _run_job(spark: SparkSession, data_dir: str, start: Job, shape: Panel) -> DataFrame:
    """Run a job over the trade stream, and read its output with the schema of ``shape(trades)``."""
    trades = stream_table(spark, data_dir, "trades")
    return live.read_result(
        spark, _run_to_completion(trades, start), shape(trades).schema
    )


def _run_to_completion(trades: DataFrame, start: Job) -> str:
    """Run a streaming job until all input is processed, and return its output directory."""
    work_dir = new_scratch_path(trades.sparkSession, "live")
    runner.monitor_queries(
        start(trades, f"{work_dir}/output", f"{work_dir}/checkpoint")
    )
    return f"{work_dir}/output"
