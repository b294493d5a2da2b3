"""Pipeline health queries for late, duplicate and missing trades, and for feed outages."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tickweir.operators import delivery, signals, sketches
from tickweir.sources import catalog
from tickweir.sources.tables import read_table


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each stage's table.

    Registers the tables in a database whose name is derived from a hash of ``data_dir``.
    """
    database = f"tickweir_{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"
    catalog.register_tables(spark, data_dir, database)
    return catalog.summarize_tables(spark, database)


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that arrive behind their symbol's one-second watermark."""
    return delivery.find_late_messages(read_table(spark, data_dir, "trade_messages"))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery latency per hour to check whether a one-second watermark is enough."""
    return sketches.feed_latency(read_table(spark, data_dir, "trade_messages"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades delivered more than once, and report whether the duplicates conflict."""
    return delivery.find_duplicate_deliveries(
        read_table(spark, data_dir, "trade_messages")
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trade IDs missing from the landed trades table."""
    return delivery.find_trade_id_gaps(read_table(spark, data_dir, "trades"))


def messages_trades_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per symbol and hour found only in the stream, only in the table, or in both."""
    messages = read_table(spark, data_dir, "trade_messages")
    return delivery.reconcile(messages, read_table(spark, data_dir, "trades"))


def ingest_drop_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with a sudden drop in trade count."""
    return signals.find_trade_count_drops(read_table(spark, data_dir, "trades"))


def reconnect_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed connection with the duration of the outage before its first frame."""
    return delivery.find_connection_outages(read_table(spark, data_dir, "feed_frames"))
