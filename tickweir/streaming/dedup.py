"""Deduplicate redelivered trades in the message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweir.operators.messages import arrival_order_struct, has_trade_key
from tickweir.session import ROCKSDB_STATE_CONFIG, tuned
from tickweir.sinks.table import BatchId, Table
from tickweir.streaming import runner

_VALUE_COLUMNS = ("price", "quantity", "trade_time", "is_buyer_maker")


def deduplicated_messages_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of ``start_dedup``."""
    return Table(
        spark,
        path,
        "message_id bigint, symbol string, trade_id bigint, price string, quantity string, "
        "trade_time bigint, is_buyer_maker boolean",
        keys=["message_id"],
    )


def start_dedup(
    messages: DataFrame, output: str, checkpoint: str, *, continuous: bool = False
) -> StreamingQuery:
    """Append the first arrival of each trade, dropping duplicates however late they arrive.

    Messages without a trade key cannot be deduplicated and pass through. ``dropDuplicates`` would
    keep an arbitrary duplicate within a micro-batch, so this job aggregates instead: a trade is
    emitted in the batch where it first appears, and duplicates are combined before the shuffle.
    """
    table = deduplicated_messages_table(messages.sparkSession, output)
    table.create()
    first_arrivals = (
        messages.filter(has_trade_key())
        # In a stream this is the micro-batch timestamp, which is stable across retries.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("trade_id", "symbol")
        .agg(
            F.min(arrival_order_struct(*_VALUE_COLUMNS)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("symbol", "trade_id", "first.*")
    )
    deduplicated = first_arrivals.union(
        messages.filter(~has_trade_key()).select(*first_arrivals.columns)
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not table.append_once(batch_df, batch_id):
            # The batch was written before a failure, but must still run for Spark to commit state.
            batch_df.write.format("noop").mode("append").save()

    writer = runner.foreach_batch_writer(deduplicated, process_batch).outputMode(
        "update"
    )
    with tuned(messages.sparkSession, ROCKSDB_STATE_CONFIG):
        return runner.start_query(writer, "dedup", checkpoint, continuous)
