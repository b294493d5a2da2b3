"""The landing job: append trades from the topics to the day-partitioned time-series table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweir.operators import landing
from tickweir.schemas import RECORD_ID
from tickweir.sinks.stores import record_quarantine, trade_store
from tickweir.sinks.table import BatchId, Table
from tickweir.sources.topics import ALL_TOPICS, Subscription, Topics
from tickweir.streaming import runner
from tickweir.workspace import cached


def landed_table(spark: SparkSession, path: str) -> Table:
    """Return the landing job's output table. Each trade includes its source record ID."""
    return trade_store(spark, path, RECORD_ID)


def start_landing(
    source: Topics,
    destination: str,
    quarantine: str,
    checkpoint: str,
    *,
    subscription: Subscription = ALL_TOPICS,
    continuous: bool = False,
    after_write: runner.BatchHandler | None = None,
) -> StreamingQuery:
    """Write valid records exactly once and send the rest to ``quarantine`` with a rejection reason.

    ``after_write`` is called with each batch of coerced records once it is durably stored.
    """
    trade_table = landed_table(source.spark, destination)
    quarantine_table = record_quarantine(source.spark, quarantine)
    trade_table.create()
    quarantine_table.create()

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            trade_table.append_once(batch_df.filter(landing.is_accepted()), batch_id)
            quarantine_table.append_once(landing.rejects(batch_df), batch_id)
            if after_write:
                after_write(batch_df, batch_id)

    coerced_df = (
        landing.coerce(source.stream(subscription, checkpoint))
        .withColumn("payload", F.when(~landing.is_accepted(), F.col("payload")))
        .observe(
            "landing",
            F.count("*").alias("consumed"),
            F.count_if(landing.is_accepted()).alias("landed"),
        )
    )
    return runner.start_query(
        runner.foreach_batch_writer(coerced_df, process_batch),
        "landing",
        checkpoint,
        continuous,
    )


def start_line_export(
    source: Topics,
    output: str,
    checkpoint: str,
    *,
    subscription: Subscription = ALL_TOPICS,
    continuous: bool = False,
) -> StreamingQuery:
    """Append valid records to ``output`` in line protocol format for a time-series database."""
    trades = landing.coerce(source.stream(subscription, checkpoint)).filter(
        landing.is_accepted()
    )
    writer = runner.file_append_writer(
        landing.to_line_protocol(trades).select("line"), output, "text"
    )
    return runner.start_query(writer, "line_export", checkpoint, continuous)
