"""Streaming jobs that decode JSON payloads into typed trade messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweir.defaults import BACKLOG_READ_OPTIONS, SUBSCRIBED_TOPICS
from tickweir.operators import messages
from tickweir.schemas import RECORD_ID_COLUMNS, RECORD_ID
from tickweir.sinks.table import BatchId, Table
from tickweir.sources.archive import stream_archive
from tickweir.sources.topics import Subscription, Topics
from tickweir.streaming import runner
from tickweir.workspace import cached

_MESSAGE_SCHEMA = ", ".join(
    f"{field.column} {field.sql_type}" for field in messages.FIELDS
)
_DASHBOARD_TOPICS = Subscription(SUBSCRIBED_TOPICS)


def decoded_records_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of ``start_decoding``."""
    return Table(spark, path, f"{RECORD_ID}, readable boolean, {_MESSAGE_SCHEMA}")


def start_decoding(
    source: Topics,
    output: str,
    checkpoint: str,
    *,
    subscription: Subscription = _DASHBOARD_TOPICS,
    continuous: bool = False,
) -> StreamingQuery:
    """Append one typed row per subscribed record, flagging those that cannot be parsed."""
    decoded = messages.decode(
        source.stream(subscription, checkpoint), *RECORD_ID_COLUMNS
    )
    return runner.start_query(
        runner.file_append_writer(decoded, output), "decoding", checkpoint, continuous
    )


def replayed_messages_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of ``start_archive_replay``."""
    return Table(spark, path, f"topic string, {_MESSAGE_SCHEMA}")


def archive_quarantine(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table of ``start_archive_replay``."""
    return Table(spark, path, "topic string, payload string")


def start_archive_replay(
    spark: SparkSession,
    archive: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Decode unprocessed archive files, writing malformed lines to ``quarantine``."""
    output_table = replayed_messages_table(spark, output)
    quarantine_table = archive_quarantine(spark, quarantine)
    output_table.create()
    quarantine_table.create()

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            output_table.append_once(batch_df.filter("readable"), batch_id)
            quarantine_table.append_once(batch_df.filter("not readable"), batch_id)

    lines = stream_archive(spark, archive, **BACKLOG_READ_OPTIONS)
    decoded = messages.decode(lines, "topic", "payload").withColumn(
        "payload", F.when(~F.col("readable"), F.col("payload"))
    )
    return runner.start_query(
        runner.foreach_batch_writer(decoded, process_batch),
        "replay",
        checkpoint,
        continuous,
    )
