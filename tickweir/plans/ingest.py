"""Queries for ingesting the raw feed and publishing to topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweir.operators import ingest, messages
from tickweir.sinks.stores import frame_quarantine, ingest_quarantine
from tickweir.sinks.table import BatchId
from tickweir.sources.tables import read_table, stream_table
from tickweir.sources.topics import TopicFolders
from tickweir.streaming import end_to_end, live, runner
from tickweir.streaming.ingest import (
    INGEST_METRICS_SCHEMA,
    start_ingest,
    start_ingest_metrics,
)
from tickweir.workspace import new_scratch_path


def raw_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid feed frames into typed trade messages."""
    return ingest.normalize(_read_classified_frames(spark, data_dir))


def raw_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine frames rejected during ingest, and return them with the rejection reason."""
    quarantine = frame_quarantine(spark, new_scratch_path(spark, "frame-rejects"))
    quarantine.overwrite(ingest.rejects(_read_classified_frames(spark, data_dir)))
    return quarantine.read()


def raw_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed frames per ingest outcome."""
    return ingest.count_outcomes(_read_classified_frames(spark, data_dir))


def raw_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of published frames by topic and record key."""
    return ingest.summarize_topic_load(
        ingest.to_records(ingest.route(_read_classified_frames(spark, data_dir)))
    )


def trade_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed messages as JSON records for a replay, and read them back."""
    topics = TopicFolders(spark, new_scratch_path(spark, "topics"))
    records = messages.encode(read_table(spark, data_dir, "trade_messages"))
    topics.publish(records, BatchId("replay", 0))
    return _read_published_records(topics, "message_id")


def ingest_feed_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job over the feed, and read back the published records."""
    work_dir = new_scratch_path(spark, "ingest")
    topics = TopicFolders(spark, f"{work_dir}/topics")
    frames = stream_table(spark, data_dir, "feed_frames")
    runner.monitor_queries(
        start_ingest(frames, topics, f"{work_dir}/rejects", f"{work_dir}/checkpoint")
    )
    return _read_published_records(topics, "frame_id")


def ingest_delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with broker topic naming rules; return each valid frame's offset or send failure."""
    work_dir = new_scratch_path(spark, "receipts")
    topics = TopicFolders(spark, f"{work_dir}/topics", strict_names=True)
    frames = stream_table(spark, data_dir, "feed_frames")
    runner.monitor_queries(
        start_ingest(frames, topics, f"{work_dir}/rejects", f"{work_dir}/checkpoint")
    )
    delivered = topics.read_with_source_ids().select(
        F.col("source_id").alias("frame_id"),
        "topic",
        F.lit("delivered").alias("outcome"),
        "record_offset",
    )
    rejects = ingest_quarantine(spark, f"{work_dir}/rejects").read()
    failed = rejects.filter(F.col("outcome") == ingest.SEND_FAILED)[
        "frame_id", "topic", "outcome"
    ]
    return delivered.unionByName(failed, allowMissingColumns=True)


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed frames per minute and outcome, and read the final table."""
    work_dir = new_scratch_path(spark, "ingest-metrics")
    frames = stream_table(spark, data_dir, "feed_frames")
    runner.monitor_queries(
        start_ingest_metrics(frames, f"{work_dir}/counts", f"{work_dir}/checkpoint")
    )
    return live.read_result(
        spark, f"{work_dir}/counts", StructType.fromDDL(INGEST_METRICS_SCHEMA)
    )


def feed_to_stores_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, landing and scoring, and count each topic's rows at every stage."""
    layout = end_to_end.Layout(new_scratch_path(spark, "end-to-end"))
    end_to_end.run_all(stream_table(spark, data_dir, "feed_frames"), layout)
    return end_to_end.reconcile_row_counts(spark, layout)


def _read_classified_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.classify(read_table(spark, data_dir, "feed_frames"))


def _read_published_records(topics: TopicFolders, id_column: str) -> DataFrame:
    records = topics.read_with_source_ids().select(
        "source_id", "topic", "record_key", "payload"
    )
    return records.withColumnsRenamed({"source_id": id_column, "payload": "message"})
