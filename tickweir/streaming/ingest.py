"""The ingest job: validate raw feed frames and publish each trade to its symbol's topic."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweir.defaults import SEND_RETRIES, TOPIC_PREFIX
from tickweir.functions import clock
from tickweir.operators import ingest
from tickweir.sinks.stores import ingest_quarantine
from tickweir.sinks.table import BatchId
from tickweir.sources.topics import Topics
from tickweir.streaming import live, runner
from tickweir.workspace import cached

INGEST_METRICS_SCHEMA = "bucket_start timestamp, outcome string, frame_count bigint"

_SEND_PAUSE_SECONDS = 0.1


def start_ingest(
    frames: DataFrame,
    destination: Topics,
    quarantine: str,
    checkpoint: str,
    *,
    topic_prefix: str = TOPIC_PREFIX,
    continuous: bool = False,
) -> StreamingQuery:
    """Publish valid frames in arrival order and write invalid ones to ``quarantine``.

    Messages rejected by the destination are also quarantined and do not block other messages.
    """
    quarantine_table = ingest_quarantine(frames.sparkSession, quarantine)
    quarantine_table.create()
    destination.create()

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            quarantine_table.append_once(
                batch_df.filter(~ingest.is_published()), batch_id
            )
            publish = partial(
                destination.publish, ingest.to_records(batch_df), batch_id
            )
            runner.with_retries(publish, SEND_RETRIES, _SEND_PAUSE_SECONDS)

    routed_df = ingest.route(ingest.classify(frames), topic_prefix)
    writer = runner.foreach_batch_writer(
        _observe_outcomes(ingest.mark_send_failures(routed_df, destination.refusal())),
        process_batch,
    )
    return runner.start_query(writer, "ingest", checkpoint, continuous)


def start_ingest_metrics(
    frames: DataFrame, output: str, checkpoint: str, *, continuous: bool = False
) -> StreamingQuery:
    """Maintain frame counts per minute and outcome in the table at ``output``."""
    return live.start_panel(
        _count_outcomes_per_minute, frames, output, checkpoint, continuous=continuous
    )


def _count_outcomes_per_minute(frames: DataFrame) -> DataFrame:
    minute_bucket = clock.bucket_start("received_at", clock.MINUTE).alias(
        "bucket_start"
    )
    return ingest.count_outcomes(
        _observe_outcomes(ingest.classify(frames)), minute_bucket
    )


def _observe_outcomes(classified_df: DataFrame) -> DataFrame:
    """Attach observed metrics so query progress reports include published and rejected counts."""
    return classified_df.observe(
        "ingest",
        F.count_if(ingest.is_published()).alias("published"),
        F.count_if(~ingest.is_published()).alias("rejected"),
    )
