"""End-to-end pipeline: ingest, landing and risk scoring, from raw frames to both stores."""

from collections import Counter
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickweir.operators.delivery import compare_row_counts
from tickweir.session import tuned
from tickweir.sources.topics import TopicFolders, Topics
from tickweir.streaming import runner
from tickweir.streaming.ingest import start_ingest
from tickweir.streaming.landing import landed_table, start_landing
from tickweir.streaming.risk import start_topic_scoring, topic_indicator_store


@dataclass(frozen=True)
class Layout:
    """Output, quarantine and checkpoint paths for the three jobs under a common ``root``."""

    root: str

    @property
    def topics(self) -> str:
        return f"{self.root}/topics"

    @property
    def trades(self) -> str:
        return f"{self.root}/trades.parquet"

    @property
    def indicators(self) -> str:
        return f"{self.root}/indicators"

    @property
    def commits(self) -> str:
        return f"{self.root}/offset_commits.parquet"

    def rejects(self, job_name: str) -> str:
        return f"{self.root}/rejects/{job_name}"

    def checkpoint(self, job_name: str) -> str:
        return f"{self.root}/checkpoints/{job_name}"


def run_all(
    frames: DataFrame,
    layout: Layout,
    *,
    topics: Topics | None = None,
    continuous: bool = False,
) -> Counter:
    """Run the three jobs, each with its own checkpoint, and return their counters.

    Trades pass through ``topics``, which defaults to directories under the root. In continuous
    mode the jobs run concurrently. Otherwise, the consumers start once the backlog is published.
    """
    topics = topics or TopicFolders(frames.sparkSession, layout.topics)

    def start_job(start_fn, job_name: str, *args):
        paths = layout.rejects(job_name), layout.checkpoint(job_name)
        query = start_fn(*args, *paths, continuous=continuous)
        stack.callback(runner.stop, query)
        return query

    with tuned(frames.sparkSession), ExitStack() as stack:
        ingest_query = start_job(start_ingest, "ingest", frames, topics)
        if not continuous:
            ingest_query.awaitTermination()
        scoring_query = start_job(
            start_topic_scoring, "scoring", topics, layout.indicators
        )
        landing_query = start_job(start_landing, "landing", topics, layout.trades)
        return runner.monitor_queries(ingest_query, landing_query, scoring_query)


def reconcile_row_counts(
    spark: SparkSession, layout: Layout, topics: Topics | None = None
) -> DataFrame:
    """Compare per-topic row counts across the topics, the trade table and the indicator store."""
    stages = {
        "published": (topics or TopicFolders(spark, layout.topics)).read(),
        "landed": landed_table(spark, layout.trades).read(),
        "scored": topic_indicator_store(spark, layout.indicators).read(),
    }
    return compare_row_counts(stages, "topic")
