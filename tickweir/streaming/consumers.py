"""Consumer groups: jobs that resume from committed offsets and commit their own progress."""

import time
import uuid
from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweir.operators import broker, landing
from tickweir.schemas import OFFSET_COMMITS
from tickweir.sinks.table import BATCH, BatchId, Table
from tickweir.sources.topics import Subscription, Topics
from tickweir.streaming import runner
from tickweir.streaming.end_to_end import Layout
from tickweir.streaming.landing import start_landing
from tickweir.streaming.risk import start_topic_scoring
from tickweir.workspace import materialize

LANDING_GROUP = "landing"
RISK_GROUP = "risk"

_COUNT_COLUMNS = ("consumed", "accepted")


def init_commit_log(commits: DataFrame, path: str) -> Table:
    """Return an offset commit log seeded with ``commits``, readable by ``broker.consumer_lag``.

    The log is seeded only once. New commits also include ``consumed`` and ``accepted`` counts.
    """
    schema = f"{OFFSET_COMMITS}, consumed bigint, accepted bigint, {BATCH} string"
    commit_log = Table(
        commits.sparkSession, path, schema, {BATCH: F.col(BATCH)}, keys=[BATCH]
    )
    commit_log.append_once(_with_zero_counts(commits), BatchId("copied", 0))
    return commit_log


class ConsumerGroup:
    """A consumer group that reads ``source``. Its offsets in ``commit_log`` outlive checkpoints.

    ``resumed_at`` holds the ``next_offset`` to read and the ``end_offset`` of each partition.
    """

    def __init__(self, source: Topics, commit_log: Table, name: str):
        self._source = source
        self._log = commit_log
        self._name = name
        commits = commit_log.read().filter(F.col("group_name") == name)
        self._last_commit = (
            commits.agg(F.unix_micros(F.max("committed_at"))).first()[0] or 0
        )
        positions = broker.resume_positions(
            source.read(), broker.committed_offsets(commits)
        )
        self.resumed_at = materialize(positions, "positions")

    def start(
        self, start_job: Callable[..., StreamingQuery], *paths: str, **options
    ) -> StreamingQuery:
        """Start ``start_landing`` or ``start_topic_scoring``, committing after each batch write.

        The starting offsets are also committed, so a group that starts at the end of a partition
        does not skip ahead again on restart.
        """
        self._commit(_with_zero_counts(self.resumed_at), BatchId(uuid.uuid4().hex, 0))
        subscription = Subscription(positions=self.resumed_at)
        return start_job(
            self._source,
            *paths,
            subscription=subscription,
            after_write=self._save,
            **options,
        )

    def _save(self, records: DataFrame, batch_id: BatchId) -> None:
        positions = records.groupBy(*broker.PARTITION_KEYS).agg(
            (F.max("record_offset") + 1).alias("next_offset"),
            F.count("*").alias("consumed"),
            F.count_if(landing.is_accepted()).alias("accepted"),
        )
        self._commit(positions, batch_id)

    def _commit(self, positions: DataFrame, batch_id: BatchId) -> None:
        # The latest commit takes precedence, so timestamps must increase despite clock skew.
        self._last_commit = max(self._last_commit + 1, time.time_ns() // 1000)
        group = F.lit(self._name)
        committed_at = F.timestamp_micros(F.lit(self._last_commit))
        # Groups commit concurrently, so derive IDs from a hash instead of a counter.
        commit_id = F.shiftrightunsigned(
            F.xxhash64(group, committed_at, *broker.PARTITION_KEYS), 1
        )
        columns = {
            "commit_id": commit_id,
            "group_name": group,
            "committed_at": committed_at,
        }
        self._log.append_once(positions.withColumns(columns), batch_id)


def run_consumer_groups(
    source: Topics,
    commit_log: Table,
    layout: Layout,
    *,
    continuous: bool = False,
    retries: int | None = None,
) -> Counter:
    """Run the landing and risk groups concurrently, restarting each independently on failure."""

    def start_group(group: str, start_job, name: str, output: str) -> StreamingQuery:
        paths = output, layout.rejects(name), layout.checkpoint(name)
        return ConsumerGroup(source, commit_log, group).start(
            start_job, *paths, continuous=continuous
        )

    query_factories = (
        partial(start_group, LANDING_GROUP, start_landing, "landing", layout.trades),
        partial(
            start_group, RISK_GROUP, start_topic_scoring, "scoring", layout.indicators
        ),
    )
    return runner.supervise_jobs(
        query_factories, runner.resolve_max_retries(retries, continuous)
    )


def summarize_consumption(commit_log: Table) -> DataFrame:
    """Sum the ``consumed`` and ``accepted`` counts of all new commits by group and partition."""
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return commit_log.read().groupBy("group_name", *broker.PARTITION_KEYS).agg(*totals)


def _with_zero_counts(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_COUNT_COLUMNS, F.lit(0).cast("bigint")))
