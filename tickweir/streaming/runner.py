"""Start, monitor and stop streaming queries.

Every job runs in one of two modes. By default it processes the available input and terminates;
with ``continuous=True`` it keeps running at its own trigger interval. Both modes use the same
checkpoint, so a job can be stopped in one mode and resumed in the other.
"""

import logging
import math
import threading
import time
import zlib
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickweir.defaults import REFRESH_INTERVAL, RETRY_DELAY_SECONDS
from tickweir.session import tuned
from tickweir.sinks.table import BatchId

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, BatchId], Mapping[str, int] | None]
Result = TypeVar("Result")

# Potentially transient errors: query failures, and broker or store failures outside a query.
RETRYABLE_ERRORS = (StreamingQueryException, Py4JJavaError, OSError)

_POLL_SECONDS = 0.05
_REPORT_SECONDS = 2

# Counters returned by batch handlers and not yet collected, keyed by query ID.
_handler_counters: dict[str, Counter] = {}


def start_query(
    writer: DataStreamWriter,
    name: str,
    checkpoint: str,
    continuous: bool,
    interval: str = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Start a query that saves its progress in ``checkpoint`` after every micro-batch."""
    trigger = {"processingTime": interval} if continuous else {"availableNow": True}
    unique_name = f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
    with tuned(SparkSession.active()):
        return (
            writer.queryName(unique_name)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )


def foreach_batch_writer(
    stream_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` per micro-batch and adds its counters to the job's.

    After a failure, the last batch is replayed with the same rows and the same ID.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if counters := handler(batch_df, BatchId(query_id, batch_number)):
            _handler_counters[query_id] = _handler_counters.pop(
                query_id, Counter()
            ) + Counter(counters)

    return stream_df.writeStream.foreachBatch(process_batch)


def file_append_writer(
    stream_df: DataFrame, path: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Return a writer that appends to a directory using Spark's exactly-once file sink."""
    return stream_df.writeStream.format(file_format).option("path", path)


def monitor_queries(
    *queries: StreamingQuery, until: threading.Event | None = None
) -> Counter:
    """Log progress until all queries terminate, and return their summed counters.

    All queries are stopped gracefully if one fails, the caller is interrupted or ``until`` is set.
    """
    query_metrics = [_QueryMetrics(query) for query in queries]
    try:
        # File sources plan their reads with the config of the session that opened them.
        with tuned(SparkSession.active()):
            while not (
                _await_all(queries, _REPORT_SECONDS) or until and until.is_set()
            ):
                for metrics in query_metrics:
                    metrics.update()
    finally:
        for metrics in query_metrics:
            stop(metrics.query)
            metrics.update()
            log.info(
                "%s stopped; in total %s", metrics.query.name, dict(metrics.totals)
            )
    return sum((metrics.totals for metrics in query_metrics), Counter())


def supervise_jobs(
    start_fns: Sequence[Callable[[], StreamingQuery]], retries: float
) -> Counter:
    """Start and monitor independent jobs, restarting any that fail while the others keep running.

    If a job exhausts its ``retries``, its error is raised after all jobs have terminated.
    """
    stop_event = threading.Event()

    def run_job(start_fn: Callable[[], StreamingQuery]) -> Counter:
        def run_attempt() -> Counter:
            return (
                Counter()
                if stop_event.is_set()
                else monitor_queries(start_fn(), until=stop_event)
            )

        return with_retries(run_attempt, retries)

    with ThreadPoolExecutor(len(start_fns)) as pool:
        try:
            futures = wait(
                [pool.submit(run_job, start_fn) for start_fn in start_fns]
            ).done
        finally:
            stop_event.set()
    return sum((future.result() for future in futures), Counter())


def resolve_max_retries(retries: int | None, continuous: bool) -> float:
    """Return ``retries`` if given, defaulting to unlimited for continuous jobs and zero otherwise."""
    if retries is not None:
        return retries
    return math.inf if continuous else 0


def with_retries(
    operation: Callable[[], Result],
    retries: float,
    delay_seconds: float = RETRY_DELAY_SECONDS,
) -> Result:
    """Call ``operation``, retrying on transient errors. It must be idempotent, as all jobs are."""
    while retries > 0:
        try:
            return operation()
        except RETRYABLE_ERRORS:
            log.exception("failed; trying again in %s seconds", delay_seconds)
            time.sleep(delay_seconds)
            retries -= 1
    return operation()


def stop(query: StreamingQuery, patience_seconds: float = 120) -> None:
    """Stop a query, waiting up to ``patience_seconds`` for the in-flight micro-batch to commit."""
    deadline = time.monotonic() + patience_seconds
    initial_timestamp = _last_batch_timestamp(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        if _last_batch_timestamp(query) != initial_timestamp:
            break
        time.sleep(_POLL_SECONDS)
    query.stop()


def _await_all(queries: Sequence[StreamingQuery], timeout_seconds: float) -> bool:
    """Return whether all queries terminate within the timeout. Raise as soon as one fails."""
    deadline = time.monotonic() + timeout_seconds
    while time.monotonic() < deadline:
        terminated = [query for query in queries if not query.isActive]
        for query in terminated:
            query.awaitTermination()
        if len(terminated) == len(queries):
            return True
        time.sleep(_POLL_SECONDS)
    return False


def _last_batch_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress and progress.timestamp


class _QueryMetrics:
    """Accumulates a query's observed metrics, handler counters and watermark drop counts."""

    def __init__(self, query: StreamingQuery):
        self.query = query
        self.totals = Counter()
        self._next_batch = 0

    def update(self) -> None:
        self.totals.update(_handler_counters.pop(self.query.id, {}))
        last_progress = self.query.lastProgress
        if last_progress is None:
            return
        has_missed_batches = last_progress.batchId > self._next_batch
        for progress in (
            self.query.recentProgress if has_missed_batches else [last_progress]
        ):
            if (
                progress.batchId < self._next_batch
                or "addBatch" not in progress.durationMs
            ):
                continue
            self._next_batch = progress.batchId + 1
            for counters in progress.observedMetrics.values():
                self.totals.update(counters.asDict())
            for operator in progress.stateOperators:
                self.totals.update(dropped_late=operator.numRowsDroppedByWatermark)
            log.info(
                "%s after batch %d: %s",
                progress.name,
                progress.batchId,
                dict(self.totals),
            )
