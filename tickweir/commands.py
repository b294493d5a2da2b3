"""Job entry points that take paths and simple settings, for the CLI and schedulers.

Each function is one command, and its keyword parameters are the command's options. Streaming jobs
return their counters on termination; reports return a DataFrame. A stream location may end with
Spark reader options, as in ``frames.parquet?maxFilesPerTrigger=1000``.
"""

import inspect
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from tickweir import schemas
from tickweir.defaults import (
    DASHBOARD_SYMBOLS,
    DEFAULT_RANGE_SECONDS,
    FLOW_SYMBOLS,
    LATENESS_SECONDS,
    SUBSCRIBED_TOPICS,
    TOPIC_PREFIX,
)
from tickweir.jobs import compaction
from tickweir.jobs import indicators as indicator_jobs
from tickweir.jobs import trades as trade_jobs
from tickweir.operators import panels
from tickweir.operators.dashboard import PanelSymbols, View, legends, refresh
from tickweir.operators.messages import encode
from tickweir.operators.risk import DEFAULT_RULES, RiskRules
from tickweir.plans import (
    broker,
    dashboard,
    health,
    ingest,
    landing,
    live,
    risk,
    signals,
)
from tickweir.sinks.stores import IndicatorStore, trade_store
from tickweir.sinks.table import BatchId
from tickweir.sources.archive import write_archive
from tickweir.sources.tables import read_parquet, stream_parquet
from tickweir.sources.topics import EARLIEST, Subscription, Topics, open_topics
from tickweir.streaming import consumers, decoding, end_to_end
from tickweir.streaming import live as live_jobs
from tickweir.streaming.dedup import start_dedup
from tickweir.streaming.ingest import start_ingest, start_ingest_metrics
from tickweir.streaming.landing import start_landing, start_line_export
from tickweir.streaming.risk import start_message_scoring, start_topic_scoring
from tickweir.streaming.runner import monitor_queries
from tickweir.streaming.scorer import ScoringSettings, Watermark

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, broker, landing, risk, dashboard, live, signals, health)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

LIVE_PANELS = {
    "trade-counts": partial(live_jobs.start_panel, panels.trade_counts),
    "volatility": partial(live_jobs.start_panel, panels.volatility),
    "pressure": partial(live_jobs.start_panel, panels.pressure),
    "volume-anomaly": partial(live_jobs.start_panel, panels.volume_anomaly),
    "closed-volumes": live_jobs.start_closed_volumes,
    "last-price": live_jobs.start_last_price,
    "tiles": live_jobs.start_tiles,
    "whales": live_jobs.start_whales,
}


def run_all(
    spark: SparkSession,
    *,
    frames: str,
    root: str,
    topics: str | None = None,
    continuous: bool = False,
) -> Counter:
    """Run ingest, landing and risk scoring together."""
    return end_to_end.run_all(
        _stream(spark, frames, schemas.FEED_FRAMES),
        end_to_end.Layout(root),
        topics=_open_topics_from_location(spark, topics) if topics else None,
        continuous=continuous,
    )


def ingest_feed(
    spark: SparkSession,
    *,
    frames: str,
    topics: str,
    quarantine: str,
    checkpoint: str,
    topic_prefix: str = TOPIC_PREFIX,
    continuous: bool = False,
) -> Counter:
    """Validate raw feed frames and publish each trade to its symbol's topic."""
    query = start_ingest(
        _stream(spark, frames, schemas.FEED_FRAMES),
        _open_topics_from_location(spark, topics),
        quarantine,
        checkpoint,
        topic_prefix=topic_prefix,
        continuous=continuous,
    )
    return monitor_queries(query)


def monitor_feed(
    spark: SparkSession,
    *,
    frames: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
) -> Counter:
    """Maintain a table of published and rejected frame counts per minute."""
    stream_df = _stream(spark, frames, schemas.FEED_FRAMES)
    return monitor_queries(
        start_ingest_metrics(stream_df, output, checkpoint, continuous=continuous)
    )


def land(
    spark: SparkSession,
    *,
    topics: str,
    trades: str,
    quarantine: str,
    checkpoint: str,
    topic_prefix: str = TOPIC_PREFIX,
    subscribe: Sequence[str] | None = None,
    start: str = EARLIEST,
    continuous: bool = False,
) -> Counter:
    """Append trades from the topics to the day-partitioned trade table."""
    query = start_landing(
        _open_topics_from_location(spark, topics),
        trades,
        quarantine,
        checkpoint,
        subscription=Subscription(subscribe, topic_prefix, start),
        continuous=continuous,
    )
    return monitor_queries(query)


def land_from_commits(
    spark: SparkSession,
    *,
    topics: str,
    commits: str,
    positions: str,
    trades: str,
    quarantine: str,
    checkpoint: str,
    group: str = consumers.LANDING_GROUP,
    continuous: bool = False,
) -> Counter:
    """Land trades starting from a consumer group's committed offsets."""
    commit_log = consumers.init_commit_log(
        read_parquet(spark, commits, schemas.OFFSET_COMMITS), positions
    )
    consumer_group = consumers.ConsumerGroup(
        _open_topics_from_location(spark, topics), commit_log, group
    )
    paths = trades, quarantine, checkpoint
    return monitor_queries(
        consumer_group.start(start_landing, *paths, continuous=continuous)
    )


def catch_up(
    spark: SparkSession,
    *,
    topics: str,
    commits: str,
    root: str,
    continuous: bool = False,
    retries: int | None = None,
) -> Counter:
    """Resume the landing and risk consumer groups from their offsets, and commit their progress."""
    layout = end_to_end.Layout(root)
    commit_log = consumers.init_commit_log(
        read_parquet(spark, commits, schemas.OFFSET_COMMITS), layout.commits
    )
    source = _open_topics_from_location(spark, topics)
    return consumers.run_consumer_groups(
        source, commit_log, layout, continuous=continuous, retries=retries
    )


def land_lines(
    spark: SparkSession,
    *,
    topics: str,
    output: str,
    checkpoint: str,
    topic_prefix: str = TOPIC_PREFIX,
    subscribe: Sequence[str] | None = None,
    start: str = EARLIEST,
    continuous: bool = False,
) -> Counter:
    """Append trades from the topics to line-protocol text files."""
    query = start_line_export(
        _open_topics_from_location(spark, topics),
        output,
        checkpoint,
        subscription=Subscription(subscribe, topic_prefix, start),
        continuous=continuous,
    )
    return monitor_queries(query)


def score_topics(
    spark: SparkSession,
    *,
    topics: str,
    indicators: str,
    quarantine: str,
    checkpoint: str,
    topic_prefix: str = TOPIC_PREFIX,
    subscribe: Sequence[str] | None = None,
    watermark: str = Watermark.SHARED.value,
    lateness: int = LATENESS_SECONDS,
    threshold_factor: float = DEFAULT_RULES.threshold_factor,
    continuous: bool = False,
) -> Counter:
    """Score trades from the topics and store their risk indicators by symbol."""
    query = start_topic_scoring(
        _open_topics_from_location(spark, topics),
        indicators,
        quarantine,
        checkpoint,
        subscription=Subscription(subscribe, topic_prefix),
        settings=_build_scoring_settings(watermark, lateness, threshold_factor),
        continuous=continuous,
    )
    return monitor_queries(query)


def score_messages(
    spark: SparkSession,
    *,
    messages: str,
    checkpoint: str,
    indicators: str | None = None,
    alerts: str | None = None,
    trades: str | None = None,
    quarantine: str | None = None,
    watermark: str = Watermark.SHARED.value,
    lateness: int = LATENESS_SECONDS,
    threshold_factor: float = DEFAULT_RULES.threshold_factor,
    continuous: bool = False,
) -> Counter:
    """Score typed messages and write to any of the indicator, alert and trade stores."""
    query = start_message_scoring(
        _stream(spark, messages, schemas.TRADE_MESSAGES),
        checkpoint,
        indicators_path=indicators,
        alerts_path=alerts,
        trades_path=trades,
        late_path=quarantine,
        settings=_build_scoring_settings(watermark, lateness, threshold_factor),
        continuous=continuous,
    )
    return monitor_queries(query)


def dedup(
    spark: SparkSession,
    *,
    messages: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
) -> Counter:
    """Deduplicate trades, keeping the first delivery of each."""
    stream_df = _stream(spark, messages, schemas.TRADE_MESSAGES)
    return monitor_queries(
        start_dedup(stream_df, output, checkpoint, continuous=continuous)
    )


def decode(
    spark: SparkSession,
    *,
    topics: str,
    output: str,
    checkpoint: str,
    subscribe: Sequence[str] = SUBSCRIBED_TOPICS,
    continuous: bool = False,
) -> Counter:
    """Decode records from the subscribed topics into typed messages."""
    query = decoding.start_decoding(
        _open_topics_from_location(spark, topics),
        output,
        checkpoint,
        subscription=Subscription(subscribe),
        continuous=continuous,
    )
    return monitor_queries(query)


def replay_archive(
    spark: SparkSession,
    *,
    archive: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    continuous: bool = False,
) -> Counter:
    """Decode archived topic records into typed messages."""
    paths = archive, output, quarantine, checkpoint
    return monitor_queries(
        decoding.start_archive_replay(spark, *paths, continuous=continuous)
    )


def live_panel(
    spark: SparkSession,
    *,
    panel: str,
    trades: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
) -> Counter:
    """Update one dashboard panel as trades land."""
    stream_df = _stream(spark, trades, schemas.TRADES)
    return monitor_queries(
        LIVE_PANELS[panel](stream_df, output, checkpoint, continuous=continuous)
    )


def live_dashboard(
    spark: SparkSession,
    *,
    trades: str,
    output: str,
    checkpoint: str,
    symbols: Sequence[str] = DASHBOARD_SYMBOLS,
    pressure_symbols: Sequence[str] = FLOW_SYMBOLS,
    volume_symbols: Sequence[str] = FLOW_SYMBOLS,
    range_seconds: int = DEFAULT_RANGE_SECONDS,
    continuous: bool = False,
) -> Counter:
    """Update the data points of all panels as trades land."""
    query = live_jobs.start_dashboard(
        _stream(spark, trades, schemas.TRADES),
        output,
        checkpoint,
        symbols=_build_panel_symbols(symbols, pressure_symbols, volume_symbols),
        range_seconds=range_seconds,
        continuous=continuous,
    )
    return monitor_queries(query)


def archive_topics(spark: SparkSession, *, topics: str, archive: str) -> None:
    """Append topic records to an archive of compressed JSON Lines files."""
    write_archive(_open_topics_from_location(spark, topics).read(), archive)


def republish(
    spark: SparkSession,
    *,
    messages: str,
    topics: str,
    label: str,
    topic_prefix: str = TOPIC_PREFIX,
) -> Counter:
    """Publish stored typed messages as JSON records for replay, and count rejected records."""
    destination = _open_topics_from_location(spark, topics)
    records_df = encode(
        read_parquet(spark, messages, schemas.TRADE_MESSAGES), topic_prefix
    )
    is_accepted = destination.refusal().isNull()
    destination.publish(
        records_df.filter(is_accepted), BatchId(label, 0), in_order=False
    )
    return Counter(refused=records_df.filter(~is_accepted).count())


def backfill(
    spark: SparkSession,
    *,
    messages: str,
    indicators: str,
    day: date,
    threshold_factor: float = DEFAULT_RULES.threshold_factor,
) -> None:
    """Recompute one day of the indicator store, leaving other days unchanged."""
    messages_df = read_parquet(spark, messages, schemas.TRADE_MESSAGES)
    rules = RiskRules(threshold_factor=threshold_factor)
    indicator_jobs.backfill_day(
        IndicatorStore(spark, indicators), messages_df, day, rules
    )


def compact(
    spark: SparkSession,
    *,
    indicators: str,
    output: str,
    file_bytes: int = compaction.TARGET_FILE_BYTES,
    across_days: bool = False,
) -> None:
    """Write a compacted copy of the indicator store, or append missing rows to an existing copy."""
    compaction.compact(spark, indicators, output, file_bytes, across_days)


def merge(
    spark: SparkSession, *, messages: str, trades: str, quarantine: str
) -> Counter:
    """Upsert replayed messages into the trade table."""
    messages_df = read_parquet(spark, messages, schemas.TRADE_MESSAGES)
    table = trade_store(spark, trades).with_stored_columns()
    return Counter(
        changed_days=len(trade_jobs.merge_messages(table, messages_df, quarantine))
    )


def rewrite(spark: SparkSession, *, trades: str, output: str) -> None:
    """Copy the trade table, removing duplicates caused by replays."""
    trade_jobs.rewrite_without_replays(
        read_parquet(spark, trades, schemas.TRADES), output
    )


def roll_up(spark: SparkSession, *, trades: str, output: str) -> None:
    """Store minute, five-minute, hour and day rollups of the trade table."""
    trade_jobs.store_rollups(read_parquet(spark, trades, schemas.TRADES), output)


def export_lines(spark: SparkSession, *, trades: str, output: str) -> None:
    """Export the trade table as line-protocol text files."""
    trade_jobs.export_line_protocol(read_parquet(spark, trades, schemas.TRADES), output)


def refresh_dashboard(
    spark: SparkSession,
    *,
    trades: str,
    symbols: Sequence[str] = DASHBOARD_SYMBOLS,
    pressure_symbols: Sequence[str] = FLOW_SYMBOLS,
    volume_symbols: Sequence[str] = FLOW_SYMBOLS,
    since: datetime | None = None,
    until: datetime | None = None,
    legend: bool = False,
) -> DataFrame:
    """Run all panel queries, by default over the last 30 minutes."""
    query_fn = legends if legend else refresh
    view = View(
        _build_panel_symbols(symbols, pressure_symbols, volume_symbols), since, until
    )
    return query_fn(read_parquet(spark, trades, schemas.TRADES), view)


def run_query(spark: SparkSession, *, name: str, data: str) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return QUERIES[name](spark, data)


def _open_topics_from_location(spark: SparkSession, location: str) -> Topics:
    path, _, options = location.partition("?")
    return open_topics(spark, path, **dict(parse_qsl(options)))


def _stream(spark: SparkSession, location: str, schema: str) -> DataFrame:
    path, _, options = location.partition("?")
    return stream_parquet(spark, path, schema, **dict(parse_qsl(options)))


def _build_panel_symbols(
    symbols: Sequence[str],
    pressure_symbols: Sequence[str],
    volume_symbols: Sequence[str],
) -> PanelSymbols:
    symbols_by_panel = dict.fromkeys(
        ("price", "last_price", "quantity", "volatility"), symbols
    )
    return PanelSymbols(
        **symbols_by_panel, pressure=pressure_symbols, volume=volume_symbols
    )


def _build_scoring_settings(
    watermark: str, lateness: int, threshold_factor: float
) -> ScoringSettings:
    rules = RiskRules(threshold_factor=threshold_factor)
    return ScoringSettings(rules, Watermark(watermark), lateness)
