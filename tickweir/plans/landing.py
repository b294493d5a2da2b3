"""Queries that load, validate and repair the landed trades table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.defaults import BACKLOG_READ_OPTIONS
from tickweir.jobs import trades as trade_jobs
from tickweir.operators import broker, landing
from tickweir.schemas import RECORD_ID_COLUMNS, TRADE_COLUMNS
from tickweir.sinks.stores import DAY_COLUMN, record_quarantine, trade_store
from tickweir.sources.tables import read_table
from tickweir.sources.topics import open_topic_log
from tickweir.streaming import consumers, runner
from tickweir.streaming.landing import landed_table, start_landing, start_line_export
from tickweir.workspace import new_scratch_path


def land_topics_to_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job over all topics from the earliest offsets, and read the table back."""
    work_dir = new_scratch_path(spark, "landing")
    source = open_topic_log(spark, data_dir, **BACKLOG_READ_OPTIONS)
    runner.monitor_queries(
        start_landing(
            source,
            f"{work_dir}/trades",
            f"{work_dir}/rejects",
            f"{work_dir}/checkpoint",
        )
    )
    landed_trades = landed_table(spark, f"{work_dir}/trades").read()
    return landed_trades.select(*RECORD_ID_COLUMNS, *TRADE_COLUMNS).drop("trade_id")


def landing_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume landing from its consumer group's committed offsets; report progress per partition."""
    work_dir = new_scratch_path(spark, "landing-resume")
    commit_log = consumers.init_commit_log(
        read_table(spark, data_dir, "offset_commits"), f"{work_dir}/commits"
    )
    group = consumers.ConsumerGroup(
        open_topic_log(spark, data_dir), commit_log, consumers.LANDING_GROUP
    )
    paths = (f"{work_dir}/trades", f"{work_dir}/rejects", f"{work_dir}/checkpoint")
    runner.monitor_queries(group.start(start_landing, *paths))
    progress = consumers.summarize_consumption(commit_log).filter(
        F.col("group_name") == consumers.LANDING_GROUP
    )
    report = group.resumed_at.join(progress.drop("group_name"), broker.PARTITION_KEYS)
    return report.withColumnsRenamed(
        {"next_offset": "resumed_from", "accepted": "landed"}
    )


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records rejected during landing, and return them with the rejection reason."""
    quarantine = record_quarantine(spark, new_scratch_path(spark, "record-rejects"))
    quarantine.overwrite(
        landing.rejects(landing.coerce(open_topic_log(spark, data_dir).read()))
    )
    return quarantine.read()


def landing_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing job's consumed, skipped, attempted and written records per topic."""
    return landing.count_by_topic(
        landing.coerce(open_topic_log(spark, data_dir).read())
    )


def line_protocol_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trades as line-protocol text files, and return them with their encoded lines."""
    trades = read_table(spark, data_dir, "trades")
    return trade_jobs.export_line_protocol(trades, new_scratch_path(spark, "lines"))


def stream_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics directly to line-protocol text files, and read the lines back."""
    work_dir = new_scratch_path(spark, "line-export")
    source = open_topic_log(spark, data_dir, **BACKLOG_READ_OPTIONS)
    runner.monitor_queries(
        start_line_export(source, f"{work_dir}/lines", f"{work_dir}/checkpoint")
    )
    return spark.read.text(f"{work_dir}/lines").toDF("line")


def trades_dedup_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the landed trades table, and read it back."""
    trades = read_table(spark, data_dir, "trades")
    table = trade_jobs.rewrite_without_replays(
        trades, new_scratch_path(spark, "trades")
    )
    return table.read().drop(DAY_COLUMN)


def trades_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed messages into a copy of the landed trades table, and read it back."""
    work_dir = new_scratch_path(spark, "merge")
    table = trade_store(spark, f"{work_dir}/trades")
    table.overwrite(read_table(spark, data_dir, "trades"))
    messages = read_table(spark, data_dir, "trade_messages")
    trade_jobs.merge_messages(table, messages, f"{work_dir}/rejects")
    return table.read().drop(DAY_COLUMN)
