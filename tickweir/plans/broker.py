"""Queries that inspect the broker log, report consumer lag and consume topics."""

from pyspark.sql import DataFrame, SparkSession

from tickweir.operators import broker
from tickweir.sources.archive import write_archive
from tickweir.sources.tables import read_table
from tickweir.sources.topics import open_topic_log
from tickweir.streaming import consumers, decoding, runner
from tickweir.streaming.end_to_end import Layout
from tickweir.workspace import new_scratch_path


def topic_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all topics, including subscribed topics with no records."""
    return broker.list_topics(open_topic_log(spark, data_dir).read())


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each topic."""
    return broker.peek(open_topic_log(spark, data_dir).read())


def topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range and record count of each partition."""
    return broker.offsets(open_topic_log(spark, data_dir).read())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return broker.consumer_lag(open_topic_log(spark, data_dir).read(), commits)


def consumers_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the landing and risk groups from their commits; report all lags before and after."""
    layout = Layout(new_scratch_path(spark, "catch-up"))
    source = open_topic_log(spark, data_dir)
    commits = read_table(spark, data_dir, "offset_commits")
    commit_log = consumers.init_commit_log(commits, layout.commits)
    consumers.run_consumer_groups(source, commit_log, layout)

    join_keys = ["group_name", *broker.PARTITION_KEYS]

    def compute_lag(offset_commits: DataFrame, suffix: str) -> DataFrame:
        active_groups = (consumers.LANDING_GROUP, consumers.RISK_GROUP)
        lag_metrics = broker.consumer_lag(source.read(), offset_commits, active_groups)
        selected = lag_metrics.select(*join_keys, "committed_offset", "unread_records")
        return selected.toDF(*join_keys, f"offset_{suffix}", f"unread_{suffix}")

    return (
        compute_lag(commits, "before")
        .join(
            consumers.summarize_consumption(commit_log).drop("accepted"),
            join_keys,
            "left",
        )
        .fillna(0, ["consumed"])
        .join(compute_lag(commit_log.read(), "after"), join_keys)
    )


def topic_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for keys that do not match their topic and for out-of-order trades."""
    return broker.audit_record_order(open_topic_log(spark, data_dir).read())


def read_subscribed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dashboard's two topics into typed messages and return the result."""
    work_dir = new_scratch_path(spark, "decoding")
    source = open_topic_log(spark, data_dir)
    runner.monitor_queries(
        decoding.start_decoding(
            source, f"{work_dir}/messages", f"{work_dir}/checkpoint"
        )
    )
    return decoding.decoded_records_table(spark, f"{work_dir}/messages").read()


def replay_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topics as compressed JSON lines, then stream the archive into typed messages."""
    work_dir = new_scratch_path(spark, "archive")
    archive_path = f"{work_dir}/archive"
    output_path = f"{work_dir}/messages"
    write_archive(open_topic_log(spark, data_dir).read(), archive_path)
    paths = (archive_path, output_path, f"{work_dir}/rejects", f"{work_dir}/checkpoint")
    runner.monitor_queries(decoding.start_archive_replay(spark, *paths))
    return decoding.replayed_messages_table(spark, output_path).read()
