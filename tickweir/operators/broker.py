"""Diagnostics for the broker log and the offsets committed by consumer groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.defaults import SUBSCRIBED_TOPICS, TOPIC_PREFIX
from tickweir.functions import clock
from tickweir.operators import messages
from tickweir.operators.joins import fits_broadcast, look_up
from tickweir.operators.slicing import Slices
from tickweir.workspace import materialize

PARTITION_KEYS = ["topic", "partition_id"]

# Capped because the lag report collects all groups' offsets for a partition into one array.
MAX_GROUPS = 10_000


def list_topics(
    records: DataFrame, subscribed: Sequence[str] = SUBSCRIBED_TOPICS
) -> DataFrame:
    """List topics with their partition and record counts, including empty ``subscribed`` topics."""
    topic_names = F.lit(list(subscribed)).cast("array<string>")
    expected_topics = records.sparkSession.range(1).select(
        F.explode(topic_names).alias("topic")
    )
    return (
        records.groupBy(*PARTITION_KEYS)
        .agg(
            F.count("*").alias("record_count"),
            F.max("appended_at").alias("last_appended_at"),
        )
        .unionByName(expected_topics, allowMissingColumns=True)
        .groupBy(
            "topic", F.array_contains(topic_names, F.col("topic")).alias("subscribed")
        )
        .agg(
            F.count("partition_id").alias("partition_count"),
            F.zeroifnull(F.sum("record_count")).alias("record_count"),
            F.max("last_appended_at").alias("last_appended_at"),
        )
    )


def peek(records: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` records per topic. Tasks apply the limit before the shuffle."""
    topic_window = Window.partitionBy("topic").orderBy("partition_id", "record_offset")
    return (
        records.withColumn("record_no", F.row_number().over(topic_window))
        .filter(F.col("record_no") <= limit)
        .select(
            "topic",
            "record_no",
            "partition_id",
            "record_offset",
            "record_key",
            "payload",
        )
    )


def offsets(records: DataFrame) -> DataFrame:
    """Return each partition's offset range, record count and number of skipped offsets."""
    first_offset = F.min("record_offset")
    end_offset = F.max("record_offset") + 1
    record_count = F.count("*")
    return records.groupBy(*PARTITION_KEYS).agg(
        first_offset.alias("first_offset"),
        end_offset.alias("end_offset"),
        record_count.alias("record_count"),
        (end_offset - first_offset - record_count).alias("skipped_offsets"),
    )


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per group and partition, even if it was a rewind."""
    latest_offset = F.max_by("next_offset", F.struct("committed_at", "commit_id"))
    return commits.groupBy("group_name", *PARTITION_KEYS).agg(
        latest_offset.alias("committed_offset")
    )


def resume_positions(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Return the offset at which one consumer group resumes in each partition.

    Falls back to the end offset if the committed offset is missing or out of range.
    """
    committed_offset = F.col("committed_offset")
    in_range = committed_offset.between(F.col("first_offset"), F.col("end_offset"))
    return (
        offsets(records)
        .join(committed, PARTITION_KEYS, "left")
        .select(
            *PARTITION_KEYS,
            F.when(in_range, committed_offset)
            .otherwise(F.col("end_offset"))
            .alias("next_offset"),
            "end_offset",
        )
    )


def consumer_lag(
    records: DataFrame, commits: DataFrame, expected_groups: Sequence[str] = ()
) -> DataFrame:
    """Compute per-partition lag for every group that has commits or is in ``expected_groups``.

    The committed offsets split each partition into a few offset ranges. Each record is counted
    once, in its range, and a group's lag is the sum over the ranges from its committed offset on.
    """
    committed = materialize(committed_offsets(commits), "positions")
    committed_groups = committed.select("group_name").distinct().take(MAX_GROUPS + 1)
    if len(committed_groups) > MAX_GROUPS:
        raise ValueError(
            f"ask for the lag of at most {MAX_GROUPS} consumer groups at a time"
        )
    groups = F.lit(
        sorted({*expected_groups, *(row[0] for row in committed_groups)})
    ).cast("array<string>")
    boundaries = committed.groupBy(*PARTITION_KEYS).agg(
        F.collect_set("committed_offset").alias("cuts")
    )
    range_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("record_offset"))
    )
    partitions = (
        look_up(records, boundaries, PARTITION_KEYS, fits_broadcast(committed))
        .groupBy(*PARTITION_KEYS, range_start.alias("stretch_from"))
        .agg(
            F.count("*").alias("records"),
            F.min("appended_at").alias("oldest_at"),
            F.max("record_offset").alias("last_offset"),
        )
        .groupBy(*PARTITION_KEYS)
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.collect_list(F.struct("stretch_from", "records", "oldest_at")).alias(
                "stretches"
            ),
        )
    )
    committed_offset = F.col("committed_offset")
    unread_ranges = F.filter(
        "stretches",
        lambda r: committed_offset.isNull() | (r.stretch_from >= committed_offset),
    )
    return (
        partitions.withColumn("group_name", F.explode(groups))
        .join(committed, ["group_name", *PARTITION_KEYS], "left")
        .select(
            "group_name",
            *PARTITION_KEYS,
            "committed_offset",
            "end_offset",
            F.aggregate(
                unread_ranges["records"],
                F.lit(0).cast("bigint"),
                lambda acc, x: acc + x,
            ).alias("unread_records"),
            F.array_min(unread_ranges["oldest_at"]).alias("oldest_unread_at"),
        )
    )


def audit_record_order(records: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Count the keyless, misrouted and out-of-order (by trade time) records in each partition."""
    trade_time = messages.typed_field("trade_time")
    flagged = messages.parse(records).select(
        *PARTITION_KEYS,
        "record_offset",
        F.isnull("record_key").alias("keyless"),
        (F.col("topic") != F.concat(F.lit(prefix), "record_key")).alias("misrouted"),
        F.when(clock.is_storable_ms(trade_time), trade_time).alias("trade_time"),
    )
    flagged = materialize(flagged, "audit")
    return (
        Slices(flagged, PARTITION_KEYS, ["record_offset"])
        .with_max_before(flagged, "trade_time", "newest_before")
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("keyless").alias("keyless"),
            F.count_if("misrouted").alias("misrouted"),
            F.count("trade_time").alias("timed"),
            F.count_if(F.col("trade_time") < F.col("newest_before")).alias(
                "out_of_order"
            ),
        )
    )
