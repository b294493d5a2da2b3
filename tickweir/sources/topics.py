"""Topic sources backed by a Kafka broker, directories, or a Parquet dump of a broker log.

All three return rows with the ``schemas.TOPIC_RECORDS`` schema, so they are interchangeable.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir import schemas
from tickweir.files import Folder
from tickweir.functions.columns import is_true
from tickweir.operators import broker
from tickweir.operators.joins import (
    broadcast_if_small,
    get_broadcast_row_limit,
    look_up,
)
from tickweir.operators.slicing import Slices, get_slice_row_limit
from tickweir.session import tuned
from tickweir.sinks.snapshots import SnapshotStore
from tickweir.sinks.stores import safe_partition_value
from tickweir.sinks.table import BATCH, BatchId, Table
from tickweir.sources.archive import GZIP_TEXT_OPTIONS
from tickweir.sources.tables import stream_parquet, table_path

EARLIEST = "earliest"
LATEST = "latest"

POSITIONS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"

# Producer settings: wait for all replicas, retry five times, batch for 5 ms, compress.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "gzip",
}

# Rejection reasons for records that cannot be published.
ILLEGAL_TOPIC = "illegal_topic"
MESSAGE_TOO_LARGE = "message_too_large"

# Kafka's topic naming rule, default producer request size limit, and per-record framing overhead.
_LEGAL_TOPIC_PATTERN = r"\A(?!\.\.?\z)[A-Za-z0-9._-]{1,249}\z"
_MAX_REQUEST_BYTES = 1 << 20
_FRAMING_BYTES = 128

_BROKER_SCHEME = "kafka://"
_ARRIVAL_ORDER = ("appended_at", "source_id")


@dataclass(frozen=True)
class Subscription:
    """The topics a job reads, and its starting offsets when no checkpoint exists.

    An explicit ``topics`` list takes precedence over ``prefix``. ``positions`` (with schema
    ``POSITIONS_SCHEMA``) takes precedence over ``start``.
    """

    topics: Sequence[str] | None = None
    prefix: str = ""
    start: str = EARLIEST
    positions: DataFrame | None = None

    def __post_init__(self):
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST!r} or {LATEST!r}, not {self.start!r}"
            )

    def covers(self, topic: Column) -> Column:
        """Return a predicate that is true when ``topic`` matches the subscription."""
        if self.topics is None:
            return topic.startswith(self.prefix)
        return topic.isin(list(self.topics))


ALL_TOPICS = Subscription()


class BacklogBounds(NamedTuple):
    """Time bounds of the unread backlog when a job first started, in epoch milliseconds.

    No unread record predates ``appended_from``. Files written after ``files_until`` are new.
    """

    appended_from: int
    files_until: int


class Topics(ABC):
    """A set of topics. ``options`` are passed to the stream reader, e.g. to limit batch size."""

    def __init__(self, spark: SparkSession, location: str, **options: str):
        self.spark = spark
        self.location = location
        self.options = options

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all records currently in the topics."""

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Return a single stream of the subscribed records for the job that owns ``checkpoint``.

        Topics and partitions created after the first start are read from the earliest offset.
        """
        positions = self._positions(subscription)
        if positions is None:
            return self._stream(subscription, None)
        # Persist the starting offsets on the first run only, so a restart does not skip records.
        folder = Folder(self.spark, checkpoint)
        start_offsets = Table(self.spark, f"{checkpoint}/start", POSITIONS_SCHEMA)
        if not folder.read_note("start.unread"):
            start_offsets.overwrite(positions)
            folder.write_note(
                "start.unread", json.dumps(self._find_unread(start_offsets.read()))
            )
        records = self._stream(
            subscription, BacklogBounds(*json.loads(folder.read_note("start.unread")))
        )
        joined = records.join(
            broadcast_if_small(start_offsets.read()), broker.PARTITION_KEYS, "left"
        )
        return joined.filter(_is_unread()).drop("next_offset")

    def create(self) -> None:
        """Initialize the topics so consumers can start before anything is published."""

    def refusal(self) -> Column:
        """Return each record's permanent rejection reason, or null if it can be published."""
        return F.when(~F.col("topic").rlike(_LEGAL_TOPIC_PATTERN), ILLEGAL_TOPIC)

    def publish(
        self, records: DataFrame, batch_id: BatchId, in_order: bool = True
    ) -> None:
        """Publish ``records`` (topic, record_key, payload, appended_at, source_id).

        Records rejected by ``refusal`` must already be filtered out. If ``in_order`` is set,
        records with the same key are ordered by ``appended_at``, then ``source_id``.
        """
        raise TypeError(f"{type(self).__name__} can only be read")

    @abstractmethod
    def _stream(
        self, subscription: Subscription, backlog: BacklogBounds | None
    ) -> DataFrame:
        """Stream the subscribed records, using ``backlog`` to skip data where that is cheap."""

    def _positions(self, subscription: Subscription) -> DataFrame | None:
        if subscription.positions is None and subscription.start == LATEST:
            return broker.offsets(self.read()).withColumnRenamed(
                "end_offset", "next_offset"
            )
        return subscription.positions

    def _file_time(self, records: DataFrame) -> Column:
        """Return each record's file modification time, or null if it cannot speed up a resume."""
        return F.lit(None).cast("timestamp")

    def _find_unread(self, positions: DataFrame) -> BacklogBounds:
        records = self.read()
        with_file_time = records.withColumn("file_time", self._file_time(records))
        oldest_unread = F.min(F.when(_is_unread(), F.col("appended_at")))
        bound_exprs = F.coalesce(oldest_unread, F.max("appended_at")), F.max(
            "file_time"
        )
        bounds = look_up(with_file_time, positions, broker.PARTITION_KEYS).agg(
            *map(F.unix_millis, bound_exprs)
        )
        return BacklogBounds(*[bound or 0 for bound in bounds.first()])


class KafkaTopics(Topics):
    """Topics on the broker at ``location``. Requires Spark's Kafka connector on the classpath.

    Spark's Kafka sink is at-least-once, so retrying a failed batch can publish a trade twice.
    ``streaming.dedup`` removes these duplicates.
    """

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.consumer_options(ALL_TOPICS)
        )
        return self.as_records(reader.load())

    def refusal(self) -> Column:
        limit = int(self.options.get("kafka.max.request.size", _MAX_REQUEST_BYTES))
        size = F.octet_length("record_key") + F.octet_length("payload") + _FRAMING_BYTES
        return F.coalesce(super().refusal(), F.when(size > limit, MESSAGE_TOO_LARGE))

    def publish(
        self, records: DataFrame, batch_id: BatchId, in_order: bool = True
    ) -> None:
        for kafka_df in self.as_sends(records, in_order):
            kafka_df.write.format("kafka").options(**self.producer_options()).save()

    def consumer_options(
        self, subscription: Subscription, backlog: BacklogBounds | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options for ``subscription``."""
        options = {
            "kafka.bootstrap.servers": self.location,
            # Avoid skew: otherwise one task would read all records of the highest-volume symbol.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if backlog is None:
            options["startingOffsets"] = subscription.start
        else:
            # Start from a timestamp, since explicit offsets would pin the set of partitions.
            options["startingTimestamp"] = str(backlog.appended_from)
            options["startingOffsetsByTimestampStrategy"] = LATEST
        if subscription.topics is not None:
            options["subscribe"] = ",".join(subscription.topics)
        else:
            options["subscribePattern"] = re.escape(subscription.prefix) + ".*"
        return options | self.options

    def producer_options(self) -> dict[str, str]:
        """Merge ``PRODUCER_OPTIONS`` with the broker address and any ``kafka.*`` overrides."""
        overrides = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.location,
            **PRODUCER_OPTIONS,
            **overrides,
        }

    @staticmethod
    def as_records(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to topic records."""
        return kafka_df.select(
            "topic",
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("record_offset"),
            F.col("timestamp").alias("appended_at"),
            F.col("key").cast("string").alias("record_key"),
            F.col("value").cast("string").alias("payload"),
        )

    @staticmethod
    def as_sends(records: DataFrame, in_order: bool) -> Iterator[DataFrame]:
        """Convert records to Kafka sink rows, yielding slices to be written sequentially.

        Per-key ordering requires a single task to send each key, so ordered slices are sized to
        fit one task.
        """
        columns = (
            "topic",
            F.col("record_key").alias("key"),
            F.col("payload").alias("value"),
        )
        if not in_order:
            yield records.select(*columns)
            return
        slices = Slices(
            records,
            [],
            _ARRIVAL_ORDER,
            min_rows=get_slice_row_limit(records.sparkSession),
        )
        for slice_df in slices.one_by_one(records):
            by_key = slice_df.repartition("record_key")
            yield by_key.sortWithinPartitions("record_key", *_ARRIVAL_ORDER).select(
                *columns
            )

    def _positions(self, subscription: Subscription) -> DataFrame | None:
        return subscription.positions

    def _stream(
        self, subscription: Subscription, backlog: BacklogBounds | None
    ) -> DataFrame:
        options = self.consumer_options(subscription, backlog)
        return self.as_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


class TopicDump(Topics):
    """A broker log saved as a Parquet table."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.TOPIC_RECORDS).parquet(self.location)

    def _file_time(self, records: DataFrame) -> Column:
        return records.metadataColumn("_metadata")["file_modification_time"]

    def _stream(
        self, subscription: Subscription, backlog: BacklogBounds | None
    ) -> DataFrame:
        records = stream_parquet(
            self.spark, self.location, schemas.TOPIC_RECORDS, **self.options
        )
        if backlog is not None:
            # Separate filters allow file and row group pruning; a single OR predicate does not.
            is_new = self._file_time(records) > F.timestamp_millis(
                F.lit(backlog.files_until)
            )
            is_recent = F.col("appended_at") >= F.timestamp_millis(
                F.lit(backlog.appended_from)
            )
            records = records.filter(is_new).union(records.filter(~is_new & is_recent))
        return records.filter(subscription.covers(F.col("topic")))


class TopicFolders(Topics):
    """One directory of gzip-compressed text files per topic, with exactly-once writes.

    Each line has these tab-separated fields: topic, offset, append time in epoch microseconds, key,
    source ID (the record's ID before publishing) and payload. Topic and key are URL-encoded. Each
    topic has one partition, with offsets assigned from 0 in publish order. With ``strict_names``,
    topic names that are invalid in Kafka are rejected. Only one job may publish at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        strict_names: bool = False,
        **options: str,
    ):
        super().__init__(spark, location, recursiveFileLookup="true", **options)
        self._strict_names = strict_names
        self._table = _TopicTable(spark, location)
        schema = "topic string, first_offset bigint, end_offset bigint"
        self._offsets = SnapshotStore(spark, f"{location}/_offsets", schema)

    def create(self) -> None:
        self._table.create()

    def read(self) -> DataFrame:
        return self.read_with_source_ids().drop("source_id")

    def read_with_source_ids(self) -> DataFrame:
        """Read all records, including the ``source_id`` each was published with."""
        with tuned(self.spark):
            return _parse_lines(
                self.spark.read.text(self.location, recursiveFileLookup=True)
            )

    def refusal(self) -> Column:
        return F.when(F.lit(self._strict_names), super().refusal())

    def publish(
        self, records: DataFrame, batch_id: BatchId, in_order: bool = True
    ) -> None:
        """Publish in order, assigning offsets by slice so a hot topic is written in parallel."""
        if self._table.holds(batch_id):
            return
        offset_ranges = self._offsets.publish(self._reserve_offsets(records), batch_id)
        totals = F.count("*"), F.zeroifnull(
            F.sum(F.col("end_offset") - F.col("first_offset"))
        )
        topic_count, record_count = offset_ranges.agg(*totals).first()
        joined = look_up(
            records,
            offset_ranges,
            ["topic"],
            topic_count <= get_broadcast_row_limit(self.spark),
        )
        slices = Slices(records, ["topic"], _ARRIVAL_ORDER, row_count=record_count)
        numbered = slices.with_sum_before(joined, F.lit(1), "earlier")
        offset = F.col("first_offset") + F.col("earlier")
        self._table.append_once(numbered.withColumn("record_offset", offset), batch_id)

    def _reserve_offsets(self, records: DataFrame) -> DataFrame:
        """Compute the offset range for ``records`` in every known topic. Ranges may be empty."""
        end_offsets = self._offsets.read().select(
            "topic", "end_offset", F.lit(0).alias("added")
        )
        first_offset = F.sum("end_offset")
        return (
            end_offsets.union(records.select("topic", F.lit(0), F.lit(1)))
            .groupBy("topic")
            .agg(
                first_offset.alias("first_offset"),
                (first_offset + F.sum("added")).alias("end_offset"),
            )
        )

    def _stream(
        self, subscription: Subscription, backlog: BacklogBounds | None
    ) -> DataFrame:
        lines = self.spark.readStream.options(**self.options).text(self.location)
        return (
            _parse_lines(lines)
            .drop("source_id")
            .filter(subscription.covers(F.col("topic")))
        )


def open_topics(spark: SparkSession, location: str, **options: str) -> Topics:
    """Open topics from a broker (``kafka://HOST:PORT``), dump (``PATH.parquet``) or directory."""
    if location.startswith(_BROKER_SCHEME):
        return KafkaTopics(spark, location.removeprefix(_BROKER_SCHEME), **options)
    if location.rstrip("/").endswith(".parquet"):
        return TopicDump(spark, location, **options)
    return TopicFolders(spark, location, **options)


def open_topic_log(spark: SparkSession, data_dir: str, **options: str) -> TopicDump:
    """Open the ``topic_records`` input table as a topic source."""
    return TopicDump(spark, table_path(data_dir, "topic_records"), **options)


class _TopicTable(Table):
    file_format = "text"
    options = GZIP_TEXT_OPTIONS

    def __init__(self, spark: SparkSession, path: str):
        # Each (topic, batch) partition is committed atomically, so consumers see offsets in order.
        partitions = {
            "topic": safe_partition_value(F.col("topic")),
            BATCH: F.col(BATCH),
        }
        schema = f"value string, topic string, {BATCH} string"
        super().__init__(spark, path, schema, partitions, keys=["topic"])

    def _as_stored(self, df: DataFrame) -> DataFrame:
        line = F.concat_ws(
            "\t",
            F.url_encode("topic"),
            "record_offset",
            F.unix_micros("appended_at"),
            F.url_encode("record_key"),
            "source_id",
            "payload",
        )
        return (
            df.withColumn("folder", self.partitions["topic"])
            .sortWithinPartitions("folder", BATCH, "record_offset")
            .select(line.alias("value"), F.col("folder").alias("topic"), BATCH)
        )


def _parse_lines(lines: DataFrame) -> DataFrame:
    fields = F.col("cells")
    return lines.select(F.split("value", "\t", 6).alias("cells")).select(
        F.url_decode(fields[0]).alias("topic"),
        F.lit(0).cast("bigint").alias("partition_id"),
        fields[1].cast("bigint").alias("record_offset"),
        F.timestamp_micros(fields[2].cast("bigint")).alias("appended_at"),
        F.url_decode(fields[3]).alias("record_key"),
        fields[5].alias("payload"),
        fields[4].cast("bigint").alias("source_id"),
    )


def _is_unread() -> Column:
    return ~is_true(F.col("record_offset") < F.col("next_offset"))
