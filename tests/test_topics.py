"""Test topic locations and Kafka connector settings. The broker address is never contacted."""

import pytest

from tests.made_up import timestamp_at, record
from tickweir.schemas import TOPIC_RECORDS
from tickweir.sources.topics import (
    LATEST,
    PRODUCER_OPTIONS,
    KafkaTopics,
    Subscription,
    TopicDump,
    TopicFolders,
    BacklogBounds,
    open_topics,
)


def test_open_topics_selects_backend_by_location(spark, work):
    assert isinstance(open_topics(spark, "kafka://broker.example:9092"), KafkaTopics)
    assert isinstance(open_topics(spark, f"{work}/log.parquet/"), TopicDump)
    assert isinstance(open_topics(spark, f"{work}/topics"), TopicFolders)


def test_subscriptions_map_to_connector_options(spark):
    get_options = open_topics(spark, "kafka://broker.example:9092").consumer_options
    list_options = get_options(Subscription(["a", "b"], start=LATEST))
    assert list_options["kafka.bootstrap.servers"] == "broker.example:9092"
    assert (list_options["subscribe"], list_options["startingOffsets"]) == (
        "a,b",
        "latest",
    )
    assert (
        get_options(Subscription(prefix="trades."))["subscribePattern"] == r"trades\..*"
    )

    resumed = get_options(
        Subscription(prefix="t_"), BacklogBounds(appended_from=77, files_until=0)
    )
    assert (resumed["startingTimestamp"], resumed["subscribePattern"]) == ("77", "t_.*")
    assert not {"assign", "startingOffsets"} & resumed.keys()


def test_client_options_are_passed_to_consumer_and_producer(spark):
    client_options = {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "1000"}
    topics = open_topics(spark, "kafka://broker.example:9092", **client_options)
    assert client_options.items() <= topics.consumer_options(Subscription()).items()
    assert topics.producer_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        **PRODUCER_OPTIONS,
    }


def test_rejects_invalid_starting_offset():
    with pytest.raises(ValueError, match="start must be"):
        Subscription(start="newest")


def test_hot_key_is_sent_in_arrival_order_in_bounded_batches(spark):
    records = spark.range(5000).selectExpr(
        "'t' AS topic",
        "'hot' AS record_key",
        "string(4999 - id) AS payload",
        "timestamp_millis(-id) AS appended_at",
        "id AS source_id",
    )
    batches = [df.collect() for df in KafkaTopics.as_sends(records, in_order=True)]
    assert sum(batches, []) == [("t", "hot", str(n)) for n in range(5000)]
    assert max(map(len, batches)) < 1300
    (unordered,) = KafkaTopics.as_sends(records, in_order=False)
    assert unordered.columns == ["topic", "key", "value"]


def test_detects_invalid_topics_and_oversized_messages_before_sending(spark):
    cases = [("a.B_9-", "{}", None), ("a" * 249, "{}", None)]
    cases += [("a", "x" * 2**20, "message_too_large")]
    cases += [
        (name, "{}", "illegal_topic")
        for name in ("", "..", "a b", "é", "a\n", "a" * 250)
    ]
    records = spark.createDataFrame(
        cases, "topic string, payload string, expected string"
    )
    reject_reason = open_topics(spark, "kafka://broker.example:9092").refusal()
    reasons = (
        records.selectExpr("*", "'key' AS record_key").select(reject_reason).collect()
    )
    assert [row[0] for row in reasons] == [case[2] for case in cases]


def test_converts_connector_rows_to_topic_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    row = (b"btcusdt", "é".encode(), "crypto_trades_btcusdt", 0, 7, timestamp_at(0))
    actual = KafkaTopics.as_records(spark.createDataFrame([row], schema))
    expected = spark.createDataFrame([record(7, "é")], TOPIC_RECORDS)
    assert (actual.dtypes, actual.collect()) == (expected.dtypes, expected.collect())
