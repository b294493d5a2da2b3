"""Parse raw feed frames into trade messages.

A valid frame looks like ``{"stream": ..., "data": {"s": ..., "p": ..., "q": ..., "T": ...}}``.
``classify`` parses each frame once; the other functions operate on its output.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import TOPIC_PREFIX
from tickweir.functions import json_values, large_json
from tickweir.functions.columns import bind, computed_once, is_true
from tickweir.operators import messages
from tickweir.operators.messages import FIELDS, is_readable, token

PUBLISHED = "published"
BAD_JSON = "bad_json"
NOT_ENVELOPED = "not_enveloped"
MISSING_FIELDS = "missing_fields"
OTHER_ERROR = "other_error"
SEND_FAILED = "send_failed"

# A trade is published only if it has these keys; their values may be null.
REQUIRED_FIELDS = ("price", "quantity", "trade_time")

_ENVELOPE_PATTERN = rf'\{{"stream": ?{json_values.PLAIN_VALUE}, ?"data": ?%s\}}'


def classify(frames: DataFrame) -> DataFrame:
    """Add each frame's ``outcome`` and the raw JSON tokens of its trade fields."""
    keys = [field.feed_key for field in FIELDS]
    fallback_result = large_json.parse_fallback(
        F.col("payload"), keys, envelope=("stream", "data")
    )
    frames = frames.withColumn("_large", fallback_result)
    document = json_values.parse(F.coalesce("_large.outline", "payload"))

    def extract_trade_tokens(envelope: Column) -> Column:
        tokens = json_values.extract_tokens(envelope, keys, "$.data")
        return F.when(json_values.has_key(envelope, "stream"), tokens)

    fallback_tokens = F.coalesce("_large.tokens", bind(document, extract_trade_tokens))
    parsed = messages.with_tokens(frames, keys, fallback_tokens, _ENVELOPE_PATTERN)
    outcome = F.when(is_readable(), _trade_outcome()).otherwise(
        bind(document, _non_envelope_outcome)
    )
    return computed_once(parsed, "outcome", outcome)


def is_published() -> Column:
    """Return whether a classified frame is published to a topic."""
    return F.col("outcome") == PUBLISHED


def normalize(classified: DataFrame) -> DataFrame:
    """Convert published frames to typed messages with descriptive column names."""
    return classified.filter(is_published()).select(
        "frame_id", *messages.typed_fields()
    )


def route(classified: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Assign each frame a topic and key, replacing ``payload`` with the message if it is published.

    The message uses the descriptive field names; values and their JSON types are preserved.
    """
    message = json_values.json_object({f.message_key: token(f.column) for f in FIELDS})
    return classified.select(
        "frame_id",
        "received_at",
        "outcome",
        *messages.routing_columns(messages.typed_field("symbol"), prefix),
        F.when(is_published(), message).otherwise(F.col("payload")).alias("payload"),
    )


def mark_send_failures(routed: DataFrame, rejection_reason: Column) -> DataFrame:
    """Mark frames that their topic would reject as ``SEND_FAILED`` and add the ``reason``."""
    with_reason = routed.withColumn("reason", F.when(is_published(), rejection_reason))
    outcome = F.when(F.col("reason").isNull(), F.col("outcome")).otherwise(SEND_FAILED)
    return with_reason.withColumn("outcome", outcome)


def to_records(routed: DataFrame) -> DataFrame:
    """Filter routed frames to the published ones and convert them to producer records."""
    column_mapping = {"frame_id": "source_id", "received_at": "appended_at"}
    return (
        routed.filter(is_published()).drop("outcome").withColumnsRenamed(column_mapping)
    )


def rejects(classified: DataFrame) -> DataFrame:
    """Return unpublished frames with their outcome and original payload."""
    return classified.filter(~is_published()).select(
        "frame_id", "received_at", "outcome", "payload"
    )


def count_outcomes(classified: DataFrame, *group_columns: Column) -> DataFrame:
    """Count frames by outcome and any additional ``group_columns``."""
    return classified.groupBy("outcome", *group_columns).agg(
        F.count("*").alias("frame_count")
    )


def summarize_topic_load(records: DataFrame) -> DataFrame:
    """Return the record count and time range for each topic and key."""
    return records.groupBy("topic", "record_key").agg(
        F.count("*").alias("message_count"),
        F.min("appended_at").alias("first_received_at"),
        F.max("appended_at").alias("last_received_at"),
    )


def _trade_outcome() -> Column:
    """Classify a valid envelope. A non-string symbol cannot name a topic and is reported first."""
    symbol = token("symbol")
    has_missing_fields = reduce(or_, [token(name).isNull() for name in REQUIRED_FIELDS])
    return (
        F.when(symbol.isNotNull() & ~json_values.is_string(symbol), OTHER_ERROR)
        .when(has_missing_fields, MISSING_FIELDS)
        .otherwise(PUBLISHED)
    )


def _non_envelope_outcome(document: Column) -> Column:
    """Classify any other frame as invalid JSON, an ignorable message or a malformed envelope."""
    json_type = F.substring_index(F.schema_of_variant(document), "<", 1)

    def document_contains(key: str) -> Column:
        return is_true(
            F.when(json_type == "OBJECT", json_values.has_key(document, key))
            .when(
                json_type == "ARRAY",
                F.array_contains(document.try_cast("array<string>"), key),
            )
            .when(json_type == "STRING", document.try_cast("string").contains(key))
        )

    is_ignorable = json_type.isin("OBJECT", "ARRAY", "STRING") & ~(
        document_contains("stream") & document_contains("data")
    )
    return (
        F.when(document.isNull(), BAD_JSON)
        .when(is_ignorable, NOT_ENVELOPED)
        .otherwise(OTHER_ERROR)
    )
