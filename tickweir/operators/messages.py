"""Schema, JSON serialization and topic routing for the ten-field trade message."""

from collections.abc import Iterable, Sequence
from itertools import repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import TOPIC_PREFIX, UNKNOWN_KEY
from tickweir.functions import clock, json_values, large_json
from tickweir.functions.columns import computed_once, is_true
from tickweir.functions.json_values import (
    BOOLEAN,
    PLAIN_VALUE,
    POSITIVE_INTEGER,
    QUOTED_DIGITS,
    QUOTED_WORD,
)
from tickweir.functions.numbers import parse_finite_double


class TradeField(NamedTuple):
    """A trade field's feed key, message key, column name, SQL type and typical value pattern."""

    feed_key: str
    message_key: str
    column: str
    sql_type: str
    usual_value: str


# The message schema, in serialization order.
FIELDS = (
    TradeField("e", "event_type", "event_type", "string", QUOTED_WORD),
    TradeField("E", "timestamp", "event_ts_ms", "bigint", POSITIVE_INTEGER),
    TradeField("s", "symbol", "symbol", "string", QUOTED_WORD),
    TradeField("t", "trade_id", "trade_id", "bigint", POSITIVE_INTEGER),
    TradeField("p", "price", "price", "string", QUOTED_DIGITS),
    TradeField("q", "quantity", "quantity", "string", QUOTED_DIGITS),
    TradeField("b", "buyer_id", "buyer_id", "bigint", POSITIVE_INTEGER),
    TradeField("a", "seller_id", "seller_id", "bigint", POSITIVE_INTEGER),
    TradeField("T", "trade_time", "trade_time", "bigint", POSITIVE_INTEGER),
    TradeField("m", "is_buyer_maker", "is_buyer_maker", "boolean", BOOLEAN),
)

ARRIVAL_ORDER = ("arrived_at", "message_id")

# Reasons a record cannot be scored.
UNREADABLE = "unreadable"
NO_SYMBOL = "no_symbol"
NO_TRADE_TIME = "no_trade_time"

_TYPES = {field.column: field.sql_type for field in FIELDS}
_PARSERS = {
    "string": json_values.string,
    "bigint": json_values.integer,
    "boolean": json_values.boolean,
}


def with_tokens(
    df: DataFrame,
    keys: Sequence[str],
    fallback_tokens: Column,
    envelope_pattern: str = "%s",
) -> DataFrame:
    """Add ``readable`` and each field's raw JSON token, given the JSON ``keys`` in field order.

    A ``payload`` that is a plain trade inside the regex ``envelope_pattern`` takes a fast path and
    is split on commas. All other rows take their tokens from the ``fallback_tokens`` array.
    """
    payload = F.col("payload")
    members = F.col("_members")
    fallback = F.col("_others")
    member_offset = envelope_pattern.count(",")

    def matches_layout(value_patterns: Iterable[str]) -> Column:
        pattern = envelope_pattern % json_values.build_object_pattern(
            dict(zip(keys, value_patterns))
        )
        return payload.rlike(rf"\A{pattern}\z")

    def extract_token(index: int) -> Column:
        fast_path_token = json_values.extract_member_token(
            members[member_offset + index], index == len(keys) - 1
        )
        return F.coalesce(fast_path_token, F.get(fallback, index))

    is_plain = matches_layout(field.usual_value for field in FIELDS) | matches_layout(
        repeat(PLAIN_VALUE)
    )
    return (
        df.withColumn("_plain", is_true(is_plain))
        .withColumn("_others", F.when(~F.col("_plain"), fallback_tokens))
        .transform(computed_once, "readable", F.col("_plain") | fallback.isNotNull())
        .withColumn("_members", F.when(F.col("_plain"), F.split(payload, ",")))
        .withColumns(
            {
                f"_{field.column}": extract_token(index)
                for index, field in enumerate(FIELDS)
            }
        )
    )


def is_readable() -> Column:
    """Return whether the payload could be parsed as a trade."""
    return F.col("readable")


def token(column: str) -> Column:
    """Return a parsed trade field as raw JSON text; SQL null only if its key was absent."""
    return F.col(f"_{column}")


def typed_field(column: str) -> Column:
    """Return a parsed trade field as its SQL type, or null if it has the wrong JSON type."""
    return _PARSERS[_TYPES[column]](token(column))


def typed_fields() -> list[Column]:
    """Return the ten typed columns. An invalid field does not affect the others."""
    return [typed_field(field.column).alias(field.column) for field in FIELDS]


def with_numbers(parsed: DataFrame, *columns: str) -> DataFrame:
    """Parse the fields in ``columns``, quoted or not, as finite doubles; invalid values become null."""
    unquoted = parsed.withColumns(
        {name: json_values.unquote(token(name)) for name in columns}
    )
    return unquoted.withColumns({name: parse_finite_double(name) for name in columns})


def parse(records: DataFrame) -> DataFrame:
    """Add the field tokens of each ``payload``, which is ``readable`` if it is a JSON object."""
    keys = [field.message_key for field in FIELDS]
    json_tokens = json_values.extract_tokens(json_values.parse(F.col("payload")), keys)
    large_json_tokens = large_json.parse_fallback(F.col("payload"), keys)["tokens"]
    return with_tokens(records, keys, F.coalesce(large_json_tokens, json_tokens))


def decode(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Decode payloads into ``readable`` and the ten typed columns, keeping ``passthrough_columns``."""
    return parse(records).select(*passthrough_columns, is_readable(), *typed_fields())


def decode_for_scoring(records: DataFrame) -> DataFrame:
    """Add ``symbol``, ``trade_time``, a numeric ``price``, and a ``reason`` for unscorable records."""
    reason = (
        F.when(~is_readable(), UNREADABLE)
        .when(F.col("symbol").isNull(), NO_SYMBOL)
        .when(~is_true(clock.is_storable_ms("trade_time")), NO_TRADE_TIME)
    )
    typed_columns = {name: typed_field(name) for name in ("symbol", "trade_time")}
    trades = with_numbers(parse(records), "price").withColumns(typed_columns)
    return trades.select(
        *records.columns, *typed_columns, "price", reason.alias("reason")
    )


def routing_columns(symbol: Column, prefix: str = TOPIC_PREFIX) -> list[Column]:
    """Return a symbol's ``topic`` and ``record_key``. Keying by symbol keeps its trades in order."""
    key = F.coalesce(F.lower(symbol), F.lit(UNKNOWN_KEY))
    return [F.concat(F.lit(prefix), key).alias("topic"), key.alias("record_key")]


def encode(messages: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Serialize typed messages as producer records. Nulls are written out for a lossless round trip."""
    body = F.struct(*[F.col(f.column).alias(f.message_key) for f in FIELDS])
    return messages.select(
        *routing_columns(F.col("symbol"), prefix),
        F.col("message_id").alias("source_id"),
        F.col("arrived_at").alias("appended_at"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"),
    )


def build_features(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Derive numeric price and quantity, event time and date from typed messages.

    Values that fail to cast become null and set ``cast_failed``. With ``strict``, an invalid price
    or quantity fails the query instead.
    """
    converted = messages.withColumns(
        {
            "price_value": parse_finite_double("price"),
            "quantity_value": parse_finite_double("quantity"),
            "trade_time_value": clock.event_time("trade_time"),
        }
    )

    def cast_failed(name: str) -> Column:
        return F.col(name).isNotNull() & F.col(f"{name}_value").isNull()

    def get_numeric_column(name: str) -> Column:
        value = F.col(f"{name}_value")
        if strict:
            error_message = F.format_string(
                f"message %s: unreadable {name} '%s'", "message_id", name
            )
            value = F.when(cast_failed(name), F.raise_error(error_message)).otherwise(
                value
            )
        return value.alias(name)

    return converted.select(
        "message_id",
        "symbol",
        get_numeric_column("price"),
        get_numeric_column("quantity"),
        "is_buyer_maker",
        F.col("trade_time_value").alias("event_time"),
        clock.row_date("trade_time_value").alias("row_date"),
        (
            cast_failed("price") | cast_failed("quantity") | cast_failed("trade_time")
        ).alias("cast_failed"),
    )


def arrival_order_struct(*columns: str | Column) -> Column:
    """Wrap ``columns`` in a struct that sorts by arrival order, for use with ``min`` and ``max``."""
    return F.struct(*ARRIVAL_ORDER, *columns)


def has_trade_key() -> Column:
    """Return whether a row has the symbol and trade ID that form its deduplication key."""
    return F.col("symbol").isNotNull() & F.col("trade_id").isNotNull()
