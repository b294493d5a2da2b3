"""Convert messages to rows of the ``trades`` time-series table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import UNKNOWN_SYMBOL
from tickweir.functions import clock, json_values
from tickweir.functions.columns import computed_once, fill_template, is_true
from tickweir.functions.numbers import parse_finite_double, is_integer_text
from tickweir.operators import messages
from tickweir.operators.messages import UNREADABLE, token
from tickweir.schemas import RECORD_ID_COLUMNS, TRADE_COLUMNS

# Rejection reasons for records that parse but cannot be written.
INVALID_FIELD = "invalid_field"
WRITE_FAILED = "write_failed"

# One trade in line protocol: measurement and tag, fields, then the time in epoch nanoseconds.
LINE_FORMAT = "trades,symbol=%s price=%s,quantity=%s,is_buyer_maker=%si %s"


def coerce(records: DataFrame) -> DataFrame:
    """Add the trade columns to each topic record, and a ``reason`` if it is rejected.

    Missing fields default to 0, ``UNKNOWN`` or the broker append time, which unlike the wall clock
    is stable across replays. A non-numeric price, quantity or time is rejected as ``invalid_field``.
    A symbol or time that the table cannot store is rejected as ``write_failed``.
    """
    time_token = token("trade_time")
    time_text = json_values.unquote(time_token)
    coerced_columns = {
        "symbol": _default_if_absent(
            "symbol", F.upper(messages.typed_field("symbol")), UNKNOWN_SYMBOL
        ),
        "price": _default_if_absent("price", F.col("price"), 0.0),
        "quantity": _default_if_absent("quantity", F.col("quantity"), 0.0),
        "is_buyer_maker": json_values.is_truthy(token("is_buyer_maker")).cast("int"),
        "trade_id": messages.typed_field("trade_id"),
        "millis": F.when(
            json_values.is_number(time_token) | is_integer_text(time_text), time_text
        ),
    }
    # A double represents every storable millisecond exactly, and the bigint cast truncates any fraction.
    sent_at = clock.from_epoch_ms(F.col("millis").try_cast("double").try_cast("bigint"))
    reason = (
        F.when(~messages.is_readable(), UNREADABLE)
        .when(F.col("price").isNull() | F.col("quantity").isNull(), INVALID_FIELD)
        .when(time_token.isNotNull() & F.col("millis").isNull(), INVALID_FIELD)
        .when(F.col("symbol").isNull() | F.col("traded_at").isNull(), WRITE_FAILED)
    )
    trades = (
        messages.with_numbers(messages.parse(records), "price", "quantity")
        .withColumns(coerced_columns)
        .withColumn(
            "traded_at", _default_if_absent("trade_time", sent_at, F.col("appended_at"))
        )
    )
    with_reason = computed_once(trades, "reason", reason)
    return with_reason.select(*records.columns, *TRADE_COLUMNS, "reason")


def is_accepted() -> Column:
    """Return whether a record has no rejection ``reason``."""
    return F.col("reason").isNull()


def rejects(coerced: DataFrame) -> DataFrame:
    """Return rejected records with their rejection reason and original payload."""
    return coerced.filter(~is_accepted()).select(
        *RECORD_ID_COLUMNS, "reason", "payload"
    )


def count_by_topic(coerced: DataFrame) -> DataFrame:
    """Count each topic's records by outcome. ``attempted`` includes failed writes."""
    reason = F.col("reason")
    failed_count = F.count_if(reason == WRITE_FAILED)
    written_count = F.count_if(is_accepted())
    return coerced.groupBy("topic").agg(
        F.count("*").alias("consumed"),
        F.count_if(reason == UNREADABLE).alias("unreadable"),
        F.count_if(reason == INVALID_FIELD).alias("invalid_field"),
        (failed_count + written_count).alias("attempted"),
        failed_count.alias("write_failed"),
        written_count.alias("written"),
    )


def convert_messages(typed_messages: DataFrame) -> DataFrame:
    """Add a ``trade`` struct to each typed message; null if a required field is missing or invalid."""
    trade = F.struct(
        F.upper("symbol").alias("symbol"),
        parse_finite_double("price").alias("price"),
        parse_finite_double("quantity").alias("quantity"),
        is_true(F.col("is_buyer_maker")).cast("int").alias("is_buyer_maker"),
        clock.from_epoch_ms("trade_time").alias("traded_at"),
        "trade_id",
    )
    is_complete = F.lit(True)
    for name in ("symbol", "price", "quantity", "traded_at"):
        is_complete &= F.col("trade")[name].isNotNull()
    converted = computed_once(typed_messages, "trade", trade)
    return converted.withColumn("trade", F.when(is_complete, F.col("trade")))


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Keep the earliest row of each trade, with the trade's original row count in ``copies``.

    Rows without a trade ID or a known symbol cannot be deduplicated and are all kept.
    """
    has_dedup_key = messages.has_trade_key() & (F.col("symbol") != UNKNOWN_SYMBOL)
    sort_key = F.struct(
        "traded_at",
        F.isnull("price").alias("no_price"),
        "price",
        F.isnull("quantity").alias("no_quantity"),
        "quantity",
        "is_buyer_maker",
    )
    deduplicated = (
        trades.filter(has_dedup_key)
        .groupBy("trade_id", "symbol")
        .agg(F.min(sort_key).alias("kept"), F.count("*").alias("copies"))
        .select("symbol", "trade_id", "kept.*", "copies")
        .select(*TRADE_COLUMNS, "copies")
    )
    return deduplicated.union(
        trades.filter(~has_dedup_key).select(*TRADE_COLUMNS, F.lit(1))
    )


def to_line_protocol(trades: DataFrame) -> DataFrame:
    """Serialize trades that have a price and a quantity to line protocol, in the ``line`` column."""
    value_columns = ("price", "quantity", "is_buyer_maker", "time_ns")
    return (
        trades.filter(F.col("price").isNotNull() & F.col("quantity").isNotNull())
        .withColumn("time_ns", F.unix_micros("traded_at") * 1000)
        .select("symbol", *value_columns)
        .withColumn(
            "line", fill_template(LINE_FORMAT, F.upper("symbol"), *value_columns)
        )
    )


def _default_if_absent(field: str, value: Column, default) -> Column:
    return F.coalesce(value, F.when(token(field).isNull(), default))
