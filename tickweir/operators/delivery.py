"""Delivery checks for late, duplicate and missing trades, and for feed outages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import LATENESS_SECONDS, UNKNOWN_SYMBOL
from tickweir.functions import clock
from tickweir.functions.columns import is_true
from tickweir.operators import risk
from tickweir.operators.messages import (
    ARRIVAL_ORDER,
    arrival_order_struct,
    has_trade_key,
)
from tickweir.operators.slicing import Slices
from tickweir.workspace import materialize


def find_late_messages(
    messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Return messages that arrive at or behind their symbol's watermark, with the lag in seconds."""
    events = messages.filter(risk.is_scorable()).select(
        *ARRIVAL_ORDER, "symbol", clock.event_time("trade_time").alias("event_time")
    )
    seconds_behind = F.unix_seconds("watermark_at") - F.unix_seconds("event_time")
    return (
        Slices(events, ["symbol"], ARRIVAL_ORDER, row_count=messages.count())
        .with_max_before(events, "event_time", "newest_before")
        .withColumn(
            "watermark_at", clock.plus_seconds("newest_before", -lateness_seconds)
        )
        .withColumn("seconds_behind", seconds_behind)
        .select("message_id", "symbol", "event_time", "watermark_at", "seconds_behind")
        .filter(F.col("seconds_behind") >= 0)
    )


def find_alert_corrections(
    messages: DataFrame, rules: risk.RiskRules = risk.DEFAULT_RULES
) -> DataFrame:
    """Return messages whose risk is critical when scored with late data, without it, or both.

    The first pass's score is carried through the second pass as a column to avoid a join.
    """
    row_count = messages.count()
    event_time = clock.event_time("trade_time").alias("event_time")
    trades = risk.select_scorable(messages, "arrived_at", event_time)
    full_scores = risk.score(trades, rules=rules, row_count=row_count)
    full_scores = materialize(
        full_scores.select(*trades.columns, F.col("risk_score").alias("full_risk")),
        "full-risk",
    )
    arrival_slices = Slices(full_scores, ["symbol"], ARRIVAL_ORDER, row_count=row_count)
    with_prior_max = arrival_slices.with_max_before(
        full_scores, "event_time", "newest_before"
    )
    is_late = is_true(F.col("event_time") < F.col("newest_before")).alias("is_late")
    flagged = materialize(
        with_prior_max.select(*full_scores.columns, is_late).drop("arrived_at"),
        "judged",
    )

    live_scores = risk.score(
        flagged.filter("not is_late"), rules=rules, row_count=row_count
    )
    alerted, should_alert = (
        is_true(rules.is_outlier(name)) for name in ("live_risk", "full_risk")
    )
    verdict = (
        F.when(~alerted, "missed")
        .when(should_alert, "confirmed")
        .otherwise("withdrawn")
    )
    return (
        live_scores.select(*flagged.columns, F.col("risk_score").alias("live_risk"))
        .unionByName(flagged.filter("is_late"), allowMissingColumns=True)
        .filter(alerted | should_alert)
        .select(
            "message_id",
            "symbol",
            "event_time",
            "price",
            "is_late",
            "live_risk",
            "full_risk",
        )
        .withColumn("verdict", verdict)
    )


def find_duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Return trades delivered more than once, with their delivery and distinct version counts."""
    keyed_messages = messages.filter(has_trade_key())
    value_columns = ("price", "quantity", "trade_time", "is_buyer_maker")
    versions = keyed_messages.groupBy("trade_id", "symbol", *value_columns).agg(
        F.count("*").alias("deliveries"),
        F.min(arrival_order_struct()).alias("first"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return (
        versions.groupBy("trade_id", "symbol")
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            F.count("*").alias("version_count"),
            F.min("first").alias("first"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("delivery_count") > 1)
        .select(
            "symbol",
            "trade_id",
            "delivery_count",
            "version_count",
            F.col("first.message_id").alias("first_message_id"),
            F.col("first.arrived_at").alias("first_arrived_at"),
            "last_arrived_at",
        )
    )


def find_trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Return the ranges of missing trade IDs between each symbol's landed trades."""
    keyed_trades = trades.filter(
        F.col("trade_id").isNotNull() & (F.col("symbol") != UNKNOWN_SYMBOL)
    )
    first_seen = keyed_trades.groupBy("symbol", "trade_id").agg(
        F.min("traded_at").alias("after_at")
    )
    trade_ids = materialize(first_seen, "ids")
    gap_start = F.col("previous_id") + 1
    gap_end = F.col("trade_id") - 1
    return (
        Slices(trade_ids, ["symbol"], ["trade_id"])
        .with_previous(trade_ids, {"previous_id": "trade_id", "before_at": "after_at"})
        .filter(gap_start < F.col("trade_id"))
        .select(
            "symbol",
            gap_start.alias("first_missing_id"),
            gap_end.alias("last_missing_id"),
            F.try_subtract(gap_end, F.col("previous_id")).alias("missing_count"),
            "before_at",
            "after_at",
        )
    )


def reconcile(messages: DataFrame, trades: DataFrame) -> DataFrame:
    """Count trades found only in the stream, only in the table, or in both, per symbol and hour.

    Each trade is counted in the hour of its earliest timestamp.
    """
    key_columns = [F.upper("symbol").alias("symbol"), "trade_id"]
    timestamped_messages = messages.filter(clock.is_storable_ms("trade_time"))
    combined = trades.select(
        *key_columns, "traded_at", F.lit(True).alias("is_landed")
    ).union(
        timestamped_messages.select(
            *key_columns, F.timestamp_millis("trade_time"), F.lit(False)
        )
    )
    in_stream = F.col("streamed")
    landed_count = F.col("landings")
    return (
        combined.filter(has_trade_key())
        .groupBy("symbol", "trade_id")
        .agg(
            F.min("traded_at").alias("first_at"),
            F.bool_or(~F.col("is_landed")).alias("streamed"),
            F.count_if("is_landed").alias("landings"),
        )
        .groupBy(
            "symbol", clock.bucket_start("first_at", clock.HOUR).alias("bucket_start")
        )
        .agg(
            F.count_if(in_stream & (landed_count > 0)).alias("in_both"),
            F.count_if(landed_count == 0).alias("only_in_messages"),
            F.count_if(~in_stream).alias("only_in_table"),
            F.count_if(landed_count > 1).alias("landed_repeatedly"),
        )
    )


def compare_row_counts(stores: Mapping[str, DataFrame], group_column: str) -> DataFrame:
    """Count rows per ``group_column`` value, with one count column for each store."""
    tagged_dfs = [
        df.select(group_column, F.lit(name).alias("store"))
        for name, df in stores.items()
    ]
    counts = [F.count_if(F.col("store") == name).alias(name) for name in stores]
    return reduce(DataFrame.union, tagged_dfs).groupBy(group_column).agg(*counts)


def find_connection_outages(frames: DataFrame) -> DataFrame:
    """Return each feed connection's longest gap between frames and the downtime preceding the connection."""
    arrivals = frames.select("connection_id", "received_at", "frame_id")
    connections = (
        Slices(arrivals, ["connection_id"], ["received_at", "frame_id"])
        .with_previous(arrivals, {"previous_at": "received_at"})
        .groupBy("connection_id")
        .agg(
            F.count("*").alias("frame_count"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.max(clock.seconds_between("previous_at", "received_at")).alias(
                "longest_pause"
            ),
        )
    )
    connections = materialize(connections, "connections")
    downtime_seconds = clock.seconds_between("heard_until", "first_at")
    return (
        Slices.of_staged(connections, [], ["first_at", "connection_id"])
        .with_max_before(connections, "last_at", "heard_until")
        .select(
            "connection_id",
            "frame_count",
            "first_at",
            "last_at",
            F.when(downtime_seconds < 0, 0.0)
            .otherwise(downtime_seconds)
            .alias("silent_seconds"),
            F.col("longest_pause").alias("longest_pause_seconds"),
        )
    )
