"""Aggregations over many overlapping time ranges, without a range join to the trades.

Both endpoints of every request become markers on a timeline, and a single running sum gives each
marker its position. The cost is therefore O(trades + requests) rather than O(trades * requests).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import DEFAULT_RANGE_SECONDS
from tickweir.functions import clock, market
from tickweir.operators.joins import get_broadcast_row_limit, look_up
from tickweir.operators.timeline import Timeline, just_after
from tickweir.workspace import materialize

_OPENS, _CLOSES = -1, 1

# Real symbols are prefixed on the timeline so they cannot collide with the all-symbols key.
_ALL_SYMBOLS, _ONE_SYMBOL = "*", "="


def trade_totals(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the trades in each request's range, across all symbols and for the requested symbol.

    Each count is the difference between the running trade counts at the end and start markers.
    """
    symbol_keys = F.explode(
        F.array(F.lit(_ALL_SYMBOLS), F.concat(F.lit(_ONE_SYMBOL), "symbol"))
    )
    running_counts = Timeline(
        trades.withColumn("symbol", symbol_keys),
        [F.count("*").alias("trade_count")],
        _range_markers(requests).withColumn("symbol", symbol_keys),
        ["request_id"],
    ).with_sum_before("trade_count", "trades_before")
    signed_count = F.col("kind") * F.col("trades_before")
    is_global = F.col("symbol") == _ALL_SYMBOLS
    return _aggregate_by_request(
        requests,
        running_counts.filter("not is_trades"),
        F.zeroifnull(F.sum(F.when(is_global, signed_count))).alias("trades_total"),
        F.zeroifnull(F.sum(F.when(~is_global, signed_count))).alias("symbol_trades"),
    )


def price_legends(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the price count and the last, min and max price for each request's symbol and range.

    Unlike counts, min and max cannot be derived from prefix sums, so this uses a segment tree. The
    markers split the timeline into numbered segments, which are merged into aligned blocks of
    1, 2, 4, ... segments. Each request is covered by at most two blocks of each size.
    """
    segments = materialize(_price_segments(trades, requests), "segments")
    segment, level = F.col("segment"), F.col("level")
    blocks = (
        segments.filter(F.col("point_count") > 0)
        .withColumn("level", _explode_levels(segment))
        .groupBy("symbol", "level", _shift_right(segment, level).alias("block"))
        .agg(*_price_merge_aggregates())
    )

    spans = segments.groupBy("symbol", "request_id").agg(
        F.min(segment).alias("first"), F.max(segment).alias("stop")
    )
    # Blocks ``low`` through ``high`` lie entirely within the span. A block at either end is used
    # at this level if its sibling falls outside that range.
    low = _shift_right(F.col("first") - 1, level) + 1
    high = _shift_right(F.col("stop"), level) - 1
    unpaired = F.array(
        F.when(low.bitwiseAND(1) == 1, low), F.when(high.bitwiseAND(1) == 0, high)
    )
    request_blocks = (
        spans.withColumn("level", _explode_levels(F.col("stop") - F.col("first")))
        .filter(low <= high)
        .select("request_id", "symbol", "level", F.explode(unpaired).alias("block"))
        .filter(F.col("block").isNotNull())
    )
    # Each level has half as many blocks as the one below.
    can_broadcast = 2 * segments.count() <= get_broadcast_row_limit(trades.sparkSession)
    block_stats = look_up(
        request_blocks, blocks, ["symbol", "level", "block"], can_broadcast
    )
    legends = _aggregate_by_request(requests, block_stats, *_price_merge_aggregates())
    last_price = F.col("last_point.value").alias("last_price")
    return legends.select(
        "request_id", "point_count", last_price, "min_price", "max_price"
    )


def _price_segments(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per marker, aggregating the prices up to the symbol's next marker."""
    price_aggs = [
        F.count("*").alias("point_count"),
        F.max(market.time_ordered_struct("price")).alias("last_point"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]
    is_marker = (~F.col("is_trades")).cast("int")
    return (
        Timeline(
            trades.filter(F.col("price").isNotNull()),
            price_aggs,
            _range_markers(requests),
            ["request_id"],
        )
        .with_sum_before(is_marker, "marks_before")
        .groupBy("symbol", (F.col("marks_before") + is_marker).alias("segment"))
        .agg(F.max("request_id").alias("request_id"), *_price_merge_aggregates())
        .filter(F.col("request_id").isNotNull())
    )


def _price_merge_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("point_count")).alias("point_count"),
        F.max("last_point").alias("last_point"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def _range_markers(requests: DataFrame) -> DataFrame:
    """Return start and end markers for each inclusive range, skipping reversed (empty) ranges."""
    start = F.coalesce(
        "range_from", clock.plus_seconds("range_to", -DEFAULT_RANGE_SECONDS)
    )
    bounds = F.array(
        F.struct(start.alias("at"), F.lit(_OPENS).alias("kind")),
        F.struct(just_after("range_to").alias("at"), F.lit(_CLOSES).alias("kind")),
    )
    return requests.filter(start <= F.col("range_to")).select(
        "request_id", "symbol", F.inline(bounds)
    )


def _aggregate_by_request(
    requests: DataFrame, partials: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate ``partials`` by request, including requests with no matching rows."""
    padded = partials.unionByName(
        requests.select("request_id"), allowMissingColumns=True
    )
    return padded.groupBy("request_id").agg(*aggregates)


def _explode_levels(max_block_size: Column) -> Column:
    """Generate one row per level whose blocks hold at most ``max_block_size`` segments."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(max_block_size)) - 1))


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)
