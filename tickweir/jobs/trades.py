"""Repair and export jobs for ingested trades."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.functions import clock
from tickweir.operators import landing, rollups
from tickweir.operators.joins import fits_broadcast, look_up
from tickweir.operators.messages import ARRIVAL_ORDER, arrival_order_struct
from tickweir.schemas import TRADE_COLUMNS
from tickweir.sinks.stores import DAY_COLUMN, rollup_store, trade_store
from tickweir.sinks.table import Table
from tickweir.workspace import side_by_side, materialize


def merge_messages(
    table: Table, messages: DataFrame, quarantine_path: str
) -> list[date]:
    """Upsert typed messages into a trade store, and return the days that changed.

    The latest message for a trade replaces all stored rows for that trade, across all day
    partitions. Unchanged partitions are not rewritten, so the merge is idempotent. Messages that
    cannot be converted or have no trade ID are appended to ``quarantine_path``.
    """
    is_valid = F.col("trade.trade_id").isNotNull()
    validated = landing.convert_messages(messages).select(
        "trade.*",
        *ARRIVAL_ORDER,
        is_valid.alias("usable"),
        F.when(~is_valid, F.struct(*messages.columns)).alias("message"),
    )
    validated = materialize(validated, "arrivals")
    quarantine = Table(table.spark, quarantine_path, messages.schema)
    with side_by_side(table.spark) as submit:
        submit(
            quarantine.append_new,
            validated.filter("not usable").select("message.*"),
            "message_id",
        )
        latest = _get_latest_trades(validated.filter("usable"))

    join_keys = ["symbol", "trade_id"]
    upsert_keys = latest.select(*join_keys, F.lit(True).alias("_replaced"))
    can_broadcast = fits_broadcast(latest)
    existing = table.read()
    days = _find_changed_days(
        look_up(existing, upsert_keys, join_keys, can_broadcast).filter("_replaced"),
        latest,
    )
    unchanged = look_up(
        existing.filter(F.col(DAY_COLUMN).isin(days)),
        upsert_keys,
        join_keys,
        can_broadcast,
    ).filter("_replaced is null")
    upserts = table.gathered(latest.filter(clock.utc_day("traded_at").isin(days)))
    table.replace_partitions(
        unchanged.unionByName(upserts, allowMissingColumns=True), DAY_COLUMN, days
    )
    return days


def rewrite_without_replays(trades: DataFrame, output: str) -> Table:
    """Deduplicate ``trades`` and write them to ``output``, overwriting any previous copy."""
    table = trade_store(trades.sparkSession, output, "copies bigint")
    table.overwrite(table.gathered(landing.deduplicate_trades(trades)))
    return table


def store_rollups(trades: DataFrame, output: str) -> Table:
    """Write the rollups of ``trades`` to ``output``, overwriting any existing rollups."""
    table = rollup_store(trades.sparkSession, output)
    table.overwrite(table.gathered(rollups.build_rollups(trades)))
    return table


def export_line_protocol(trades: DataFrame, output: str) -> DataFrame:
    """Write trades as line protocol to a new directory, and return them with a ``line`` column."""
    rendered = landing.to_line_protocol(trades)
    rendered.select("line").write.text(output)
    return rendered


def _get_latest_trades(trades: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*TRADE_COLUMNS), arrival_order_struct()).alias("trade")
    return materialize(
        trades.groupBy("trade_id", "symbol").agg(latest).select("trade.*"), "winners"
    )


def _find_changed_days(old_rows: DataFrame, new_rows: DataFrame) -> list[date]:
    """Return the days on which ``old_rows`` and ``new_rows`` differ.

    Row counts identify most changed days. Only days with equal counts are compared row by row.
    """
    changes = (
        old_rows.select(*TRADE_COLUMNS, F.lit(-1).alias("change"))
        .union(new_rows.select(*TRADE_COLUMNS, F.lit(1).alias("change")))
        .withColumn(DAY_COLUMN, clock.utc_day("traded_at"))
    )
    count_deltas = dict(changes.groupBy(DAY_COLUMN).sum("change").collect())
    changed_days = [day for day, delta in count_deltas.items() if delta]
    rows_to_compare = changes.filter(
        F.col(DAY_COLUMN).isin([day for day in count_deltas if not count_deltas[day]])
    )
    net_changes = rows_to_compare.groupBy(DAY_COLUMN, *TRADE_COLUMNS).agg(
        F.sum("change").alias("change")
    )
    return sorted(
        changed_days
        + net_changes.filter(F.col("change") != 0)
        .agg(F.collect_set(DAY_COLUMN))
        .first()[0]
    )
