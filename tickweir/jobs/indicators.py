"""Full rebuilds and single-day backfills of the indicator store from stored messages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.functions import clock
from tickweir.operators import risk
from tickweir.operators.joins import look_up
from tickweir.operators.slicing import last_rows
from tickweir.sinks.stores import DAY_COLUMN, IndicatorStore
from tickweir.workspace import materialize

_MS_PER_DAY = clock.DAY * 1000


def rebuild(
    store: IndicatorStore,
    messages_df: DataFrame,
    rules: risk.RiskRules = risk.DEFAULT_RULES,
) -> None:
    """Overwrite the entire store with indicators computed from ``messages_df``."""
    store.overwrite(risk.score_messages(messages_df, rules=rules))


def backfill_day(
    store: IndicatorStore,
    messages_df: DataFrame,
    day: date,
    rules: risk.RiskRules = risk.DEFAULT_RULES,
) -> None:
    """Recompute one UTC day and overwrite its partitions, leaving other days unchanged.

    Only each symbol's last ``rules.lookback`` earlier trades are included, regardless of their age.
    The day's values depend on no other history, so they match those of a full rebuild.

    If a stream writes to the store, only trades that it has finalized are backfilled, so stop the
    stream, backfill, and restart it. Raises ``ValueError`` if the store's lineage is not based on
    message IDs or if its files span multiple days.
    """
    if (
        not store.is_empty()
        and "message_id" not in store.spark.read.parquet(store.path).columns
    ):
        raise ValueError(
            f"{store.path} was not scored from messages, so they cannot backfill it"
        )
    if store.mixes_days():
        raise ValueError(
            f"{store.path} was compacted across days, so no day can be replaced"
        )
    start_ms = (day - clock.EPOCH.date()).days * _MS_PER_DAY
    trades_df = risk.select_scorable(messages_df)
    trade_time = F.col("trade_time")
    order_cols = ["trade_time", "message_id"]
    lookback_df = last_rows(
        trades_df.filter(trade_time < start_ms), ["symbol"], order_cols, rules.lookback
    )
    day_df = trades_df.filter(
        (trade_time >= start_ms) & (trade_time < start_ms + _MS_PER_DAY)
    )
    scored_df = risk.score(
        day_df.union(materialize(lookback_df, "warm-up")), rules=rules
    )
    scored_df = scored_df.filter(trade_time >= start_ms)
    if store.is_streamed():
        scored_df = _filter_finalized_trades(scored_df, store)
    store.replace_partitions(scored_df, DAY_COLUMN, [day])


def _filter_finalized_trades(scored_df: DataFrame, store: IndicatorStore) -> DataFrame:
    """Keep trades that the stream has already written or would drop as older than a stored one."""
    stored_df = store.read()
    max_time_df = materialize(
        stored_df.groupBy("symbol").agg(F.max("event_time").alias("newest")), "newest"
    )
    latest_df = look_up(stored_df, max_time_df, ["symbol"]).filter(
        F.col("event_time") == F.col("newest")
    )
    latest_df = materialize(
        latest_df.select("message_id", F.lit(True).alias("is_stored")), "edge"
    )
    flagged_df = look_up(
        look_up(scored_df, max_time_df, ["symbol"]), latest_df, ["message_id"]
    )
    return flagged_df.filter(
        (F.col("event_time") < F.col("newest")) | F.col("is_stored")
    )
