"""Price risk queries: full-history batch, indicator store and streaming."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.functions import clock
from tickweir.functions.numbers import parse_finite_double
from tickweir.jobs import indicators as indicator_jobs
from tickweir.models import calibration
from tickweir.operators import alerts as alerting
from tickweir.operators import delivery, messages, risk
from tickweir.operators.risk import INDICATOR_COLUMNS
from tickweir.sinks.stores import DAY_COLUMN, IndicatorStore, alert_store
from tickweir.sources.replay import Replay
from tickweir.sources.tables import read_table, stream_table
from tickweir.sources.topics import open_topic_log
from tickweir.streaming import runner
from tickweir.streaming.risk import (
    message_trades,
    start_message_scoring,
    start_topic_scoring,
    topic_indicator_store,
)
from tickweir.streaming.scorer import ScoringSettings, Watermark
from tickweir.workspace import new_scratch_path

_TRADE_COLUMNS = ("message_id", "symbol", "event_time", "price")


def trades_features(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return all messages with numeric price and quantity, event time and date."""
    return messages.build_features(_read_messages(spark, data_dir), strict)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of each symbol's last 101 prices."""
    return _score_messages(spark, data_dir).select(
        *_TRADE_COLUMNS, "adapted_mean", "adapted_std"
    )


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each price relative to its rolling mean."""
    return _score_messages(spark, data_dir).select(
        *_TRADE_COLUMNS, "adapted_mean", "z_score"
    )


def risk_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score and dynamic threshold for each trade."""
    return _score_messages(spark, data_dir).select("message_id", *INDICATOR_COLUMNS)


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warning or critical alert for each trade whose risk score exceeds its threshold."""
    return alerting.build_alerts(_score_messages(spark, data_dir))


def alerts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per symbol and risk level."""
    return alerting.count_by_level(_score_messages(spark, data_dir))


def critical_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize critical alerts into episodes so that each market shock is reported once."""
    return alerting.find_critical_episodes(_score_messages(spark, data_dir))


def late_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify critical alerts as confirmed, withdrawn or missed after including late trades."""
    return delivery.find_alert_corrections(_read_messages(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert rate for several threshold factors."""
    return alerting.sweep_thresholds(_score_messages(spark, data_dir))


def alert_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate per-symbol risk thresholds to a 1% alert rate and evaluate on the latest day."""
    return calibration.calibrate_risk_thresholds(
        _score_messages(spark, data_dir), _get_latest_day(spark, data_dir)
    )


def top_risk_trades_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk trades per symbol and day."""
    return risk.top_risk_trades_per_day(_score_messages(spark, data_dir))


def whale_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the risk of whale trades with that of all other trades, per symbol and day."""
    quantity = parse_finite_double("quantity").alias("quantity")
    return risk.whale_risk_per_day(
        risk.score_messages(_read_messages(spark, data_dir), quantity)
    )


def indicators_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the indicator store and read it back to report risk per symbol and day."""
    return risk.daily_report(_rebuild_store(spark, data_dir).read())


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the indicator store and return row, file and byte counts per symbol."""
    return _rebuild_store(spark, data_dir).partition_sizes()


def indicators_backfill_day(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Backfill one day of the indicator store (the latest by default) and read it back."""
    store = IndicatorStore(spark, new_scratch_path(spark, "indicators"))
    day = day or _get_latest_day(spark, data_dir)
    indicator_jobs.backfill_day(store, _read_messages(spark, data_dir), day)
    return store.read()


def score_topics_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming risk job over all topics and return the stored indicators."""
    return _score_topics(spark, data_dir, ScoringSettings())


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming alert job over the messages and return the stored alerts."""
    work_dir = new_scratch_path(spark, "alerts")
    stream = stream_table(spark, data_dir, "trade_messages")
    runner.monitor_queries(
        start_message_scoring(
            stream, f"{work_dir}/checkpoint", alerts_path=f"{work_dir}/alerts"
        )
    )
    return alert_store(spark, f"{work_dir}/alerts").read().drop(DAY_COLUMN)


def stream_risk_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score messages in arrival order, excluding late ones with a per-symbol watermark."""
    work_dir = new_scratch_path(spark, "on-time")
    query = start_message_scoring(
        stream_table(spark, data_dir, "trade_messages"),
        f"{work_dir}/checkpoint",
        indicators_path=f"{work_dir}/indicators",
        late_path=f"{work_dir}/late",
        settings=ScoringSettings(watermark=Watermark.PER_SYMBOL),
    )
    runner.monitor_queries(query)
    return IndicatorStore(spark, f"{work_dir}/indicators").read()


def stream_risk_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all but the latest day, then restart from the checkpoint to score the latest day."""
    work_dir = new_scratch_path(spark, "restart")
    output_path = f"{work_dir}/indicators"
    replay = Replay(
        _read_messages(spark, data_dir).filter(risk.is_scorable()),
        f"{work_dir}/messages",
    )
    is_before_latest_day = clock.utc_day(
        clock.event_time("trade_time")
    ) < _get_latest_day(spark, data_dir)
    for predicate in (is_before_latest_day, ~is_before_latest_day):
        replay.deliver(predicate)
        query = start_message_scoring(
            replay.stream(), f"{work_dir}/checkpoint", indicators_path=output_path
        )
        runner.monitor_queries(query)
    return IndicatorStore(spark, output_path).read()


def stream_risk_shared_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all topics with a shared watermark updated per record, quarantining late records."""
    return _score_topics(
        spark, data_dir, ScoringSettings(watermark=Watermark.SHARED_STRICT)
    )


def multi_sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to the indicator, alert and trade stores and count the rows in each."""
    work_dir = new_scratch_path(spark, "fanout")
    indicator_table = IndicatorStore(spark, f"{work_dir}/indicators")
    alert_table = alert_store(spark, f"{work_dir}/alerts")
    trade_table = message_trades(spark, f"{work_dir}/trades")
    query = start_message_scoring(
        stream_table(spark, data_dir, "trade_messages"),
        f"{work_dir}/checkpoint",
        indicators_path=indicator_table.path,
        alerts_path=alert_table.path,
        trades_path=trade_table.path,
    )
    runner.monitor_queries(query)
    datasets = {
        "indicator_rows": indicator_table.read(),
        "alert_rows": alert_table.read(),
        "trade_rows": trade_table.read().select(
            F.col("message_symbol").alias("symbol")
        ),
        "message_rows": _read_messages(spark, data_dir).filter(risk.is_scorable()),
    }
    return delivery.compare_row_counts(datasets, "symbol").drop("message_rows")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_messages")


def _score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.score_messages(_read_messages(spark, data_dir))


def _score_topics(
    spark: SparkSession, data_dir: str, settings: ScoringSettings
) -> DataFrame:
    work_dir = new_scratch_path(spark, "scoring")
    paths = (f"{work_dir}/indicators", f"{work_dir}/rejects", f"{work_dir}/checkpoint")
    runner.monitor_queries(
        start_topic_scoring(open_topic_log(spark, data_dir), *paths, settings=settings)
    )
    return topic_indicator_store(spark, f"{work_dir}/indicators").read()


def _get_latest_day(spark: SparkSession, data_dir: str) -> date:
    scorable_df = _read_messages(spark, data_dir).filter(risk.is_scorable())
    return clock.get_latest_date(scorable_df, clock.event_time("trade_time"))


def _rebuild_store(spark: SparkSession, data_dir: str) -> IndicatorStore:
    store = IndicatorStore(spark, new_scratch_path(spark, "indicators"))
    indicator_jobs.rebuild(store, _read_messages(spark, data_dir))
    return store
