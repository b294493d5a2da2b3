"""The risk jobs: score streamed trades and store indicators and alerts, each exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweir.defaults import CHECKPOINT_INTERVAL
from tickweir.operators import alerts, landing, messages, risk
from tickweir.schemas import RECORD_ID_COLUMNS, RECORD_ID
from tickweir.sinks.stores import (
    IndicatorStore,
    alert_store,
    record_quarantine,
    trade_store,
)
from tickweir.sinks.table import BatchId, Table
from tickweir.sources.topics import ALL_TOPICS, Subscription, Topics
from tickweir.streaming import runner
from tickweir.streaming.scorer import DEFAULT_SCORING, Scorer, ScoringSettings
from tickweir.workspace import cached, side_by_side

LATE = "late"

_SCORING_COLUMNS = ("message_id", "arrived_at", "symbol", "trade_time", "price")
_LANDING_COLUMNS = ("trade_id", "quantity", "is_buyer_maker")


def topic_indicator_store(spark: SparkSession, path: str) -> IndicatorStore:
    """Return the output store of ``start_topic_scoring``. Each row includes its source record ID."""
    return IndicatorStore(spark, path, RECORD_ID)


def message_trades(spark: SparkSession, path: str) -> Table:
    """Return the trade store of ``start_message_scoring``. Each row also includes the raw symbol."""
    return trade_store(spark, path, "message_id bigint, message_symbol string")


def late_messages(spark: SparkSession, path: str) -> Table:
    """Return the table of messages that ``start_message_scoring`` dropped as late."""
    schema = (
        "message_id bigint, arrived_at timestamp, symbol string, event_time timestamp"
    )
    return Table(spark, path, schema, keys=["message_id"])


def start_topic_scoring(
    source: Topics,
    output: str,
    quarantine: str,
    checkpoint: str,
    *,
    subscription: Subscription = ALL_TOPICS,
    settings: ScoringSettings = DEFAULT_SCORING,
    continuous: bool = False,
    after_write: runner.BatchHandler | None = None,
) -> StreamingQuery:
    """Score JSON trades from the topics and write the results to an indicator store at ``output``.

    Invalid records and the IDs of late records are written to ``quarantine``.
    ``after_write`` is called with each batch once all of its rows are stored, quarantined or saved
    as pending state.
    """
    indicator_store = topic_indicator_store(source.spark, output)
    quarantine_table = record_quarantine(source.spark, quarantine)
    indicator_store.create()
    quarantine_table.create()
    scorer = Scorer(checkpoint, "appended_at", RECORD_ID_COLUMNS, settings)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> dict[str, int]:
        with cached(batch_df):
            with (
                scorer.step(
                    batch_df.filter(landing.is_accepted()), batch_id.number
                ) as result,
                side_by_side(batch_df.sparkSession) as submit,
            ):
                late_df = landing.rejects(result.late.withColumn("reason", F.lit(LATE)))
                submit(indicator_store.append_once, result.scored, batch_id)
                submit(
                    quarantine_table.append_once,
                    landing.rejects(batch_df).union(late_df),
                    batch_id,
                )
            if after_write:
                after_write(batch_df, batch_id)
        return {LATE: result.late_count}

    decoded_df = (
        messages.decode_for_scoring(source.stream(subscription, checkpoint))
        .withColumn("payload", F.when(~landing.is_accepted(), F.col("payload")))
        .drop("record_key")
        .observe(
            "scoring",
            F.count("*").alias("received"),
            F.count("reason").alias("unusable"),
        )
    )
    writer = runner.foreach_batch_writer(decoded_df, process_batch)
    return runner.start_query(
        writer, "topic_scoring", checkpoint, continuous, CHECKPOINT_INTERVAL
    )


def start_message_scoring(
    typed_messages: DataFrame,
    checkpoint: str,
    *,
    indicators_path: str | None = None,
    alerts_path: str | None = None,
    trades_path: str | None = None,
    late_path: str | None = None,
    settings: ScoringSettings = DEFAULT_SCORING,
    continuous: bool = False,
) -> StreamingQuery:
    """Score a stream of typed messages and write to each store whose path is given.

    All stores share one query and one checkpoint. If the job fails between two writes, the batch
    is replayed, and each store skips data it has already written.
    """
    spark = typed_messages.sparkSession

    def init_store(store_factory, path: str | None) -> Table | None:
        table = path and store_factory(spark, path)
        if table:
            table.create()
        return table

    indicator_store = init_store(IndicatorStore, indicators_path)
    alert_table = init_store(alert_store, alerts_path)
    trade_table = init_store(message_trades, trades_path)
    late_table = init_store(late_messages, late_path)
    scorer = Scorer(checkpoint, "arrived_at", ["message_id"], settings)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> dict[str, int]:
        with (
            cached(batch_df),
            scorer.step(
                risk.select_scorable(batch_df, "arrived_at"), batch_id.number
            ) as result,
            side_by_side(batch_df.sparkSession) as submit,
        ):
            if indicator_store:
                submit(indicator_store.append_once, result.scored, batch_id)
            if alert_table:
                alerts_df = alerts.build_alerts(result.scored, rules=settings.rules)
                submit(alert_table.append_once, alerts_df, batch_id)
            if trade_table:
                submit(trade_table.append_once, _as_trades(batch_df), batch_id)
            if late_table:
                submit(late_table.append_once, result.late, batch_id)
        return {LATE: result.late_count}

    # Spark does not prune columns across the micro-batch boundary.
    required_columns = [*_SCORING_COLUMNS, *(_LANDING_COLUMNS if trade_table else ())]
    writer = runner.foreach_batch_writer(
        typed_messages.filter(risk.is_scorable()).select(*required_columns),
        process_batch,
    )
    return runner.start_query(
        writer, "message_scoring", checkpoint, continuous, CHECKPOINT_INTERVAL
    )


def _as_trades(typed_messages: DataFrame) -> DataFrame:
    converted_df = landing.convert_messages(typed_messages).filter(
        F.col("trade").isNotNull()
    )
    return converted_df.select(
        "trade.*", "message_id", F.col("symbol").alias("message_symbol")
    )
