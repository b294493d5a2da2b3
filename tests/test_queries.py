"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tickweir.commands import QUERIES
from tickweir.operators.joins import BROADCAST_ROWS_SETTING
from tickweir.plans import (
    broker,
    broker_sql,
    dashboard,
    dashboard_sql,
    health,
    health_sql,
    ingest,
    ingest_sql,
    landing,
    landing_sql,
    live,
    live_sql,
    risk,
    risk_sql,
    signals,
    signals_sql,
)
from tickweir.session import tuned

SQL_EQUIVALENTS = {
    ingest.raw_normalize: ingest_sql.RAW_NORMALIZE,
    ingest.raw_rejects: ingest_sql.RAW_REJECTS,
    ingest.raw_outcomes: ingest_sql.RAW_OUTCOMES,
    ingest.raw_routing: ingest_sql.RAW_ROUTING,
    ingest.ingest_delivery_receipts: ingest_sql.DELIVERY_RECEIPTS,
    ingest.stream_ingest_metrics: ingest_sql.OUTCOMES_PER_MINUTE,
    ingest.feed_to_stores_end_to_end: ingest_sql.ROWS_PER_STAGE,
    broker.topic_list: broker_sql.TOPIC_LIST,
    broker.topic_peek: broker_sql.TOPIC_PEEK,
    broker.topic_offsets: broker_sql.TOPIC_OFFSETS,
    broker.consumer_lag: broker_sql.CONSUMER_LAG,
    broker.consumers_catch_up: broker_sql.LAG_BEFORE_AND_AFTER,
    broker.topic_order_audit: broker_sql.TOPIC_ORDER_AUDIT,
    broker.read_subscribed_topics: broker_sql.SUBSCRIBED_MESSAGES,
    broker.replay_json_files: broker_sql.ARCHIVED_MESSAGES,
    landing.land_topics_to_trades: landing_sql.LANDED_TRADES,
    landing.landing_resume_from_commits: landing_sql.RESUMED_LANDING,
    landing.landing_rejects: landing_sql.LANDING_REJECTS,
    landing.landing_counters: landing_sql.LANDING_COUNTERS,
    landing.trades_dedup_rewrite: landing_sql.DEDUPLICATED_TRADES,
    landing.trades_replay_merge: landing_sql.MERGED_TRADES,
    risk.trades_features: risk_sql.TRADES_FEATURES,
    risk.rolling_stats: risk_sql.ROLLING_STATS,
    risk.zscore: risk_sql.ZSCORE,
    risk.risk_indicators: risk_sql.RISK_INDICATORS,
    risk.alerts_by_level: risk_sql.ALERTS_BY_LEVEL,
    risk.critical_alert_episodes: risk_sql.CRITICAL_ALERT_EPISODES,
    risk.late_alert_corrections: risk_sql.LATE_ALERT_CORRECTIONS,
    risk.alert_threshold_sweep: risk_sql.ALERT_THRESHOLD_SWEEP,
    risk.alert_threshold_calibration: risk_sql.ALERT_THRESHOLD_CALIBRATION,
    risk.top_risk_trades_daily: risk_sql.TOP_RISK_TRADES_DAILY,
    risk.whale_risk_daily: risk_sql.WHALE_RISK_DAILY,
    risk.indicators_readback: risk_sql.DAILY_RISK_REPORT,
    risk.indicators_backfill_day: risk_sql.LATEST_DAY_INDICATORS,
    risk.score_topics_to_indicators: risk_sql.TOPIC_INDICATORS,
    risk.stream_risk_on_time: risk_sql.ON_TIME_INDICATORS,
    risk.stream_risk_restart: risk_sql.RELEASED_INDICATORS,
    risk.stream_risk_shared_watermark: risk_sql.SHARED_WATERMARK_INDICATORS,
    risk.multi_sink_fanout: risk_sql.ROWS_PER_STORE,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_REFRESH,
    dashboard.dashboard_legends: dashboard_sql.DASHBOARD_LEGENDS,
    dashboard.series_summary: dashboard_sql.SERIES_SUMMARY,
    dashboard.price_series: dashboard_sql.PRICE_SERIES,
    dashboard.quantity_series: dashboard_sql.QUANTITY_SERIES,
    dashboard.whale_trades: dashboard_sql.WHALE_TRADES,
    dashboard.last_price: dashboard_sql.LAST_PRICE,
    dashboard.latest_20: dashboard_sql.LATEST_20,
    dashboard.count_by_symbol: dashboard_sql.COUNT_BY_SYMBOL,
    dashboard.trades_per_minute: dashboard_sql.TRADES_PER_MINUTE,
    dashboard.volatility_1m: dashboard_sql.VOLATILITY_1M,
    dashboard.volatility_1h: dashboard_sql.VOLATILITY_1H,
    dashboard.pressure_1m: dashboard_sql.PRESSURE_1M,
    dashboard.taker_pressure_1m: dashboard_sql.TAKER_PRESSURE_1M,
    dashboard.volume_5m: dashboard_sql.VOLUME_5M,
    dashboard.volume_1h: dashboard_sql.VOLUME_1H,
    dashboard.volume_anomaly: dashboard_sql.VOLUME_ANOMALY,
    dashboard.volatility_bands: dashboard_sql.VOLATILITY_BANDS,
    dashboard.price_bands: dashboard_sql.PRICE_BANDS,
    dashboard.trades_total_by_range: dashboard_sql.TRADES_TOTAL_BY_RANGE,
    dashboard.price_legend_by_range: dashboard_sql.PRICE_LEGEND_BY_RANGE,
    dashboard.panel_rollups: dashboard_sql.PANEL_ROLLUPS,
    live.stream_trades_per_minute: dashboard_sql.TRADES_PER_MINUTE,
    live.stream_volatility_1m: dashboard_sql.VOLATILITY_1M,
    live.stream_pressure_1m: dashboard_sql.PRESSURE_1M,
    live.stream_volume_anomaly: dashboard_sql.VOLUME_ANOMALY,
    live.stream_volume_closed_windows: live_sql.CLOSED_VOLUMES,
    live.stream_whales: dashboard_sql.WHALES,
    live.stream_last_price: dashboard_sql.LAST_PRICE,
    live.stream_dashboard_tiles: live_sql.DASHBOARD_TILES,
    live.stream_dashboard: dashboard_sql.DASHBOARD_REFRESH,
    live.stream_dedup_trades: live_sql.FIRST_ARRIVALS,
    signals.trailing_volume_ratio: signals_sql.TRAILING_VOLUME_RATIO,
    signals.volume_peak_followthrough: signals_sql.VOLUME_PEAK_FOLLOWTHROUGH,
    signals.sell_pressure_streaks: signals_sql.SELL_PRESSURE_STREAKS,
    signals.whale_price_impact: signals_sql.WHALE_PRICE_IMPACT,
    signals.whale_orders: signals_sql.WHALE_ORDERS,
    signals.clipped_price_baseline: signals_sql.CLIPPED_PRICE_BASELINE,
    signals.pressure_trend_fit: signals_sql.PRESSURE_TREND_FIT,
    health.table_inventory: health_sql.TABLE_INVENTORY,
    health.late_trades: health_sql.LATE_TRADES,
    health.duplicate_deliveries: health_sql.DUPLICATE_DELIVERIES,
    health.trade_id_gaps: health_sql.TRADE_ID_GAPS,
    health.messages_trades_reconciliation: health_sql.MESSAGES_TRADES_RECONCILIATION,
    health.ingest_drop_minutes: health_sql.INGEST_DROP_MINUTES,
    health.reconnect_outages: health_sql.RECONNECT_OUTAGES,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since planning dominates on small inputs."""

    def run(query, data_dir):
        return query(spark, data_dir).toArrow()

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (q, tables): pool.submit(run, q, request.getfixturevalue(tables))
        for q, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = run_sql(SQL_EQUIVALENTS[query], request.getfixturevalue(tables))
    assert_same_rows(results[query, tables].result(), expected)


@pytest.mark.parametrize(
    "query",
    [
        broker.consumer_lag,
        dashboard.last_price,
        dashboard.price_legend_by_range,
        dashboard.trades_total_by_range,
        health.duplicate_deliveries,
        health.trade_id_gaps,
        health.messages_trades_reconciliation,
        landing.landing_resume_from_commits,
        landing.trades_dedup_rewrite,
        landing.trades_replay_merge,
        risk.stream_risk_on_time,
        signals.clipped_price_baseline,
        signals.whale_price_impact,
    ],
)
def test_query_matches_reference_sql_without_broadcast_lookups(spark, odd_dir, query):
    with tuned(spark, {BROADCAST_ROWS_SETTING: "0"}):
        assert_same_rows(
            query(spark, odd_dir), run_sql(SQL_EQUIVALENTS[query], odd_dir)
        )


@pytest.mark.parametrize(
    "query", [q for q in QUERIES.values() if q not in SQL_EQUIVALENTS]
)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
