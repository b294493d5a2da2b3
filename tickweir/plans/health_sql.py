"""DuckDB SQL equivalents of the queries in ``plans.health``."""

from tickweir.plans.common_sql import VALID_EPOCH_MS_RANGE, bucket, utc

TABLE_INVENTORY = """
SELECT 'feed_frames' AS table_name, count(*) AS row_count, min(received_at) AS oldest_at,
    max(received_at) AS newest_at FROM feed_frames
UNION ALL SELECT 'topic_records', count(*), min(appended_at), max(appended_at) FROM topic_records
UNION ALL SELECT 'trade_messages', count(*), min(arrived_at), max(arrived_at) FROM trade_messages
UNION ALL SELECT 'trades', count(*), min(traded_at), max(traded_at) FROM trades
"""

LATE_TRADES = f"""
WITH marked AS (
    SELECT message_id, symbol, trade_time // 1000 AS second,
        max(second) OVER (PARTITION BY symbol ORDER BY arrived_at, message_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark
    FROM trade_messages WHERE symbol IS NOT NULL AND trade_time {VALID_EPOCH_MS_RANGE}
)
SELECT message_id, symbol, epoch_ms(second * 1000) AS event_time,
    epoch_ms(watermark * 1000) AS watermark_at, watermark - second AS seconds_behind
FROM marked WHERE second <= watermark
"""

DUPLICATE_DELIVERIES = """
SELECT symbol, trade_id, count(*) AS delivery_count,
    count(DISTINCT (price, quantity, trade_time, is_buyer_maker)) AS version_count,
    first(message_id ORDER BY arrived_at, message_id) AS first_message_id,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM trade_messages WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
GROUP BY symbol, trade_id HAVING delivery_count > 1
"""

TRADE_ID_GAPS = """
WITH ids AS (
    SELECT symbol, trade_id, min(traded_at) AS first_at FROM trades
    WHERE symbol <> 'UNKNOWN' AND trade_id IS NOT NULL GROUP BY ALL
)
SELECT symbol, lag(trade_id) OVER ascending + 1 AS first_missing_id,
    trade_id - 1 AS last_missing_id, trade_id - first_missing_id AS missing_count,
    lag(first_at) OVER ascending AS before_at, first_at AS after_at
FROM ids WINDOW ascending AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY missing_count > 0
"""

MESSAGES_TRADES_RECONCILIATION = f"""
WITH streamed AS (
    SELECT upper(symbol) AS symbol, trade_id, epoch_ms(min(trade_time)) AS streamed_at
    FROM trade_messages
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND trade_time {VALID_EPOCH_MS_RANGE} GROUP BY 1, 2
), landed AS (
    SELECT upper(symbol) AS symbol, trade_id, {utc("min(traded_at)")} AS landed_at,
        count(*) AS landings
    FROM trades WHERE trade_id IS NOT NULL GROUP BY 1, 2
)
SELECT symbol, date_trunc('hour', least(streamed_at, landed_at)) AS bucket_start,
    count(*) FILTER (streamed_at IS NOT NULL AND landed_at IS NOT NULL) AS in_both,
    count(*) FILTER (landed_at IS NULL) AS only_in_messages,
    count(*) FILTER (streamed_at IS NULL) AS only_in_table,
    count(*) FILTER (landings > 1) AS landed_repeatedly
FROM streamed FULL JOIN landed USING (symbol, trade_id) GROUP BY 1, 2
"""

INGEST_DROP_MINUTES = f"""
WITH counts AS (
    SELECT {bucket("1 minute")} AS bucket_start, count(*) AS trades FROM trades GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 MINUTE))
        AS bucket_start
    FROM counts
)
SELECT bucket_start, coalesce(trades, 0) AS trade_count,
    coalesce(sum(trades) OVER (
        ORDER BY bucket_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) / 30 AS baseline
FROM calendar LEFT JOIN counts USING (bucket_start)
QUALIFY trade_count < baseline / 4
"""

RECONNECT_OUTAGES = """
WITH paused AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
        PARTITION BY connection_id ORDER BY received_at) AS pause
    FROM feed_frames
), connections AS (
    SELECT connection_id, count(*) AS frame_count, min(received_at) AS first_at,
        max(received_at) AS last_at, max(pause) / 1e6 AS longest_pause_seconds
    FROM paused GROUP BY connection_id
), silences AS (
    SELECT *, epoch_us(first_at) - max(epoch_us(last_at)) OVER (ORDER BY first_at, connection_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS silence
    FROM connections
)
SELECT connection_id, frame_count, first_at, last_at,
    CASE WHEN silence < 0 THEN 0 ELSE silence / 1e6 END AS silent_seconds, longest_pause_seconds
FROM silences
"""
