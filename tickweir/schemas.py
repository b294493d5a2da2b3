"""DDL schemas of the input tables, in pipeline order."""

FEED_FRAMES = (
    "frame_id bigint, connection_id bigint, received_at timestamp, payload string"
)

RECORD_ID = "topic string, partition_id bigint, record_offset bigint"
RECORD_ID_COLUMNS = ("topic", "partition_id", "record_offset")
TOPIC_RECORDS = f"{RECORD_ID}, appended_at timestamp, record_key string, payload string"

OFFSET_COMMITS = (
    "commit_id bigint, group_name string, topic string, partition_id bigint, next_offset bigint, "
    "committed_at timestamp"
)

TRADE_MESSAGES = (
    "message_id bigint, arrived_at timestamp, event_type string, event_ts_ms bigint, "
    "symbol string, trade_id bigint, price string, quantity string, buyer_id bigint, "
    "seller_id bigint, trade_time bigint, is_buyer_maker boolean"
)

TRADES = (
    "symbol string, price double, quantity double, is_buyer_maker int, traded_at timestamp, "
    "trade_id bigint"
)
TRADE_COLUMNS = (
    "symbol",
    "price",
    "quantity",
    "is_buyer_maker",
    "traded_at",
    "trade_id",
)

PANEL_REQUESTS = (
    "request_id bigint, symbol string, range_from timestamp, range_to timestamp"
)

BAND_STEPS = (
    "step_id bigint, symbol string, metric string, step_from double, color string"
)

INPUT_TABLES = {
    "feed_frames": FEED_FRAMES,
    "topic_records": TOPIC_RECORDS,
    "offset_commits": OFFSET_COMMITS,
    "trade_messages": TRADE_MESSAGES,
    "trades": TRADES,
    "panel_requests": PANEL_REQUESTS,
    "band_steps": BAND_STEPS,
}
