"""DuckDB reference queries for ``plans.risk``, using one window partition per symbol."""

from tickweir.plans.common_sql import (
    PARSED_RECORDS_CTE,
    VALID_EPOCH_MS_RANGE,
    finite_decimal,
    json_integer,
    json_string,
)

_EVENT_TIME = "epoch_ms(trade_time // 1000 * 1000)"
_RISK_LEVEL = (
    "CASE WHEN round(risk_score, 4) > 100 THEN 'CRITICAL: Market Outlier' "
    "ELSE 'WARNING: Unusual Volatility' END"
)
_INDICATOR_COLUMNS = "symbol, price, risk_score, dynamic_threshold, event_time"
_RELEASED = "event_time < (SELECT max(event_time) FROM scored)"

_SCORABLE_CTE = f"""
used AS MATERIALIZED (
    SELECT message_id, arrived_at, symbol, trade_time, {finite_decimal("price")} AS price,
        {finite_decimal("quantity")} AS quantity
    FROM trade_messages WHERE symbol IS NOT NULL AND trade_time {VALID_EPOCH_MS_RANGE}
)"""


def _scoring_ctes(source: str, tie_breakers: str = "message_id") -> str:
    window_spec = f"PARTITION BY symbol ORDER BY trade_time, {tie_breakers}"
    return f"""
framed AS (
    SELECT *, {_EVENT_TIME} AS event_time, avg(price) OVER frame AS adapted_mean,
        CASE WHEN count(price) OVER frame < 2 THEN NULL
            WHEN min(price) OVER frame = max(price) OVER frame THEN 0
            ELSE stddev_samp(price) OVER frame END AS adapted_std
    FROM {source} WINDOW frame AS ({window_spec} ROWS 100 PRECEDING)
), standardized AS (
    SELECT *, (price - adapted_mean) / nullif(adapted_std, 0) AS z_score FROM framed
), scored AS MATERIALIZED (
    SELECT *, strftime(event_time, '%Y-%m-%d') AS row_date, 20 * abs(z_score) AS risk_score,
        avg(abs(z_score)) OVER ({window_spec} ROWS 50 PRECEDING) AS mean_abs_z,
        3 * mean_abs_z AS dynamic_threshold
    FROM standardized
)"""


_SCORED_CTES = f"WITH {_SCORABLE_CTE}, {_scoring_ctes('used')}"

TRADES_FEATURES = f"""
WITH typed AS (
    SELECT *, {finite_decimal("price")} AS price_value,
        {finite_decimal("quantity")} AS quantity_value,
        CASE WHEN trade_time {VALID_EPOCH_MS_RANGE} THEN {_EVENT_TIME} END AS event_time
    FROM trade_messages
)
SELECT message_id, symbol, price_value AS price, quantity_value AS quantity, is_buyer_maker,
    event_time, strftime(event_time, '%Y-%m-%d') AS row_date,
    (typed.price IS NOT NULL AND price_value IS NULL)
        OR (typed.quantity IS NOT NULL AND quantity_value IS NULL)
        OR (trade_time IS NOT NULL AND event_time IS NULL) AS cast_failed
FROM typed
"""

ROLLING_STATS = f"""{_SCORED_CTES}
SELECT message_id, symbol, event_time, price, adapted_mean, adapted_std FROM scored
"""

ZSCORE = f"""{_SCORED_CTES}
SELECT message_id, symbol, event_time, price, adapted_mean, z_score FROM scored
"""

RISK_INDICATORS = f"""{_SCORED_CTES}
SELECT message_id, {_INDICATOR_COLUMNS} FROM scored
"""

RELEASED_INDICATORS = f"{RISK_INDICATORS} WHERE {_RELEASED}"

LATEST_DAY_INDICATORS = (
    f"{RISK_INDICATORS} WHERE row_date = (SELECT max(row_date) FROM scored)"
)

# Engines format doubles differently, so select the description's two numbers instead of its text.
ALERT_FIGURES = f"""{_SCORED_CTES}
SELECT message_id, symbol, row_date, event_time AS window_start,
    'EXPERT_ONLINE_ML_ANOMALY' AS alert_type, {_RISK_LEVEL} AS risk_level, risk_score, z_score
FROM scored WHERE risk_score > dynamic_threshold
"""

RELEASED_ALERT_FIGURES = f"{ALERT_FIGURES} AND {_RELEASED}"

ALERTS_BY_LEVEL = f"""{_SCORED_CTES}
SELECT symbol, {_RISK_LEVEL} AS risk_level, count(*) AS alert_count, max(risk_score) AS max_risk
FROM scored WHERE risk_score > dynamic_threshold GROUP BY ALL
"""

CRITICAL_ALERT_EPISODES = f"""{_SCORED_CTES}, critical AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY symbol ORDER BY event_time) + INTERVAL 60 SECOND AS after_gap
    FROM scored WHERE risk_score > dynamic_threshold AND round(risk_score, 4) > 100
), episodes AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY symbol ORDER BY event_time) AS episode
    FROM critical
)
SELECT symbol, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS alert_count, max(risk_score) AS peak_risk
FROM episodes GROUP BY symbol, episode
"""

ALERT_THRESHOLD_SWEEP = f"""{_SCORED_CTES}
SELECT symbol, threshold_factor, count(z_score) AS scored_rows,
    count(*) FILTER (risk_score > threshold_factor * mean_abs_z) AS alert_count,
    alert_count / nullif(scored_rows, 0) AS alert_share
FROM (SELECT *, unnest([3, 10, 30, 60, 100]) AS threshold_factor FROM scored)
GROUP BY symbol, threshold_factor
"""

ALERT_THRESHOLD_CALIBRATION = f"""{_SCORED_CTES}, scores AS (
    SELECT symbol, round(risk_score, 3) AS score,
        row_date = (SELECT max(row_date) FROM scored) AS in_test
    FROM scored WHERE risk_score IS NOT NULL
), limits AS (
    SELECT symbol, count(*) AS train_count,
        list(score ORDER BY score)[(99 * count(*) + 99) // 100] AS learned_limit
    FROM scores WHERE NOT in_test GROUP BY symbol
)
SELECT symbol, train_count, learned_limit, count(*) FILTER (in_test) AS test_count,
    count(*) FILTER (in_test AND score > learned_limit) AS test_alerts
FROM limits JOIN scores USING (symbol) GROUP BY symbol, train_count, learned_limit
"""

TOP_RISK_TRADES_DAILY = f"""{_SCORED_CTES}
SELECT symbol, row_date,
    (row_number() OVER (
        PARTITION BY symbol, row_date ORDER BY round(risk_score, 3) DESC, message_id
    ))::INT AS risk_rank,
    message_id, event_time, price, risk_score
FROM scored WHERE risk_score IS NOT NULL QUALIFY risk_rank <= 10
"""

WHALE_RISK_DAILY = f"""{_SCORED_CTES}
SELECT symbol, row_date, coalesce(price * quantity > 50000, false) AS is_whale,
    count(*) AS trade_count, count(*) FILTER (round(risk_score, 4) > 100) AS outlier_count,
    avg(risk_score) AS mean_risk
FROM scored GROUP BY ALL
"""

DAILY_RISK_REPORT = f"""{_SCORED_CTES}
SELECT symbol, row_date, count(*) AS indicator_rows, count(risk_score) AS scored_rows,
    avg(risk_score) AS mean_risk, max(risk_score) AS max_risk,
    avg(dynamic_threshold) AS mean_threshold
FROM scored GROUP BY ALL
"""

ROWS_PER_STORE = f"""{_SCORED_CTES}
SELECT symbol, count(*) FILTER ({_RELEASED}) AS indicator_rows,
    count(*) FILTER ({_RELEASED} AND risk_score > dynamic_threshold) AS alert_rows,
    count(*) FILTER (price IS NOT NULL AND quantity IS NOT NULL) AS trade_rows
FROM scored GROUP BY symbol
"""

_ON_TIME_SCORED_CTES = f"""
WITH {_SCORABLE_CTE}, on_time AS (
    SELECT * FROM used
    QUALIFY trade_time // 1000
        = max(trade_time // 1000) OVER (PARTITION BY symbol ORDER BY arrived_at, message_id)
), {_scoring_ctes("on_time")}"""

ON_TIME_INDICATORS = f"""{_ON_TIME_SCORED_CTES}
SELECT message_id, {_INDICATOR_COLUMNS} FROM scored
QUALIFY event_time < max(event_time) OVER (PARTITION BY symbol)
"""

LATE_ALERT_CORRECTIONS = f"""
WITH live AS ({_ON_TIME_SCORED_CTES} SELECT message_id, risk_score AS live_risk FROM scored),
    everything AS ({RISK_INDICATORS})
SELECT message_id, symbol, event_time, price, live.message_id IS NULL AS is_late, live_risk,
    risk_score AS full_risk,
    CASE WHEN round(live_risk, 4) > 100 AND round(risk_score, 4) > 100 THEN 'confirmed'
        WHEN round(live_risk, 4) > 100 THEN 'withdrawn' ELSE 'missed' END AS verdict
FROM everything LEFT JOIN live USING (message_id)
WHERE round(live_risk, 4) > 100 OR round(risk_score, 4) > 100
"""

_RECORD_ID_COLUMNS = "topic, partition_id, record_offset"

_SCORABLE_RECORDS_CTES = f"""
WITH {PARSED_RECORDS_CTE}, decoded AS MATERIALIZED (
    SELECT {_RECORD_ID_COLUMNS}, appended_at, {json_string("body", "symbol")} AS symbol,
        {json_integer("body", "trade_time")} AS trade_time,
        {finite_decimal("(body ->> '$.price')")} AS price
    FROM parsed_records
), used AS MATERIALIZED (
    SELECT * FROM decoded WHERE symbol IS NOT NULL AND trade_time {VALID_EPOCH_MS_RANGE}
)"""

TOPIC_INDICATORS = f"""{_SCORABLE_RECORDS_CTES}, {_scoring_ctes("used", _RECORD_ID_COLUMNS)}
SELECT {_RECORD_ID_COLUMNS}, {_INDICATOR_COLUMNS} FROM scored WHERE {_RELEASED}
"""

SHARED_WATERMARK_INDICATORS = f"""{_SCORABLE_RECORDS_CTES}, clocked AS (
    SELECT *, max(trade_time // 1000)
        FILTER (trade_time // 1000 * 1000000 <= epoch_us(appended_at))
        OVER (ORDER BY appended_at, {_RECORD_ID_COLUMNS}) AS newest_second
    FROM used
), on_time AS (
    SELECT * FROM clocked WHERE newest_second IS NULL OR trade_time // 1000 >= newest_second
), {_scoring_ctes("on_time", _RECORD_ID_COLUMNS)}
SELECT {_RECORD_ID_COLUMNS}, {_INDICATOR_COLUMNS} FROM scored
WHERE trade_time // 1000 < (SELECT max(newest_second) FROM clocked)
"""
