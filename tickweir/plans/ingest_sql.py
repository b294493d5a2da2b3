"""DuckDB SQL equivalents of the queries in ``plans.ingest``."""

from tickweir.plans.common_sql import (
    VALID_EPOCH_MS_RANGE,
    bucket,
    finite_decimal,
    json_integer,
    typed_message,
)

_FRAMES_CTES = """
WITH documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM feed_frames
), frames AS MATERIALIZED (
    SELECT *, document -> '$.data' AS trade,
        coalesce(lower(document ->> '$.data.s'), 'unknown') AS record_key,
        CASE
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) NOT IN ('OBJECT', 'ARRAY', 'VARCHAR') THEN 'other_error'
            WHEN NOT CASE json_type(document)
                WHEN 'OBJECT' THEN list_has_all(json_keys(document), ['stream', 'data'])
                WHEN 'ARRAY' THEN list_has_all(document ->> '$[*]', ['stream', 'data'])
                ELSE contains(document ->> '$', 'stream') AND contains(document ->> '$', 'data')
                END THEN 'not_enveloped'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'OBJECT'
                OR json_type(document, '$.data.s') <> 'VARCHAR' THEN 'other_error'
            WHEN NOT list_has_all(json_keys(document, '$.data'), ['p', 'q', 'T'])
                THEN 'missing_fields'
            ELSE 'published'
        END AS outcome
    FROM documents
)"""

RAW_NORMALIZE = f"""{_FRAMES_CTES}
SELECT frame_id, {typed_message("trade", "e E s t p q b a T m")}
FROM frames WHERE outcome = 'published'
"""

RAW_REJECTS = f"""{_FRAMES_CTES}
SELECT frame_id, received_at, outcome, payload FROM frames WHERE outcome <> 'published'
"""

RAW_OUTCOMES = f"""{_FRAMES_CTES}
SELECT outcome, count(*) AS frame_count FROM frames GROUP BY ALL
"""

RAW_ROUTING = f"""{_FRAMES_CTES}
SELECT 'crypto_trades_' || record_key AS topic, record_key, count(*) AS message_count,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM frames WHERE outcome = 'published' GROUP BY ALL
"""

DELIVERY_RECEIPTS = f"""{_FRAMES_CTES}
SELECT frame_id, 'crypto_trades_' || record_key AS topic,
    CASE WHEN regexp_full_match(topic, '[A-Za-z0-9._-]+') AND length(topic) <= 249
        THEN 'delivered' ELSE 'send_failed' END AS outcome,
    CASE WHEN regexp_full_match(topic, '[A-Za-z0-9._-]+') AND length(topic) <= 249
        THEN row_number() OVER (PARTITION BY record_key ORDER BY received_at, frame_id) - 1
        END AS record_offset
FROM frames WHERE frames.outcome = 'published'
"""

OUTCOMES_PER_MINUTE = f"""{_FRAMES_CTES}
SELECT {bucket("1 minute", "received_at")} AS bucket_start, outcome, count(*) AS frame_count
FROM frames GROUP BY ALL
"""

ROWS_PER_STAGE = f"""{_FRAMES_CTES}, published AS (
    SELECT record_key, json_exists(trade, '$.s') AS has_symbol,
        {finite_decimal("(trade ->> '$.p')")} AS price,
        {finite_decimal("(trade ->> '$.q')")} AS quantity,
        CASE WHEN json_type(trade, '$.T') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(trade ->> '$.T', ' *[+-]?[0-9]+ *')
            THEN trunc(try_cast(trade ->> '$.T' AS DOUBLE)) END AS landing_time,
        {json_integer("trade", "T")} AS strict_time
    FROM frames WHERE outcome = 'published'
), timed AS (
    SELECT *, CASE WHEN has_symbol AND strict_time {VALID_EPOCH_MS_RANGE} THEN strict_time // 1000 END AS second
    FROM published
)
SELECT 'crypto_trades_' || record_key AS topic, count(*) AS published,
    count(*) FILTER (has_symbol AND price IS NOT NULL AND quantity IS NOT NULL
        AND landing_time {VALID_EPOCH_MS_RANGE}) AS landed,
    count(*) FILTER (second < (SELECT max(second) FROM timed)) AS scored
FROM timed GROUP BY record_key
"""
