"""DuckDB SQL equivalents of the queries in ``plans.landing``."""

from tickweir.plans.common_sql import (
    PARSED_RECORDS_CTE,
    VALID_EPOCH_MS_RANGE,
    finite_decimal,
    json_string,
    utc,
)

_RECORDS_CTES = f"""
WITH {PARSED_RECORDS_CTE}, fields AS MATERIALIZED (
    SELECT *,
        CASE WHEN json_exists(body, '$.symbol')
            THEN upper({json_string("body", "symbol")}) ELSE 'UNKNOWN' END AS symbol,
        CASE WHEN json_exists(body, '$.price')
            THEN {finite_decimal("(body ->> '$.price')")} ELSE 0 END AS price,
        CASE WHEN json_exists(body, '$.quantity')
            THEN {finite_decimal("(body ->> '$.quantity')")} ELSE 0 END AS quantity,
        json_exists(body, '$.trade_time') AS has_time,
        CASE WHEN json_type(body, '$.trade_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(body ->> '$.trade_time', ' *[+-]?[0-9]+ *')
            THEN trunc(try_cast(body ->> '$.trade_time' AS DOUBLE)) END AS millis,
        coalesce(CASE json_type(body, '$.is_buyer_maker')
            WHEN 'VARCHAR' THEN (body ->> '$.is_buyer_maker') <> ''
            ELSE (body ->> '$.is_buyer_maker') NOT IN ('false', '[]', '{{}}')
                AND try_cast(body ->> '$.is_buyer_maker' AS DOUBLE) IS DISTINCT FROM 0
            END, false)::INT AS is_buyer_maker
    FROM parsed_records
), records AS MATERIALIZED (
    SELECT *, CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN price IS NULL OR quantity IS NULL OR (has_time AND millis IS NULL) THEN 'invalid_field'
        WHEN symbol IS NULL OR millis NOT {VALID_EPOCH_MS_RANGE} THEN 'write_failed'
        END AS reason
    FROM fields
)"""

LANDED_TRADES = f"""{_RECORDS_CTES}
SELECT topic, partition_id, record_offset, symbol, price, quantity, is_buyer_maker,
    coalesce(epoch_ms(millis::BIGINT), {utc("appended_at")}) AS traded_at
FROM records WHERE reason IS NULL
"""

LANDING_REJECTS = f"""{_RECORDS_CTES}
SELECT topic, partition_id, record_offset, reason, payload FROM records WHERE reason IS NOT NULL
"""

LANDING_COUNTERS = f"""{_RECORDS_CTES}
SELECT topic, count(*) AS consumed,
    count(*) FILTER (reason = 'unreadable') AS unreadable,
    count(*) FILTER (reason = 'invalid_field') AS invalid_field,
    count(*) FILTER (reason IS NULL OR reason = 'write_failed') AS attempted,
    count(*) FILTER (reason = 'write_failed') AS write_failed,
    count(*) FILTER (reason IS NULL) AS written
FROM records GROUP BY topic
"""

RESUMED_LANDING = f"""{_RECORDS_CTES}, in_force AS (
    SELECT * FROM offset_commits WHERE group_name = 'landing'
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
), positioned AS (
    SELECT topic, partition_id, record_offset, reason,
        max(record_offset) OVER log + 1 AS end_offset,
        CASE WHEN next_offset BETWEEN min(record_offset) OVER log AND end_offset
            THEN next_offset ELSE end_offset END AS resumed_from
    FROM records LEFT JOIN in_force USING (topic, partition_id)
    WINDOW log AS (PARTITION BY topic, partition_id)
)
SELECT topic, partition_id, resumed_from, end_offset,
    count(*) FILTER (record_offset >= resumed_from) AS consumed,
    count(*) FILTER (record_offset >= resumed_from AND reason IS NULL) AS landed
FROM positioned GROUP BY topic, partition_id, resumed_from, end_offset
"""

DEDUPLICATED_TRADES = """
SELECT *, count(*) OVER (PARTITION BY symbol, trade_id) AS copies
FROM trades WHERE symbol <> 'UNKNOWN' AND trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id
    ORDER BY traded_at, price NULLS LAST, quantity NULLS LAST, is_buyer_maker) = 1
UNION ALL
SELECT *, 1 FROM trades WHERE symbol = 'UNKNOWN' OR trade_id IS NULL
"""

MERGED_TRADES = f"""
WITH converted AS (
    SELECT upper(symbol) AS symbol, {finite_decimal("price")} AS price,
        {finite_decimal("quantity")} AS quantity,
        coalesce(is_buyer_maker, false)::INT AS is_buyer_maker, epoch_ms(trade_time) AS traded_at,
        trade_id, arrived_at, message_id
    FROM trade_messages WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND trade_time {VALID_EPOCH_MS_RANGE}
), winners AS (
    SELECT * EXCLUDE (arrived_at, message_id) FROM converted
    WHERE price IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_id ORDER BY arrived_at DESC, message_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT symbol, price, quantity, is_buyer_maker, {utc("traded_at")}, trade_id
FROM trades ANTI JOIN winners USING (symbol, trade_id)
"""
