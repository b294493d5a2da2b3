"""DuckDB SQL reference queries for ``plans.broker``."""

from tickweir.plans.common_sql import (
    PARSED_RECORDS_CTE,
    VALID_EPOCH_MS_RANGE,
    json_integer,
    typed_message,
)

_SUBSCRIBED = "'crypto_trades_btcusdt', 'crypto_trades_ethusdt'"
_MESSAGE = typed_message(
    "body",
    "event_type timestamp symbol trade_id price quantity buyer_id seller_id trade_time "
    "is_buyer_maker",
)

TOPIC_LIST = f"""
WITH names AS (SELECT topic FROM topic_records UNION SELECT unnest([{_SUBSCRIBED}]))
SELECT topic, topic IN ({_SUBSCRIBED}) AS subscribed,
    count(DISTINCT partition_id) AS partition_count, count(record_offset) AS record_count,
    max(appended_at) AS last_appended_at
FROM names LEFT JOIN topic_records USING (topic) GROUP BY topic
"""

TOPIC_PEEK = """
SELECT topic,
    (row_number() OVER (PARTITION BY topic ORDER BY partition_id, record_offset))::INT AS record_no,
    partition_id, record_offset, record_key, payload
FROM topic_records QUALIFY record_no <= 5
"""

TOPIC_OFFSETS = """
SELECT topic, partition_id, min(record_offset) AS first_offset,
    max(record_offset) + 1 AS end_offset, count(*) AS record_count,
    end_offset - first_offset - record_count AS skipped_offsets
FROM topic_records GROUP BY topic, partition_id
"""

CONSUMER_LAG = """
WITH in_force AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
), to_read AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
    FROM topic_records
)
SELECT group_name, topic, partition_id, next_offset AS committed_offset,
    max(record_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR record_offset >= next_offset) AS unread_records,
    min(appended_at) FILTER (next_offset IS NULL OR record_offset >= next_offset)
        AS oldest_unread_at
FROM to_read LEFT JOIN in_force USING (group_name, topic, partition_id)
GROUP BY group_name, topic, partition_id, next_offset
"""

LAG_BEFORE_AND_AFTER = """
WITH in_force AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
), names AS (
    SELECT group_name FROM offset_commits UNION SELECT unnest(['landing', 'risk'])
), lags AS (
    SELECT group_name, topic, partition_id, next_offset AS offset_before,
        count(*) FILTER (next_offset IS NULL OR record_offset >= next_offset) AS unread_before,
        min(record_offset) AS first_offset, max(record_offset) + 1 AS end_offset,
        group_name IN ('landing', 'risk') AS runs
    FROM (SELECT *, unnest((SELECT list(group_name) FROM names)) AS group_name FROM topic_records)
    LEFT JOIN in_force USING (group_name, topic, partition_id)
    GROUP BY group_name, topic, partition_id, next_offset
)
SELECT group_name, topic, partition_id, offset_before, unread_before,
    if(runs AND offset_before BETWEEN first_offset AND end_offset, unread_before, 0) AS consumed,
    if(runs, end_offset, offset_before) AS offset_after, if(runs, 0, unread_before) AS unread_after
FROM lags
"""

TOPIC_ORDER_AUDIT = f"""
WITH {PARSED_RECORDS_CTE}, sent AS (
    SELECT *, {json_integer("body", "trade_time")} AS sent_time FROM parsed_records
), compared AS (
    SELECT *, CASE WHEN sent_time {VALID_EPOCH_MS_RANGE} THEN sent_time END AS trade_time,
        max(trade_time) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS newest
    FROM sent
)
SELECT topic, partition_id, count(*) AS record_count,
    count(*) FILTER (record_key IS NULL) AS keyless,
    count(*) FILTER (topic <> 'crypto_trades_' || record_key) AS misrouted,
    count(trade_time) AS timed, count(*) FILTER (trade_time < newest) AS out_of_order
FROM compared GROUP BY topic, partition_id
"""

SUBSCRIBED_MESSAGES = f"""
WITH {PARSED_RECORDS_CTE}
SELECT topic, partition_id, record_offset, body IS NOT NULL AS readable, {_MESSAGE}
FROM parsed_records WHERE topic IN ({_SUBSCRIBED})
"""

ARCHIVED_MESSAGES = f"""
WITH lines AS MATERIALIZED (
    SELECT topic, translate(payload, chr(10) || chr(13), '  ') AS line FROM topic_records
), parsed_lines AS MATERIALIZED (
    SELECT topic, CASE WHEN json_valid(line) THEN line::JSON END AS body FROM lines
)
SELECT topic, {_MESSAGE} FROM parsed_lines WHERE json_type(body) = 'OBJECT'
"""
