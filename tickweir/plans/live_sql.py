"""DuckDB SQL equivalents of the ``plans.live`` queries that differ from the dashboard queries."""

from tickweir.plans.common_sql import NEWEST_FIRST, utc

CLOSED_VOLUMES = f"""
WITH buckets AS (
    SELECT symbol, bucket_width, minutes,
        time_bucket(to_minutes(minutes), {utc("traded_at")}) AS bucket_start,
        count(*) AS trade_count, sum(quantity) AS volume
    FROM (SELECT *, unnest(['5m', '1h']) AS bucket_width, unnest([5, 60]) AS minutes FROM trades)
    GROUP BY ALL
)
SELECT * EXCLUDE (minutes) FROM buckets
WHERE bucket_start + to_minutes(minutes)
    <= (SELECT {utc("max(traded_at)")} FROM trades) - INTERVAL 1 SECOND
"""

DASHBOARD_TILES = f"""
SELECT symbol, count(*) AS trade_count, count(*) FILTER (price * quantity > 50000) AS whale_count,
    sum(quantity) AS volume, min(price) AS min_price, max(price) AS max_price,
    first(price ORDER BY {NEWEST_FIRST}) FILTER (price IS NOT NULL) AS last_price
FROM trades WHERE traded_at >= (SELECT max(traded_at) FROM trades) - INTERVAL 30 MINUTE
GROUP BY symbol
"""

FIRST_ARRIVALS = """
SELECT message_id, symbol, trade_id, price, quantity, trade_time, is_buyer_maker FROM trade_messages
QUALIFY symbol IS NULL OR trade_id IS NULL
    OR row_number() OVER (PARTITION BY symbol, trade_id ORDER BY arrived_at, message_id) = 1
"""
