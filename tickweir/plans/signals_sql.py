"""DuckDB reference queries for the ``plans.signals`` queries that have exact results."""

from tickweir.plans.common_sql import (
    NEWEST_FIRST,
    VALID_EPOCH_MS_RANGE,
    VOLATILITY,
    bucket,
    finite_decimal,
)
from tickweir.plans.dashboard_sql import WHALES

_MINUTE = bucket("1 minute")

TRAILING_VOLUME_RATIO = f"""
WITH minutes AS (
    SELECT symbol, {_MINUTE} AS bucket_start, coalesce(sum(quantity), 0) AS volume
    FROM trades GROUP BY 1, 2
)
SELECT symbol, bucket_start,
    sum(volume) OVER (history RANGE INTERVAL 4 MINUTE PRECEDING) AS volume_5m,
    sum(volume) OVER (history RANGE INTERVAL 59 MINUTE PRECEDING) / 12 AS hourly_mean,
    volume_5m / nullif(hourly_mean, 0) AS ratio
FROM minutes WINDOW history AS (PARTITION BY symbol ORDER BY bucket_start)
"""

VOLUME_PEAK_FOLLOWTHROUGH = f"""
WITH buckets AS (
    SELECT symbol, {bucket("5 minutes")} AS bucket_start, sum(quantity) AS volume,
        median(price) AS level
    FROM trades WHERE price > 0 AND quantity > 0 GROUP BY ALL
), rated AS (
    SELECT *, 12 * volume / sum(volume) OVER (
        PARTITION BY symbol ORDER BY bucket_start RANGE INTERVAL 55 MINUTE PRECEDING) AS ratio
    FROM buckets
), moves AS (
    SELECT rated.symbol, floor(round(ratio, 6))::INT AS volume_multiple,
        10000 * abs(later.level / rated.level - 1) AS move
    FROM rated JOIN buckets AS later ON later.symbol = rated.symbol
        AND later.bucket_start = rated.bucket_start + INTERVAL 5 MINUTE
)
SELECT symbol, volume_multiple, count(*) AS bucket_count, avg(move) AS mean_move,
    median(move) AS median_move
FROM moves GROUP BY ALL
"""

SELL_PRESSURE_STREAKS = f"""
WITH minutes AS (
    SELECT symbol, {_MINUTE} AS bucket_start,
        round(sum(CASE is_buyer_maker WHEN 0 THEN quantity ELSE -quantity END), 6) AS net
    FROM trades GROUP BY 1, 2 HAVING net > 0
), streaks AS (
    SELECT *, bucket_start
        - to_minutes(row_number() OVER (PARTITION BY symbol ORDER BY bucket_start)) AS streak
    FROM minutes
), compared AS (
    SELECT *, net > lag(net) OVER (PARTITION BY symbol, streak ORDER BY bucket_start) AS rises
    FROM streaks
)
SELECT symbol, min(bucket_start) AS first_minute, max(bucket_start) AS last_minute,
    count(*) AS minute_count, sum(net) AS net_sold, bool_and(rises) AS accelerating
FROM compared GROUP BY symbol, streak HAVING minute_count >= 2
"""

WHALE_PRICE_IMPACT = f"""
WITH prices AS MATERIALIZED (
    SELECT symbol, traded_at, first(price ORDER BY {NEWEST_FIRST}) AS price
    FROM trades WHERE price > 0 GROUP BY symbol, traded_at
)
SELECT whale.*, earlier.price AS price_before, later.price AS price_after,
    later.price / earlier.price - 1 AS price_change
FROM ({WHALES}) AS whale
ASOF LEFT JOIN prices AS earlier
    ON whale.symbol = earlier.symbol AND whale.traded_at > earlier.traded_at
ASOF LEFT JOIN prices AS later
    ON whale.symbol = later.symbol AND whale.traded_at + INTERVAL 60 SECOND >= later.traded_at
"""

WHALE_ORDERS = f"""
WITH valued AS (
    SELECT *, {finite_decimal("price")} * {finite_decimal("quantity")} AS value,
        CASE WHEN is_buyer_maker THEN seller_id ELSE buyer_id END AS order_id
    FROM trade_messages
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND is_buyer_maker IS NOT NULL
        AND trade_time {VALID_EPOCH_MS_RANGE}
), fills AS (
    SELECT * FROM valued WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY arrived_at, message_id) = 1
)
SELECT symbol, is_buyer_maker, order_id, epoch_ms(min(trade_time)) AS first_fill_at,
    count(*) AS fill_count, sum(value) AS notional, max(value) AS largest_fill
FROM fills WHERE order_id IS NOT NULL
GROUP BY symbol, is_buyer_maker, order_id HAVING round(notional, 2) > 50000
"""

CLIPPED_PRICE_BASELINE = f"""
WITH RECURSIVE kept AS (
    SELECT symbol, {bucket("1 hour")} AS bucket_start, price, 0 AS rounds
    FROM trades WHERE price IS NOT NULL
    UNION ALL
    SELECT symbol, bucket_start, price, rounds + 1
    FROM (
        SELECT *, min(price) OVER hour < max(price) OVER hour AND round(
            abs(price - avg(price) OVER hour) / stddev_samp(price) OVER hour, 6) > 5 AS is_outlier
        FROM kept WINDOW hour AS (PARTITION BY symbol, bucket_start)
    )
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY symbol, bucket_start) AND NOT is_outlier
)
SELECT symbol, bucket_start, rounds, count(*) AS kept_count,
    max(count(*)) OVER hour - count(*) AS removed_count,
    avg(price) AS mean_price, {VOLATILITY} AS std_price
FROM kept GROUP BY symbol, bucket_start, rounds
WINDOW hour AS (PARTITION BY symbol, bucket_start)
QUALIFY rounds = max(rounds) OVER hour
"""

PRESSURE_TREND_FIT = f"""
WITH minutes AS (
    SELECT symbol, {_MINUTE} AS bucket_start, median(price) AS level,
        sum(CASE is_buyer_maker WHEN 1 THEN quantity ELSE -quantity END) / sum(quantity) AS x
    FROM trades WHERE price > 0 AND quantity > 0 GROUP BY 1, 2
), pairs AS (
    SELECT this.symbol, this.x, 10000 * (following.level / this.level - 1) AS y
    FROM minutes AS this JOIN minutes AS following
        ON following.symbol = this.symbol
        AND following.bucket_start = this.bucket_start + INTERVAL 1 MINUTE
)
SELECT symbol, count(*) AS pair_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM pairs GROUP BY symbol HAVING pair_count >= 10
"""
